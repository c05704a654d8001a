"""Ranking all documents for each of a set of queries by the words they share.

Documents are indexed by bit-sliced Bloom signatures. Every document is a column of bits in
a block of documents of similar length; every word sets a few bits of its column, and more
of them the more often it occurs. The rows of a block that belong to a query's word,
joined by AND, say which documents may hold it and how often at most. Weighted and summed,
they bound every document's score from above without reading its text.

The best-bounded documents are scored exactly first. Their scores exclude all documents
with lower bounds; whatever is not excluded is scored exactly too, so the ranking is
exact, however full the signatures are.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.text import or_empty
from estatelens.session import cut_lineage

MOST_RESULTS = 10
QUERY_BLOCK_BYTES = 16_000_000
BITS_PER_WORD = 14
BLOCK_DOCUMENTS = 512
BLOCK_CELLS = 2**24
MIN_WIDTH, MAX_WIDTH = 2**12, 2**21
# A word that occurs so often sets bits for this step too; within a step it counts as if it
# occurred just less often than the next step asks for.
STEPS = (1, 2, 3, 4, 6, 8, 12, 16)
FIRST_TRIED = 5  # so many times the results are scored exactly to learn the least score that matters

_TERM_BYTES = bytes(
    ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalnum() else b if b > 127 else 32 for b in range(256)
)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TURNS = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63, 0x9E3779B185EBCA87], np.uint64)
BLOCKS = "ids array<string>, lengths array<long>, width int, slices binary, terms array<int>, holders array<int>"


def terms_of(text: str) -> list[bytes]:
    """The runs of letters and digits, A to Z lower-cased; every character beyond ASCII counts as a letter."""
    return text.encode().translate(_TERM_BYTES).split()


@lru_cache(2**18)
def _digest(term: bytes) -> int:
    return xxhash.xxh64_intdigest(term)


def _rows(digests: np.ndarray, step: int, width: int) -> np.ndarray:
    """The rows of bits that belong to each word at a step."""
    return ((((digests + np.uint64(step)) * _MIX)[:, None] * _TURNS >> np.uint64(20)) % np.uint64(width)).astype(np.int64)


def _signatures(documents: list[tuple[np.ndarray, np.ndarray]], width: int) -> bytes:
    """The sliced signatures of documents, each given by the digests and counts of its words."""
    bits = np.zeros((width, -(-len(documents) // 8) * 8), bool)
    digests, counts = (np.concatenate(x) for x in zip(*documents))
    column = np.repeat(np.arange(len(documents)), [len(d) for d, _ in documents])
    for step in STEPS:
        often = counts >= step
        bits[_rows(digests[often], step, width), column[often][:, None]] = True
    return np.packbits(bits, axis=1).tobytes()


def build_signatures(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """The signature blocks of all documents (``id, text``), with how many of each block hold each word of ``vocabulary``."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted = vocabulary.value
        for batch in batches:
            found = []
            for id_, text in zip(batch["id"], batch["text"]):
                counts = Counter(terms_of(text))
                digests = np.fromiter(map(_digest, counts), np.uint64, len(counts))
                numbers = np.fromiter(counts.values(), np.int64, len(counts))
                found.append((id_, counts.total(), digests, numbers, [wanted[t] for t in counts.keys() & wanted.keys()]))
            # Documents of similar length share a block, so that its width suits them all.
            found.sort(key=lambda x: -len(x[2]))
            at = 0
            while at < len(found):
                bits = sum(int((found[at][3] >= step).sum()) for step in STEPS) * BITS_PER_WORD
                width = min(MAX_WIDTH, max(MIN_WIDTH, bits))
                block = found[at : at + max(8, min(BLOCK_DOCUMENTS, BLOCK_CELLS // width))]
                at += len(block)
                holders = Counter(t for x in block for t in x[4])
                yield pd.DataFrame({
                    "ids": [[x[0] for x in block]], "lengths": [[x[1] for x in block]], "width": width,
                    "slices": _signatures([(x[2], x[3]) for x in block], width), "terms": [list(holders)], "holders": [list(holders.values())],
                })

    return docs.select(F.col("id").cast("string").alias("id"), "text").mapInPandas(build, BLOCKS)


@dataclass
class Query:
    """A query's distinct words: their places in the vocabulary, and their weights times their repeats."""

    terms: np.ndarray
    weights: np.ndarray


@dataclass
class Statistics:
    """What scores need to know about all documents."""

    documents: int  # with at least one word
    total: int  # words in all of them

    def damping(self, length: int | np.ndarray) -> int | np.ndarray:
        """How much a document's length lowers the scores of its words."""
        return 100 - 75 + (75 * length * self.documents) // self.total

    def weight(self, holders: int) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))


def share(count: int | np.ndarray, damping: int | np.ndarray) -> int | np.ndarray:
    """What a word's occurrences add to the score for each unit of its weight."""
    return (1_000_000_000 * count) // (1000 * count + 8 * damping)


def score_bounds(block: pd.Series, digests: np.ndarray, queries: list[Query], statistics: Statistics) -> np.ndarray:
    """For each query and document of a block, a number that the score cannot exceed."""
    slices = np.frombuffer(block["slices"], np.uint8).reshape(block["width"], -1)
    damping = statistics.damping(np.asarray(block["lengths"], np.int64))
    bounds = np.zeros((len(digests), len(damping)))
    held = np.uint8(255)
    for step, next_step in zip(STEPS, [*STEPS[1:], None]):
        rows = _rows(digests, step, block["width"])
        # A word that may occur this often has set the bits of all lower steps too.
        held = np.bitwise_and.reduce(slices[rows], axis=1) & held
        most = np.full(len(damping), 1_000_000) if next_step is None else share(next_step - 1, damping)
        bounds = np.where(np.unpackbits(held, axis=1, count=len(damping)), most, bounds)
    return np.stack([query.weights @ bounds[query.terms] for query in queries])


def _bounded_pairs(blocks: DataFrame, shared: Broadcast, least: np.ndarray | None, most: int) -> DataFrame:
    """``query, id, bound``: the documents whose bound reaches the query's ``least``, or else each task's ``most`` best-bounded ones."""

    def best(pairs: list[pd.DataFrame]) -> pd.DataFrame:
        return pd.concat(pairs).sort_values("bound", ascending=False, kind="stable").groupby("query").head(most)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digests, queries, statistics = shared.value
        held = []
        for block in (row for batch in batches for _, row in batch.iterrows()):
            bounds = score_bounds(block, digests, queries, statistics)
            if least is None and bounds.shape[1] > most:
                query, place = np.repeat(np.arange(len(bounds)), most), np.argpartition(-bounds, most, axis=1)[:, :most].ravel()
                positive = bounds[query, place] > 0
                query, place = query[positive], place[positive]
            else:
                query, place = np.nonzero(bounds >= (1 if least is None else least[:, None]))
            ids = np.asarray(block["ids"], object)
            pairs = pd.DataFrame({"query": query, "id": ids[place], "bound": bounds[query, place]})
            if least is not None:
                yield pairs
            else:
                held = [best([*held, pairs])]
        yield from held

    return blocks.select("ids", "lengths", "width", "slices").mapInPandas(find, "query int, id string, bound double")


def _exact_scores(docs: DataFrame, pairs: DataFrame, shared: Broadcast, names: Broadcast) -> DataFrame:
    """``query, id, score`` of the documents that ``pairs`` (``query, id``) name, from their whole texts."""
    wanted = cut_lineage(pairs.groupBy("id").agg(F.collect_set("query").alias("queries")), "documents_to_score")
    texts = docs.join(wanted.withColumnRenamed("id", "key"), F.col("id").cast("string").eqNullSafe(F.col("key")))

    def score(queries: pd.Series, texts: pd.Series) -> pd.Series:
        _, known, statistics = shared.value
        terms = names.value
        out = []
        for asked, text in zip(queries, texts):
            counts = Counter(terms_of(text))
            damping = statistics.damping(counts.total()) if counts else 0
            shares = {}
            found = []
            for q in asked:
                total = 0
                for t, weight in zip(known[q].terms.tolist(), known[q].weights.tolist()):
                    if t not in shares:
                        count = counts.get(terms[t], 0)
                        shares[t] = share(count, damping) if count else 0
                    total += int(weight) * shares[t]
                found.append({"query": int(q), "score": total})
            out.append(found)
        return pd.Series(out)

    scored = F.pandas_udf(score, "array<struct<query: int, score: long>>")("queries", "text")
    return texts.select("id", F.inline(scored)).where("score > 0")


def _search(docs: DataFrame, texts: list[str], most: int) -> DataFrame:
    """``query`` (its place in ``texts``), ``rank, id, score``."""
    spark = docs.sparkSession
    context = spark.sparkContext
    asked = [Counter(terms_of(t)) for t in texts]
    names = sorted(set().union(*asked))
    vocabulary = {term: i for i, term in enumerate(names)}
    blocks = cut_lineage(build_signatures(docs, context.broadcast(vocabulary)), "signatures")
    n = blocks.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    statistics = Statistics(n[0], n[1] or 0)
    # At most one row per word of the queries.
    holders = dict(
        blocks.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).groupBy("t.terms").agg(F.sum("t.holders")).toLocalIterator()
    )
    queries = []
    for counts in asked:
        terms = [vocabulary[t] for t in counts]
        weights = [statistics.weight(holders.get(i, 0)) * times for i, times in zip(terms, counts.values())]
        queries.append(Query(np.array(terms, np.int64), np.array(weights, float)))
    shared = context.broadcast((np.array([_digest(t) for t in names], np.uint64), queries, statistics))
    spelled = context.broadcast(names)

    tried = FIRST_TRIED * most
    order = Window.partitionBy("query")
    first = _bounded_pairs(blocks, shared, None, tried).withColumn("place", F.row_number().over(order.orderBy(F.desc("bound"), "id")))
    best_first = order.orderBy(F.desc("score"), "id")
    known = _exact_scores(docs, first.where(F.col("place") <= tried).select("query", "id"), shared, spelled)
    known = known.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == most)
    least = np.ones(len(texts))
    for row in known.select("query", "score").toLocalIterator():  # one row per query
        least[row["query"]] = row["score"]
    scored = _exact_scores(docs, _bounded_pairs(blocks, shared, least, tried), shared, spelled)
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)


def rank_documents(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_id_col: str = "item_id", query_text_col: str = "text",
    most: int = MOST_RESULTS,
) -> DataFrame:
    """The ``most`` highest-scoring documents of each query: ``query_id_col, rank, id_col, score``.

    A word adds its weight, which falls with the share of documents that hold it, times a
    share that grows with its occurrences and shrinks with the document's length; words
    repeated in the query count each time. Documents without a common word are never
    returned, and equal scores rank by ascending id.

    Null texts hold no words. Repeated document rows are ranked one by one, and each query
    row gets its own ranking. Queries are searched in blocks of a bounded size.
    """
    texts = docs.select(F.col(id_col).alias("id"), or_empty(F.col(text_col)).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("query_id"), or_empty(F.col(query_text_col)).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = -(-size // QUERY_BLOCK_BYTES)
    results = docs.select(F.lit(None).alias("query_id"), F.lit(0).alias("rank"), F.col(id_col).alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("query_id", "text"), F.lit(blocks)) == block).collect()
        if not any(terms_of(row["text"]) for row in rows):
            continue
        ids = docs.sparkSession.createDataFrame([(i, row["query_id"]) for i, row in enumerate(rows)], asked.select(F.lit(0).alias("query"), "query_id").schema)
        found = _search(texts, [row["text"] for row in rows], most)
        results = results.unionByName(found.join(F.broadcast(ids), "query").select("query_id", "rank", "id", "score"))
    return results.select(F.col("query_id").alias(query_id_col), "rank", F.col("id").alias(id_col), "score")
