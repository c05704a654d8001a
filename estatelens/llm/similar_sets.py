"""Near-duplicate documents: a Jaccard join of word n-gram sets with a token-group matrix.

Documents that may be similar are brought together by their MinHash keys. Each such
collection is partitioned into groups of similar documents, and a matrix keeps the union
of every group's tokens. The overlap of a document with a union bounds its overlap with
each member, so only groups within the bound are opened and compared exactly.

Equal sets are joined by one digest before anything else, so copies cost one row each.
Links are never listed: documents carry the component that links connect them to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.components import connected_components
from estatelens.llm.key_filter import KeyFilter
from estatelens.llm.text import release_memory
from estatelens.session import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent
# Sets of the least similarity share a key with a chance of 1 - (1 - 0.8**7)**60, all but one in a million.
KEYS, KEY_HASHES = 60, 7
GROUP_SETS = 32
# Token hashes of one task: 16 MB for each of the two blocks that it compares.
BLOCK_TOKENS = 2**21

_RANDOM = np.random.default_rng(5)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_TURN = (_RANDOM.integers(1, 2**32, KEYS * KEY_HASHES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFT = _RANDOM.integers(0, 2**32, KEYS * KEY_HASHES, dtype=np.uint32)[:, None]
_JOIN = _RANDOM.integers(1, 2**63, KEY_HASHES, dtype=np.uint64) | np.uint64(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of a text's runs of ``words`` words, A to Z lower-cased.

    Words are separated by ASCII white space. A text with fewer words is one run; one
    without words has none.
    """
    data = np.frombuffer((text or "").encode().translate(_LOWER).strip(b"\t\n\v\f\r "), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], _SPACE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    # A word's hash adds up its bytes, each mixed with its place in the word.
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    codes = _mixed(_BYTE[data] + place.astype(np.uint64) * _ODD)
    codes[_SPACE[data]] = 0
    word = _mixed(np.add.reduceat(codes, starts) + (ends - starts).astype(np.uint64))
    runs = max(1, len(word) - words + 1)
    run = np.zeros(runs, np.uint64)
    for k in range(min(words, len(word))):
        run = _mixed(run * _ODD + word[k : k + runs])
    return np.unique(run)


def similarity_keys(tokens: np.ndarray) -> np.ndarray:
    """``KEYS`` hashes of a set, of which similar sets share some: each joins several MinHash values."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    least = np.full(KEYS * KEY_HASHES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 1024):
        least = np.minimum(least, (short[at : at + 1024] * _TURN + _SHIFT).min(axis=1))
    joined = (_mixed(least.astype(np.uint64)).reshape(KEYS, KEY_HASHES) * _JOIN).sum(axis=1, dtype=np.uint64)
    return _mixed(joined + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``id, doc, n, set, keys`` of every document (``id, doc, text``): its set's size, digest and similarity keys."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                tokens = shingles(text)
                digest = _mixed(np.bitwise_xor.reduce(_mixed(tokens + _ODD), keepdims=True) + np.uint64(len(tokens)))
                out.append((len(tokens), digest.view(np.int64)[0], similarity_keys(tokens) if len(tokens) else []))
            yield pd.concat([batch[["id", "doc"]], pd.DataFrame(out, columns=["n", "set", "keys"])], axis=1)
        release_memory()

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInPandas(read, f"id {id_type}, doc long, n long, set long, keys array<long>")


class _Links:
    """Components of the sets in one task."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        a, b = sorted((self.root(i), self.root(j)))
        self.parent[b] = a


def link_similar(sets: list[np.ndarray], percent: int = SIMILARITY) -> np.ndarray:
    """For every set the position of the first set that links of at least ``percent`` Jaccard similarity lead to.

    The token-group matrix is kept by token: the groups whose union holds it.
    """
    links = _Links(len(sets))
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    # Near copies mostly share their least tokens, so this order puts them side by side.
    order = np.lexsort(tuple(np.array([s[min(k, len(s) - 1)] for s in sets]) for k in (2, 1, 0)))
    tokens, flat = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    bounds = np.concatenate([[0], np.cumsum(sizes[order])])
    groups = range(0, len(sets), GROUP_SETS)
    unions = [np.unique(flat[bounds[g] : bounds[min(g + GROUP_SETS, len(sets))]]) for g in groups]
    column = np.repeat(np.arange(len(unions)), [len(u) for u in unions])
    by_token = np.argsort(np.concatenate(unions), kind="stable")
    column, first = column[by_token], np.searchsorted(np.concatenate(unions)[by_token], np.arange(len(tokens) + 1))
    mine = np.zeros(len(tokens), bool)
    for q, i in enumerate(order.tolist()):
        own = flat[bounds[q] : bounds[q + 1]]
        counts = first[own + 1] - first[own]
        held = column[np.repeat(first[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())]
        overlap = np.bincount(held, minlength=len(unions))
        mine[own] = True
        # An overlap of at least percent of the union is at least percent of this set.
        for g in np.flatnonzero(100 * overlap[: q // GROUP_SETS + 1] >= percent * len(own)).tolist():
            low, high = g * GROUP_SETS, min(q, (g + 1) * GROUP_SETS)
            if low >= high:
                continue
            members = order[low:high]
            if all(links.root(j) == links.root(i) for j in members):
                continue
            shared = np.add.reduceat(mine[flat[bounds[low] : bounds[high]]], bounds[low:high] - bounds[low], dtype=np.int64)
            for j in members[100 * shared >= percent * (sizes[members] + len(own) - shared)]:
                links.join(i, j)
        mine[own] = False
    return np.array([links.root(i) for i in range(len(sets))])


def _compare(docs: DataFrame, placed: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between sets: ``docs`` has ``doc, text``, ``placed`` names a document of each set and the ``tasks`` that compare it."""

    def tokenise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["set", "tasks"]].assign(tokens=[shingles(t).tobytes() for t in batch["text"]])
        release_memory()

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set").sort_values("set", ignore_index=True)
        root = link_similar([np.frombuffer(t, np.uint64) for t in rows["tokens"]], percent)
        return pd.DataFrame({"a": rows["set"], "b": rows["set"].to_numpy()[root]})[root != np.arange(len(rows))]

    wanted, _ = KeyFilter.of(placed, "doc").split(docs, "doc")
    return (
        wanted.join(placed, "doc").select("set", "text", "tasks")
        .mapInPandas(tokenise, "set long, tasks array<struct<collection: long, one: int, other: int>>, tokens binary")
        .select("set", "tokens", F.explode("tasks").alias("task"))
        .groupBy("task").applyInPandas(lambda rows: compare(rows), "a long, b long")
    )


def _name_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, doc, text``; ``doc`` tells rows apart even where ids repeat or are null."""
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text"))


def _find_components(named: DataFrame, percent: int) -> DataFrame:
    """``id, doc, n`` of every row, and the ``least`` row (``id, doc``) of its component."""
    sketches = cut_lineage(sketch_documents(named), "sketches")
    # Rows without an id come last, so they name a component only if nothing else does.
    row = F.struct(F.col("id").isNull().alias("unnamed"), "id", "doc")
    sets = cut_lineage(
        sketches.where("n > 0").groupBy("set").agg(F.min(row).alias("least"), F.first("n").alias("n"), F.first("keys").alias("keys")), "sets"
    )
    keyed = sets.select("set", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("set").alias("hub"), F.count("*").alias("sets")).where("sets > 1").select("key", "hub")
    maybe = connected_components(
        keyed.join(cut_lineage(hubs, "hubs"), "key").select(F.col("set").alias("a"), F.col("hub").alias("b"))
    )
    together = cut_lineage(maybe.unionByName(maybe.select(F.col("root").alias("node"), "root").distinct()), "collections")
    sized = together.join(sets.select(F.col("set").alias("node"), "n", "least.doc"), "node")
    blocks = sized.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_TOKENS).cast("int").alias("blocks"))
    # A collection too large for one task is cut into blocks, and every two blocks meet in a task.
    tasks = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.col("root").alias("collection"), F.least(other, "block").alias("one"), F.greatest(other, "block").alias("other")),
    )
    placed = sized.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).select(
        "doc", F.col("node").alias("set"), tasks.alias("tasks")
    )
    links = connected_components(_compare(named.select("doc", "text"), cut_lineage(placed, "comparisons"), percent))
    roots = sets.join(links, sets["set"] == links["node"], "left").select("set", "least", F.coalesce("root", "set").alias("root"))
    least = roots.groupBy("root").agg(F.min("least").alias("least"))
    components = cut_lineage(roots.select("set", "root").join(least, "root").select("set", "least"), "components")
    return sketches.select("id", "doc", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(components, "set", "left").select(
        "id", "doc", "n", F.coalesce("least", row).alias("least")
    )


def link_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY
) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id``.

    Two documents link when their sets of word 5-grams have a Jaccard similarity of at
    least ``percent``. ``component_id`` is the least id that links lead to. Texts without
    words, null ones included, link with nothing. Documents without an id take part in
    links; a component that has no id at all is null.
    """
    found = _find_components(_name_rows(docs, id_col, text_col), percent)
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("least.id").alias("component_id"))


def drop_similar(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = SIMILARITY
) -> DataFrame:
    """``docs`` with one document left of each group that links connect, all columns unchanged.

    The document with the least id stays. Rows equal in id and text count as one document
    and stay or go together. Texts without words all stay.
    """
    found = _find_components(_name_rows(docs, id_col, text_col), percent)
    dropped = cut_lineage(found.where(F.col("doc") != F.col("least.doc")).select("doc").distinct(), "similar_documents")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("doc"))
    maybe, kept = KeyFilter.of(dropped, "doc").split(rows, "doc")
    return kept.select("row").unionByName(maybe.join(dropped, "doc", "left_anti").select("row")).select("row.*")
