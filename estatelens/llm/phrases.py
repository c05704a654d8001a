"""Collocations: phrases whose words occur together far more often than they would by chance.

Phrases of two to five words are counted exactly with counting quotient filters. Frequent
words get short numbers, so a phrase packs into a few bits; an invertible permutation
spreads those evenly, and its upper bits, the quotient, name the part of the filter that
keeps the rest, the full remainder, with a counter. Nothing is lost: a quotient and a
remainder give back the phrase. Every task sorts its remainders into filters of its own,
and the filters of all tasks are merged quotient by quotient.

A phrase can only be frequent if the two phrases one word shorter are, so every length is
counted only where the length before left something.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.text import or_empty
from estatelens.session import cut_lineage

LEAST_COUNT = 100
LONGEST = 5
MOST_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"
CHUNK_BYTES = 3_000_000
HELD_WORDS = 400_000
FLUSH_PHRASES = 2**21
QUOTIENT_PHRASES = 2**21  # so many occurrences share a quotient, on average
MAX_WORDS = 2**25 - 1  # five of their numbers fit in 128 bits; their digests take 256 MB
MAX_FILTER_CELLS = 2**28  # 32 MB

# Every mark that ends a piece becomes a full stop, which no word can hold.
_PIECE_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ROUNDS = [np.uint64(n) for n in (0x243F6A88, 0x85A308D3, 0x13198A2E, 0x03707344)]
FILTERS = "quotient int, left binary, right binary, counts binary"


def split_words(texts: list[str]) -> list[bytes]:
    """The words of ``texts`` with A to Z lower-cased, and a full stop wherever a piece or text ends."""
    return "\n".join(texts).encode().lower().translate(_PIECE_ENDS).replace(b".", b" . ").split()


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of whole texts, a few megabytes at a time."""
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            held, size = [], 0
            for text in texts:
                held.append(text)
                size += len(text)
                if size > CHUNK_BYTES:
                    yield language, split_words(held)
                    held, size = [], 0
            if held:
                yield language, split_words(held)


def _digests(language: str, words: list[bytes]) -> np.ndarray:
    seed = xxhash.xxh64_intdigest(language.encode())
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words)).astype(np.int64)


def count_words(texts: DataFrame, least_count: int) -> tuple[DataFrame, DataFrame]:
    """The frequent words of ``language, text`` (``digest, language, word, n``), and each language's number of words."""

    def rows(found: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for language, counts in found.items():
            del counts[b"."]
            total = pd.DataFrame({"digest": [None], "language": language, "word": None, "n": counts.total()})
            yield total.astype({"digest": "Int64"})
            if counts:
                yield pd.DataFrame({
                    "digest": _digests(language, list(counts)), "language": language, "word": [w.decode() for w in counts], "n": list(counts.values())
                })

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: defaultdict[str, Counter] = defaultdict(Counter)
        for language, words in _chunks(batches):
            found[language].update(words)
            if sum(map(len, found.values())) > HELD_WORDS:
                yield from rows(found)
                found.clear()
        yield from rows(found)

    counts = texts.mapInPandas(count, "digest long, language string, word string, n long")
    counts = counts.groupBy("language", "digest", "word").agg(F.sum("n").alias("n")).where(f"word is null or n >= {int(least_count)}")
    counts = cut_lineage(counts, "word_counts")
    return counts.where("word is not null"), counts.where("word is null").select("language", "n")


def pack(ids: np.ndarray, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Every run of ``length`` ids as one number, in two halves of equal width."""
    n, width, half = max(0, len(ids) - length + 1), np.uint64(bits), np.uint64(-(-length * bits // 2))
    high = np.zeros(n, np.uint64)
    low = high
    for i in range(length):
        high = (high << width) | (low >> (np.uint64(64) - width))
        low = (low << width) | ids[i : i + n]
    return (high << (np.uint64(64) - half)) | (low >> half), low & ((np.uint64(1) << half) - np.uint64(1))


def unpack(left: np.ndarray, right: np.ndarray, length: int, bits: int) -> np.ndarray:
    """The ids that ``pack`` made two halves of, one row per phrase."""
    width, half = np.uint64(bits), np.uint64(-(-length * bits // 2))
    low, high = (left << half) | right, left >> (np.uint64(64) - half)
    ids = []
    for _ in range(length):
        ids.append(low & ((np.uint64(1) << width) - np.uint64(1)))
        low, high = (low >> width) | (high << (np.uint64(64) - width)), high >> width
    return np.stack(ids[::-1], axis=1)


def permute(left: np.ndarray, right: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Spread packed phrases evenly over all numbers of their width; a Feistel network, so it can be undone."""
    for turn in _ROUNDS:
        left, right = right, left ^ (((right + turn) * _MIX) >> np.uint64(64 - half))
    return left, right


def restore(left: np.ndarray, right: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    for turn in reversed(_ROUNDS):
        left, right = right ^ (((left + turn) * _MIX) >> np.uint64(64 - half)), left
    return left, right


def _count_sorted(left: np.ndarray, right: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs in order, with the number of each or the sum of its ``counts``."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    first = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[: len(left)])
    sums = np.diff(np.append(first, len(left))) if counts is None else np.add.reduceat(counts[order], first) if len(first) else counts
    return left[first], right[first], sums


def _cells(left: np.ndarray, right: np.ndarray, cells: int) -> np.ndarray:
    return ((((left * _MIX) ^ right) * _MIX) >> np.uint64(65 - cells.bit_length())).astype(np.int64)


class Counting:
    """Counting phrases of one length, given the words' ids and which shorter phrases are frequent."""

    def __init__(self, length: int, bits: int, total: int, shorter: Broadcast | None, cells: int):
        self.length, self.bits, self.half = length, bits, -(-length * bits // 2)
        wanted = max(0, (total // QUOTIENT_PHRASES).bit_length())
        self.quotient_bits = min(self.half - 1, wanted)
        self.rest_bits = self.half - self.quotient_bits
        self.left_type, self.right_type = (np.min_scalar_type(2**n - 1) for n in (self.rest_bits, self.half))
        self.shorter, self.cells = shorter, cells

    def occurrences(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The permuted phrases of a text's ids that may be frequent."""
        n = max(0, len(ids) - self.length + 1)
        if self.shorter is None:
            possible = (ids[:-1] != 0) & (ids[1:] != 0)
        else:
            half = -(-(self.length - 1) * self.bits // 2)
            cell = _cells(*permute(*pack(ids, self.length - 1, self.bits), half), self.cells)
            frequent = (self.shorter.value[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
            whole = ids != 0
            for i in range(self.length - 1):
                frequent &= whole[i : i + len(frequent)]
            possible = frequent[:n] & frequent[1 : n + 1]
        left, right = pack(ids, self.length, self.bits)
        return permute(left[possible], right[possible], self.half)

    def filters(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One task's filters: for each quotient the sorted remainders and their counters."""
        held, size = [], 0
        for ids in (np.frombuffer(raw, "<u4").astype(np.uint64) for batch in batches for raw in batch["ids"]):
            held.append(self.occurrences(ids))
            size += len(held[-1][0])
            if size > FLUSH_PHRASES:
                yield self._flush(held)
                held, size = [], 0
        if size:
            yield self._flush(held)

    def _flush(self, held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        left, right, counts = _count_sorted(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]))
        rest = np.uint64(self.rest_bits)
        quotient = (left >> rest).astype(np.int64)
        starts = np.flatnonzero(np.diff(quotient, prepend=-1))
        ends = np.append(starts[1:], len(left))
        left = (left & ((np.uint64(1) << rest) - np.uint64(1))).astype(self.left_type)
        right, counts = right.astype(self.right_type), counts.astype(np.uint32)
        return pd.DataFrame({
            "quotient": quotient[starts], **{
                name: [values[a:b].tobytes() for a, b in zip(starts, ends)] for name, values in (("left", left), ("right", right), ("counts", counts))
            },
        })

    def merger(self, digests: Broadcast, least_count: int, cells: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        return lambda filters: self.merge(filters, digests.value, least_count, cells)

    def merge(self, filters: pd.DataFrame, digests: np.ndarray, least_count: int, cells: int) -> pd.DataFrame:
        """The frequent phrases of one quotient, from the filters of all tasks."""
        read = lambda name, kind: np.frombuffer(b"".join(filters[name]), kind)
        left, right, counts = _count_sorted(
            read("left", self.left_type).astype(np.uint64), read("right", self.right_type).astype(np.uint64), read("counts", np.uint32).astype(np.int64)
        )
        kept = counts >= least_count
        left = left[kept] | (np.uint64(filters["quotient"].iloc[0]) << np.uint64(self.rest_bits))
        right = right[kept]
        ids = unpack(*restore(left, right, self.half), self.length, self.bits).astype(np.int64)
        return pd.DataFrame({"words": pd.Series(list(digests[ids - 1]), dtype=object), "n": counts[kept], "cell": _cells(left, right, cells)})


def _bitmap(phrases: DataFrame, cells: int) -> np.ndarray:
    """A bit for every cell that a frequent phrase falls into."""
    cell = F.col("cell") + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
    bitmap = np.zeros(max(cells // 8, 4096), np.uint8)
    for part in parts.toLocalIterator():
        bitmap[4096 * (part["bucket"] - 1) :][:4096] = np.frombuffer(part["bits"], np.uint8)
    return bitmap


def count_phrases(texts: DataFrame, words: DataFrame, total: int, least_count: int, longest: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least_count`` times: ``words`` (their digests), ``n``."""
    spark = texts.sparkSession
    n_words = words.count()
    if n_words > MAX_WORDS:
        raise ValueError(f"{n_words} frequent words are more than can be numbered; raise least_count")
    digests = np.sort(words.select("digest").toPandas()["digest"].to_numpy(np.int64))
    if len(np.unique(digests)) < len(digests):
        raise ValueError("two frequent words share a digest")
    known = spark.sparkContext.broadcast(digests)
    bits = max(2, len(digests).bit_length())

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for language, found in _chunks(batches):
            distinct = list(set(found))
            wanted = _digests(language, distinct)
            at = np.searchsorted(known.value, wanted)
            hit = known.value[np.minimum(at, len(known.value) - 1)] == wanted
            ids = dict(zip(distinct, np.where(hit, at + 1, 0).tolist()))
            ids[b"."] = 0
            yield pd.DataFrame({"ids": [np.fromiter(map(ids.__getitem__, found), "<u4", len(found)).tobytes()]})

    phrases = words.select(F.array("digest").alias("words"), "n")
    if not n_words:
        return phrases
    numbered = cut_lineage(texts.mapInPandas(number, "ids binary"), "word_numbers")
    shorter, cells = None, 8
    for length in range(2, longest + 1):
        counting = Counting(length, bits, total, shorter, cells)
        # A bound on frequent phrases: each takes up ``least_count`` occurrences.
        next_cells = min(MAX_FILTER_CELLS, 1 << (32 * total // least_count + 2**15).bit_length())
        filters = numbered.mapInPandas(counting.filters, FILTERS)
        merge = counting.merger(known, least_count, next_cells)
        merged = filters.groupBy("quotient").applyInPandas(merge, "words array<long>, n long, cell long")
        found = cut_lineage(merged, "frequent_phrases")
        phrases = phrases.unionByName(found.select("words", "n"))
        shorter, cells = spark.sparkContext.broadcast(_bitmap(found, next_cells)), next_cells
    return phrases


def mine_phrases(
    docs: DataFrame, text_col: str = "text", language_col: str = "lang", least_count: int = LEAST_COUNT, longest: int = LONGEST, most: int = MOST_PHRASES
) -> DataFrame:
    """Each language's strongest collocations: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut into pieces at punctuation and line ends, and pieces into words at spaces
    and tabs, with A to Z lower-cased. A phrase of 2 to ``longest`` words that occurs ``a``
    times, ``least_count`` or more, is cut in two where that gives the least ``score``,
    ``1000 * a * n / (l * r)`` rounded down: ``l`` and ``r`` are the counts of its parts and
    ``n`` that of all words of the language. Phrases that only ever occur inside one longer
    phrase are left out. The ``most`` best of each language are ranked by score, then
    count, then phrase.

    Null texts count as empty, documents without a language belong to ``und``, and repeated
    rows count each time. Without frequent phrases the result is empty.
    """
    texts = docs.select(F.coalesce(F.col(language_col), F.lit(UNKNOWN_LANGUAGE)).alias("language"), or_empty(F.col(text_col)).alias("text"))
    words, totals = count_words(texts, least_count)
    total = totals.agg(F.sum("n")).first()[0] or 0
    counted = count_phrases(texts, words, total, least_count, longest)
    phrases = counted.where("size(words) > 1").withColumnRenamed("n", "a")
    inner = phrases.where("size(words) > 2").selectExpr(
        "explode(array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))) AS words", "a"
    )
    cuts = phrases.join(inner.distinct(), ["words", "a"], "left_anti").selectExpr(
        "words", "a", "posexplode(transform(sequence(1, size(words) - 1), k -> struct(slice(words, 1, k) AS first, slice(words, k + 1, size(words) - k) AS rest))) AS (cut, parts)"
    )
    parts = counted.select(F.col("words").alias("part"), "n")
    languages = words.select(F.col("digest").alias("first_word"), "language").join(totals, "language")
    scored = (
        cuts.join(parts.selectExpr("part AS first", "n AS l"), F.col("parts.first") == F.col("first"))
        .join(parts.selectExpr("part AS rest", "n AS r"), F.col("parts.rest") == F.col("rest"))
        .withColumn("first_word", F.col("words")[0])
        .join(languages, "first_word")
        # Decimals: the products may exceed 64 bits.
        .withColumn("score", F.expr("(1000 * cast(a AS decimal(16)) * cast(n AS decimal(16))) div (cast(l AS decimal(16)) * cast(r AS decimal(16)))"))
        .groupBy("language", "words", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("cut"))
    )
    by_strength = [F.desc("cut.score"), F.desc("a")]
    # Equal ranks stay together here, since only the words tell them apart.
    best = cut_lineage(
        scored.withColumn("place", F.rank().over(Window.partitionBy("language").orderBy(*by_strength))).where(F.col("place") <= most), "best_phrases"
    )
    spelled = (
        best.select("language", "words", "a", "n", "cut", F.posexplode("words").alias("at", "digest")).join(words.select("digest", "word"), "digest")
        .groupBy("language", "words", "a", "n", "cut").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
        .withColumn("phrase", F.concat_ws(" ", "spelled.word"))
    )
    rank = F.row_number().over(Window.partitionBy("language").orderBy(*by_strength, "phrase"))
    return spelled.withColumn("rank", rank.cast("long")).where(F.col("rank") <= most).select(
        F.col("language").alias("lang"), "rank", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
