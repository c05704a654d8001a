"""Removal of long passages that repeat anywhere in a corpus, found with suffix intervals.

Suffixes that start anywhere are too many to sort for a whole corpus. So texts are
sampled at anchors: in every ``length`` bytes the position whose following bytes have the
least hash. Equal passages have equal anchors, so every repeat contains an anchor that
repeats. The suffixes at repeated anchors are sorted by Spark, which gives a sparse suffix
array. A stack scan over the common prefixes of neighbours yields its intervals: groups of
occurrences that agree up to some depth. Within an interval the occurrences are extended
to the left as far as two of them agree; where the left bytes differ, the repeat is maximal.

Occurrences with the same bytes all around are counted, not compared, so passages with
very many copies cost one row each. Where an anchor has very many different surroundings,
hashes of the strings around it are counted instead of sorting it all in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.key_filter import KeyFilter
from estatelens.session import cut_lineage, short_lived

REPEAT_BYTES = 400
# Surroundings of one anchor that a task compares: about 5 MB before copies.
MOST_COMPARED = 10_000
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_ODD = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


def anchor_bytes(length: int) -> int:
    """How many bytes decide an anchor: a power of two between a third and two thirds of ``length``."""
    return 1 << (max(1, 2 * length // 3).bit_length() - 1)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd number and of its inverse, modulo 2**64."""
    up, down = np.full(size, _ODD, np.uint64), np.full(size, pow(_ODD, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or largest of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def find_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor positions in a text's bytes, the hash that follows each, and the hash of all bytes around it.

    The bytes around an anchor are those of every ``length`` bytes that contain its own.
    """
    own = anchor_bytes(length)
    window = length - own + 1
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    up, down = _powers(1 << (len(data) + 1).bit_length())
    total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * up[: len(data)])])

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        h = (total[end] - total[start]) * down[start]
        h = (h ^ (h >> np.uint64(31))) * _MIX
        return h ^ (h >> np.uint64(29))

    h = (total[own:] - total[:-own]) * down[: len(data) - own + 1]
    h = (h ^ (h >> np.uint64(31))) * _MIX
    h ^= h >> np.uint64(29)
    least = np.pad(_sliding(h, window, np.minimum), window - 1)
    at = np.flatnonzero(_sliding(least, window, np.maximum) == h)
    start, end = np.maximum(at - window + 1, 0), np.minimum(at + length, len(data))
    # The ends of a text are part of what surrounds an anchor.
    around = hashed(start, end) + (at - start).astype(np.uint64) * np.uint64(length + 1) + (end - at).astype(np.uint64)
    return at, h[at].view(np.int64), around.view(np.int64)


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``doc, at, anchor, around`` of every anchor of ``docs`` (``doc, text``)."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_anchors(np.frombuffer(t, np.uint8), length) for t in batch["text"]]
            at, anchor, around = (np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in range(3))
            yield pd.DataFrame({
                "doc": np.repeat(batch["doc"].to_numpy(), [len(f[0]) for f in found]), "at": at, "anchor": anchor, "around": around,
            })

    return docs.where(F.length("text") >= length).mapInPandas(read, "doc long, at int, anchor long, around long")


def _matrix(values: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    rows = np.frombuffer(b"".join(v.ljust(width, b"\0") for v in values), np.uint8).reshape(len(values), width)
    return rows, np.fromiter(map(len, values), np.int64, len(values))


def _common(a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each row of ``a`` and ``b``, at most ``most``."""
    differ = a != b
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1]), most)


def suffix_intervals(common: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """The intervals ``(first, last, depth)`` of a suffix array with depth ``least`` or more.

    ``common[i]`` is the common prefix of suffixes ``i - 1`` and ``i``; ``common[0]`` is 0.
    """
    stack: list[tuple[int, int]] = []  # first, depth
    for i, depth in enumerate([*common.tolist(), 0]):
        first = i - 1
        while stack and stack[-1][1] > depth:
            first, deeper = stack.pop()
            yield first, i - 1, deeper
        if depth >= least and (not stack or stack[-1][1] < depth):
            stack.append((first, depth))


def repeat_reach(anchors: np.ndarray, before: list[bytes], after: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far the repeats around each anchor reach to the left and to the right, in bytes; 0 and 0 if none.

    Rows are sorted by anchor and ``after``. ``before`` holds the bytes left of an anchor
    in reverse, ``after`` those from the anchor on. Only repeats of ``length`` bytes count.
    """
    n = len(anchors)
    left, right = np.zeros(n, np.int64), np.zeros(n, np.int64)
    if n < 2:
        return left, right
    b, b_len = _matrix(before, length - anchor_bytes(length))
    a, a_len = _matrix(after, length)
    common = np.zeros(n, np.int64)
    common[1:] = np.where(anchors[1:] == anchors[:-1], _common(a[1:], a[:-1], np.minimum(a_len[1:], a_len[:-1])), 0)
    pair = np.zeros(n, np.int64)
    pair[1:] = _common(b[1:], b[:-1], np.minimum(b_len[1:], b_len[:-1]))
    rank = np.empty(n, np.int64)
    rank[np.lexsort((b_len, b.view(f"S{b.shape[1]}").ravel()))] = np.arange(n)
    for first, last, depth in suffix_intervals(common, anchor_bytes(length)):
        if last == first + 1:
            if pair[last] + depth >= length:
                for i in (first, last):
                    left[i], right[i] = max(left[i], pair[last]), max(right[i], depth)
            continue
        members = first + np.argsort(rank[first : last + 1])
        agree = _common(b[members[1:]], b[members[:-1]], np.minimum(b_len[members[1:]], b_len[members[:-1]]))
        reach = np.maximum(np.append(agree, 0), np.insert(agree, 0, 0))
        found = reach + depth >= length
        hit = members[found]
        left[hit], right[hit] = np.maximum(left[hit], reach[found]), np.maximum(right[hit], depth)
    return left, right


def _with_places(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    places = cut_lineage(
        wanted.groupBy("doc").agg(F.collect_set(F.struct("anchor", "around", "at")).alias("places")), "wanted_places"
    )
    # Texts without a wanted place are not shuffled.
    named, _ = KeyFilter.of(places, "doc").split(docs, "doc")
    return named.join(places, "doc").dropDuplicates(["doc"]).select("text", "places")


def _count_strings(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """What ``_compare_surroundings`` returns, from counts of all strings of ``length`` bytes around the anchors."""
    margin = length - anchor_bytes(length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, places in zip(batch["text"], batch["places"]):
                out = [
                    (p["anchor"], p["around"], p["at"] - first, xxhash.xxh3_128_digest(text[first : first + length]))
                    for p in places for first in range(max(0, p["at"] - margin), min(p["at"], len(text) - length) + 1)
                ]
                yield pd.DataFrame(out, columns=["anchor", "around", "before", "string"])

    strings = cut_lineage(
        _with_places(docs, wanted).mapInPandas(cut, "anchor long, around long, before int, string binary"), "anchor_strings"
    )
    repeated = strings.groupBy("before", "string").count().where("count > 1").select("before", "string")
    return strings.join(repeated, ["before", "string"], "left_semi").groupBy("anchor", "around").agg(
        F.max("before").alias("left"), (F.lit(length) - F.min("before")).alias("right")
    )


def _compare_surroundings(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``anchor, around, left, right`` for the anchors with differing surroundings.

    ``wanted`` names one occurrence (``doc, at``) of each pair of ``anchor, around``.
    """
    margin = length - anchor_bytes(length)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, places in zip(batch["text"], batch["places"]):
                for p in places:
                    at = p["at"]
                    out.append((p["anchor"], p["around"], text[max(0, at - margin) : at][::-1], text[at : at + length]))
            yield pd.DataFrame(out, columns=["anchor", "around", "before", "after"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def reach(rows: pd.DataFrame) -> pd.DataFrame:
            left, right = repeat_reach(rows["anchor"].to_numpy(), rows["before"].tolist(), rows["after"].tolist(), length)
            return rows[["anchor", "around"]].assign(left=left, right=right)[right > 0]

        held: list[pd.DataFrame] = []  # the last anchor's rows may go on in the next batch
        for batch in batches:
            if not len(batch):
                continue
            last = batch["anchor"].iloc[-1]
            ended = batch["anchor"] != last
            if ended.any() or held and held[-1]["anchor"].iloc[-1] != last:
                yield reach(pd.concat([*held, batch[ended]], ignore_index=True))
                held = []
            held.append(batch[~ended])
        if held:
            yield reach(pd.concat(held, ignore_index=True))

    surroundings = _with_places(docs, wanted).mapInPandas(cut, "anchor long, around long, before binary, after binary")
    # Sorting by the bytes from the anchor on makes each partition a sparse suffix array.
    return (
        surroundings.repartition("anchor").sortWithinPartitions("anchor", "after")
        .mapInPandas(compare, "anchor long, around long, left int, right int")
    )


def find_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """The repeated spans of every document that has some: ``doc, spans`` (array of ``first, end``, unmerged).

    ``docs`` has ``doc`` (a long that names the document) and ``text`` (its bytes).
    """
    with short_lived(_anchor_rows(docs, length), "anchors") as anchors:
        repeated = cut_lineage(anchors.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated_anchors")
        # Most anchors occur once and never take part in the join.
        suspects, _ = KeyFilter.of(repeated, "anchor").split(anchors, "anchor")
        places = cut_lineage(suspects.join(repeated, "anchor"), "repeated_places")
    kinds = cut_lineage(
        places.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("one")), "surroundings"
    )
    mixed = cut_lineage(kinds.groupBy("anchor").count().where("count > 1"), "mixed_anchors")
    few, many = mixed.where(F.col("count") <= MOST_COMPARED), mixed.where(F.col("count") > MOST_COMPARED)
    wanted = lambda anchors: kinds.join(anchors, "anchor").select("anchor", "around", "one.doc", "one.at")
    reaches = _compare_surroundings(docs, wanted(few), length)
    if not many.isEmpty():
        reaches = reaches.unionByName(_count_strings(docs, wanted(many), length))
    margin = length - anchor_bytes(length)
    reach = (
        kinds.where("n > 1").select("anchor", "around", F.lit(margin).alias("left"), F.lit(length).alias("right"))
        .unionByName(reaches)
        .groupBy("anchor", "around").agg(F.max("left").alias("left"), F.max("right").alias("right"))
    )
    return (
        places.join(cut_lineage(reach, "repeat_reach"), ["anchor", "around"])
        .groupBy("doc").agg(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("first"), (F.col("at") + F.col("right")).alias("end"))).alias("spans"))
    )


def merge_spans(spans: list, size: int) -> list[tuple[int, int]]:
    """The union of spans as sorted, disjoint ones inside a text of ``size`` bytes."""
    merged: list[tuple[int, int]] = []
    for first, end in sorted((max(0, s["first"]), min(size, s["end"])) for s in spans):
        if merged and first <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((first, end))
    return merged


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = REPEAT_BYTES
) -> DataFrame:
    """One row per document: ``id_col, n_bytes, removed`` (spans as ``first, end``) and ``kept`` (the bytes left).

    Every byte goes that lies in a run of ``length`` bytes which also starts somewhere
    else in the corpus, in the same document included. Texts count as UTF-8 bytes, and a
    cut may split a character; a null text counts as empty. Shorter texts stay whole.
    Rows that repeat are copies of each other like any other texts.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    named = rows.withColumn("doc", F.xxhash64("id", "text"))
    repeats = cut_lineage(find_repeats(named.select("doc", "text"), length), "repeats")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                merged = merge_spans(spans, len(text)) if spans is not None else []
                edges = [0, *(x for span in merged for x in span), len(text)]
                removed.append([{"first": a, "end": b} for a, b in merged])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pd.DataFrame({"id": batch["id"], "n_bytes": batch["text"].map(len), "removed": removed, "kept": kept})

    id_type = rows.schema["id"].dataType.simpleString()
    # Only texts that may have repeats are shuffled to meet their spans.
    suspects, whole = KeyFilter.of(repeats, "doc").split(named, "doc")
    return (
        suspects.join(repeats, "doc", "left").select("id", "text", "spans")
        .unionByName(whole.select("id", "text"), allowMissingColumns=True)
        .mapInPandas(cut, f"id {id_type}, n_bytes long, removed array<struct<first: long, end: long>>, kept binary")
        .withColumnRenamed("id", id_col)
    )
