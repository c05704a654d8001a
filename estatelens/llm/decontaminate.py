"""Benchmark decontamination: find training text that repeats benchmark items.

Every run of ``n`` consecutive words of a benchmark item is a window. The distinct
windows form a hash set that is broadcast; the windows of every training document are
looked up in it as they are generated, inside one stage, and each hit is verified word
by word. Documents or only the matching spans can then be removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.key_filter import KeyFilter
from estatelens.llm.text import fold_ascii, or_empty
from estatelens.session import cut_lineage

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# A larger table of windows is matched by a shuffle join.
MAX_BROADCAST_BYTES = 2**26


def words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and all non-ASCII characters; none for null."""
    return F.regexp_extract_all(fold_ascii(or_empty(text)), F.lit(WORD), F.lit(0))


def _key(first: Column, length: int) -> Column:
    """Hash of ``length`` words from position ``first``; words past the end are skipped, which verification catches."""
    return F.xxhash64(F.lit(length), *[F.get("words", first + k) for k in range(length)])


def benchmark_windows(items: DataFrame, id_col: str = "item_id", text_col: str = "text", n: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of a benchmark: ``length, window`` (its words) and ``items`` (ids as strings).

    An item with fewer than ``n`` words, but not none, is one window.
    """
    split = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), words(F.col(text_col)).alias("words"))
    return (
        split.where(F.size("words") > 0)
        .select("item", "words", F.explode(F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))).alias("first"))
        .select("item", F.slice("words", F.col("first") + 1, n).alias("window"))
        .groupBy("window").agg(F.collect_set("item").alias("items"))
        .withColumn("length", F.size("window"))
    )


def _bytes(windows: DataFrame) -> int:
    """Memory that the table takes as rows: its strings, and two machine words for each of them."""
    strings = F.concat("window", "items")
    size = F.octet_length(F.array_join(strings, "")).cast("long") + 16 * F.size(strings) + 64
    return windows.agg(F.sum(size)).first()[0] or 0


def find_hits(docs: DataFrame, items: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """Documents that contain benchmark windows.

    ``docs`` has ``id, text``, ``items`` has ``item_id, text``. Returns ``id, text_hash``
    (together they name a document even where ids repeat or are null), ``hit_words`` (the
    sorted positions of words inside any window) and ``items`` (sorted ids).
    """
    windows = cut_lineage(benchmark_windows(items, n=n), "benchmark_windows")
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())  # n values at most
    keyed = reduce(DataFrame.unionByName, [
        windows.where(F.col("length") == k).select(
            F.xxhash64(F.lit(k), *[F.get("window", F.lit(i)) for i in range(k)]).alias("key"),
            F.col("length").alias("of"), "window", "items",
        )
        for k in lengths or [n]
    ])
    placed = docs.select("id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words")).select(
        "*", F.explode_outer(F.sequence(F.lit(0), F.size("words"))).alias("first")
    )
    if len(lengths) > 1:
        probes = placed.select("*", F.explode(F.array(*[
            F.struct(F.lit(k).alias("length"), _key(F.col("first"), k).alias("key")) for k in lengths
        ])).alias("probe")).select("*", "probe.*").drop("probe")
    else:
        k = lengths[0] if lengths else n
        probes = placed.withColumns({"length": F.lit(k), "key": _key(F.col("first"), k)})
    own = F.slice("words", F.col("first") + 1, F.col("length"))
    if _bytes(windows) <= MAX_BROADCAST_BYTES:
        keyed = F.broadcast(keyed)
    else:
        # Only windows that may be in the benchmark are shuffled, and with their own words instead of the document's.
        maybe, _ = KeyFilter.of(keyed, "key").split(probes, "key")
        probes, own = maybe.select("id", "text_hash", "first", "length", "key", own.alias("own")), F.col("own")
    found = probes.join(keyed, "key").where((F.col("of") == F.col("length")) & (own == F.col("window")))
    covered = F.transform("spans", lambda s: F.sequence(s["first"], s["first"] + s["length"] - 1))
    return (
        found.groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("first", "length")).alias("spans"), F.collect_set("items").alias("item_sets"))
        .select(
            "id", "text_hash",
            F.array_sort(F.array_distinct(F.flatten(covered))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten("item_sets"))).alias("items"),
        )
    )


def _named(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["text_hash"] == b["text_hash"])


def report_contamination(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = WINDOW_WORDS
) -> DataFrame:
    """One row per document: ``id_col, n_words, hit_words, items, contaminated``.

    Null and empty texts have no words and are clean; an empty benchmark leaves every
    document clean. Rows that repeat keep their own row each.
    """
    named = _named(docs, id_col, text_col)
    hits = cut_lineage(find_hits(named.select("id", "text"), items, n), "benchmark_hits")
    counted = named.select("id", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    none = F.array().cast("array<int>")
    return counted.join(hits, _same_document(counted, hits), "left").select(
        counted["id"].alias(id_col), "n_words",
        F.coalesce("hit_words", none).alias("hit_words"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` without the documents that contain a benchmark window; all columns unchanged."""
    named = _named(docs, id_col, text_col)
    hits = cut_lineage(find_hits(named.select("id", "text"), items, n).select("id", "text_hash"), "benchmark_hits")
    hashed = named.select("row", "id", F.xxhash64("text").alias("text_hash"))
    maybe, clean = KeyFilter.of(hits, "text_hash").split(hashed, "text_hash")
    return clean.select("row").unionByName(maybe.join(hits, _same_document(maybe, hits), "left_anti").select("row")).select("row.*")


def remove_spans(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with the words inside benchmark windows cut out of the text.

    Text between words stays as it is; clean documents are unchanged.
    """
    named = _named(docs, id_col, text_col)
    hits = cut_lineage(find_hits(named.select("id", "text"), items, n).drop("items"), "benchmark_hits")
    hashed = named.withColumn("text_hash", F.xxhash64("text"))
    separator = F.lit(r"[A-Za-z0-9[^\x00-\x7F]]+")
    gaps = F.split("text", separator, -1)
    kept = F.transform(
        F.regexp_extract_all("text", separator, F.lit(0)),
        lambda word, i: F.when(F.array_contains("hit_words", i), F.lit("")).otherwise(word),
    )
    rebuilt = F.array_join(F.zip_with(gaps, kept, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit("")))), "")
    text = F.when(F.col("hit_words").isNull(), F.col("text")).otherwise(rebuilt)
    return hashed.join(hits, _same_document(hashed, hits), "left").select(
        F.col("row").withField(f"`{text_col}`", text).alias("row")
    ).select("row.*")
