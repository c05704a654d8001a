"""Exact deduplication of documents with a two-pass Bloom filter.

Pass one hashes every text to a cell of a bit table and keeps the cells that were hit
more than once. Pass two tests every row against that table: a row whose cell was hit
once cannot have a copy and passes straight through; only the others are shuffled and
compared by their full digest. The filter has a fixed upper size, so it can always be
broadcast; a fuller filter lets more rows through to the exact comparison and never
changes the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.key_filter import KeyFilter
from estatelens.llm.text import fold_ascii, or_empty
from estatelens.session import cut_lineage

def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A to Z lower-cased; null counts as empty."""
    return F.sha2(fold_ascii(or_empty(text)).cast("binary"), 256)


class CopyIndex:
    """Which texts of a table occur more than once, and which row of each stays."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str):
        digests = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
        #: One row per document: id and digest, so that texts are read and hashed once.
        self.digests = cut_lineage(digests, "text_digests")
        self.repeated = KeyFilter.of(self.digests, "digest", least_count=2)
        self.suspects, self.single = self.repeated.split(self.digests, "digest")
        # A written table on one side lets adaptive execution split a text that a third of all rows share.
        self.groups = cut_lineage(
            self.suspects.groupBy("digest")
            .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
            .where("group_size > 1"),
            "copy_groups",
        )


def resolve_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A to Z; a null text equals the empty
    one. Returns ``id_col, keep_id, group_size, kept, text_sha256``. The row with the
    largest id stays. Rows without an id stay only where no copy has one; rows repeated
    under the staying id are all marked kept (``drop_copies`` leaves one of them). An empty
    table gives an empty result.
    """
    index = CopyIndex(docs, id_col, text_col)
    single = index.single.select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest")
    resolved = index.suspects.join(index.groups, "digest", "left").select(
        "id",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        "digest",
    )
    return single.unionByName(resolved).select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts, all columns unchanged.

    The row with the largest id stays, and exactly one row where several share it. Only
    rows that may have a copy are shuffled with their text.
    """
    index = CopyIndex(docs, id_col, text_col)
    rows = docs.select(
        F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")
    )
    suspects, single = index.repeated.split(rows, "digest")
    matched = suspects.join(index.groups, "digest", "left")
    unique = matched.where("group_size is null").select("row")
    kept = matched.where("group_size is not null and id <=> keep_id").dropDuplicates(["digest"]).select("row")
    return single.select("row").unionByName(unique).unionByName(kept).select("row.*")
