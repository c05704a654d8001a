"""From a table of documents to packed training sequences.

Each stage takes what its predecessor kept: documents of poor quality go first, then exact
copies, near copies and documents that contain benchmark items; the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.decontaminate import drop_contaminated
from estatelens.llm.exact_dedup import drop_copies
from estatelens.llm.packing import pack_documents
from estatelens.llm.quality import ACCEPT_FROM, score_quality
from estatelens.llm.queries import quality_model
from estatelens.llm.similar_sets import drop_similar
from estatelens.session import cut_lineage, read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality classifier accepts."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    scored = score_quality(rows, quality_model(spark, docs, folder))
    return scored.where(F.col("score") >= ACCEPT_FROM).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def keep_one_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training sequences: pieces of documents with their tokens and places."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", keep_one_copy),
    ("n-gram Jaccard join", keep_one_similar),
    ("benchmark decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``; every stage's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, folder)
