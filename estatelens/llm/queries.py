"""The text operators applied to the tables of a folder.

Every function takes the session and a folder holding ``documents``, ``pages``,
``labels`` and ``benchmark`` as Parquet tables, and returns ids with counts, positions
and digests, from which the full outputs can be checked without moving them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.decontaminate import report_contamination
from estatelens.llm.exact_dedup import resolve_copies
from estatelens.llm.lexical_search import rank_documents
from estatelens.llm.main_text import extract_main_text
from estatelens.llm.packing import pack_documents
from estatelens.llm.phrases import mine_phrases
from estatelens.llm.pseudonyms import pseudonymise
from estatelens.llm.quality import ACCEPT_FROM, QualityModel, score_quality, train_on_labels
from estatelens.llm.repeated_spans import remove_repeats
from estatelens.llm.sharding import shard_documents
from estatelens.llm.similar_sets import link_documents
from estatelens.llm.text import or_empty
from estatelens.llm.url_filter import judge_urls
from estatelens.llm.web_archive import assemble_captures, read_records, write_archives
from estatelens.session import cut_lineage, read_table, stage_path

SHARDS = 8
PSEUDONYM_SECRET = "corpus"
# Labels of the documents in this fifth are kept for measuring the classifier.
HELD_OUT = "crc32(cast(id AS string)) % 5 = 0"


def extracted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's article text."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and place in it, with near-equal bytes in all shards and equal texts together."""
    text = F.col("text")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(or_empty(text)).alias("text_crc32"),
    )
    return shard_documents(docs, F.col("text_crc32"), F.col("size"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    return pseudonymise(read_table(spark, folder, "documents"), PSEUDONYM_SECRET).select("doc_id", "text", "n_replaced")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicate texts that every document belongs to."""
    return link_documents(read_table(spark, folder, "documents"))


def quality_model(spark: SparkSession, docs: DataFrame, folder: str) -> QualityModel:
    """A quality classifier trained on the labels of ``docs`` outside the held-out fifth."""
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return train_on_labels(docs.select(F.col("doc_id").alias("id"), "text"), labels, ~F.expr(HELD_OUT))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and the decision taken on it."""
    docs = read_table(spark, folder, "documents")
    return score_quality(docs.select(F.col("doc_id").alias("id"), "text"), quality_model(spark, docs, folder)).select(
        F.col("id").alias("doc_id"), F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats long passages, and what is left without them."""
    cut = remove_repeats(read_table(spark, folder, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return cut.select(
        "doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    report = report_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return report.select(
        "doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which row of every group of equal texts stays."""
    return resolve_copies(read_table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL; ``rule`` names only rules for sites, not words in host names."""
    judged = judge_urls(read_table(spark, folder, "pages"))
    return judged.select("page_id", "host", "path", F.when(F.col("tier") > 0, F.col("rule")).alias("rule"), "verdict")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold: each page's payload size and digest, and the page whose equal payload it refers to."""
    archives = stage_path(spark, "archives")
    write_archives(read_table(spark, folder, "pages"), archives)
    page_id = F.get(F.filter("metadata", lambda field: field["key"] == "id"), F.lit(0))["value"].cast("long")
    records = cut_lineage(read_records(spark, archives).drop("payload"), "archived_records")
    captures = assemble_captures(records).select(
        page_id.alias("page_id"), "payload_bytes", "payload_digest", "record_type", "record_id", F.col("refers_to").alias("first_capture")
    )
    captures = cut_lineage(captures, "captures")
    stored = captures.where("record_type = 'response'").select(F.col("record_id").alias("first_capture"), F.col("page_id").alias("refers_to"))
    return captures.join(stored, "first_capture", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def mined_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return mine_phrases(read_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
