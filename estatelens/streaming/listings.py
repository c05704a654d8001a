"""Streaming jobs over arriving raw listing lines: deduplication and the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.parsing import parse_listing_fields
from estatelens.operators.raw import prepare_raw
from estatelens.plans.cleaning import (
    NUMERIC_CLEAN_COLUMNS,
    clean_parsed_listings,
    deduplicated_listings,
    listing_candidates,
    quarantined_lines,
)
from estatelens.schemas import CONTENT_COLUMNS, RAW_SCHEMA
from estatelens.session import cut_lineage, short_lived, stage_tables_removed
from estatelens.streaming.tables import BatchTable, KeyedBatchTable, PublishedTable, file_stream, run_until_caught_up

LISTING_SCHEMA = T.StructType(
    [T.StructField("listing_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in CONTENT_COLUMNS]
)
# Parsed listings of each batch, the state of the clean-table stream. ``content`` names their raw text.
PARSED_SCHEMA = T.StructType(
    [T.StructField("content", T.StringType()), T.StructField("listing_id", T.LongType())]
    + [T.StructField(c, T.DoubleType() if c in NUMERIC_CLEAN_COLUMNS else T.StringType()) for c in [*CONTENT_COLUMNS, "street"]]
)
LINE_SCHEMA = T.StructType([T.StructField("row_id", T.LongType())])


def first_seen_listings(lines: DataFrame) -> DataFrame:
    """One row per content of a batch: the line first in (ingested_at, row_id) order.

    The earliest (ingested_at, row_id) pair is an ordinary aggregate, combined map-side,
    so a listing delivered very many times costs one row per task before the shuffle.
    Spark sorts the lines for it; the hash in front spares it most comparisons of texts.
    """
    first = prepare_raw(lines).groupBy(F.xxhash64(*CONTENT_COLUMNS), *CONTENT_COLUMNS).agg(F.min(F.struct("ingested_at", "row_id")).alias("_first"))
    return first.select(F.col("_first.row_id").alias("listing_id"), *CONTENT_COLUMNS)


def dedup_stream(stream: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Write each distinct listing once, as its first line arrives.

    A batch keeps the contents not written by earlier batches. The written listings, dealt
    to folders by their content, are the dedup state, so a restart resumes from the
    checkpoint with nothing lost or repeated.
    """
    table = KeyedBatchTable(output, LISTING_SCHEMA, CONTENT_COLUMNS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        with short_lived(first_seen_listings(batch), "batch_listings") as listings:
            table.write(table.unwritten(listings, batch_id), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return table.read(stream.sparkSession)


def clean_listing_stream(stream: DataFrame, state: str, published: str, checkpoint: str) -> DataFrame:
    """Keep the clean listing table current as raw lines arrive.

    Each batch's listings are parsed once and added to the state with their smallest row
    id. The clean table is then rebuilt from the parsed state, because outlier fences and
    imputation medians depend on all listings, and published as a new version.
    """
    table = BatchTable(state, PARSED_SCHEMA)
    out = PublishedTable(published)

    def merge(batch: DataFrame, batch_id: int) -> None:
        with stage_tables_removed(batch.sparkSession):
            out.publish(clean_parsed_listings(_parsed_so_far(table, prepare_raw(batch), batch_id)), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return out.read(stream.sparkSession)


def _parsed_so_far(table: BatchTable, prepared: DataFrame, batch_id: int) -> DataFrame:
    """Add a batch's parsed listings to the state, and return all listings with their smallest row id."""
    content = F.sha2(F.to_json(F.struct(*CONTENT_COLUMNS)), 256)
    table.write(parse_listing_fields(deduplicated_listings(prepared).withColumn("content", content)), batch_id)
    values = F.struct(*PARSED_SCHEMA.fieldNames()[1:])
    parsed = table.read(prepared.sparkSession, before=batch_id + 1).groupBy("content").agg(F.min_by(values, "listing_id").alias("row"))
    return cut_lineage(parsed.select("row.*"), "parsed_listings")


def quarantine_stream(stream: DataFrame, state: str, published: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Keep the clean listing table and the quarantine of rejected lines current together.

    Later lines can change what became of earlier ones: a smaller row id makes a listing a
    duplicate, and new prices move the fences. So both tables are derived anew from the
    parsed state after each batch and published as one version. In every version each row
    id received so far is in exactly one of them. Returns the clean table and the quarantine.
    """
    listings = BatchTable(f"{state}/listings", PARSED_SCHEMA)
    lines = BatchTable(f"{state}/lines", LINE_SCHEMA)
    out = PublishedTable(published)

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with stage_tables_removed(spark):
            prepared = prepare_raw(batch)
            lines.write(prepared.select("row_id").distinct(), batch_id)
            parsed = _parsed_so_far(listings, prepared, batch_id)
            received = lines.read(spark, before=batch_id + 1).distinct()
            rejected = quarantined_lines(received, listing_candidates(parsed, parsed))
            out.publish_together({"clean": clean_parsed_listings(parsed), "quarantine": rejected}, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return out.read(stream.sparkSession, "clean"), out.read(stream.sparkSession, "quarantine")


def raw_line_stream(spark: SparkSession, landing: str) -> DataFrame:
    return file_stream(spark, landing, RAW_SCHEMA)
