"""The cleaning job: raw listing export to the clean listing table.

Order of steps: token nulling, renaming, deduplication on the raw text (noise columns
excluded), location stripping, street extraction, number parsing, range filter,
peer-group outlier removal, median imputation of counts, rounding and the legal-paper
fill. Deduplicated, parsed listings are written once as a table in the shared folder
and every later statistic reads them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.cleaning import fill_constant, impute_median_cascade, rejection_reasons, round_counts
from estatelens.operators.parsing import parse_listing_fields
from estatelens.operators.profiling import describe_numeric, profile_columns, stage_counts
from estatelens.operators.raw import dedup_listings, distinct_lines, drop_noise_columns, prepare_raw
from estatelens.session import cut_lineage, stage_tables_removed
from estatelens.sources.csv_io import read_clean_csv, read_raw_csv, write_clean_listings
from estatelens.schemas import (
    CLEAN_COLUMNS,
    CLEAN_SCHEMA,
    CONTENT_COLUMNS,
    COUNT_COLUMNS,
    IMPUTE_LEVELS,
    NOISE_COLUMNS,
    RAW_SCHEMA,
    UNKNOWN_LEGAL_PAPER,
)

COUNT_LEVEL_COLUMNS = {"num_floors": "floors_level", "num_bed_rooms": "bedrooms_level"}
NUMERIC_CLEAN_COLUMNS = ["num_floors", "num_bed_rooms", "squared_meter_area", "price_in_million_per_square_meter"]


def read_raw_listings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw export: Parquet with its declared all-text schema, or CSV as delivered."""
    if fmt == "csv":
        return read_raw_csv(spark, path)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def deduplicated_listings(prepared: DataFrame) -> DataFrame:
    """Listings in working names, one per distinct content, ``listing_id`` = smallest row id."""
    return dedup_listings(prepared, CONTENT_COLUMNS, "row_id", with_copies=False)


def parsed_listings(prepared: DataFrame) -> DataFrame:
    """Deduplicated, parsed listings, written once as a stage table."""
    return cut_lineage(parse_listing_fields(deduplicated_listings(prepared)), "parsed_listings")


def listing_candidates(prepared: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Deduplicated, parsed listings with the ``reason`` each would be rejected for."""
    return rejection_reasons(parsed if parsed is not None else parsed_listings(prepared))


def kept_listings(prepared: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Parsed listings that pass the range, key and outlier rules, before imputation."""
    return listing_candidates(prepared, parsed).where(F.col("reason").isNull()).drop("reason")


def imputed_listings(prepared: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Kept listings with floors and bedrooms filled from the median cascade (unrounded),
    and ``floors_level`` / ``bedrooms_level`` telling which level set each value.

    Kept listings are not written out: they are a scan of the written parsed table
    joined to a broadcast fence table, cheaper to recompute than to store again.
    """
    kept = kept_listings(prepared, parsed)
    return impute_median_cascade(kept, COUNT_COLUMNS, IMPUTE_LEVELS, COUNT_LEVEL_COLUMNS)


def clean_prepared_listings(prepared: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Clean table from listings already in working column names (``row_id`` included)."""
    imputed = imputed_listings(prepared, parsed).drop(*COUNT_LEVEL_COLUMNS.values())
    done = fill_constant(round_counts(imputed, COUNT_COLUMNS), {"legal_paper": UNKNOWN_LEGAL_PAPER})
    return done.select(*[F.col(f.name).cast(f.dataType) for f in CLEAN_SCHEMA.fields])


def clean_parsed_listings(parsed: DataFrame) -> DataFrame:
    """Clean table from deduplicated, parsed listings."""
    return clean_prepared_listings(parsed, parsed)


def clean_raw_listings(raw: DataFrame) -> DataFrame:
    """The clean listing table from the raw export."""
    return clean_prepared_listings(prepare_raw(raw))


def quarantined_listings(raw: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Every export line the cleaning rejects, with the first reason.

    A line whose content was seen under a smaller row id is a ``duplicate``; the kept
    line of each content group gets the first rule it fails.
    """
    prepared = prepare_raw(raw)
    return quarantined_lines(prepared.select("row_id").distinct(), listing_candidates(prepared, parsed))


def quarantined_lines(lines: DataFrame, candidates: DataFrame) -> DataFrame:
    """The rejected ones among ``lines`` (distinct ``row_id``), given the deduplicated listings with their ``reason``."""
    rejected = candidates.where(F.col("reason").isNotNull()).select(F.col("listing_id").alias("row_id"), "reason")
    kept_ids = candidates.select(F.col("listing_id").alias("row_id"))
    duplicates = lines.join(kept_ids, "row_id", "left_anti").withColumn("reason", F.lit("duplicate"))
    return rejected.unionByName(duplicates)


def raw_stage_counts(raw: DataFrame, deduplicated: DataFrame | None = None) -> DataFrame:
    """Rows of the raw export: every line, distinct export rows, and deduplicated listings."""
    lines = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("row_id").alias("_ids"))
    if deduplicated is None:
        deduplicated = deduplicated_listings(prepare_raw(raw))
    dedup = deduplicated.agg(F.count(F.lit(1)).alias("rows"))
    width = len(raw.columns)
    return stage_counts({
        "lines": (lines.select("rows"), width),
        "export_rows": (lines.select(F.col("_ids").alias("rows")), width),
        "deduplicated": (dedup, len(CONTENT_COLUMNS)),
    })


def run_cleaning_job(
    spark: SparkSession,
    raw_path: str,
    clean_path: str,
    quarantine_path: str | None = None,
    fmt: str = "parquet",
    raw_fmt: str = "parquet",
) -> DataFrame:
    """Read the raw export (Parquet or CSV), write the clean table (Parquet or CSV), report, and return it re-read.

    Stage counts, the column profile and the numeric summary are printed and written as
    small tables under ``<clean_path>_reports``. The quarantine table, if asked for, is
    written next to the clean table. All of them share one materialised table of
    deduplicated, parsed listings, which is removed at the end.
    """
    with stage_tables_removed(spark):
        raw = read_raw_listings(spark, raw_path, raw_fmt)
        prepared = prepare_raw(raw)
        parsed = parsed_listings(prepared)
        write_clean_listings(clean_prepared_listings(prepared, parsed), clean_path, fmt)
        clean = read_clean_csv(spark, clean_path) if fmt == "csv" else spark.read.schema(CLEAN_SCHEMA).parquet(clean_path)
        reports = f"{clean_path.rstrip('/')}_reports"
        audit = raw_stage_counts(raw, parsed)
        profile = profile_columns(clean)
        summary = describe_numeric(clean, NUMERIC_CLEAN_COLUMNS)
        for name, table in (("stage_counts", audit), ("profile", profile), ("summary", summary)):
            table.coalesce(1).write.mode("overwrite").parquet(f"{reports}/{name}")
            for row in spark.read.parquet(f"{reports}/{name}").collect():
                print(f"{name}: {row.asDict()}")
        if quarantine_path:
            quarantined_listings(raw, parsed).write.mode("overwrite").parquet(quarantine_path)
    return clean


def drop_noise(prepared: DataFrame) -> DataFrame:
    """The ten content columns and ``ingested_at`` (noise columns and export index dropped)."""
    return drop_noise_columns(prepared, NOISE_COLUMNS)


def export_rows(raw: DataFrame) -> DataFrame:
    """One row per export line, with missing-value tokens nulled."""
    from estatelens.operators.raw import null_tokens

    return null_tokens(distinct_lines(raw))


__all__ = [
    "CLEAN_COLUMNS",
    "parsed_listings",
    "clean_prepared_listings",
    "clean_raw_listings",
    "deduplicated_listings",
    "drop_noise",
    "export_rows",
    "imputed_listings",
    "kept_listings",
    "listing_candidates",
    "quarantined_listings",
    "raw_stage_counts",
    "read_raw_listings",
    "run_cleaning_job",
]
