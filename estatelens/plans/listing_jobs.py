"""Jobs over the listing tables, each taking a session and the folder holding the tables.

``raw_listings`` is the raw export; ``clean_listings`` an earlier cleaned export. Every
function returns a lazy DataFrame (jobs that must write a table write it first and
return it re-read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import functions as fx
from estatelens.operators import analytics, encoding, parsing, profiling
from estatelens.operators import cleaning as rules
from estatelens.operators import raw as raw_ops
from estatelens.plans.cleaning import (
    NUMERIC_CLEAN_COLUMNS,
    export_rows,
    imputed_listings,
    kept_listings,
    quarantined_listings,
    raw_stage_counts,
    read_raw_listings,
    run_cleaning_job,
)
from estatelens.schemas import (
    AREA,
    CLEAN_SCHEMA,
    CONTENT_COLUMNS,
    MEASURE_SUFFIXES,
    RAW_SCHEMA,
    TOP_CODED_COUNTS,
    UNIT_PRICE,
    UNKNOWN_LEGAL_PAPER,
)
from estatelens.session import fresh_path
from estatelens.sources.csv_io import read_clean_csv, write_clean_csv


def raw_table(spark: SparkSession, base: str) -> DataFrame:
    return read_raw_listings(spark, f"{base.rstrip('/')}/raw_listings.parquet")


def clean_table(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{base.rstrip('/')}/clean_listings.parquet")


def _line_fields(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """``columns`` of the distinct export lines, tokens nulled, in working names.

    Copies of a line are equal, so it suffices to tell the chosen columns apart.
    """
    return raw_ops.prepare_raw(raw_table(spark, base)).select("row_id", *columns).distinct()


# Raw export: reading and reshaping ------------------------------------------------------


def raw_missing_tokens_to_null(spark: SparkSession, base: str) -> DataFrame:
    """Distinct export lines with missing-value tokens as nulls."""
    return export_rows(raw_table(spark, base)).select(*RAW_SCHEMA.fieldNames())


def rename_raw_headers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct export lines under working column names, values untouched."""
    return raw_ops.rename_headers(raw_ops.distinct_lines(raw_table(spark, base)))


def drop_noise_columns(spark: SparkSession, base: str) -> DataFrame:
    """Every export line (copies included) without index, length and width."""
    return raw_ops.drop_noise_columns(raw_ops.rename_headers(raw_table(spark, base))).select(*CONTENT_COLUMNS, "ingested_at")


def dedup_raw_listings(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct listing content with its smallest row id and copy count."""
    return raw_ops.dedup_listings(raw_ops.prepare_raw(raw_table(spark, base)))


def preview_first_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first ten export lines by row id, as stored."""
    return profiling.first_rows(raw_table(spark, base), 10, "row_id")


def raw_row_count_audit(spark: SparkSession, base: str) -> DataFrame:
    """Rows at each stage: lines, distinct export rows, deduplicated listings."""
    return raw_stage_counts(raw_table(spark, base))


# Column parsing ------------------------------------------------------------------------


def strip_admin_words(spark: SparkSession, base: str) -> DataFrame:
    return parsing.strip_admin_words(_line_fields(spark, base, "district", "ward"))


def extract_street(spark: SparkSession, base: str) -> DataFrame:
    return parsing.extract_street(_line_fields(spark, base, "address")).select("row_id", "street")


def parse_floor_and_room_counts(spark: SparkSession, base: str) -> DataFrame:
    return parsing.parse_counts(_line_fields(spark, base, "num_floors", "num_bed_rooms"))


def parse_area(spark: SparkSession, base: str) -> DataFrame:
    return parsing.parse_area(_line_fields(spark, base, AREA))


def parse_unit_price(spark: SparkSession, base: str) -> DataFrame:
    return parsing.parse_price(_line_fields(spark, base, UNIT_PRICE))


def fill_unknown_legal_paper(spark: SparkSession, base: str) -> DataFrame:
    rows = _line_fields(spark, base, "legal_paper")
    return rows.select("row_id", F.coalesce("legal_paper", F.lit(UNKNOWN_LEGAL_PAPER)).alias("legal_paper"))


def filter_valid_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Export lines whose parsed area, unit price and floors are plausible."""
    parsed = parsing.parse_price(parsing.parse_area(parsing.parse_counts(_line_fields(spark, base, AREA, UNIT_PRICE, "num_floors", "num_bed_rooms"))))
    return rules.filter_valid_ranges(parsed).select("row_id", AREA, UNIT_PRICE, "num_floors")


def parse_failure_report(spark: SparkSession, base: str) -> DataFrame:
    """Per numeric field: present values, failures, and the five commonest failing texts.

    Raw text and parsed value come from one projection; the top five per field use a
    ranked filter that Spark limits inside each partition before the shuffle.
    """
    from pyspark.sql import Window

    rows = _line_fields(spark, base, AREA, UNIT_PRICE, "num_floors", "num_bed_rooms")
    parsed = {
        "floors": ("num_floors", fx.parse_top_coded_count("num_floors", *TOP_CODED_COUNTS["num_floors"], MEASURE_SUFFIXES["num_floors"])),
        "bedrooms": ("num_bed_rooms", fx.parse_top_coded_count("num_bed_rooms", *TOP_CODED_COUNTS["num_bed_rooms"], MEASURE_SUFFIXES["num_bed_rooms"])),
        "area": (AREA, fx.parse_measure(AREA, MEASURE_SUFFIXES[AREA])),
        "unit_price": (UNIT_PRICE, fx.parse_unit_price(UNIT_PRICE)),
    }
    cells = rows.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(c).alias("text"), value.isNull().alias("failed"))
        for name, (c, value) in parsed.items()
    ])))
    totals = cells.groupBy("field").agg(
        F.count("text").alias("present"), F.count(F.when(F.col("failed") & F.col("text").isNotNull(), 1)).alias("failed")
    )
    texts = cells.where("failed and text is not null").groupBy("field", "text").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("field").orderBy(F.col("_n").desc(), F.col("text"))
    top = texts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 5)
    lists = top.groupBy("field").agg(F.sort_array(F.collect_list(F.struct("_r", "text"))).alias("_l"))
    out = totals.join(lists, "field", "left")
    top_texts = F.coalesce(F.transform("_l", lambda s: s["text"]), F.array().cast("array<string>"))
    return out.select("field", "present", "failed", top_texts.alias("top_failures"))


# Cleaning ------------------------------------------------------------------------------


def clean_raw_listings(spark: SparkSession, base: str) -> DataFrame:
    """Run the cleaning job on the raw export; the clean table is written and re-read."""
    out = fresh_path(spark, "clean_listings")
    return run_cleaning_job(spark, f"{base.rstrip('/')}/raw_listings.parquet", out)


def impute_count_medians(spark: SparkSession, base: str) -> DataFrame:
    """Counts of kept listings after the median cascade, with the level that set each."""
    imputed = imputed_listings(raw_ops.prepare_raw(raw_table(spark, base)))
    return imputed.select("listing_id", "num_floors", "num_bed_rooms", "floors_level", "bedrooms_level")


def round_counts_half_even(spark: SparkSession, base: str) -> DataFrame:
    imputed = imputed_listings(raw_ops.prepare_raw(raw_table(spark, base)))
    return imputed.select(
        "listing_id", fx.round_half_even("num_floors").alias("num_floors"),
        fx.round_half_even("num_bed_rooms").alias("num_bed_rooms"),
    )


def remove_group_price_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Clean listings whose unit price lies inside their peer group's fence."""
    kept = rules.remove_group_outliers(clean_table(spark, base))
    return kept.select("listing_id", "district", "type_of_housing", UNIT_PRICE)


def quarantine_invalid_raw_listings(spark: SparkSession, base: str) -> DataFrame:
    """Rejected export lines with the first reason, written next to a clean table."""
    raw_path = f"{base.rstrip('/')}/raw_listings.parquet"
    out = fresh_path(spark, "cleaning_run")
    run_cleaning_job(spark, raw_path, f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def quarantine_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality summary: rejected export lines per first failed rule, and their share
    of all distinct export lines."""
    raw = raw_table(spark, base)
    lines = raw.agg(F.count_distinct("row_id")).first()[0]
    counts = quarantined_listings(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    return counts.withColumn("share", F.col("lines") / F.lit(lines))


def district_median_unit_price(spark: SparkSession, base: str) -> DataFrame:
    """Median unit price per district after deduplication, range filter and outliers."""
    kept = kept_listings(raw_ops.prepare_raw(raw_table(spark, base)))
    return analytics.median_price_by(kept, ["district"])


def repost_groups(spark: SparkSession, base: str) -> DataFrame:
    """Per raw district value: listings, reposted listings and extra lines."""
    groups = raw_ops.dedup_listings(raw_ops.prepare_raw(raw_table(spark, base)))
    return groups.groupBy("district").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(F.when(F.col("copies") >= 2, 1)).alias("reposted"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("extra_lines"),
    )


def late_raw_listings(spark: SparkSession, base: str) -> DataFrame:
    """Export lines that landed more than 30 days after their posting date."""
    rows = raw_table(spark, base).select("row_id", "ngay", "ingested_at").distinct()
    dated = rows.select("row_id", analytics.iso_date("ngay").alias("posted"), "ingested_at")
    delay = F.datediff(analytics.utc_date("ingested_at"), F.col("posted")).cast("int")
    return dated.withColumn("delay_days", delay).where(F.col("delay_days") > 30)


def approx_distinct_streets_per_district(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct streets per stripped district (a HyperLogLog sketch, exact for small districts)."""
    rows = parsing.extract_street(parsing.strip_admin_words(_line_fields(spark, base, "district", "ward", "address")))
    return rows.where(F.col("district").isNotNull()).groupBy("district").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("street", 16)).alias("streets")
    )


# Clean-table statistics ----------------------------------------------------------------


def profile_columns(spark: SparkSession, base: str) -> DataFrame:
    return profiling.profile_columns(clean_table(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    return profiling.describe_numeric(clean_table(spark, base), NUMERIC_CLEAN_COLUMNS)


def location_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    return profiling.location_hierarchy(clean_table(spark, base))


def peer_group_price_stats(spark: SparkSession, base: str) -> DataFrame:
    return analytics.peer_group_stats(clean_table(spark, base))


def ward_price_per_m2(spark: SparkSession, base: str) -> DataFrame:
    clean = clean_table(spark, base).where(F.col("ward").isNotNull())
    return analytics.median_price_by(clean, ["district", "ward"])


def district_monthly_price_index(spark: SparkSession, base: str) -> DataFrame:
    return analytics.monthly_price_index(clean_table(spark, base))


def ward_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return analytics.ward_name_conflicts(clean_table(spark, base))


def approx_district_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approximate_price_quantiles(clean_table(spark, base))


def approx_quantile_fence(spark: SparkSession, base: str) -> DataFrame:
    """The 5/95 trimming fence from sketch quantiles (rank error at most n / 100000)."""
    return encoding.fence_bounds(encoding.fence_quantiles(clean_table(spark, base), approximate=True)).select(
        "price_lo", "price_hi", "area_lo", "area_hi"
    )


def csv_round_trip_clean_listings(spark: SparkSession, base: str) -> DataFrame:
    """Write the clean table as a headed UTF-8 CSV folder and read it back typed."""
    out = fresh_path(spark, "clean_csv")
    write_clean_csv(clean_table(spark, base), out)
    return read_clean_csv(spark, out)

