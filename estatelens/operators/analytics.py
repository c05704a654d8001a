"""Price statistics of listings by location, group and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.stats import approximate_quantile, exact_medians, interpolated_quantiles
from estatelens.schemas import AREA, UNIT_PRICE

# A calendar date written YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_date(c: str) -> Column:
    """The text as a DATE when it is a valid calendar date written YYYY-MM-DD, else null."""
    col = F.col(c)
    return F.when(col.rlike(ISO_DATE_PATTERN), F.try_to_timestamp(col, F.lit("yyyy-MM-dd")).cast("date"))


def utc_date(ts: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str) -> Column:
    """The timestamp truncated to its UTC hour, whatever the session time zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / hour) * hour)


def median_price_by(df: DataFrame, keys: Sequence[str], value: str = UNIT_PRICE) -> DataFrame:
    """Per group: ``listings`` rows and the interpolated ``median_price``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings"), F.median(value).alias("median_price")
    )


def peer_group_stats(df: DataFrame, keys: Sequence[str] = ("district", "type_of_housing")) -> DataFrame:
    """Per peer group: rows, unit-price quartiles, median area and median total price."""
    q = interpolated_quantiles(UNIT_PRICE, [0.25, 0.5, 0.75])
    # Nearly every total is a value of its own, so an aggregate that counts values would hold the whole group.
    totals = df.select(*keys, UNIT_PRICE, AREA, (F.col(AREA) * F.col(UNIT_PRICE)).alias("total"))
    aggregates = [F.count(F.lit(1)).alias("listings"), q.alias("_q"), F.median(AREA).alias("median_area")]
    return exact_medians(totals, keys, {"total": "median_total"}, aggregates).select(
        *keys, "listings", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"), "median_area", "median_total",
    )


def monthly_price_index(df: DataFrame, key: str = "district", date: str = "date") -> DataFrame:
    """Per (key, posting month): rows, median unit price, and the median relative to the
    key's earliest month. Rows without a valid date are left out."""
    dated = df.withColumn("_d", iso_date(date)).where(F.col("_d").isNotNull())
    monthly = median_price_by(dated.withColumn("month", F.substring(F.col(date), 1, 7)), [key, "month"])
    w = Window.partitionBy(key).orderBy("month")
    base = F.first("median_price").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("price_index", F.try_divide(F.col("median_price"), base))


def approximate_price_quantiles(
    df: DataFrame, key: str = "district", probs: Sequence[float] = (0.1, 0.5, 0.9), accuracy: int = 10_000
) -> DataFrame:
    """Per key: exact row count and sketch-based quantiles of unit price, in one pass."""
    aggs = [approximate_quantile(UNIT_PRICE, p, accuracy).alias(f"q{round(p * 100)}") for p in probs]
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("listings"), *aggs)


def ward_name_conflicts(df: DataFrame) -> DataFrame:
    """Ward names found under two or more districts, with those districts and row count."""
    agg = df.where(F.col("ward").isNotNull()).groupBy("ward").agg(
        F.array_sort(F.collect_set("district")).alias("districts"), F.count(F.lit(1)).alias("listings")
    )
    return agg.where(F.size("districts") >= 2)
