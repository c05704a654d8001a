"""Table profiles: stage counts, column profile, numeric summary, preview, pick lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.stats import interpolated_quantiles


def stage_counts(stages: Mapping[str, tuple[DataFrame, int]]) -> DataFrame:
    """One row per named stage: ``rows`` counted by Spark and the stage's ``columns``.

    Each value is (a one-row DataFrame with column ``rows``, its width).
    """
    parts = [
        df.select(F.lit(name).alias("stage"), F.col("rows").cast("bigint"), F.lit(width).cast("bigint").alias("columns"))
        for name, (df, width) in stages.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column in table order: position, name, SQL type and non-null count.

    All counts come from a single aggregate, unpivoted into rows.
    """
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_c{i}").cast("bigint").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(rows))


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample std, min, interpolated quartiles and max, from one
    aggregate over the table."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_mean{i}"), F.stddev_samp(x).alias(f"_std{i}"),
            F.min(x).cast("double").alias(f"_min{i}"), interpolated_quantiles(c, [0.25, 0.5, 0.75]).alias(f"_q{i}"),
            F.max(x).cast("double").alias(f"_max{i}"),
        ]
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"_n{i}").cast("bigint").alias("count"),
            F.col(f"_mean{i}").alias("mean"), F.col(f"_std{i}").alias("std"), F.col(f"_min{i}").alias("min"),
            F.col(f"_q{i}")[0].alias("q25"), F.col(f"_q{i}")[1].alias("q50"), F.col(f"_q{i}")[2].alias("q75"),
            F.col(f"_max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ])
    return df.agg(*aggs).select(F.inline(rows))


def first_rows(df: DataFrame, n: int = 10, order_by: str = "row_id") -> DataFrame:
    """The rows of the ``n`` smallest distinct ``order_by`` values, each once, in order.

    The values are found first, without the other columns. Then only their rows move, and
    re-delivered copies, which share the value, are dropped before they do.
    """
    least = df.select(F.col(order_by).alias("_least")).distinct().orderBy("_least").limit(n)
    top = df.join(F.broadcast(least), df[order_by].eqNullSafe(least["_least"]), "left_semi")  # n values
    return top.dropDuplicates([order_by]).orderBy(order_by)


def location_hierarchy(df: DataFrame, parent: str = "district", child: str = "ward") -> DataFrame:
    """Per parent value: the distinct non-null child values, sorted by code point."""
    return df.groupBy(parent).agg(F.array_sort(F.collect_set(child)).alias(f"{child}s"))
