"""Range filter, peer-group outliers, median imputation, rounding and constant fills.

Cleaning is expressed as a rejection reason per listing: the clean table keeps the rows
without one and the quarantine table keeps the others, from one shared plan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import round_half_even
from estatelens.operators.joins import Lookup, join_lookup
from estatelens.operators.stats import interpolated_quantiles
from estatelens.schemas import (
    AREA,
    COUNT_COLUMNS,
    IMPUTE_LEVELS,
    PEER_GROUP,
    UNIT_PRICE,
    VALID_RANGES,
)
from estatelens.session import cut_lineage

# Reasons a listing is left out of the clean table, in the order they are checked.
REJECT_REASONS = [
    "duplicate",
    "area_missing",
    "price_missing",
    "floors_missing",
    "out_of_range",
    "group_key_missing",
    "price_outlier",
]


def range_condition(
    ranges: Mapping[str, tuple[float | None, float | None]] = VALID_RANGES,
    keep_null: Sequence[str] = (),
) -> Column:
    """True when every column lies in its inclusive range. A missing value fails its
    range, except in the columns named in ``keep_null``."""
    conds = []
    for c, (lo, hi) in ranges.items():
        col = F.col(c)
        if lo is not None and hi is not None:
            cond = col.between(lo, hi)
        elif lo is not None:
            cond = col >= lo
        else:
            cond = col <= hi
        conds.append(F.coalesce(cond, F.lit(c in keep_null)))
    return reduce(lambda a, b: a & b, conds)


def filter_valid_ranges(df: DataFrame, ranges=VALID_RANGES, keep_null: Sequence[str] = ()) -> DataFrame:
    """Keep plausible rows. By default a null in any checked column drops the row, so
    listings without a floor count never pass; ``keep_null`` lets nulls of the named
    columns through (for example to let imputation fill missing floors)."""
    return df.where(range_condition(ranges, keep_null))


def _keys_present(keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def group_fences(
    df: DataFrame, keys: Sequence[str], value: str, k: float = 3.0
) -> DataFrame:
    """Per group: row count ``_n`` and the fence ``[_lo, _hi]`` = [q1 - k IQR, q3 + k IQR]."""
    q = interpolated_quantiles(value, [0.25, 0.75])
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    iqr = q3 - q1
    return stats.select(*keys, "_n", (q1 - F.lit(k) * iqr).alias("_lo"), (q3 + F.lit(k) * iqr).alias("_hi"))


def _outlier(value: str, min_size: int) -> Column:
    v = F.col(value)
    return (F.col("_n") >= min_size) & ~v.between(F.col("_lo"), F.col("_hi"))


def remove_group_outliers(
    df: DataFrame,
    keys: Sequence[str] = PEER_GROUP,
    value: str = UNIT_PRICE,
    k: float = 3.0,
    min_size: int = 5,
) -> DataFrame:
    """Drop values outside their group's interquartile fence.

    Rows with a null key are dropped; groups under ``min_size`` rows are kept whole.
    Fences come from one aggregate per group, joined back by key.
    """
    keys = list(keys)
    rows = df.where(_keys_present(keys))
    fenced = join_lookup(rows, group_fences(rows, keys, value, k), keys, "inner")
    return fenced.where(~_outlier(value, min_size)).drop("_n", "_lo", "_hi")


def impute_median_cascade(
    df: DataFrame,
    cols: Sequence[str] = COUNT_COLUMNS,
    levels: Sequence[tuple[str, Sequence[str]]] = IMPUTE_LEVELS,
    level_columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Fill nulls from successively coarser group medians.

    Each level's median is taken over the values after the previous levels, filled ones
    included. A level without values leaves the null for the next. ``level_columns``
    names a column per value that records which level set it (``observed`` if none).

    Equal rows are counted once; all medians come from that small table, so the rows
    themselves are read for the counts and for the result only.
    """
    cols = list(cols)
    level_columns = dict(level_columns or {})
    keys_of_all = list(dict.fromkeys(k for _, keys in levels for k in keys))
    counts = cut_lineage(df.groupBy(*keys_of_all, *cols).agg(F.count(F.lit(1)).alias("_n")), "value_counts")
    out = df
    for i, (_, keys) in enumerate(levels):
        keys = list(keys)
        medians = counts.groupBy(*keys).agg(*[F.percentile(c, F.lit(0.5), F.col("_n")).alias(f"_m{i}_{c}") for c in cols])
        medians = Lookup.of(medians) if keys else medians
        join = medians.join_to if keys else lambda rows, on: join_lookup(rows, medians, on)
        counts = join(counts, keys).withColumns({c: F.coalesce(c, f"_m{i}_{c}") for c in cols}).drop(*[f"_m{i}_{c}" for c in cols])
        out = join(out, keys)
    for c in cols:
        medians = [F.col(f"_m{i}_{c}") for i in range(len(levels))]
        if c in level_columns:
            level = F.when(F.col(c).isNotNull(), F.lit("observed"))
            for (name, _), m in zip(levels, medians):
                level = level.when(m.isNotNull(), F.lit(name))
            out = out.withColumn(level_columns[c], level)
        out = out.withColumn(c, F.coalesce(F.col(c), *medians)).drop(*[f"_m{i}_{c}" for i in range(len(levels))])
    return out


def round_counts(df: DataFrame, cols: Sequence[str] = COUNT_COLUMNS) -> DataFrame:
    """Round to whole numbers, halves to even, as bigint."""
    return df.withColumns({c: round_half_even(c) for c in cols})


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls of each column by a constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def rejection_reasons(
    parsed: DataFrame,
    keys: Sequence[str] = PEER_GROUP,
    ranges=VALID_RANGES,
    k: float = 3.0,
    min_size: int = 5,
) -> DataFrame:
    """Add ``reason``: the first cleaning rule a parsed, deduplicated listing fails.

    Rules in order: area, price and floors present; values in range; peer-group key
    present; unit price inside its group's fence. Fences are computed over the rows
    that pass the earlier rules. ``reason`` is null for listings that are kept.
    """
    keys = list(keys)
    pre = (
        F.when(F.col(AREA).isNull(), F.lit("area_missing"))
        .when(F.col(UNIT_PRICE).isNull(), F.lit("price_missing"))
        .when(F.col("num_floors").isNull(), F.lit("floors_missing"))
        .when(~range_condition(ranges), F.lit("out_of_range"))
        .when(~_keys_present(keys), F.lit("group_key_missing"))
    )
    candidates = parsed.withColumn("_pre", pre)
    fences = group_fences(candidates.where(F.col("_pre").isNull()), keys, UNIT_PRICE, k)
    joined = join_lookup(candidates, fences, keys, "left")
    outlier = F.when(F.col("_pre").isNull() & _outlier(UNIT_PRICE, min_size), F.lit("price_outlier"))
    return joined.withColumn("reason", F.coalesce(F.col("_pre"), outlier)).drop("_pre", "_n", "_lo", "_hi")
