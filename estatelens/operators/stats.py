"""Quantile aggregates with the two definitions the listing jobs use.

* Interpolated (``linear``): for sorted values x0..x(n-1) the p-quantile is read at
  position p(n-1) between the neighbouring values. Spark's ``percentile``.
* Discrete: x_k with k = max(1, ceil(p n)), an observed value. Spark's ``percentile_disc``.

Both are exact. They aggregate map-side into value counts, so a hot group costs
memory in proportion to its distinct values, not its rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.session import cut_lineage


def interpolated_quantile(c: Column | str, p: float) -> Column:
    return F.percentile(c, F.lit(p))


def interpolated_quantiles(c: Column | str, probs: Sequence[float]) -> Column:
    """Array of interpolated quantiles, computed in one pass."""
    return F.percentile(c, F.array(*[F.lit(float(p)) for p in probs]))


def discrete_quantile(name: str, p: float) -> Column:
    """Discrete p-quantile of the column ``name``."""
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{name}`)")


def approximate_quantile(c: Column | str, p: float, accuracy: int = 10_000) -> Column:
    """Observed value whose rank is within n / accuracy of the exact rank ceil(p n)."""
    return F.percentile_approx(c, F.lit(p), F.lit(accuracy))


def exact_medians(
    rows: DataFrame, keys: Sequence[str], values: Mapping[str, str], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """The exact median of each column of ``values`` per group, under the name given for it.

    Sketches bracket the middle of each group first. A second pass counts how often each
    value inside the bracket occurs, and all values on either side of it together; running
    totals of those counts then find the middle ranks. So ties cost one row, and no buffer
    grows with a group. Nulls are left out; the median of an even number of values lies
    halfway between the middle two. ``aggregates`` are further columns to compute in the
    first pass. Null keys form a group.
    """
    around = {name: f"_around_{name}" for name in values.values()}
    group_keys = [f"_{k}" for k in keys]
    # Written, so that Spark knows whether the brackets are small enough to broadcast.
    groups = cut_lineage(
        rows.groupBy(*keys).agg(
            *aggregates, *[F.percentile_approx(c, [0.49, 0.51], 1000).alias(around[name]) for c, name in values.items()]
        ),
        "median_brackets",
    )
    brackets = groups.select(*[F.col(k).alias(f"_{k}") for k in keys], *around.values())

    def clamped(c: str, name: str) -> Column:
        low, high = F.col(around[name])[0], F.col(around[name])[1]
        return F.when(F.col(c) < low, float("-inf")).when(F.col(c) > high, float("inf")).otherwise(F.col(c).cast("double"))

    counted = (
        rows.join(brackets, [rows[k].eqNullSafe(brackets[f"_{k}"]) for k in keys])
        .select(*group_keys, F.inline(F.array(*[
            F.struct(F.lit(name).alias("median"), clamped(c, name).alias("value")) for c, name in values.items()
        ])))
        .where("value is not null").groupBy(*group_keys, "median", "value").agg(F.count("*").alias("n"))
    )
    group = Window.partitionBy(*group_keys, "median")
    ranked = counted.withColumns({
        "upto": F.sum("n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        "total": F.sum("n").over(group),
    })

    def holds(rank: Column) -> Column:
        return ((F.col("upto") - F.col("n") <= rank) & (rank < F.col("upto"))).cast("int")

    weight = 0.5 * (holds(F.floor((F.col("total") - 1) / 2)) + holds(F.floor(F.col("total") / 2)))
    medians = ranked.withColumn("weight", weight).where("weight > 0").groupBy(*group_keys).agg(*[
        F.sum(F.when(F.col("median") == name, F.col("weight") * F.col("value"))).alias(name) for name in values.values()
    ])
    same_group = [groups[k].eqNullSafe(medians[f"_{k}"]) for k in keys]
    return groups.join(medians, same_group, "left").drop(*around.values(), *group_keys)
