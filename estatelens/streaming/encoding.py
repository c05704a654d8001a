"""Streaming upkeep of the target encoding by merging running sums and counts.

Every label is a function of (unit price, area), so the state needs no listing rows:

* ``values``: per (price, area, is_train), the row count and label sum. Its price and
  area histograms give the discrete 5/95 percentiles of the fence, and its training
  cells inside the fence give the prior.
* ``categories``: per (feature, category, price, area), the training-row count and
  label sum. Keeping price and area in the key lets the fence be applied afterwards.

Each batch adds its partial sums to the previous state version (an upsert: union, then
sum by key) and writes the next version; the published maps are the state's cells
inside the current fence, summed per category. The result is exact and does not depend
on batch boundaries or arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.encoding import add_price_label, category_rows, split_flag
from estatelens.schemas import (
    AREA,
    CATEGORICAL_FEATURES,
    ENCODING_SMOOTHING,
    FENCE_PROBS,
    FENCE_WIDTH,
    LABEL,
    UNIT_PRICE,
)
from estatelens.streaming.tables import PublishedTable, run_until_caught_up

MAPS_SCHEMA = "feature string, category string, n long, encoded double"
PRIOR_SCHEMA = "prior double"
SLICES = 100
VALUE_KEYS = [UNIT_PRICE, AREA, "is_train"]
CATEGORY_KEYS = ["feature", "category", UNIT_PRICE, AREA]
SUMS = [T.StructField("n", T.LongType()), T.StructField("label_sum", T.DoubleType())]
VALUE_SCHEMA = T.StructType([
    T.StructField(UNIT_PRICE, T.DoubleType()), T.StructField(AREA, T.DoubleType()),
    T.StructField("is_train", T.BooleanType()), *SUMS,
])
CATEGORY_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField(UNIT_PRICE, T.DoubleType()), T.StructField(AREA, T.DoubleType()), *SUMS,
])


class RunningSums:
    """Counts and label sums by key, one version per batch: version ``n`` is version
    ``n - 1`` plus batch ``n``, so replaying a batch rewrites the same version."""

    def __init__(self, path: str, keys: Sequence[str], schema: T.StructType):
        self.path, self.keys, self.schema = path.rstrip("/"), list(keys), schema

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        """A version that must exist; before version 0 there are no sums."""
        if version < 0:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/v{version}")

    def upsert(self, partial: DataFrame, version: int) -> DataFrame:
        spark = partial.sparkSession
        merged = self.read(spark, version - 1).unionByName(partial).groupBy(*self.keys).agg(
            F.sum("n").cast("bigint").alias("n"), F.sum("label_sum").alias("label_sum")
        )
        merged.write.mode("overwrite").parquet(f"{self.path}/v{version}")
        return self.read(spark, version)


def batch_sums(batch: DataFrame, cols: Sequence[str] = CATEGORICAL_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Partial sums of one batch of clean listings: value cells and training categories."""
    labelled = split_flag(add_price_label(batch))
    values = labelled.groupBy(*VALUE_KEYS).agg(F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("label_sum"))
    cats = category_rows(labelled.where(F.col("is_train")), cols, extra=[UNIT_PRICE, AREA, LABEL])
    categories = cats.where(F.col("category").isNotNull()).groupBy(*CATEGORY_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.sum(LABEL).alias("label_sum")
    )
    return values, categories


def histogram_quantiles(values: DataFrame, col: str, probs: Sequence[float], slices: int = SLICES) -> list[float]:
    """x_k with k = max(1, ceil(p n)) of the rows that ``values`` counts in its column ``n``.

    A sketch cuts the range of ``col`` into slices with about equally many distinct values.
    The slices' totals tell which of them holds a rank, and running totals are formed inside
    those slices only, so no task sees all distinct values.
    """
    histogram = values.groupBy(col).agg(F.sum("n").alias("c"))
    cuts = histogram.agg(F.percentile_approx(col, [i / slices for i in range(1, slices)], 20 * slices)).first()[0]
    edges = F.array(*[F.lit(float(e)) for e in sorted(set(cuts or []))]).cast("array<double>")
    sliced = histogram.withColumn("slice", F.size(F.filter(edges, lambda edge: edge < F.col(col))))
    totals = sliced.groupBy("slice").agg(F.sum("c").alias("c")).orderBy("slice").collect()  # one row per slice
    total = sum(r["c"] for r in totals)
    places = []
    for p in probs:
        rank = max(1, -(-round(p * 1000) * total // 1000))
        for r in totals:
            if rank <= r["c"]:
                places.append((r["slice"], rank))
                break
            rank -= r["c"]
    upto = F.sum("c").over(Window.partitionBy("slice").orderBy(col).rowsBetween(Window.unboundedPreceding, 0))
    ranked = sliced.where(F.col("slice").isin([s for s, _ in places])).withColumn("upto", upto)
    return list(ranked.agg(*[F.min(F.when((F.col("slice") == s) & (F.col("upto") >= rank), F.col(col))) for s, rank in places]).first())


def maps_from_sums(values: DataFrame, categories: DataFrame) -> tuple[DataFrame, float | None]:
    """Encoding maps (feature, category, n, encoded) and the prior from the running sums.

    Until a training row lies inside the fence, the maps are empty and the prior is None.
    """
    if values.isEmpty():
        return categories.sparkSession.createDataFrame([], MAPS_SCHEMA), None
    bounds = {}
    for col in (UNIT_PRICE, AREA):
        lo, hi = histogram_quantiles(values, col, FENCE_PROBS)
        w = hi - lo
        bounds[col] = (lo - FENCE_WIDTH * w, hi + FENCE_WIDTH * w)
    inside = F.col(UNIT_PRICE).between(*bounds[UNIT_PRICE]) & F.col(AREA).between(*bounds[AREA])
    prior_row = values.where(inside & F.col("is_train")).agg(F.sum("label_sum"), F.sum("n")).first()
    if not prior_row[1]:
        return categories.sparkSession.createDataFrame([], MAPS_SCHEMA), None
    prior = prior_row[0] / prior_row[1]
    sums = categories.where(inside).groupBy("feature", "category").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("label_sum").alias("_sum")
    )
    encoded = (F.col("_sum") + F.lit(ENCODING_SMOOTHING * prior)) / (F.col("n") + F.lit(ENCODING_SMOOTHING))
    return sums.select("feature", "category", "n", encoded.alias("encoded")), prior


def encoding_stream(stream: DataFrame, state: str, published: str, checkpoint: str) -> DataFrame:
    """Keep the encoding maps current as clean listings arrive, by upserting running
    sums and counts and publishing the maps with their prior after each batch.

    ``published`` holds the maps; ``published_prior`` reads the prior of the same version.
    """
    values_state = RunningSums(f"{state}/values", VALUE_KEYS, VALUE_SCHEMA)
    category_state = RunningSums(f"{state}/categories", CATEGORY_KEYS, CATEGORY_SCHEMA)
    out = PublishedTable(published)

    def merge(batch: DataFrame, batch_id: int) -> None:
        values, categories = batch_sums(batch)
        maps, prior = maps_from_sums(values_state.upsert(values, batch_id), category_state.upsert(categories, batch_id))
        # Written before the maps are published, so a published version always has its prior.
        batch.sparkSession.createDataFrame([(prior,)], PRIOR_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{_priors(published)}/v{batch_id}"
        )
        out.publish(maps, batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return out.read(stream.sparkSession)


def _priors(published: str) -> str:
    return f"{published.rstrip('/')}_prior"


def published_prior(spark: SparkSession, published: str) -> float | None:
    """The prior that belongs to the maps last published at ``published``."""
    version = PublishedTable(published).latest_version(spark)
    return spark.read.schema(PRIOR_SCHEMA).parquet(f"{_priors(published)}/v{version}").first()["prior"]
