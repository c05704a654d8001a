"""The training job: clean listings to a saved price bundle and hold-out metrics.

Steps: price label, quantile fence, stable hash split, prior, target encoding fitted
on training rows only, feature assembly, random forest and boosted trees, 60/40 blend
in log space, and error measures in money on the test rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators.encoding import (
    add_price_label,
    apply_target_encoding,
    fit_target_encoding,
    split_flag,
    target_prior,
    trim_quantile_fence,
)
from estatelens.operators.metrics import error_aggregates, percent_of_mean, r2_column
from estatelens.operators.models import (
    assemble_features,
    blend_predictions,
    fit_boosted_trees,
    fit_random_forest,
    score_models,
)
from estatelens.operators.profiling import location_hierarchy
from estatelens.schemas import CATEGORICAL_FEATURES, CLEAN_SCHEMA, FEATURE_COLUMNS, LABEL, TOTAL_PRICE
from estatelens.session import cut_lineage, stage_tables_removed
from estatelens.sources.csv_io import read_clean_csv, read_untyped_clean_csv
from estatelens.sources.bundle import PriceBundle, bundle_exists, load_bundle, save_bundle

# Feature rows of about 200 bytes in one partition of the training table.
PARTITION_ROWS = 500_000
METRIC_COLUMNS = [
    "n_train", "n_test", "r2", "mae", "rmse", "mape", "mean_price", "mae_percent", "rmse_percent",
]


def read_clean_listings(spark: SparkSession, path: str, fmt: str = "parquet", infer: bool = False) -> DataFrame:
    """Read a clean listing table; an unreadable path or a malformed number raises.

    The schema is the declared one. ``infer`` takes a CSV by header name with types found
    from the data, also without ``listing_id``.
    """
    if fmt == "csv":
        return read_untyped_clean_csv(spark, path) if infer else read_clean_csv(spark, path)
    return spark.read.schema(CLEAN_SCHEMA).parquet(path)


def training_rows(clean: DataFrame, key: str = "listing_id") -> DataFrame:
    """Labelled, fence-trimmed listings with their ``is_train`` flag."""
    return split_flag(trim_quantile_fence(add_price_label(clean)), key)


def fit_encodings(rows: DataFrame) -> tuple[DataFrame, float, int]:
    """Encoding maps (written once), prior and training row count from the training rows."""
    train = rows.where(F.col("is_train"))
    stats = target_prior(train).first()
    prior, n_train = float(stats["prior"]), int(stats["n_train"])
    maps = cut_lineage(fit_target_encoding(train, prior), "encodings")
    return maps, prior, n_train


def feature_table(rows: DataFrame, maps: DataFrame, prior: float) -> DataFrame:
    """Encoded, assembled rows of the whole trimmed table, checkpointed once so that both
    model fits and the scoring read the same materialised features.

    Tree fitting runs one distributed pass per tree level, so the table is spread evenly
    over partitions of bounded size, at least one per executor core (adaptive execution
    would otherwise coalesce a small table into one partition and leave the other cores idle).
    """
    encoded = apply_target_encoding(rows, maps, prior, CATEGORICAL_FEATURES)
    assembled = assemble_features(encoded, FEATURE_COLUMNS)
    keep = ["listing_id", "district", "is_train", LABEL, TOTAL_PRICE, "features", *FEATURE_COLUMNS]
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // PARTITION_ROWS))
    return cut_lineage(assembled.select(*keep).repartition(parts), "features")


@dataclass
class TrainingRun:
    bundle: PriceBundle
    features: DataFrame  # listing_id, district, is_train, label, total price, features
    predictions: DataFrame  # features rows with p_rf, p_gbt, avg_log, pred_real

    def test_predictions(self) -> DataFrame:
        return self.predictions.where(~F.col("is_train"))

    def metrics(self) -> DataFrame:
        """One row: split sizes and hold-out error of the blended price."""
        test = ~F.col("is_train")
        rows = self.predictions.select(
            "is_train",
            F.when(test, F.col(TOTAL_PRICE)).alias("_y"),
            F.when(test, F.col("pred_real")).alias("_p"),
        )
        agg = rows.agg(F.count(F.when(F.col("is_train"), 1)).alias("n_train"), *error_aggregates("_y", "_p"))
        return agg.select(
            "n_train", F.col("_n").alias("n_test"), r2_column(), "mae", "rmse", "mape", "mean_price",
            percent_of_mean("mae").alias("mae_percent"), percent_of_mean("rmse").alias("rmse_percent"),
        )


def score_with_bundle(df: DataFrame, bundle: PriceBundle) -> DataFrame:
    """Encode, assemble, score with both models and blend; adds p_rf, p_gbt, avg_log, pred_real."""
    encoded = apply_target_encoding(df, bundle.encodings, bundle.prior, bundle.categorical)
    assembled = assemble_features(encoded, bundle.features)
    return scored_features(assembled, bundle)


def scored_features(assembled: DataFrame, bundle: PriceBundle) -> DataFrame:
    scored = score_models(assembled, {"p_rf": bundle.forest, "p_gbt": bundle.boosted})
    return blend_predictions(scored, bundle.weights)


def train_price_models(
    clean: DataFrame,
    key: str = "listing_id",
    forest_params: dict | None = None,
    boosted_params: dict | None = None,
) -> TrainingRun:
    """Fit the bundle on ``clean`` and score every trimmed row with it."""
    return fit_price_models(training_rows(clean, key), clean, forest_params, boosted_params)


def fit_price_models(
    rows: DataFrame, clean: DataFrame, forest_params: dict | None = None, boosted_params: dict | None = None
) -> TrainingRun:
    """Fit the bundle on the labelled ``rows`` marked ``is_train`` and score all of them with it.

    ``clean`` gives the pick lists of places. The trimmed, split rows are a filtered scan (the fence enters as literals); the
    encoded feature table is written once and both fits read it. The two models are
    fitted as concurrent Spark jobs: boosted trees run many small jobs one after another,
    and the forest's work fills the cores they leave idle.
    """
    maps, prior, n_train = fit_encodings(rows)
    features = feature_table(rows, maps, prior)
    train = features.where(F.col("is_train")).select("features", LABEL)
    with ThreadPoolExecutor(max_workers=2) as pool:
        forest_job = pool.submit(fit_random_forest, train, LABEL, **(forest_params or {}))
        boosted_job = pool.submit(fit_boosted_trees, train, LABEL, **(boosted_params or {}))
        forest, boosted = forest_job.result(), boosted_job.result()
    locations = location_hierarchy(clean)
    bundle = PriceBundle(forest, boosted, maps, locations, prior, n_train)
    return TrainingRun(bundle, features, scored_features(features, bundle))


def run_training_job(
    spark: SparkSession,
    clean_path: str,
    bundle_path: str,
    metrics_path: str | None = None,
    fmt: str = "parquet",
    infer: bool = False,
    **params,
) -> DataFrame:
    """Read clean listings, train, save the bundle and the metrics row; return the metrics."""
    with stage_tables_removed(spark):
        run = train_price_models(read_clean_listings(spark, clean_path, fmt, infer), **params)
        save_bundle(run.bundle, bundle_path)
        metrics = run.metrics()
        if metrics_path:
            metrics.coalesce(1).write.mode("overwrite").parquet(metrics_path)
            return spark.read.parquet(metrics_path)
        return spark.createDataFrame(metrics.collect(), metrics.schema)


def trained_bundle(clean: DataFrame, bundle_path: str, **params) -> PriceBundle:
    """The bundle saved at ``bundle_path``, training and saving it first if absent."""
    spark = clean.sparkSession
    if not bundle_exists(spark, bundle_path):
        with stage_tables_removed(spark):
            save_bundle(train_price_models(clean, **params).bundle, bundle_path)
    return load_bundle(spark, bundle_path)
