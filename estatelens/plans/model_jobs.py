"""Price-model jobs over ``clean_listings`` (and ``raw_listings`` for the full run).

Jobs that need fitted models use the bundle saved under the shared folder for exactly
the files at hand, training and saving it once if it is absent, as a scheduled training
job followed by scoring jobs would. Changed files lead to a new model.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import estatelens
from estatelens.operators.encoding import (
    add_price_label as label_rows,
    apply_target_encoding as encode_rows,
    category_domains as known_categories,
    fence_quantiles,
    split_flag,
    target_prior as prior_row,
    trim_quantile_fence as trim_rows,
)
from estatelens.operators.metrics import grouped_error_report
from estatelens.operators.models import assemble_features as assemble, features_as_array
from estatelens.plans.cleaning import run_cleaning_job
from estatelens.plans.listing_jobs import clean_table
from estatelens.plans.training import (
    METRIC_COLUMNS,
    fit_encodings,
    read_clean_listings,
    run_training_job,
    score_with_bundle,
    train_price_models as train_models,
    trained_bundle,
    training_rows,
)
from estatelens.schemas import AREA, CATEGORICAL_FEATURES, FEATURE_COLUMNS, TOTAL_PRICE, UNIT_PRICE
from estatelens.session import fresh_path, input_fingerprint, shared_root
from estatelens.sources.bundle import PriceBundle, load_bundle, save_bundle


def bundle_path(spark: SparkSession, base: str) -> str:
    """Where the bundle trained on ``base``'s clean listings, as they are now, is kept."""
    files = input_fingerprint(spark, f"{base.rstrip('/')}/clean_listings.parquet")
    key = hashlib.sha1(f"{estatelens.__version__}:{files}".encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/estatelens/bundles/{key}"


def price_bundle(spark: SparkSession, base: str) -> PriceBundle:
    return trained_bundle(clean_table(spark, base), bundle_path(spark, base))


def _test_rows(spark: SparkSession, base: str) -> DataFrame:
    return training_rows(clean_table(spark, base)).where(~F.col("is_train"))


# Labels, fence, split and encoding ---------------------------------------------------


def add_price_label(spark: SparkSession, base: str) -> DataFrame:
    return label_rows(clean_table(spark, base)).select("listing_id", TOTAL_PRICE, "label_log")


def price_area_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact 5th and 95th percentiles (observed values) of unit price and area."""
    return fence_quantiles(clean_table(spark, base)).select("price_q05", "price_q95", "area_q05", "area_q95")


def trim_quantile_fence(spark: SparkSession, base: str) -> DataFrame:
    return trim_rows(clean_table(spark, base)).select("listing_id", AREA, UNIT_PRICE)


def split_train_test(spark: SparkSession, base: str) -> DataFrame:
    return split_flag(clean_table(spark, base)).select("listing_id", "is_train")


def target_prior(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(clean_table(spark, base))
    return prior_row(rows.where(F.col("is_train")))


def fit_target_encoding(spark: SparkSession, base: str) -> DataFrame:
    """The encoding maps; stored with their prior, as a model bundle holds them."""
    maps, prior, n_train = fit_encodings(training_rows(clean_table(spark, base)))
    out = fresh_path(spark, "encodings")
    maps.write.parquet(f"{out}/encodings")
    spark.createDataFrame([(prior, n_train)], "prior double, n_train long").coalesce(1).write.parquet(f"{out}/prior")
    return spark.read.parquet(f"{out}/encodings")


def apply_target_encoding(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(clean_table(spark, base))
    maps, prior, _ = fit_encodings(rows)
    return encode_rows(rows, maps, prior).select("listing_id", *[f"{c}_encoded" for c in CATEGORICAL_FEATURES])


def category_domains(spark: SparkSession, base: str) -> DataFrame:
    maps, _, _ = fit_encodings(training_rows(clean_table(spark, base)))
    return known_categories(maps)


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    rows = training_rows(clean_table(spark, base))
    maps, prior, _ = fit_encodings(rows)
    assembled = assemble(encode_rows(rows, maps, prior), FEATURE_COLUMNS)
    return features_as_array(assembled).select("listing_id", "features", "is_train")


# Models --------------------------------------------------------------------------------


def fit_random_forest(spark: SparkSession, base: str) -> DataFrame:
    """Test-row predictions of the bundle's random forest."""
    scored = score_with_bundle(_test_rows(spark, base), price_bundle(spark, base))
    return scored.select("listing_id", "p_rf")


def fit_boosted_trees(spark: SparkSession, base: str) -> DataFrame:
    """Test-row predictions of the bundle's boosted trees."""
    scored = score_with_bundle(_test_rows(spark, base), price_bundle(spark, base))
    return scored.select("listing_id", "p_gbt")


def score_models(spark: SparkSession, base: str) -> DataFrame:
    scored = score_with_bundle(_test_rows(spark, base), price_bundle(spark, base))
    return scored.select("listing_id", "p_gbt", "p_rf")


def train_price_models(spark: SparkSession, base: str) -> DataFrame:
    """Train on clean listings, save the bundle and the metrics row; return the metrics."""
    clean = f"{base.rstrip('/')}/clean_listings.parquet"
    metrics = run_training_job(spark, clean, bundle_path(spark, base), fresh_path(spark, "training_metrics"))
    return metrics.select(*METRIC_COLUMNS)


def train_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Train from a clean CSV without ids or declared types, and save the bundle and the metrics.

    Adds to the metrics how many rows were read and how many the fence left.
    """
    run_dir = fresh_path(spark, "csv_training")
    rows = read_clean_listings(spark, path, "csv", infer=True).count()
    metrics = run_training_job(spark, path, f"{run_dir}/bundle", f"{run_dir}/metrics", "csv", infer=True)
    return metrics.select(F.lit(rows).cast("long").alias("n_rows"), (F.col("n_train") + F.col("n_test")).alias("n_kept"), *METRIC_COLUMNS)


def clean_and_train_end_to_end(spark: SparkSession, base: str) -> DataFrame:
    """Clean the raw export, store the clean table, re-read it, train and evaluate."""
    run_dir = fresh_path(spark, "end_to_end")
    run_cleaning_job(spark, f"{base.rstrip('/')}/raw_listings.parquet", f"{run_dir}/clean")
    return run_training_job(spark, f"{run_dir}/clean", f"{run_dir}/bundle", f"{run_dir}/metrics").select(*METRIC_COLUMNS)


def save_and_reload_price_bundle(spark: SparkSession, base: str) -> DataFrame:
    """Blended test-row prices from the freshly fitted bundle, and after it was saved and
    loaded in a new session."""
    path = bundle_path(spark, base)
    fitted = train_models(clean_table(spark, base)).bundle
    before = score_with_bundle(_test_rows(spark, base), fitted).select("listing_id", F.col("pred_real").alias("p_before"))
    save_bundle(fitted, path)
    other = spark.newSession()
    after = score_with_bundle(_test_rows(other, base), load_bundle(other, path)).select("listing_id", F.col("pred_real").alias("p_after"))
    scores = fresh_path(spark, "reloaded_scores")
    after.write.parquet(scores)
    return before.join(spark.read.parquet(scores), "listing_id", "full")


def listing_price_gap(spark: SparkSession, base: str) -> DataFrame:
    """Asking total against the model estimate for every trimmed listing."""
    rows = training_rows(clean_table(spark, base))
    scored = score_with_bundle(rows, price_bundle(spark, base))
    return scored.select(
        "listing_id", F.col(TOTAL_PRICE).alias("asking_total"), F.col("pred_real").alias("estimate"),
        F.try_divide(F.col(TOTAL_PRICE), F.col("pred_real")).alias("ratio"), "is_train",
    )


def error_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Hold-out error of the blended price per district."""
    scored = score_with_bundle(_test_rows(spark, base), price_bundle(spark, base))
    return grouped_error_report(scored, ["district"], TOTAL_PRICE, "pred_real")
