"""Invariants of the fitted price model, its bundle and its quotes."""

import math
import statistics
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from estatelens.plans import model_jobs
from estatelens.plans.listing_jobs import clean_table
from estatelens.plans.model_jobs import bundle_path
from estatelens.plans.training import score_with_bundle, train_price_models, training_rows
from estatelens.schemas import UNIT_PRICE
from estatelens.session import fresh_path
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def run(spark):
    return train_price_models(clean_table(spark, data_dir("sf0.001")))


def _rmse(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def test_predictions_finite_bounded_and_better_than_prior(run):
    rows = run.predictions.select("is_train", "label_log", "p_rf", "p_gbt", "avg_log").collect()
    train = [r for r in rows if r.is_train]
    test = [r for r in rows if not r.is_train]
    lo, hi = min(r.label_log for r in train), max(r.label_log for r in train)
    prior = run.bundle.prior
    for r in rows:
        assert math.isfinite(r.p_rf) and math.isfinite(r.p_gbt)
        assert lo <= r.p_rf <= hi
        assert min(r.p_rf, r.p_gbt) - 1e-12 <= r.avg_log <= max(r.p_rf, r.p_gbt) + 1e-12
    base_train = _rmse([(r.label_log, prior) for r in train])
    assert _rmse([(r.label_log, r.p_rf) for r in train]) < base_train
    assert _rmse([(r.label_log, r.p_gbt) for r in train]) < base_train
    assert _rmse([(r.label_log, r.p_gbt) for r in test]) < _rmse([(r.label_log, prior) for r in test])


def test_metrics_learned(run):
    m = run.metrics().first()
    assert m.n_train > 0 and m.n_test > 0 and m.r2 > 0
    test_prices = [r.total_price for r in run.test_predictions().select("total_price").collect()]
    assert m.rmse < statistics.pstdev(test_prices)
    assert math.isclose(m.mae_percent, m.mae / m.mean_price * 100)


def test_test_labels_do_not_change_encoding(spark, run):
    clean = clean_table(spark, data_dir("sf0.001"))
    from estatelens.plans.training import fit_encodings

    rows = training_rows(clean)
    shifted = rows.withColumn("label_log", F.when(F.col("is_train"), F.col("label_log")).otherwise(F.lit(100.0)))
    a, prior_a, _ = fit_encodings(rows)
    b, prior_b, _ = fit_encodings(shifted)
    assert prior_a == prior_b
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_listing_price_gap_ratio(spark, run):
    scored = score_with_bundle(training_rows(clean_table(spark, data_dir("sf0.001"))), run.bundle)
    ratios = [r.total_price / r.pred_real for r in scored.where(~F.col("is_train")).collect()]
    assert all(r.pred_real > 0 for r in scored.select("pred_real").collect())
    assert 0.5 <= statistics.median(ratios) <= 2


def test_changed_listings_lead_to_a_new_model(spark):
    base = fresh_path(spark, "test_changed_input")
    clean = clean_table(spark, data_dir("sf0.001"))
    clean.write.parquet(f"{base}/clean_listings.parquet")
    before = bundle_path(spark, base)
    assert bundle_path(spark, base) == before
    clean.withColumn(UNIT_PRICE, F.col(UNIT_PRICE) * 10).write.mode("overwrite").parquet(f"{base}/clean_listings.parquet")
    assert bundle_path(spark, base) != before


@pytest.mark.parametrize("job, columns", [
    (model_jobs.fit_random_forest, ["listing_id", "p_rf"]), (model_jobs.fit_boosted_trees, ["listing_id", "p_gbt"]),
    (model_jobs.score_models, ["listing_id", "p_gbt", "p_rf"]), (model_jobs.listing_price_gap, ["listing_id", "asking_total", "estimate", "ratio", "is_train"]),
])
def test_scoring_jobs_cover_their_rows(spark, job, columns):
    base = data_dir("sf0.001")
    rows = training_rows(clean_table(spark, base))
    expected = rows if job is model_jobs.listing_price_gap else rows.where(~F.col("is_train"))
    got = job(spark, base)
    assert got.columns == columns and got.dropna().count() == expected.count() == got.select("listing_id").distinct().count()


def test_district_errors_add_up(spark):
    base = data_dir("sf0.001")
    rows = model_jobs.error_by_district(spark, base).collect()
    gap = model_jobs.listing_price_gap(spark, base).where(~F.col("is_train")).collect()
    counts = next(c for c in rows[0].__fields__ if c.startswith("n"))
    assert sum(r[counts] for r in rows) == len(gap)
    assert math.isclose(sum(r["mae"] * r[counts] for r in rows), sum(abs(g.asking_total - g.estimate) for g in gap), rel_tol=1e-6)


def test_training_jobs_return_learned_metrics_and_equal_prices_after_reload(spark):
    base = data_dir("sf0.001")
    for job in (model_jobs.train_price_models, model_jobs.clean_and_train_end_to_end):
        metrics = job(spark, base).collect()
        assert len(metrics) == 1 and metrics[0].n_train > metrics[0].n_test > 0 and metrics[0].r2 > 0
    prices = model_jobs.save_and_reload_price_bundle(spark, base).collect()
    assert prices and all(r.p_before == r.p_after and r.p_before > 0 for r in prices)
