"""Physical plans: no Python evaluation, pruned scans, filters at the scan."""

import pytest

from estatelens.plans import listing_jobs, model_jobs
from tests.conftest import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(model_jobs.add_price_label(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<listing_id:bigint,squared_meter_area:double,price_in_million_per_square_meter:double>" in text


def test_filter_reaches_the_scan(spark):
    text = plan_text(listing_jobs.ward_price_per_m2(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ward)]" in text


def test_group_statistics_are_broadcast(spark):
    text = plan_text(listing_jobs.district_median_unit_price(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
