"""Restart behaviour of the streaming jobs, on small made-up listing lines."""

import datetime as dt
import math
import re

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.encoding import split_flag
from estatelens.plans.training import fit_encodings, training_rows
from estatelens.schemas import CLEAN_SCHEMA, RAW_SCHEMA, RAW_TEXT_COLUMNS
from estatelens.session import fresh_path
from estatelens.streaming.encoding import VALUE_KEYS, VALUE_SCHEMA, RunningSums, encoding_stream, histogram_quantiles, published_prior
from estatelens.streaming.listings import dedup_stream, raw_line_stream
from estatelens.streaming.registry import ListingRegistry
from estatelens.streaming.tables import BatchTable, KeyedBatchTable, file_stream
from tests.compare import assert_same_rows


def _line(row_id, day, district="Quận A", area="50 m²", **kw):
    # Made-up listing lines for the test.
    values = {c: None for c in RAW_TEXT_COLUMNS}
    values.update(ngay="2020-01-01", quan=district, huyen="Phường B", loai_hinh_nha_o="Nhà ngõ, hẻm",
                  so_tang="3", dien_tich=area, gia_m2="100 triệu/m²", **kw)
    return (row_id, *[values[c] for c in RAW_TEXT_COLUMNS], dt.datetime(2020, 1, day, 12))


def _lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_dedup_stream_resumes_without_loss_or_repeat(spark):
    landing = fresh_path(spark, "test_landing")
    run = fresh_path(spark, "test_dedup")
    first = [_line(1, 1), _line(2, 1, area="60 m²"), _line(2, 1, area="60 m²")]
    second = [_line(3, 2), _line(4, 2, district="Quận C"), _line(0, 2, district="Quận C", dai="9 m")]
    _lines(spark, first).coalesce(1).write.parquet(f"{landing}/a")
    out1 = dedup_stream(raw_line_stream(spark, f"{landing}/*"), f"{run}/out", f"{run}/ck")
    assert sorted(r.listing_id for r in out1.collect()) == [1, 2]
    _lines(spark, second).coalesce(1).write.parquet(f"{landing}/b")
    out2 = dedup_stream(raw_line_stream(spark, f"{landing}/*"), f"{run}/out", f"{run}/ck")
    # Repost 3 of listing 1 arrives later and creates nothing; lines 4 and 0 share content
    # (dai is not content) in one batch, so the earlier-ingested, smaller row id wins.
    assert sorted(r.listing_id for r in out2.collect()) == [0, 1, 2]


def test_registry_merge_is_idempotent_and_order_free(spark):
    rows = [_line(1, 1), _line(2, 3), _line(5, 2, area="70 m²"), _line(5, 2, area="70 m²")]
    df = _lines(spark, rows)
    day = F.dayofmonth("ingested_at")
    in_order = ListingRegistry(fresh_path(spark, "reg_a"))
    for d in (1, 2, 3):
        in_order.merge(df.where(day == d))
    shuffled = ListingRegistry(fresh_path(spark, "reg_b"))
    for d in (3, 1, 3, 2, 1):
        shuffled.merge(df.where(day == d))
    a = sorted(map(tuple, in_order.read(spark).collect()))
    b = sorted(map(tuple, shuffled.read(spark).collect()))
    assert a == b
    halves = ListingRegistry(fresh_path(spark, "reg_c"))
    for part in ("row_id = 1", "row_id = 5", "ingested_at > '2020-01-02T13:00:00Z'"):
        halves.merge(df.withColumn("ingested_at", F.col("ingested_at")).where(part))
    halves.merge(_lines(spark, [_line(7, 1)]))  # more of a day that is known
    assert {r.first_row_id: r.postings for r in halves.read(spark).collect()} == {1: 3, 5: 1}
    by_id = {r.first_row_id: r for r in in_order.read(spark).collect()}
    assert set(by_id) == {1, 5}
    assert by_id[1].postings == 2 and by_id[5].postings == 1


def test_clean_stream_resumed_equals_batch_cleaning(spark):
    from estatelens.plans.cleaning import clean_raw_listings, read_raw_listings
    from estatelens.streaming.listings import clean_listing_stream
    from tests.compare import assert_same_rows
    from tests.conftest import data_dir

    raw = read_raw_listings(spark, f"{data_dir('sf0.001')}/raw_listings.parquet")
    landing = fresh_path(spark, "test_clean_landing")
    run = fresh_path(spark, "test_clean_stream")
    early = F.col("ingested_at") < F.lit("2020-03-01").cast("timestamp")
    raw.where(early).coalesce(1).write.parquet(f"{landing}/a")
    clean_listing_stream(raw_line_stream(spark, f"{landing}/*"), f"{run}/state", f"{run}/clean", f"{run}/ck")
    raw.where(~early).coalesce(1).write.parquet(f"{landing}/b")
    resumed = clean_listing_stream(raw_line_stream(spark, f"{landing}/*"), f"{run}/state", f"{run}/clean", f"{run}/ck")
    assert_same_rows(resumed.collect(), clean_raw_listings(raw).collect(), resumed.columns)


def test_quarantine_and_clean_table_stay_in_step(spark):
    from estatelens.plans.cleaning import clean_raw_listings, quarantined_listings, read_raw_listings
    from estatelens.streaming.listings import quarantine_stream
    from tests.conftest import data_dir

    raw = read_raw_listings(spark, f"{data_dir('sf0.001')}/raw_listings.parquet")
    landing, run = fresh_path(spark, "test_quarantine_landing"), fresh_path(spark, "test_quarantine_stream")
    # Odd row ids arrive first, so smaller ids with the same content turn some of them into duplicates later.
    parts = [raw.where("row_id % 2 = 1"), raw.where("row_id % 4 = 0"), raw.where("row_id % 4 = 2 or row_id % 50 = 1")]

    def consume():
        return quarantine_stream(raw_line_stream(spark, f"{landing}/*"), f"{run}/state", f"{run}/published", f"{run}/ck")

    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{landing}/{i}")
        if i != 1:  # The second start processes two batches.
            clean, quarantine = consume()
    received = raw.limit(0)
    for version, part in enumerate(parts):
        received = received.unionByName(part)
        kept = [r.listing_id for r in spark.read.parquet(f"{run}/published/v{version}/clean").collect()]
        rejected = [r.row_id for r in spark.read.parquet(f"{run}/published/v{version}/quarantine").collect()]
        assert sorted(kept + rejected) == sorted(r.row_id for r in received.select("row_id").distinct().collect())
    assert_same_rows(clean.collect(), clean_raw_listings(raw).collect(), clean.columns)
    assert_same_rows(quarantine.collect(), quarantined_listings(raw).collect(), quarantine.columns)


def _request(rid, hour, minute, delay_minutes=0, district="A"):
    # Made-up quote requests for the test.
    sent = dt.datetime(2020, 10, 1, hour, minute)
    return (rid, sent, sent + dt.timedelta(minutes=delay_minutes), district, None, None, None, 50.0, 3, None, None)


def _hourly_counts(spark, batches):
    """The current and the closed counts after a stream of one file per batch."""
    from estatelens.schemas import QUOTE_REQUEST_SCHEMA
    from estatelens.streaming.requests import closed_hourly_counts, hourly_count_stream, request_stream

    landing, run = fresh_path(spark, "test_hourly_landing"), fresh_path(spark, "test_hourly")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, QUOTE_REQUEST_SCHEMA).coalesce(1).write.parquet(f"{landing}/{i}")
    counts = hourly_count_stream(request_stream(spark, f"{landing}/*"), f"{run}/counts", f"{run}/ck")
    return [
        sorted((r.district, r.window_start.hour, r.requests) for r in table.collect())
        for table in (counts, closed_hourly_counts(spark, f"{run}/counts"))
    ]


def test_hourly_counts_close_each_window_once(spark):
    counts, closed = _hourly_counts(spark, [
        [_request(1, 0, 5), _request(2, 0, 40), _request(2, 0, 40)],
        [_request(3, 1, 10), _request(6, 1, 30, district="B"), _request(4, 0, 50, delay_minutes=150)],  # 4 is too late
        [_request(5, 4, 0)],
    ])
    assert counts == [("A", 0, 2), ("A", 1, 1), ("A", 4, 1), ("B", 1, 1)]
    assert closed == [("A", 0, 2), ("A", 1, 1), ("B", 1, 1)]


@pytest.mark.parametrize("last, closes", [
    (_request(3, 2, 50, delay_minutes=15), True),  # received at 03:05
    (_request(3, 0, 30, delay_minutes=150), True),  # too late to count, but received at 03:00
    (_request(3, 2, 50, delay_minutes=9), False),
])
def test_an_hour_closes_by_the_time_of_receipt(spark, last, closes):
    _, closed = _hourly_counts(spark, [[_request(1, 0, 5)], [_request(2, 0, 59, delay_minutes=120)], [last]])
    assert closed == ([("A", 0, 2)] if closes else [])


def _clean_listing(listing_id, price):
    # Made-up clean listings for the test.
    return (listing_id, "2020-01-01", "a", "D", "W", "T", "L", 3, 2, 50.0, float(price), "S")


def test_encoding_stream_publishes_maps_and_prior_after_a_restart(spark):
    listings = spark.createDataFrame([_clean_listing(i, 50 + i % 90) for i in range(200)], CLEAN_SCHEMA)
    held_out = split_flag(listings).where("not is_train").drop("is_train").limit(3)
    landing, run = fresh_path(spark, "test_encoding_landing"), fresh_path(spark, "test_encoding")

    def consume():
        stream = file_stream(spark, f"{landing}/*", CLEAN_SCHEMA)
        return encoding_stream(stream, f"{run}/state", f"{run}/maps", f"{run}/ck")

    held_out.coalesce(1).write.parquet(f"{landing}/a")
    assert consume().count() == 0 and published_prior(spark, f"{run}/maps") is None
    listings.join(held_out, "listing_id", "left_anti").select(*CLEAN_SCHEMA.fieldNames()).coalesce(1).write.parquet(f"{landing}/b")
    maps, prior, _ = fit_encodings(training_rows(listings))
    assert_same_rows(consume().collect(), maps.collect())
    assert math.isclose(published_prior(spark, f"{run}/maps"), prior)


@pytest.mark.parametrize("slices", [2, 7, 100])
def test_histogram_quantiles_are_exact(spark, slices):
    counts = {float(v * v % 211): v % 9 + 1 for v in range(150)} | {3.5: 900}
    rows = sorted(value for value, n in counts.items() for _ in range(n))
    table = spark.createDataFrame(list(counts.items()), "price double, n long")
    probs = [0.001, 0.05, 0.5, 0.95, 1.0]
    expected = [rows[max(1, math.ceil(round(p * 1000) * len(rows) / 1000)) - 1] for p in probs]
    assert histogram_quantiles(table, "price", probs, slices) == expected


def test_a_batch_reads_only_the_folders_of_its_keys(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
    table = KeyedBatchTable(fresh_path(spark, "test_keyed"), schema, ["id"], parts=8)
    first = spark.createDataFrame([(i, "a") for i in range(40)] + [(None, "a")], schema)
    table.write(table.unwritten(first, 0), 0)
    later = table.unwritten(spark.createDataFrame([(7, "b"), (None, "b"), (7, "c")], schema), 1)
    assert later.isEmpty()
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*key_part#\d+ IN", plan)
    # Batch 0 again: what it wrote itself does not count as earlier.
    table.write(table.unwritten(first, 0), 0)
    table.write(table.unwritten(spark.createDataFrame([(7, "b"), (99, "b")], schema), 1), 1)
    assert sorted(r.id for r in table.read(spark).collect() if r.id is not None) == [*range(40), 99]
    assert table.read(spark).columns == ["id", "name"]


def test_long_keys_are_compared_by_stored_hashes(spark):
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("a", "b")])
    table = KeyedBatchTable(fresh_path(spark, "test_hashed"), schema, ["a", "b"], parts=2)
    first = spark.createDataFrame([("x", None), ("y", "z")], schema)
    # Batch 0 as a version without hashes wrote it.
    first.withColumn("key_part", table.part).write.partitionBy("key_part").parquet(f"{table.path}/batch_id=0")
    table.write(spark.createDataFrame([(None, None), ("", "x")], schema), 1)
    rows = spark.createDataFrame([("x", None), (None, "x"), ("y", "z"), (None, None), ("", "x"), ("x", ""), ("", None)], schema)
    later = table.unwritten(rows, 2)
    assert sorted(map(tuple, later.collect()), key=str) == [("", None), ("x", ""), (None, "x")]
    assert "ReadSchema: struct<key_hash_1:bigint,key_hash_2:bigint>" in later._jdf.queryExecution().executedPlan().toString()


def test_missing_stream_state_raises(spark):
    table = BatchTable(fresh_path(spark, "test_no_state"), CLEAN_SCHEMA)
    assert table.read(spark, before=0).count() == 0
    with pytest.raises(FileNotFoundError):
        table.read(spark, before=3)
    with pytest.raises(AnalysisException):
        RunningSums(fresh_path(spark, "test_no_sums"), VALUE_KEYS, VALUE_SCHEMA).read(spark, 2)
