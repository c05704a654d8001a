"""CSV ingest of a raw export and the clean-table CSV round trip, on made-up files."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from estatelens.plans.cleaning import clean_raw_listings, read_raw_listings, run_cleaning_job
from estatelens.plans.training import read_clean_listings
from estatelens.schemas import CLEAN_COLUMNS, EXPORT_HEADERS
from estatelens.session import cut_lineage, fresh_path, shared_root, stage_tables_removed
from estatelens.sources.csv_io import WRITE_OPTIONS, read_raw_csv, write_clean_csv
from tests.compare import assert_same_rows
from tests.conftest import data_dir

HEADER = "Giá/m2,Ngày,Địa chỉ,Quận,Huyện,Loại hình nhà ở,Giấy tờ pháp lý,Số tầng,Số phòng ngủ,Diện tích,row_id,ingested_at"


def _write(spark, *texts: str) -> str:
    folder = fresh_path(spark, "test_csv")
    os.makedirs(folder.replace("file:", ""), exist_ok=True)
    for i, text in enumerate(texts):
        with open(os.path.join(folder.replace("file:", ""), f"export{i}.csv"), "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_raw_csv_ingest_keeps_text_and_nulls_tokens(spark):
    # A made-up two-line export: BOM, quoted comma, doubled quotes, a line break, tokens.
    lines = [
        "\ufeff" + HEADER,
        '"86,96 triệu/m²",2020-01-02,"Số 12, Phố ""Huế""\nTầng 2",Quận A ,Phường B,"Nhà ngõ, hẻm",NaN,4,,"46,5 m²",7,2020-01-03T01:02:03Z',
        '75,N/A, nan ,Quận C,,Nhà mặt phố,Đã có sổ,Nhiều hơn 10,3 phòng,50 m²,8,2020-01-04T00:00:00Z',
    ]
    df = read_raw_csv(spark, _write(spark, "\n".join(lines) + "\n"))
    rows = {r.row_id: r for r in df.collect()}
    first, second = rows[7], rows[8]
    assert first.gia_m2 == "86,96 triệu/m²" and first.dia_chi == 'Số 12, Phố "Huế"\nTầng 2'
    assert first.quan == "Quận A " and first.loai_hinh_nha_o == "Nhà ngõ, hẻm"
    assert first.giay_to_phap_ly is None and first.so_phong_ngu is None and first.dai is None
    assert second.ngay is None and second.dia_chi == " nan " and second.huyen is None
    assert second.ingested_at is not None


def test_raw_csv_without_content_headers_is_rejected(spark):
    # A made-up export missing the area and price columns.
    text = "Ngày,Địa chỉ,Quận,Huyện,Loại hình nhà ở,Giấy tờ pháp lý,Số tầng,Số phòng ngủ,row_id\n2020-01-01,a,b,c,d,e,1,2,3\n"
    with pytest.raises(ValueError):
        read_raw_csv(spark, _write(spark, text))


def test_each_csv_file_is_read_by_its_own_header(spark):
    # Two made-up exports of one line each, in opposite column order and without an index.
    names = [h for h in EXPORT_HEADERS if h not in ("Dài", "Rộng")]
    values = {h: f"value of {h}" for h in names}
    texts = [",".join(order) + "\n" + ",".join(values[h] for h in order) + "\n" for order in (names, names[::-1])]
    rows = read_raw_csv(spark, _write(spark, *texts)).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0].row_id is not None
    assert all(rows[0][EXPORT_HEADERS[h]] == values[h] for h in names)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_a_large_csv_file_is_read_by_many_tasks_unless_fields_hold_line_breaks(spark, ending):
    # Made-up exports of one file each; the second has a line break inside a field.
    lines = [HEADER, *[f'"1,5 triệu/m²",2020-01-02,"Số ""{i}"", Phố",A,B,C,D,1,2,50 m²,{i},2020-01-03T01:02:03Z' for i in range(2000)]]
    broken = [line.replace("Phố", "Phố\nTầng 2") if i == 1500 else line for i, line in enumerate(lines)]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split, whole = (read_raw_csv(spark, _write(spark, ending.join(text) + ending)) for text in (lines, broken))
        assert split.rdd.getNumPartitions() > 4 and whole.rdd.getNumPartitions() == 1
        found = {r.row_id: r.dia_chi for r in split.collect()}
        assert found == {i: f'Số "{i}", Phố' for i in range(2000)}
        assert {r.row_id: r.dia_chi for r in whole.collect()} == found | {1499: 'Số "1499", Phố\nTầng 2'}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_cleaning_a_csv_export_equals_cleaning_the_table(spark):
    base = f"{data_dir('sf0.001')}/raw_listings.parquet"
    raw, export = read_raw_listings(spark, base), fresh_path(spark, "test_export")
    columns = {name: header for header, name in EXPORT_HEADERS.items()}
    raw.select(*columns).withColumnsRenamed(columns).repartition(3).write.options(**WRITE_OPTIONS).csv(export)
    clean = run_cleaning_job(spark, export, fresh_path(spark, "test_clean"), fmt="csv", raw_fmt="csv")
    assert clean.select("listing_id").distinct().count() == clean.count()
    rest = [c for c in CLEAN_COLUMNS if c != "listing_id"]
    assert_same_rows(clean.select(*rest).collect(), clean_raw_listings(raw).select(*rest).collect(), rest)


def test_malformed_numbers_stop_the_reader(spark):
    clean = read_clean_listings(spark, f"{data_dir('sf0.001')}/clean_listings.parquet").limit(20)
    path = fresh_path(spark, "test_clean_csv")
    write_clean_csv(clean, path)
    assert read_clean_listings(spark, path, "csv").count() == read_clean_listings(spark, path, "csv", infer=True).count() == 20
    bad = fresh_path(spark, "test_bad_csv")
    # A made-up price that is no number.
    clean.withColumn("price_in_million_per_square_meter", F.lit("12 million")).write.options(**WRITE_OPTIONS).csv(bad)
    with pytest.raises(Exception, match="(?i)malformed"):
        read_clean_listings(spark, bad, "csv").collect()
    with pytest.raises(ValueError):
        read_clean_listings(spark, bad, "csv", infer=True)
    for text in ("NaN", "Infinity"):
        other = fresh_path(spark, "test_bad_csv")
        price = F.when(F.col("listing_id") % 2 == 0, F.col("price_in_million_per_square_meter").cast("string")).otherwise(F.lit(text))
        clean.withColumn("price_in_million_per_square_meter", price).write.options(**WRITE_OPTIONS).csv(other)
        with pytest.raises(ValueError, match="price_in_million"):
            read_clean_listings(spark, other, "csv", infer=True)


def _stage_folders(spark) -> set[str]:
    return {str(p) for p in Path(shared_root(spark).removeprefix("file:")).glob("estatelens/stages/*/*")}


def test_a_finished_job_leaves_only_its_results(spark):
    before, out = _stage_folders(spark), fresh_path(spark, "test_run")
    clean = run_cleaning_job(spark, f"{data_dir('sf0.001')}/raw_listings.parquet", f"{out}/clean", f"{out}/quarantine")
    assert _stage_folders(spark) == before and clean.count() > 0


def test_stage_tables_go_even_if_the_job_fails(spark):
    before = _stage_folders(spark)
    with pytest.raises(RuntimeError), stage_tables_removed(spark):
        cut_lineage(spark.range(3))
        raise RuntimeError("made up for the test")
    assert _stage_folders(spark) == before
