"""Golden cases of each cleaning, encoding, blending and quoting rule on small tables.

Every listing, address, price and request value in this module is made up for the tests.
"""

import math
from statistics import median

import pytest
from pyspark.sql import functions as F

from estatelens.functions import (
    first_part,
    null_missing_tokens,
    parse_measure,
    parse_top_coded_count,
    parse_unit_price,
    remove_word,
    round_half_even,
)
from estatelens.operators.cleaning import filter_valid_ranges, impute_median_cascade, remove_group_outliers
from estatelens.operators.encoding import apply_target_encoding, fence_quantiles, fit_target_encoding, split_flag
from estatelens.operators.metrics import regression_metrics, relative_error_report
from estatelens.operators.models import blend_predictions
from estatelens.operators.raw import dedup_listings
from estatelens.operators.stats import exact_medians


def values(spark, col_values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in col_values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_admin_words_removed_exactly(spark):
    got = values(spark, ["Quận Cầu Giấy", "Huyện Gia Lâm", None, "quận X", "Quận", " Quận Ba Đình\t"],
                 lambda c: remove_word(c, "Quận"))
    assert got == ["Cầu Giấy", "Huyện Gia Lâm", None, "quận X", "", "Ba Đình"]


def test_decomposed_word_is_not_matched(spark):
    import unicodedata

    decomposed = unicodedata.normalize("NFD", "Quận Ba Đình")
    assert values(spark, [decomposed], lambda c: remove_word(c, "Quận")) == [decomposed]


def test_street_is_first_address_part(spark):
    got = values(spark, ["Đường Láng , Hà Nội", "12, Đường Láng", None, "Phố Huế"], first_part)
    assert got == ["Đường Láng", "12", "nan", "Phố Huế"]


def test_missing_tokens(spark):
    got = values(spark, ["NaN", " NaN", "", "nan", "None", "x", None, "#N/A N/A"], null_missing_tokens)
    assert got == [None, " NaN", None, None, None, "x", None, None]


def test_counts_and_top_coding(spark):
    def floors(c):
        return parse_top_coded_count(c, "Nhiều hơn 10", "11", " tầng")

    assert values(spark, ["Nhiều hơn 10", "nhiều hơn 10", "4 tầng", "2,5", "1e3", "nan", " 7 "], floors) == [
        11.0, None, 4.0, 2.5, None, None, 7.0]


def test_area_parsing(spark):
    def area(c):
        return parse_measure(c, " m²")

    assert values(spark, ["46,5 m²", "1.200 m²", "1.200,5 m²", "46m²", "1_0 m²", "Infinity m²", ".5 m²"], area) == [
        46.5, 1.2, None, None, None, None, 0.5]


def test_unit_price_parsing(spark):
    got = values(spark, ["86,96 triệu/m²", "1,2 TỶ/m²", "50.000.000 đ/m²", "86.96 triệu/m²", "75",
                         "Thỏa thuận", "2 tỷ", "0,125 tỷ/m²"], parse_unit_price)
    assert got[:4] == [86.96, 1200.0, 50.000000000000001 * 1, 8696.0]
    assert got[4:] == [75.0, None, None, 125.0]


def test_round_half_even(spark):
    assert values(spark, [2.5, 3.5, 4.0, 0.5], round_half_even, "double") == [2, 4, 4, 0]


def test_range_filter_drops_nulls(spark):
    df = spark.createDataFrame(
        [(1, 10.0, 1000.0, 15.0), (2, 10.0, 1000.0, None), (3, 9.99, 50.0, 2.0)],
        "id int, squared_meter_area double, price_in_million_per_square_meter double, num_floors double",
    )
    assert [r.id for r in filter_valid_ranges(df).collect()] == [1]
    assert sorted(r.id for r in filter_valid_ranges(df, keep_null=["num_floors"]).collect()) == [1, 2]


@pytest.mark.parametrize("prices, kept", [
    ([10, 11, 12, 13, 19], [10, 11, 12, 13, 19]),
    ([10, 11, 12, 13, 20], [10, 11, 12, 13]),
    ([10, 11, 12, 900], [10, 11, 12, 900]),
    ([10, 10, 10, 10, 11], [10, 10, 10, 10]),
])
def test_group_outliers(spark, prices, kept):
    rows = [(i, "D", "T", float(p)) for i, p in enumerate(prices)] + [(99, None, "T", 1.0)]
    df = spark.createDataFrame(rows, "id int, district string, type_of_housing string, price double")
    out = remove_group_outliers(df, ["district", "type_of_housing"], "price")
    assert sorted(r.price for r in out.collect()) == sorted(float(k) for k in kept)


def test_impute_cascade_uses_filled_values(spark):
    rows = [(1, "D", "A", 1.0), (2, "D", "A", None), (3, "D", "A", None), (4, "D", "B", 5.0),
            (5, "D", "B", 5.0), (6, "D", "C", None), (7, "E", "C", None)]
    df = spark.createDataFrame(rows, "id int, district string, type_of_housing string, n double")
    out = impute_median_cascade(df, ["n"], [("group", ["district", "type_of_housing"]), ("district", ["district"]),
                                            ("overall", [])], {"n": "lvl"})
    got = {r.id: (r.n, r.lvl) for r in out.collect()}
    assert got[2] == (1.0, "group") and got[3] == (1.0, "group")
    assert got[6] == (1.0, "district")  # median of 1, 1, 1, 5, 5 after the group level
    assert got[7] == (1.0, "overall")
    assert got[1] == (1.0, "observed")


def test_dedup_keeps_smallest_id_and_counts_copies(spark):
    rows = [(5, "a", None), (3, "a", None), (3, "a", None), (4, "a", "x"), (7, "b", None)]
    df = spark.createDataFrame(rows, "row_id long, c1 string, c2 string")
    out = {(r.c1, r.c2): (r.listing_id, r.copies) for r in dedup_listings(df, ["c1", "c2"]).collect()}
    assert out == {("a", None): (3, 2), ("a", "x"): (4, 1), ("b", None): (7, 1)}
    again = dedup_listings(dedup_listings(df, ["c1", "c2"]).withColumnRenamed("listing_id", "row_id"), ["c1", "c2"])
    assert again.count() == 3


def test_discrete_fence_quantiles(spark):
    df = spark.createDataFrame([(float(v), float(v)) for v in range(1, 101)],
                               "price_in_million_per_square_meter double, squared_meter_area double")
    q = fence_quantiles(df).first()
    assert (q.price_q05, q.price_q95, q.area_q05, q.area_q95) == (5.0, 95.0, 5.0, 95.0)


def test_exact_medians_with_ties_and_null_groups(spark):
    groups = {
        "ties": [1.0] * 400 + [2.0] * 500 + [9.0] * 100,
        "between ties": [1.5] * 300 + [4.0] * 300,
        "spread": [float(i * i % 5003) for i in range(3000)],
        None: [3.0, None, 8.0],
        "no value": [None, None],
    }
    rows = spark.createDataFrame([(g, v, None if v is None else -v) for g, vs in groups.items() for v in vs], "g string, v double, w double")
    found = exact_medians(rows, ["g"], {"v": "mid_v", "w": "mid_w"}, [F.count("*").alias("n")]).collect()
    expected = {}
    for g, vs in groups.items():
        present = [v for v in vs if v is not None]
        mid = median(present) if present else None
        expected[g] = (mid, None if mid is None else -mid, len(vs))
    assert {r.g: (r.mid_v, r.mid_w, r.n) for r in found} == expected and len(found) == len(groups)


def test_split_is_stable_md5_rule(spark):
    import hashlib

    ids = list(range(1, 200))
    df = spark.createDataFrame([(i,) for i in ids], "listing_id long").repartition(7)
    got = {r.listing_id: r.is_train for r in split_flag(df).collect()}
    for i in ids:
        assert got[i] == (int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 < 80)


def test_target_encoding_golden(spark):
    train = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 8.0), (None, 4.0)], "cat string, label_log double")
    prior = 4.0
    maps = fit_target_encoding(train.where(F.col("cat").isNotNull()), prior, ["cat"])
    enc = {r.category: r.encoded for r in maps.collect()}
    assert math.isclose(enc["a"], 44 / 12) and math.isclose(enc["b"], 48 / 11)
    rows = spark.createDataFrame([("a",), ("z",), (None,)], "cat string")
    out = {r.cat: r.cat_encoded for r in apply_target_encoding(rows, maps, prior, ["cat"]).collect()}
    assert out["z"] == 4.0 and out[None] == 4.0 and math.isclose(out["a"], 44 / 12)


def test_blend_in_log_space(spark):
    df = spark.createDataFrame([(8.0, 9.0)], "p_rf double, p_gbt double")
    r = blend_predictions(df).first()
    assert math.isclose(r.avg_log, 8.4) and math.isclose(r.pred_real, math.expm1(8.4))
    assert abs(r.pred_real - 4446.067) < 1e-3


def test_error_measures_golden(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 180.0)], "y double, p double")
    m = regression_metrics(df, "y", "p").first()
    assert m.n_test == 2 and math.isclose(m.r2, 0.9) and math.isclose(m.mae, 15.0)
    assert math.isclose(m.rmse, math.sqrt(250))
    r = relative_error_report(df, "y", "p").first()
    assert math.isclose(r.mape, 10.0) and math.isclose(r.mae_percent, 10.0)
