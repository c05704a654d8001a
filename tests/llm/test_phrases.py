import numpy as np
import pytest

from estatelens.llm import phrases, queries
from estatelens.llm.phrases import mine_phrases, pack, permute, restore, unpack
from tests.conftest import data_dir
from tests.llm.brute_force import collocations, odd_documents


@pytest.mark.parametrize("length, bits", [(2, 2), (2, 17), (3, 25), (5, 13), (5, 25)])
def test_packing_loses_nothing(length, bits):
    ids = np.random.default_rng(1).integers(1, 2**bits, 500, dtype=np.uint64)
    half = -(-length * bits // 2)
    left, right = permute(*pack(ids, length, bits), half)
    assert max(left.max(), right.max()) < 2**half
    assert (unpack(*restore(left, right, half), length, bits) == np.lib.stride_tricks.sliding_window_view(ids, length)).all()


def mined(spark, rows, **options):
    docs = spark.createDataFrame([(*r, 1, "a") for r in rows], "lang string, text string, words long, n string").repartition(3)
    return sorted(tuple(r) for r in mine_phrases(docs, **options).collect())


def test_small_texts_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "QUOTIENT_PHRASES", 64)
    rows = [(language, text[:4000] if text else text) for language in ("en", None) for _, text in odd_documents()]
    rows += [("en", "New York, new york! NEW York city\tof new York city; é É é\n" * 30), ("de", "a a a a a b " * 9), ("und", "Word word")]
    for options in ({"least_count": 5, "longest": 5, "most": 40}, {"least_count": 2, "longest": 3, "most": 7}):
        assert mined(spark, rows, **options) == sorted(collocations(rows, options["least_count"], options["longest"], options["most"]))


def test_no_phrases(spark):
    assert mined(spark, []) == [] and mined(spark, [("en", None), (None, ""), ("en", " .,\n")]) == [] and mined(spark, [("en", "one word only")]) == []


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_mined_phrases(spark, tables):
    folder = data_dir(tables)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text").collect()]
    assert sorted(tuple(r) for r in queries.mined_phrases(spark, folder).collect()) == sorted(collocations(rows, 100, 5, 2000))
