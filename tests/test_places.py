"""Spellings of places and the clean table's names for them."""

import unicodedata

from estatelens.plans.place_jobs import map_place_spellings, plain_name
from tests.conftest import data_dir


def test_spellings_of_one_place_share_a_plain_name():
    name = "Quận  Hoàng Mai "
    assert plain_name("district", name) == plain_name("district", unicodedata.normalize("NFD", name.upper())) == "hoàng mai"
    assert plain_name("ward", "Phường B") == "b" != plain_name("district", "Phường B")


def test_every_spelling_maps_to_a_name_of_the_same_place(spark):
    base = data_dir("sf0.001")
    rows = map_place_spellings(spark, base).collect()
    clean = spark.read.parquet(f"{base}/clean_listings.parquet")
    known = {level: {r[0] for r in clean.select(level).distinct().collect()} - {None} for level in ("district", "ward")}
    assert len(rows) == len({(r.level, r.spelling) for r in rows}) and all(r.lines > 0 for r in rows)
    for r in rows:
        same = {n for n in known[r.level] if plain_name(r.level, n) == plain_name(r.level, r.spelling)}
        assert (r.clean_name in same) if same else r.clean_name is None
