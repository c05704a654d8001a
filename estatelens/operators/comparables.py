"""Listings most similar to a requested house: same district and housing type, nearest area.

Only a few listings at each area can ever be shown, so every group first shrinks to its
best ones per area and ward, whatever its size. Counts per square metre then tell how far
from the requested area the search must go, and only the listings that near are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.schemas import AREA, UNIT_PRICE
from estatelens.session import cut_lineage

GROUP = ["district", "type_of_housing"]
QUESTION = [*GROUP, "ward", AREA]


def distinct_listings(listings: DataFrame, id_col: str = "listing_id") -> DataFrame:
    """Listings equal in everything but their id count once, under the smallest id."""
    content = [c for c in listings.columns if c != id_col]
    return listings.groupBy(*content).agg(F.min(id_col).alias(id_col))


def _best_at_each_area(listings: DataFrame, most: int) -> DataFrame:
    """The ``most`` latest listings per area and ward, with their ``_place`` at that area over all wards."""
    latest = [F.desc_nulls_last("date"), F.asc("listing_id")]
    here = Window.partitionBy(*GROUP, AREA, "ward").orderBy(*latest)
    anywhere = Window.partitionBy(*GROUP, AREA).orderBy(*latest)
    best = listings.withColumn("_here", F.row_number().over(here)).where(F.col("_here") <= most)
    best = best.withColumns({"_place": F.row_number().over(anywhere), "_cell": F.floor(AREA)})
    return best.select(*QUESTION, "date", "listing_id", UNIT_PRICE, "_place", "_cell")


def _cells_to_search(questions: DataFrame, best: DataFrame, most: int) -> DataFrame:
    """Each question with the square-metre cells that hold its nearest listings, and how far to look.

    A group has at most one count per square metre. The cells are taken from the nearest
    outwards until they hold ``most`` listings.
    """
    cells = best.groupBy(*GROUP, "_cell").agg(F.count("*").alias("n"))
    cells = cut_lineage(cells.groupBy(*GROUP).agg(F.collect_list(F.struct("_cell", "n")).alias("_cells")), "area_cells")
    reach = F.expr(f"""
        aggregate(
          array_sort(transform(_cells, c -> struct(greatest(abs({AREA} - c._cell), abs({AREA} - c._cell - 1)) AS far, c.n AS n))),
          struct(0D AS far, 0L AS n),
          (found, c) -> if(found.n >= {int(most)}, found, struct(c.far AS far, found.n + c.n AS n))
        ).far + 0.01""")  # Gaps are compared after rounding to two decimals.
    near = F.expr(f"filter(_cells, c -> greatest(c._cell - {AREA}, {AREA} - c._cell - 1) <= _reach)._cell")
    return questions.join(cells, GROUP).withColumn("_reach", reach).select(*QUESTION, "_reach", F.explode(near).alias("_cell"))


def comparable_listings(requests: DataFrame, listings: DataFrame, most: int = 5) -> DataFrame:
    """The ``most`` listings nearest in area to each request, in its district and housing type.

    Returns ``request_id, place, listing_id, area_gap`` and the unit price. Equal gaps go
    to the request's ward first, then to the later date, then to the smaller id. Requests
    that ask for the same house share one search, so they get the same listings.
    """
    best = cut_lineage(_best_at_each_area(distinct_listings(listings), most), "best_listings")
    searched = cut_lineage(_cells_to_search(requests.select(*QUESTION).distinct(), best, most), "searched_cells")
    found = best.withColumnsRenamed({AREA: "_area", "ward": "_ward"})
    same_ward = searched.join(found.withColumn("ward", F.col("_ward")), [*GROUP, "_cell", "ward"])
    other_ward = searched.join(found.where(F.col("_place") <= most), [*GROUP, "_cell"]).where(~F.col("ward").eqNullSafe(F.col("_ward")))
    gap = F.abs(F.col(AREA) - F.col("_area"))
    columns = [*QUESTION, "_ward", "_area", "_reach", "date", "listing_id", UNIT_PRICE]
    pairs = same_ward.select(*columns).unionByName(other_ward.select(*columns)).where(gap <= F.col("_reach")).withColumn("area_gap", F.round(gap, 2))
    nearest = Window.partitionBy(*QUESTION).orderBy(
        "area_gap", F.desc(F.col("ward").eqNullSafe(F.col("_ward"))), F.desc_nulls_last("date"), "listing_id"
    )
    shown = pairs.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= most)
    answers = cut_lineage(shown.select(*QUESTION, "place", "listing_id", "area_gap", UNIT_PRICE), "comparables")
    return requests.select("request_id", *QUESTION).join(answers, QUESTION).select("request_id", "place", "listing_id", "area_gap", UNIT_PRICE)
