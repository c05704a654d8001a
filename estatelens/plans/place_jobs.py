"""Which spellings of districts and wards name the same place."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.operators.raw import prepare_raw
from estatelens.plans.listing_jobs import clean_table, raw_table
from estatelens.plans.quote_jobs import request_table
from estatelens.session import cut_lineage

# The words for urban district and ward, which the clean table leaves out.
KIND_WORDS = {"district": "quận", "ward": "phường"}


def plain_name(level: str, name: str) -> str:
    """The form that all spellings of a place share: composed, lower case, without kind word, single spaces."""
    lower = unicodedata.normalize("NFC", name).lower()
    return re.sub(r"\s+", " ", lower.replace(KIND_WORDS[level], "")).strip()


def _with_plain_names(names: DataFrame) -> DataFrame:
    """Add ``place`` to distinct ``level, name`` rows; only these few rows go through Python."""

    def plain(levels: pd.Series, values: pd.Series) -> pd.Series:
        return pd.Series([plain_name(level, value) for level, value in zip(levels, values)])

    return names.withColumn("place", F.pandas_udf(plain, "string")("level", "name"))


def _name_counts(rows: DataFrame, key: str) -> DataFrame:
    """``level, name, n``: how many distinct keys carry each district and ward name."""
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.col(level).alias("name")) for level in KIND_WORDS])
    names = rows.select(key, F.inline(levels)).where("name IS NOT NULL").distinct()
    return names.groupBy("level", "name").agg(F.count(F.lit(1)).alias("n"))


def map_place_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Each district or ward spelling of the raw export and the quote requests, with the
    clean table's name for the same place and the number of lines that carry it."""
    spellings = _name_counts(prepare_raw(raw_table(spark, base)), "row_id").unionByName(
        _name_counts(request_table(spark, base), "request_id")
    ).groupBy("level", "name").agg(F.sum("n").cast("bigint").alias("lines"))
    known = cut_lineage(_with_plain_names(_name_counts(clean_table(spark, base), "listing_id")), "place_names")
    commonest = Window.partitionBy("level", "place").orderBy(F.col("n").desc(), "name")
    names = known.withColumn("_rank", F.row_number().over(commonest)).where("_rank = 1").select(
        "level", "place", F.col("name").alias("clean_name")
    )
    return _with_plain_names(spellings).join(names, ["level", "place"], "left").select(
        "level", F.col("name").alias("spelling"), "clean_name", "lines"
    )
