"""Column parsing of listing fields: locations, street, counts, area and unit price."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from estatelens.functions import (
    first_part,
    parse_measure,
    parse_top_coded_count,
    parse_unit_price,
    remove_word,
)
from estatelens.schemas import ADMIN_WORDS, AREA, MEASURE_SUFFIXES, TOP_CODED_COUNTS, UNIT_PRICE


def strip_admin_words(df: DataFrame, words: Mapping[str, str] = ADMIN_WORDS) -> DataFrame:
    """Remove the administrative word of each location column (exact, case-sensitive)."""
    return df.withColumns({c: remove_word(c, w) for c, w in words.items() if c in df.columns})


def extract_street(df: DataFrame, address: str = "address", out: str = "street") -> DataFrame:
    """Street category: the address text before its first comma."""
    return df.withColumn(out, first_part(address))


def parse_counts(
    df: DataFrame,
    top_coded: Mapping[str, tuple[str, str]] = TOP_CODED_COUNTS,
    suffixes: Mapping[str, str] = MEASURE_SUFFIXES,
) -> DataFrame:
    """Floor and bedroom texts to doubles (not rounded); the top-coded label is 11."""
    return df.withColumns(
        {c: parse_top_coded_count(c, label, value, suffixes[c]) for c, (label, value) in top_coded.items()}
    )


def parse_area(df: DataFrame, col: str = AREA, suffix: str = MEASURE_SUFFIXES[AREA]) -> DataFrame:
    """Area text (``46,5 m²``) to square metres; a point is a decimal point."""
    return df.withColumn(col, parse_measure(col, suffix))


def parse_price(df: DataFrame, col: str = UNIT_PRICE) -> DataFrame:
    """Unit-price text to million dong per m²."""
    return df.withColumn(col, parse_unit_price(col))


def parse_listing_fields(df: DataFrame) -> DataFrame:
    """All text-to-value steps of cleaning, in one projection."""
    return parse_price(parse_area(parse_counts(extract_street(strip_admin_words(df)))))
