"""Strict number parsing of locale-formatted measure texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.functions.text import _col, strip_spaces
from estatelens.schemas import PRICE_UNIT_BILLION, PRICE_UNIT_DONG, PRICE_UNIT_MILLION

# A whole value of optional sign, ASCII digits and at most one decimal point, with at
# least one digit. NaN, infinity, exponents, underscores and inner spaces do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def strict_double(c: Column | str) -> Column:
    """Read a plain decimal text as double; anything else gives null (never an error)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def parse_measure(c: Column | str, suffix: str) -> Column:
    """Drop every ``suffix`` (with its leading space), read commas as decimal points,
    strip and read the rest as a number. A point stays a decimal point."""
    text = F.replace(F.replace(_col(c), F.lit(suffix), F.lit("")), F.lit(","), F.lit("."))
    return strict_double(strip_spaces(text))


def parse_top_coded_count(c: Column | str, top_label: str, top_value: str, suffix: str) -> Column:
    """A count text: the whole value ``top_label`` stands for ``top_value``, otherwise
    :func:`parse_measure`."""
    c = _col(c)
    return parse_measure(F.when(c == F.lit(top_label), F.lit(top_value)).otherwise(c), suffix)


def parse_unit_price(c: Column | str) -> Column:
    """Unit price in million dong per m² from a text in billion, million or dong per m².

    The text is lower-cased; the multiplier is 1000 for billions, 0.000001 for dong and
    1 otherwise. Units are removed, every point is a thousands separator and is deleted,
    and a comma is the decimal mark.
    """
    low = F.lower(_col(c))
    multiplier = (
        F.when(low.contains(PRICE_UNIT_BILLION), F.lit(1000.0))
        .when(low.contains(PRICE_UNIT_DONG), F.lit(0.000001))
        .otherwise(F.lit(1.0))
    )
    text = low
    for unit in (PRICE_UNIT_BILLION, PRICE_UNIT_MILLION, PRICE_UNIT_DONG):
        text = F.replace(text, F.lit(unit), F.lit(""))
    text = F.replace(F.replace(text, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return strict_double(strip_spaces(text)) * multiplier


def round_half_even(c: Column | str) -> Column:
    """Round to a whole number, exact halves to the even neighbour, as bigint."""
    return F.bround(_col(c), 0).cast("bigint")
