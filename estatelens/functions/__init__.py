"""Column expressions: text cleanup, strict number parsing and display formatting.

All helpers return built-in Spark expressions, so they stay inside whole-stage code
generation; none of them is a Python UDF.
"""
from estatelens.functions.numbers import (
    parse_measure,
    parse_top_coded_count,
    parse_unit_price,
    round_half_even,
    strict_double,
)
from estatelens.functions.text import (
    UNICODE_SPACES,
    first_part,
    null_missing_tokens,
    remove_word,
    strip_spaces,
)

__all__ = [
    "UNICODE_SPACES",
    "first_part",
    "null_missing_tokens",
    "parse_measure",
    "parse_top_coded_count",
    "parse_unit_price",
    "remove_word",
    "round_half_even",
    "strict_double",
    "strip_spaces",
]
