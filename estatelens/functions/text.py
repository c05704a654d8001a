"""Text expressions."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens.schemas import MISSING_TOKENS, NULL_STREET

# Every character Python's str.strip() removes: Unicode white space plus the four
# information separators. Spark's plain trim() only removes the ASCII space.
UNICODE_SPACES = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs, no-break spaces...)."""
    return F.trim(_col(c), F.lit(UNICODE_SPACES))


def null_missing_tokens(c: Column | str, tokens: list[str] | None = None) -> Column:
    """Null out a value that equals, as a whole and case-sensitively, a missing-value token."""
    c = _col(c)
    return F.when(~c.isin(tokens if tokens is not None else MISSING_TOKENS), c)


def remove_word(c: Column | str, word: str) -> Column:
    """Remove every occurrence of ``word`` (exact code points), then strip white space."""
    return strip_spaces(F.replace(_col(c), F.lit(word), F.lit("")))


def first_part(c: Column | str, sep: str = ",", null_text: str = NULL_STREET) -> Column:
    """Text before the first ``sep`` (the whole value if none), stripped.

    A null value becomes ``null_text``: listings without an address share the street
    category ``nan``.
    """
    return strip_spaces(F.substring_index(F.coalesce(_col(c), F.lit(null_text)), sep, 1))
