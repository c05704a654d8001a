"""Operators on the raw export: token nulling, renaming, noise columns, deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import null_missing_tokens
from estatelens.schemas import CONTENT_COLUMNS, MISSING_TOKENS, NOISE_COLUMNS, RAW_TEXT_COLUMNS, RENAME_MAP


def distinct_lines(raw: DataFrame, id_col: str = "row_id") -> DataFrame:
    """One row per export line: re-delivered copies carry the same id and equal values."""
    return raw.dropDuplicates([id_col])


def null_tokens(
    df: DataFrame, cols: Sequence[str] = RAW_TEXT_COLUMNS, tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Turn whole-value missing-value tokens (``NaN``, ``None``, empty...) into nulls."""
    tokens = list(tokens)
    return df.withColumns({c: null_missing_tokens(c, tokens) for c in cols if c in df.columns})


def rename_headers(df: DataFrame, mapping: Mapping[str, str] = RENAME_MAP) -> DataFrame:
    """Give export columns their working names; absent headers are skipped."""
    return df.withColumnsRenamed({old: new for old, new in mapping.items() if old in df.columns})


def drop_noise_columns(df: DataFrame, cols: Sequence[str] = NOISE_COLUMNS) -> DataFrame:
    """Drop the export index and the length and width columns, where present."""
    return df.drop(*[c for c in cols if c in df.columns])


def dedup_listings(
    df: DataFrame,
    content: Sequence[str] = CONTENT_COLUMNS,
    id_col: str = "row_id",
    with_copies: bool = True,
) -> DataFrame:
    """One row per distinct listing content, compared as exact text with null equal to null.

    ``listing_id`` is the smallest ``id_col`` of the group and ``copies`` the number of
    distinct ids in it. The aggregate is combined map-side, so a listing reposted very
    often costs one row per task before the shuffle.
    """
    content = list(content)
    aggs = [F.min(id_col).alias("listing_id")]
    if with_copies:
        aggs.append(F.count_distinct(id_col).alias("copies"))
    out = df.groupBy(*content).agg(*aggs)
    return out.select("listing_id", *content, *(["copies"] if with_copies else []))


def prepare_raw(raw: DataFrame) -> DataFrame:
    """Token nulling and renaming: the raw export in working column names."""
    return rename_headers(null_tokens(raw))
