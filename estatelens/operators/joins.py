"""Joining per-key statistics back onto the rows they describe."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import cut_lineage


@dataclass(frozen=True)
class Lookup:
    """A per-key table, written once to the shared folder.

    Spark knows the size of a written table. It broadcasts a small one, so the large side
    is never shuffled by a possibly skewed key; for a large one it plans a shuffle join,
    where adaptive execution splits skewed partitions.
    """

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        return cls(cut_lineage(df, "lookup"))

    def join_to(self, rows: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        return rows.join(self.table, list(on), how)


def join_lookup(rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
    """Join per-key statistics (fences, medians, encoding maps, domains) to ``rows``.

    With no keys the lookup is a global statistic of one row, whose values are added as
    literals.
    """
    on = list(on)
    if not on:
        stats = lookup.first()
        values = stats.asDict() if stats is not None else {c: None for c in lookup.columns}
        return rows.withColumns({c: F.lit(v).cast(lookup.schema[c].dataType) for c, v in values.items()})
    return Lookup.of(lookup).join_to(rows, on, how)
