"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.session import cut_lineage


def _pull_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link every node's neighbours ``b`` (and the node ``a``) to the least of them."""
    least = cut_lineage(
        edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least_neighbours"
    )
    moved = edges.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        least.select("a", F.col("least").alias("b"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, longs) except the roots; a root is its component's least node.

    Every round links each node's larger neighbours, then its smaller ones, to the least
    neighbour, until only stars remain; this takes about as many rounds as the logarithm
    of the component size. Nothing is collected.
    """
    loops = "a != b"
    edges = cut_lineage(edges.where(loops).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = cut_lineage(_pull_to_least(both, larger_only=True).where(loops).distinct(), "edges")
        edges = cut_lineage(_pull_to_least(large, larger_only=False).where(loops).distinct(), "edges")
