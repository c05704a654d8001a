"""Spreading documents over shards with a consistent-hash ring and bounded loads.

Every shard owns many virtual nodes on a ring of hashed positions. A document belongs to
the first node clockwise from its own position; where that shard is full, it continues
clockwise to the next shard with room. So no shard exceeds its share of the bytes, and a
changed number of shards moves few documents.

The ring is cut into a fixed number of cells that are placed whole. Their sizes are one
aggregate of bounded length, whatever the number of documents.
"""

from __future__ import annotations

import bisect
import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import cut_lineage

CELLS = 2**16
VIRTUAL_NODES = 128
SLACK = 0.001


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """The sorted virtual nodes: position in cells, shard."""

    def position(shard: int, k: int) -> int:
        return int.from_bytes(hashlib.sha256(f"{shard}/{k}".encode()).digest()[:8], "big") % CELLS

    return sorted((position(s, k), s) for s in range(shards) for k in range(virtual_nodes))


def place_cells(sizes: dict[int, int], shards: int, slack: float = SLACK) -> dict[int, int]:
    """The shard of every cell, given the bytes in it.

    A shard takes a cell only while it stays within ``1 + slack`` times the mean load.
    Large cells choose first, so the small ones fill what is left. A cell larger than any
    room left goes to the emptiest shard.
    """
    nodes = ring_nodes(shards)
    starts = [at for at, _ in nodes]
    limit = (1 + slack) * sum(sizes.values()) / shards
    load = [0] * shards
    placed = {}
    for cell, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        home = bisect.bisect_left(starts, cell)
        clockwise = (nodes[(home + i) % len(nodes)][1] for i in range(len(nodes)))
        shard = next((s for s in clockwise if load[s] + size <= limit), None)
        if shard is None:
            shard = min(range(shards), key=lambda s: (load[s], s))
        load[shard] += size
        placed[cell] = shard
    return placed


def shard_documents(docs: DataFrame, key: Column, size: Column, shards: int) -> DataFrame:
    """``docs`` with ``shard``, and ``slot``: the document's place in its shard, gapless from 0.

    ``size`` is a document's positive size in bytes. Rows with equal or null keys share a
    cell, so they stay together. Existing columns of the two names are replaced. An empty
    table stays empty.
    """
    spark = docs.sparkSession
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")
    rows = cut_lineage(
        docs.select(F.struct("*").alias("row"), cell.alias("cell"), size.alias("size"), F.spark_partition_id().alias("part")), "ring_cells"
    )
    cells = rows.groupBy("cell").agg(F.sum("size").alias("size")).collect()  # CELLS rows at most
    placed = place_cells({c["cell"]: c["size"] for c in cells}, shards)
    dealt = rows.join(F.broadcast(spark.createDataFrame(list(placed.items()), "cell int, at int")), "cell")
    # Slots are numbered within each part of the input, so that many equal keys are no single task's work.
    first = dealt.groupBy("at", "part").count().selectExpr("at", "part", "sum(count) OVER (PARTITION BY at ORDER BY part) - count AS first")
    numbered = dealt.selectExpr("row", "at", "part", "row_number() OVER (PARTITION BY at, part ORDER BY cell, size) - 1 AS place")
    return (
        numbered.join(F.broadcast(first), ["at", "part"])
        .select(F.col("row").withField("shard", F.col("at")).withField("slot", F.col("first") + F.col("place")).alias("row"))
        .select("row.*")
    )
