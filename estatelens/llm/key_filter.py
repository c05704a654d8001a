"""A Bloom filter over keys, built and tested with column functions.

It tells before a shuffle which rows may find a partner, so that the others never move.
Its size is bounded, so it can always be broadcast; a fuller filter lets more rows
through to the exact comparison that follows and never loses one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.session import cut_lineage

BITS_PER_KEY = 32
MAX_FILTER_BITS = 2**29  # 64 MB when broadcast
MIN_FILTER_BITS = 2**15


def filter_bits(keys: int) -> int:
    return min(MAX_FILTER_BITS, max(MIN_FILTER_BITS, 1 << (BITS_PER_KEY * keys).bit_length()))


def _cell(key: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(bits)) + 1


@dataclass
class KeyFilter:
    bitmaps: DataFrame  # bucket, bitmap: 4 KB each
    bits: int

    @classmethod
    def of(cls, keys: DataFrame, key: str, least_count: int = 1) -> "KeyFilter":
        """A filter for the keys of a written table; with a ``least_count``, only for cells that so many rows hit."""
        bits = filter_bits(keys.count())
        cells = keys.groupBy(_cell(F.col(key), bits).alias("cell")).count().where(F.col("count") >= least_count)
        bitmaps = cells.groupBy(F.bitmap_bucket_number("cell").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bitmap")
        )
        return cls(cut_lineage(bitmaps, "key_filter"), bits)

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The ``rows`` whose key may be in the filter, and those whose key cannot."""
        cell = _cell(F.col(key), self.bits)
        byte = F.conv(F.hex(F.expr("substring(bitmap, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
        tested = (
            rows.withColumns({"bucket": F.bitmap_bucket_number(cell), "bit": F.bitmap_bit_position(cell)})
            .join(F.broadcast(self.bitmaps), "bucket", "left")
            .withColumn("maybe", F.coalesce(byte.bitwiseAND(F.expr("shiftleft(1, cast(bit % 8 as int))")) != 0, F.lit(False)))
            .drop("bucket", "bit", "bitmap")
        )
        return tested.where("maybe").drop("maybe"), tested.where("not maybe").drop("maybe")
