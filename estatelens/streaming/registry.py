"""A registry of distinct raw listings, merged one delivery (day) at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.analytics import utc_date
from estatelens.operators.raw import prepare_raw
from estatelens.schemas import CONTENT_COLUMNS
from estatelens.session import cut_lineage
from estatelens.streaming.tables import read_if_started

DAY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in CONTENT_COLUMNS]
    + [T.StructField("row_id", T.LongType()), T.StructField("ingested_at", T.TimestampType()), T.StructField("day", T.DateType())]
)


class ListingRegistry:
    """Listings keyed by their ten content columns, with first and last sighting and the
    number of distinct lines posting them.

    The registry keeps one folder per UTC day with that day's distinct postings. A
    delivery adds its lines to those of their days, so merging it twice changes nothing,
    the order of deliveries does not matter, and the cost follows the days delivered, not
    the registry's size.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def merge(self, lines: DataFrame) -> None:
        """Merge delivered lines; copies of a line carry the same time."""
        new = prepare_raw(lines).withColumn("day", utc_date("ingested_at")).select(*DAY_SCHEMA.fieldNames())
        known = read_if_started(lines.sparkSession, self.path, DAY_SCHEMA)
        if known is not None:
            days = [r["day"] for r in new.select("day").distinct().collect()]
            new = new.unionByName(known.where(F.col("day").isin(days)))
        # Written elsewhere first, since it replaces the folders that it reads.
        cut_lineage(new.distinct(), "postings").repartition("day", F.pmod(F.xxhash64("row_id"), F.lit(8))).write.partitionBy("day").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        days = read_if_started(spark, self.path, DAY_SCHEMA)
        if days is None:
            days = spark.createDataFrame([], DAY_SCHEMA)
        registry = days.groupBy(*CONTENT_COLUMNS).agg(
            F.min(F.struct("ingested_at", "row_id")).alias("_first"),
            F.max("ingested_at").alias("last_seen"),
            F.count_distinct("row_id").alias("postings"),
        )
        return registry.select(
            F.col("_first.row_id").alias("first_row_id"), "district", F.col("squared_meter_area").alias("area_text"),
            F.col("price_in_million_per_square_meter").alias("price_text"), F.col("_first.ingested_at").alias("first_seen"),
            "last_seen", "postings",
        )
