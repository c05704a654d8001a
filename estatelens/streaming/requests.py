"""Streaming jobs over arriving quote requests: pricing and hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.plans.quoting import QUOTE_COLUMNS, bundle_rules, quote_requests
from estatelens.schemas import QUOTE_REQUEST_SCHEMA
from estatelens.session import short_lived
from estatelens.sources.bundle import PriceBundle
from estatelens.streaming.tables import BatchTable, KeyedBatchTable, PublishedTable, file_stream, run_until_caught_up

QUOTE_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("valid", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("final_price", T.DoubleType()),
    T.StructField("price_per_m2", T.DoubleType()),
    T.StructField("billions_text", T.StringType()),
    T.StructField("per_m2_text", T.StringType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("district", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("requests", T.LongType()),
])


def request_stream(spark: SparkSession, landing: str) -> DataFrame:
    return file_stream(spark, landing, QUOTE_REQUEST_SCHEMA)


def quote_stream(stream: DataFrame, bundle: PriceBundle, output: str, checkpoint: str) -> DataFrame:
    """Price requests as they arrive, each request id once.

    A batch drops ids already quoted by earlier batches (re-delivered copies may arrive
    late) and prices the rest exactly as the batch job does. The validation lookups are
    built once for the stream, not per batch.
    """
    table = KeyedBatchTable(output, QUOTE_SCHEMA, ["request_id"])
    rules = bundle_rules(bundle)

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = table.unwritten(batch, batch_id)
        table.write(quote_requests(fresh, bundle, rules).select(*QUOTE_COLUMNS), batch_id)

    run_until_caught_up(stream.writeStream.foreachBatch(merge), checkpoint)
    return table.read(stream.sparkSession)


def hourly_request_counts(stream: DataFrame, max_delay_hours: int = 2) -> DataFrame:
    """Requests per district and UTC hour of ``requested_at`` as a streaming aggregate.

    A request received more than ``max_delay_hours`` after it was sent is too late and
    never counted. Copies of a request id count once. Rows that are not ``counted`` tell
    instead how far the stream has come: ``latest`` is the last time at which any request,
    late ones included, was received in that hour.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("requested_at")
    timely = delay <= F.lit(max_delay_hours * 3_600_000_000)
    sent = F.struct(timely.alias("counted"), F.col("requested_at").alias("at"), "request_id", "district")
    received = F.struct(
        F.lit(False).alias("counted"), F.col("received_at").alias("at"),
        F.lit(None).cast("long").alias("request_id"), F.lit(None).cast("string").alias("district"),
    )
    events = stream.select(F.explode(F.when(timely, F.array(sent, received)).otherwise(F.array(received))).alias("event"))
    # Times of receipt move the watermark; the hour on top keeps requests with the longest allowed delay.
    distinct = events.select("event.*").withWatermark("at", f"{max_delay_hours + 1} hours").dropDuplicates(
        ["counted", "request_id", "at"]
    )
    counts = distinct.groupBy("counted", "district", F.window("at", "1 hour")).agg(
        F.count(F.lit(1)).alias("requests"), F.max("at").alias("latest")
    )
    return counts.select("counted", "district", F.col("window.start").alias("window_start"), "requests", "latest")


def hourly_count_stream(stream: DataFrame, published: str, checkpoint: str, max_delay_hours: int = 2) -> DataFrame:
    """Maintain the hourly counts as requests arrive in order of receipt.

    Each batch's changed windows replace their rows in the counts table, which is
    published as a new version (batch n merges into version n - 1, so a replayed batch
    gives the same version). Windows that can no longer change are also appended, each
    exactly once, to ``<published>/_final``: a window is closed once a request, be it a
    late one, is received ``max_delay_hours`` or more after the window's end.
    """
    out = PublishedTable(published)
    closed = BatchTable(f"{published}/_final", HOURLY_SCHEMA)
    progress = BatchTable(f"{published}/_received", T.StructType([T.StructField("latest", T.TimestampType())]))
    closes = F.col("window_start") + F.expr(f"INTERVAL {max_delay_hours + 1} HOURS")

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with short_lived(batch, "hourly_updates") as changed:
            updates = changed.where("counted").select(*HOURLY_SCHEMA.fieldNames())
            current = out.read_version(spark, batch_id - 1, HOURLY_SCHEMA)
            keys = [current["district"].eqNullSafe(updates["district"]), current["window_start"] == updates["window_start"]]
            out.publish(current.join(updates, keys, "left_anti").unionByName(updates), batch_id)
            progress.write(changed.where("not counted").agg(F.max("latest").alias("latest")), batch_id)
        before = progress.read(spark, before=batch_id).agg(F.max("latest")).first()[0]
        now = progress.read(spark, before=batch_id + 1).agg(F.max("latest")).first()[0]
        newly = out.read_version(spark, batch_id, HOURLY_SCHEMA).where(closes <= F.lit(now))
        closed.write(newly if before is None else newly.where(closes > F.lit(before)), batch_id)

    counts = hourly_request_counts(stream, max_delay_hours)
    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint)
    spark = stream.sparkSession
    return out.read(spark) if out.latest_version(spark) is not None else spark.createDataFrame([], HOURLY_SCHEMA)


def closed_hourly_counts(spark: SparkSession, published: str) -> DataFrame:
    """The windows the hourly stream has closed, each emitted once."""
    return BatchTable(f"{published}/_final", HOURLY_SCHEMA).read(spark)
