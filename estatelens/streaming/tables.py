"""Tables written by micro-batches: per-batch folders and versioned publications."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def read_if_started(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or None if nothing was ever written there; other faults raise."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class BatchTable:
    """A table whose rows are written one micro-batch at a time.

    Batch ``n`` lands in ``<path>/batch_id=n``; writing batch ``n`` again replaces that
    folder, which makes a replayed batch harmless. Readers see the union of batches.
    """

    FOLDERS = (T.StructField("batch_id", T.LongType()),)

    def __init__(self, path: str, schema: T.StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows, or those of batches before ``before``; a missing table raises once batches precede."""
        return self._read_folders(spark, before).select(*self.schema.fieldNames())

    def _read_folders(self, spark: SparkSession, before: int | None) -> DataFrame:
        """The rows with the columns that name their folders."""
        full = T.StructType([*self.schema.fields, *self.FOLDERS])
        df = read_if_started(spark, self.path, full)
        if df is None:
            if before:
                raise FileNotFoundError(f"the batches before {before} are missing at {self.path}")
            return spark.createDataFrame([], full)
        return df if before is None else df.where(F.col("batch_id") < before)


class KeyedBatchTable(BatchTable):
    """A batch table that tells which keys earlier batches have written.

    A hash of the key deals the rows of each batch to ``parts`` folders, so a batch reads
    only the folders that its own keys fall into. ``parts`` must stay the same for as long
    as the table is written to. Two hashes are stored with each row, 128 bits together, and
    keys are compared by them, so that long texts are neither read again nor sorted.
    """

    HASHES = ("key_hash_1", "key_hash_2")
    FOLDERS = (
        *BatchTable.FOLDERS, T.StructField("key_part", T.IntegerType()), *[T.StructField(h, T.LongType()) for h in HASHES]
    )

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str], parts: int = 32):
        super().__init__(path, schema)
        self.keys = list(keys)
        # A hash skips nulls, so it also takes in which keys are null.
        content = [*self.keys, *[F.isnull(k) for k in self.keys]]
        self.hashes = {h: F.xxhash64(F.lit(h), *content) for h in self.HASHES}
        self.part = F.pmod(F.xxhash64(*self.keys), F.lit(parts)).cast("int")

    def write(self, df: DataFrame, batch_id: int) -> None:
        dealt = df.select(*self.schema.fieldNames(), self.part.alias("key_part")).withColumns(self.hashes).repartition("key_part")
        # The whole batch is replaced, whatever the session says of partitions.
        writer = dealt.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("key_part")
        writer.parquet(f"{self.path}/batch_id={batch_id}")

    def unwritten(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """The ``rows`` whose key no batch before ``batch_id`` has; null keys are equal."""
        parts = [r[0] for r in rows.select(self.part).distinct().collect()]  # one number per folder at most
        written = self._read_folders(rows.sparkSession, batch_id).where(F.col("key_part").isin(parts))
        hashed = F.col(self.HASHES[0]).isNotNull()
        # Earlier versions of the table stored no hashes.
        unhashed = written.where(~hashed).withColumns(self.hashes)
        known = written.where(hashed).select(*self.HASHES).unionByName(unhashed.select(*self.HASHES))
        return rows.withColumns(self.hashes).join(known, list(self.HASHES), "left_anti").select(*rows.columns)


class PublishedTable:
    """Whole-table results published as numbered versions.

    A version is written to its own folder first; only then is its number appended to
    the log, so readers, who take the highest logged version, never see a partial table.
    """

    LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType())])

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def publish(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v{version}")
        self._log(df.sparkSession, version)

    def publish_together(self, tables: Mapping[str, DataFrame], version: int) -> None:
        """Publish several tables as one version, so that readers always see them in step."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.path}/v{version}/{name}")
        self._log(next(iter(tables.values())).sparkSession, version)

    def _log(self, spark: SparkSession, version: int) -> None:
        spark.createDataFrame([(version,)], self.LOG_SCHEMA).write.mode("append").parquet(f"{self.path}/_log")

    def latest_version(self, spark: SparkSession) -> int | None:
        log = read_if_started(spark, f"{self.path}/_log", self.LOG_SCHEMA)
        return None if log is None else log.agg(F.max("version")).first()[0]

    def read(self, spark: SparkSession, name: str | None = None) -> DataFrame:
        """The latest version, or its table ``name`` where several were published together."""
        version = self.latest_version(spark)
        if version is None:
            raise FileNotFoundError(f"nothing published at {self.path}")
        return spark.read.parquet("/".join([f"{self.path}/v{version}", *([name] if name else [])]))

    def read_version(self, spark: SparkSession, version: int, schema: T.StructType) -> DataFrame:
        """A given version, which must exist; before version 0 the table is empty."""
        if version < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.path}/v{version}")


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Start a stream writer, process everything available, and stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
