"""Session-level helpers: where to put intermediate tables, and how to read inputs."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Stage tables that this process has written, by the job that will remove them; the last job is the innermost.
_stage_tables: list[list[str]] = [[]]


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables, model bundles and streaming state go below it, so they survive
    the loss of any executor. On a cluster the setting is required, since a
    machine-local folder would not be visible to other executors; a local-mode session
    without it gets a fresh temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        # A single-machine session (tests, a laptop): every task runs on this host.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="estatelens-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the session's checkpoint folder the RDD checkpoint folder too."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder path below the shared root, for one run of a job."""
    return "/".join([shared_root(spark), "estatelens", *parts, uuid.uuid4().hex])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stage_path(spark: SparkSession, name: str) -> str:
    """A new path for files that only later steps of the same job read.

    What is written there lasts until the surrounding ``stage_tables_removed`` block ends,
    or else the process.
    """
    path = fresh_path(spark, "stages", name)
    _stage_tables[-1].append(path)
    return path


def cut_lineage(df: DataFrame, name: str = "stage", **options: str) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder and read it back.

    One pass writes the table (``checkpoint()`` would compute the plan twice, once to
    count and once to save); later jobs scan the written files, so a lost executor
    re-reads them instead of recomputing the whole upstream plan. The table lasts as long
    as any path of ``stage_path``. ``options`` are those of the Parquet writer.
    """
    path = stage_path(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def short_lived(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a table like that of ``cut_lineage``, removed when the block ends."""
    path = stage_path(df.sparkSession, name)
    df.write.parquet(path)
    try:
        yield df.sparkSession.read.parquet(path)
    finally:
        _remove(df.sparkSession, [path])


def _remove(spark: SparkSession, paths: list[str]) -> None:
    """Delete folders that this process has made."""
    jvm = spark.sparkContext._jvm
    for path in paths:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    paths.clear()


@contextmanager
def stage_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the stage tables written inside the block when it ends.

    For jobs that write their results: what they return must not read a stage table.
    """
    _stage_tables.append([])
    try:
        yield
    finally:
        _remove(spark, _stage_tables.pop())


@atexit.register
def _remove_remaining() -> None:
    spark = SparkSession.getActiveSession()
    if spark is not None and not spark.sparkContext._jsc.sc().isStopped():
        _remove(spark, _stage_tables[0])


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the names, sizes and modification times of the files under ``path``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    found = files.agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("files")
    ).first()
    return f"{found['n']}-{(found['files'] or 0) % 2**64:016x}"
