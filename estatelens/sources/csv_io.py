"""CSV exchange: the clean table as a headed CSV folder, and the raw CSV export.

Dialect: UTF-8, a header row, fields holding commas, quotes or line breaks quoted with
doubled inner quotes, nulls as empty unquoted fields. A file whose records may span lines
is read whole, with ``multiLine``, so part files are written in bounded size.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.raw import null_tokens
from estatelens.schemas import CLEAN_SCHEMA, EXPORT_HEADERS, RAW_TEXT_COLUMNS, RENAME_MAP, ROW_ID_HEADERS

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "encoding": "UTF-8"}
# Spark trims values on write by default; text must be kept exactly as it is.
WRITE_OPTIONS = {
    **CSV_OPTIONS, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxRecordsPerFile": "500000",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
BYTE_ORDER_MARK = "\ufeff"


def write_clean_csv(df: DataFrame, path: str) -> None:
    """Write a clean listing table as a CSV folder with a header and no index column."""
    df.select(*CLEAN_SCHEMA.fieldNames()).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean listing CSV folder with the declared clean schema."""
    return spark.read.schema(CLEAN_SCHEMA).options(**READ_OPTIONS).csv(path)


def _files_by_header(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The files of an export by the column names in their first line and whether records may span lines.

    A quoted field holds its quotes in pairs, so a record that goes on after a line break
    leaves an odd number of quotes on a line.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.substring_index("value", "\r", 1).alias("line"), "value",
    )
    inner_return = ~F.instr("value", "\r").isin(0, F.length("value"))
    first = lines.groupBy("file").agg(
        F.min(F.struct("block", "place", "line")).alias("first"),
        F.bool_or(inner_return | (F.regexp_count("value", F.lit('"')) % 2 == 1)).alias("spans_lines"),
    )
    files: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for row in first.select("file", "first.line", "spans_lines").collect():  # one row per file
        header = next(csv.reader([row["line"].removeprefix(BYTE_ORDER_MARK)]))
        files.setdefault((tuple(header), row["spans_lines"]), []).append(row["file"])
    return files


def _export_columns(header: Sequence[str]) -> dict[str, str]:
    """Table column by header name; a header without all ten content columns is rejected."""
    known = {name: name for name in [*RAW_TEXT_COLUMNS, "ingested_at"]} | {name: "row_id" for name in ROW_ID_HEADERS} | EXPORT_HEADERS
    found = {known[name]: name for name in header if name in known}
    if missing := [c for c in RENAME_MAP if c not in found]:
        raise ValueError(f"raw export header lacks content columns: {missing}")
    return found


def read_raw_csv(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Read a raw export CSV (Vietnamese headers, any column order) into the raw table.

    Columns are matched by each file's own header; the twelve export text columns are read
    as text exactly as written, and empty fields and missing-value tokens become null. A
    file whose header lacks any of the ten content columns is rejected. Without an index
    column ``row_id`` is a hash of the ten content values, so equal listings share it
    whatever the file or run. Files without line breaks inside fields are split over many
    tasks, the others are read whole; ``multi_line`` says which they are instead of finding out.
    """
    parts = []
    for (header, spans_lines), files in sorted(_files_by_header(spark, path).items()):
        options = READ_OPTIONS | {"multiLine": str(spans_lines if multi_line is None else multi_line).lower()}
        found = _export_columns(header)
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        text = spark.read.schema(schema).options(**options, enforceSchema="true").csv(files)

        def column(name: str, dtype: str) -> Column:
            source = F.col(f"c{header.index(found[name])}") if name in found else F.lit(None)
            return source.cast(dtype).alias(name)

        raw = null_tokens(text.select(*[column(c, "string") for c in RAW_TEXT_COLUMNS], column("ingested_at", "timestamp"), column("row_id", "bigint")))
        if "row_id" not in found:
            raw = raw.withColumn("row_id", F.xxhash64(F.to_json(F.struct(*RENAME_MAP))))
        parts.append(raw.select("row_id", *RAW_TEXT_COLUMNS, "ingested_at"))
    return reduce(DataFrame.unionByName, parts)


def read_untyped_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a clean listing CSV by header name, with types found from the data.

    It may lack ``listing_id``, which then is a hash of the listing's content, so equal
    listings share it. Text in a numeric column raises an error.
    """
    found = spark.read.options(**READ_OPTIONS, inferSchema="true").csv(path)
    fields = [f for f in CLEAN_SCHEMA.fields if f.name != "listing_id"]
    if missing := [f.name for f in fields if f.name not in found.columns]:
        raise ValueError(f"clean listings lack columns: {missing}")
    for f in fields:
        if isinstance(f.dataType, T.NumericType) and not isinstance(found.schema[f.name].dataType, T.NumericType):
            raise ValueError(f"{f.name} holds text that is not a number")
    # Spark reads the texts NaN and Infinity as numbers.
    numbers = [f.name for f in fields if isinstance(found.schema[f.name].dataType, T.DoubleType)]
    if numbers:
        endless = found.agg(*[F.count_if(F.isnan(c) | (F.abs(c) == float("inf"))).alias(c) for c in numbers]).first().asDict()
        if broken := [c for c, n in endless.items() if n]:
            raise ValueError(f"{', '.join(broken)} holds text that is not a number")
    typed = found.select(*[F.col(f.name).cast(f.dataType) for f in fields], *[c for c in found.columns if c == "listing_id"])
    if "listing_id" not in found.columns:
        typed = typed.withColumn("listing_id", F.xxhash64(F.to_json(F.struct(*[f.name for f in fields]))))
    return typed.select(*CLEAN_SCHEMA.fieldNames())


def write_clean_listings(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a clean listing table as Parquet (the default between jobs) or headed CSV."""
    if fmt == "csv":
        write_clean_csv(df, path)
    elif fmt == "parquet":
        df.select(*CLEAN_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
