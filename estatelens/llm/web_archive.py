"""Crawled pages as WARC archives: writing them, reading records, assembling captures.

A capture of a page is three records that name each other: the request, the response (or
a revisit, where an equal payload is already stored) and metadata. ``assemble_captures``
joins them through their concurrent-to identifiers into one nested row per capture.

Archives are gzip files. Spark reads each as a stream of pieces between version marks; a
mark inside a payload cuts a record in two, so pieces are joined again until they hold as
many bytes as the record's head declares. No task ever holds a whole archive.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.key_filter import KeyFilter
from estatelens.llm.text import or_empty
from estatelens.session import cut_lineage

LEAST_SHARED_BYTES = 1000
VERSION_MARK = b"WARC/1."
BATCH_BYTES = 16_000_000
RECORDS = pa.schema({
    "record_id": pa.string(), "record_type": pa.string(), "concurrent_to": pa.list_(pa.string()), "refers_to": pa.string(),
    "target_uri": pa.string(), "captured_at": pa.string(), "http_head": pa.string(), "fields": pa.map_(pa.string(), pa.string()),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
})
RECORD_COLUMNS = (
    "record_id string, record_type string, concurrent_to array<string>, refers_to string, target_uri string, captured_at string, "
    "http_head string, fields map<string,string>, payload_bytes long, payload_digest string, payload binary"
)


def _record_id(*parts: Column) -> Column:
    """A URN that depends on nothing but ``parts``, so a task that runs again writes the same records."""
    digits = F.md5(F.to_json(F.array(*[part.cast("string") for part in parts]), {"ignoreNullFields": "false"}))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"), F.lit(">"))


def _record(record_type: str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """One record as text; headers without a value are left out."""
    lines = [F.lit(f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: "), record_id]
    for name, value in headers.items():
        lines.append(F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit("")))
    return F.concat(*lines, F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block)


def write_archives(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    least_shared_bytes: int = LEAST_SHARED_BYTES,
) -> None:
    """Write every page's request, response and metadata records as gzip WARC files below the new folder ``path``.

    Of pages with equal payloads of ``least_shared_bytes`` or more, the one with the
    largest id is stored as a response and the others as revisits of it. A null payload
    is stored as an empty one and a null URL as a record without target. The metadata
    record carries the id as the field ``id``, or no field for a null one. Rows that agree
    in id, URL and payload are one capture, delivered more than once. An empty table gives
    archives without records.
    """
    payload = or_empty(F.col(payload_col))
    # Line ends would break the headers; they have no place in a URL.
    url = F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    rows = pages.select(F.col(id_col).alias("id"), url.alias("url"), payload.alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    rows = rows.withColumn("capture", _record_id(F.col("id"), F.col("url"), F.col("digest")))
    shared = F.octet_length("payload") >= least_shared_bytes
    digests = cut_lineage(rows.where(shared).select("id", "capture", "digest"), "payload_digests")
    suspects, single = KeyFilter.of(digests, "digest", least_count=2).split(rows, "digest")
    # Written, so that Spark knows its size and can split a payload that a third of all pages share.
    first = cut_lineage(digests.groupBy("digest").agg(F.max(F.struct("id", "capture")).alias("first")), "first_captures")
    revisits = suspects.join(first, "digest", "left").withColumn(
        "refers_to", F.when(shared & (F.col("first.capture") != F.col("capture")), F.col("first.capture"))
    )
    captures = single.withColumn("refers_to", F.lit(None).cast("string")).unionByName(revisits.drop("first"))

    common = {"WARC-Date": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), "WARC-Target-URI": F.col("url")}
    address = F.regexp_extract(or_empty(F.col("url")), r"^[^:]*://([^/?#]*)([^#]*)", 2)
    host = F.regexp_extract(or_empty(F.col("url")), r"^[^:]*://([^/?#]*)", 1)
    request = F.concat(
        F.lit("GET "), F.when(address.startswith("/"), address).otherwise(F.concat(F.lit("/"), address)), F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")
    )
    http_head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n")
    )
    answered = common | {"WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")), "Content-Type": F.lit("application/http; msgtype=response")}
    revisited = answered | {
        "WARC-Refers-To": F.col("refers_to"), "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    }
    beside = common | {"WARC-Concurrent-To": F.col("capture")}
    records = F.array(
        _record("request", _record_id(F.lit("request"), F.col("capture")), beside | {"Content-Type": F.lit("application/http; msgtype=request")}, request),
        F.when(F.col("refers_to").isNull(), _record("response", F.col("capture"), answered, F.concat(http_head, F.col("payload"))))
        .otherwise(_record("revisit", F.col("capture"), revisited, http_head)),
        _record("metadata", _record_id(F.lit("metadata"), F.col("capture")), beside | {"Content-Type": F.lit("application/warc-fields")},
                F.coalesce(F.concat(F.lit("id: "), F.col("id").cast("string"), F.lit("\r\n")), F.lit(""))),
    )
    # Two line ends close every record.
    captures.select(F.explode(records)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _fields(head: bytes) -> list[tuple[str, str]]:
    pairs = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")]
    return [(name.strip().lower(), value.strip()) for name, colon, value in pairs if colon]


def _declared_size(data: bytes) -> int | None:
    """The size of the record that starts with ``data``, or None while its head is incomplete."""
    end = data.find(b"\r\n\r\n")
    return None if end < 0 else end + 4 + int(dict(_fields(data[:end])).get("content-length", 0))


def _parse(data: bytes) -> dict:
    """A record of ``RECORDS`` from its bytes after the version mark."""
    import hashlib

    end = data.find(b"\r\n\r\n")
    pairs = _fields(data[:end])
    head = dict(pairs)
    block = data[end + 4 : end + 4 + int(head.get("content-length", 0))]
    http_head, fields = None, []
    if head.get("content-type", "").startswith("application/http"):
        http_head, _, block = block.partition(b"\r\n\r\n")
    elif head.get("content-type", "").startswith("application/warc-fields"):
        fields = list(dict(_fields(block)).items())
    size, digest = len(block), hashlib.sha1(block).hexdigest()
    if head.get("warc-type") == "revisit":
        # The payload is stored elsewhere; what describes it is here.
        size = int(dict(_fields(http_head or b"")).get("content-length", 0))
        digest = head.get("warc-payload-digest", "").rpartition(":")[2]
    return {
        "record_id": head.get("warc-record-id"), "record_type": head.get("warc-type"), "refers_to": head.get("warc-refers-to"),
        "concurrent_to": [value for name, value in pairs if name == "warc-concurrent-to"],
        "target_uri": head.get("warc-target-uri"), "captured_at": head.get("warc-date"),
        "http_head": http_head and http_head.decode("utf-8", "replace"), "fields": fields,
        "payload_bytes": size, "payload_digest": digest, "payload": block,
    }


def _whole_records(pieces: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
    """The records of consecutive files, from ``file, text between two version marks``."""
    current, parts, missing = None, [], None
    for file, piece in pieces:
        if file != current:
            # What stands before a file's first mark is no record.
            current, parts = file, []
            missing = 0
            continue
        if missing == 0:
            parts = [piece]
        else:
            parts += [VERSION_MARK, piece]
        if missing:
            missing = max(0, missing - len(VERSION_MARK) - len(piece))
        else:
            data = b"".join(parts)
            size = _declared_size(data)
            parts = [data]
            missing = None if size is None else max(0, size - len(data))
        if missing == 0:
            yield b"".join(parts)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of all gzip archives (``*.gz``) below ``path``, with the columns of ``RECORD_COLUMNS``.

    ``http_head`` is the head of requests, responses and revisits, ``payload`` what
    follows it, and ``fields`` the named values of metadata. A revisit has the size and
    the digest of the payload that it refers to, but no payload. A record that the end of
    its file cuts off is left out.
    """
    text = spark.read.option("lineSep", VERSION_MARK.decode()).option("pathGlobFilter", "*.gz").option("recursiveFileLookup", True).text(path)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            (file, piece) for b in batches for file, piece in zip(b.column("file").to_pylist(), (v.as_py() for v in b.column("piece")))
        )
        rows, held = [], 0
        for data in _whole_records(pieces):
            rows.append(_parse(data))
            held += len(data)
            if held > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS)
                rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS)

    return text.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")).mapInArrow(parse, RECORD_COLUMNS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture, joined from its records through their concurrent-to identifiers.

    Returns the columns of the response or revisit with ``requests`` (their ids and heads)
    and ``metadata`` (all named values). Either record may name the other, and metadata may
    name the request instead of the response. Records delivered twice count once. Records
    that lead to no response or revisit are left out.

    ``records`` is read several times. Where payloads aren't needed, pass a written table
    without them.
    """
    is_answer = F.col("record_type").isin("response", "revisit")
    answers = records.where(is_answer).dropDuplicates(["record_id"])
    named = records.select("record_id", "record_type", F.explode("concurrent_to").alias("other"))
    links = named.select(F.col("record_id").alias("a"), F.col("other").alias("b"))
    links = cut_lineage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "concurrent_records")
    ids = records.where(is_answer).select(F.col("record_id").alias("capture")).distinct()
    near = links.join(ids, F.col("b") == F.col("capture")).select("a", "capture")
    far = links.join(near.select(F.col("a").alias("b"), "capture"), "b").select("a", "capture")
    owners = near.unionByName(far).distinct()
    beside = records.where(F.col("record_type").isin("request", "metadata")).select("record_id", "record_type", "http_head", "fields").dropDuplicates(["record_id"])
    members = beside.join(owners, F.col("record_id") == F.col("a")).groupBy("capture").agg(
        F.array_sort(F.collect_list(F.when(F.col("record_type") == "request", F.struct("record_id", "http_head")))).alias("requests"),
        F.array_distinct(F.flatten(F.array_sort(F.collect_list(F.map_entries("fields"))))).alias("metadata"),
    )
    empty = {"requests": F.array(), "metadata": F.array()}
    return answers.join(members, answers["record_id"] == F.col("capture"), "left").select(
        *[answers[c] for c in records.columns if c not in ("concurrent_to", "fields")],
        *[F.coalesce(F.col(name), none).alias(name) for name, none in empty.items()],
    )
