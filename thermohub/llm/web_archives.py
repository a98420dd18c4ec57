"""Converting legacy ARC archives to WARC, and reading WARC archives.

An ARC file opens with a version block whose last line names the fields of the header lines that
follow: version 1 has five fields, version 2 has ten. Each header ends in the length of its record.
The converter follows those lengths, so a payload may hold anything, and makes up what WARC asks for
beyond that: record identifiers, ISO timestamps, record types and digests.

Archive files are read whole, one at a time, and unpacked as a stream; keep them to the usual size
of archive shards. The converter writes no file larger than the ARC files one task reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermohub.llm.storage import stored

#: HTTP header with the integer id of a capture.
CAPTURE_ID = "x-capture-id"
#: Equal payloads from this size on are written once; the other captures revisit it.
REVISIT_BYTES = 1000
BATCH_BYTES = 8_000_000
ARC_SCHEMA = "url string, date string, capture_id long, http binary, payload binary, payload_bytes long, sha1 string"
WARC_SCHEMA = "record_id string, record_type string, url string, capture_id long, payload binary, payload_bytes long, sha1 string, refers_to long"


def unpacked(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def http_parts(block: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields, the header as it stands and the payload; a block without an HTTP header is all payload."""
    if not block.startswith(b"HTTP/"):
        return {}, b"", block
    head, mark, payload = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}, head + mark, payload


def own_id(fields: dict[str, str], *parts: object) -> int:
    """The capture's own id, or one made from where it comes from."""
    value = fields.get(CAPTURE_ID, "")
    if value.lstrip("-").isdigit():
        return int(value)
    return int.from_bytes(hashlib.sha1(repr(parts).encode()).digest()[:7])


def arc_captures(content: bytes, path: str) -> Iterator[tuple]:
    """The captures of one ARC file, in the order of ``ARC_SCHEMA``; the version block is not one."""
    archive, names, n = unpacked(content), ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"], 0
    while header := archive.readline():
        if not header.strip():
            continue
        values = header.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        record = dict(zip(names, values, strict=True))
        block = archive.read(int(record["Archive-length"]))
        if record["URL"].startswith("filedesc://"):
            names = block.decode("utf-8", "replace").strip().splitlines()[-1].split(" ")
            continue
        fields, head, payload = http_parts(block)
        capture = own_id(fields, path, n)
        yield record["URL"], record["Archive-date"], capture, head, payload, len(payload), hashlib.sha1(payload).hexdigest()
        n += 1


def warc_captures(content: bytes, path: str) -> Iterator[tuple]:
    """The response and revisit records of one WARC file, in the order of ``WARC_SCHEMA``.

    A response's length and digest are taken from its payload, a revisit's from its headers.
    """
    archive = unpacked(content)
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        record = {}
        while (line := archive.readline().decode("utf-8", "replace").rstrip("\r\n")):
            name, _, value = line.partition(":")
            record[name.strip().lower()] = value.strip()
        block = archive.read(int(record["content-length"]))
        kind = record["warc-type"]
        if kind not in ("response", "resource", "revisit"):
            continue
        fields, _, payload = http_parts(block)
        size, sha1, refers_to = len(payload), hashlib.sha1(payload).hexdigest(), None
        if kind == "revisit":
            size = int(record.get("payload-length", fields.get("content-length", 0)))
            sha1 = base64.b32decode(record["warc-payload-digest"].removeprefix("sha1:")).hex()
            refers_to = int(record["refers-to-capture"])
        identifier = record["warc-record-id"]
        yield identifier, kind, record.get("warc-target-uri"), own_id(fields, identifier), payload, size, sha1, refers_to


def _captures(spark: SparkSession, path: str, parse, schema: str, payloads: bool) -> DataFrame:
    """Parse each archive file in a task; without payloads, that column is null."""

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = arrow_schema.names
        at = columns.index("payload")

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(columns, row, strict=True)) for row in rows], arrow_schema)

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                rows, size = [], 0
                for row in parse(content.as_py(), name.as_py()):
                    size += len(row[at]) + 500
                    rows.append(row if payloads else (*row[:at], None, *row[at + 1 :]))
                    if size >= BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    arrow_schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, schema.split(","))])
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(parse_files, schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every capture in a folder of ARC files, packed or not."""
    return _captures(spark, path, arc_captures, ARC_SCHEMA, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every response, resource and revisit record in a folder of WARC files, packed or not."""
    return _captures(spark, path, warc_captures, WARC_SCHEMA, payloads)


def record_id(capture_id: Column) -> Column:
    """A stable record identifier: the same capture has the same one in every conversion."""
    digest = F.md5(F.concat(F.lit("capture:"), capture_id.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "$1-$2-5$3-a$4-$5"), F.lit(">"))


def warc_records(captures: DataFrame, repeated: DataFrame) -> DataFrame:
    """The captures as WARC records in text form, without the final line feed.

    ``repeated`` has sha1 and response_id: the capture that keeps each payload found more than once.
    """
    crlf = "\r\n"
    revisit = F.col("response_id").isNotNull() & (F.col("response_id") != F.col("capture_id"))
    block = F.concat(F.col("http"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    web = F.length("http") > 0
    date = F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").when(web, "response").otherwise("resource")),
        ("WARC-Record-ID", record_id(F.col("capture_id"))),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(revisit, record_id(F.col("response_id")))),
        ("Refers-To-Capture", F.when(revisit, F.col("response_id").cast("string"))),
        ("Payload-Length", F.when(revisit, F.col("payload_bytes").cast("string"))),
        ("Content-Type", F.when(web, "application/http; msgtype=response").otherwise("application/octet-stream")),
        ("Content-Length", F.length(block).cast("string")),
    ]
    head = F.concat_ws(crlf, F.lit("WARC/1.0"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    record = F.concat(head.cast("binary"), F.lit(crlf * 2).cast("binary"), block, F.lit("\r\n\r").cast("binary"))
    return captures.join(repeated, "sha1", "left").select(record.cast("string").alias("record"))


def base32(hex_digest: Column) -> Column:
    """A SHA-1 in base 32, as archives write it: five bits at a time."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    halves = F.transform(
        F.sequence(F.lit(1), F.lit(36), F.lit(5)),
        lambda at: F.lpad(F.conv(F.substring(hex_digest, at, F.lit(5)), 16, 32), 4, "0"),
    )
    return F.translate(F.concat_ws("", halves), "0123456789ABCDEFGHIJKLMNOPQRSTUV", alphabet)


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write every capture of the ARC files as a WARC record, into packed files in a new folder.

    Of captures with equal payloads of at least ``revisit_bytes``, the one with the largest id keeps
    the payload and the others become revisit records. Smaller and empty payloads are always kept.
    Captures without an id get one from the file and place they stand in.
    """
    repeated = (
        read_arc(spark, arc_path, payloads=False)
        .where(F.col("payload_bytes") >= revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("capture_id").alias("response_id"), F.count(F.lit(1)).alias("captures"))
        .where("captures > 1")
        .select("sha1", "response_id")
    )
    records = warc_records(read_arc(spark, arc_path), stored(repeated, "repeated-payloads"))
    records.write.option("lineSep", "\n").option("compression", "gzip").text(warc_path)
