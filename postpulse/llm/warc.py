"""Web archives: write pages as WARC records and read archives back, also damaged ones.

Each record is a gzip member of its own, as is usual for WARC.  The reader
checks every record's structure and digest; after a failed check it searches
for the next member or version line that begins a sound record, goes on from
there, and reports the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
START = re.compile(re.escape(MEMBER) + b"|(?:(?<=\n)|^)" + re.escape(VERSION))
LINE = b"\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
PAGE_ID = "urn:page:"
FILE_ROWS = 2000
LARGE_MEMBER = 1 << 16

RECORD = (
    "record_id string, record_type string, refers_to string, target_uri string, "
    "payload binary, payload_bytes long, payload_digest string"
)
GAP = "first_byte long, last_byte long, reason string"


class Damaged(ValueError):
    """Bytes that are no sound record."""


class Record(NamedTuple):
    headers: dict[str, str]
    payload: bytes
    payload_bytes: int
    end: int


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def response_or_revisit(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = HTTP.format(len(payload)).encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_ID}{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + LINE + block + 2 * LINE


def write_pages(pages: DataFrame, path: str, least_bytes: int = 100) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as WARC files below ``path``.

    The payload is the html in UTF-8, empty if null.  Of equal payloads of at
    least ``least_bytes``, those of the smallest page id are responses and the
    others revisit it; smaller payloads are always responses.  Rows that repeat
    the smallest id with its payload are responses too, as a revisit names
    another page.  A null id is written as an empty one and is never the page
    that others revisit.  Other columns are not read.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    repeated = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 and first is not null")
        .select("digest", "first")
    )
    again = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    rows = rows.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", again.alias("refers_to"))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                columns = [c.to_pylist() for c in batch.slice(start, 200).columns]
                # The writer ends each row with a zero byte, which takes the place of the member's last one.
                members = [gzip_member(response_or_revisit(*row)) for row in zip(*columns, strict=True)]
                members = [m if m[-1] == 0 else m + gzip_member(b"") for m in members]
                yield pa.record_batch({"member": pa.array([m[:-1] for m in members], pa.binary())})

    packed = rows.mapInArrow(records, "member binary").select(F.col("member").cast("string"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_ROWS).text(path)


def parse_record(data: bytes, at: int) -> Record:
    """The record whose version line begins at ``at``; its block and digests are checked."""
    head = data.find(2 * LINE, at)
    if not data.startswith(VERSION, at) or head < 0:
        raise Damaged("no header")
    lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    begin, length = head + 4, headers.get("content-length", "")
    if not length.isascii() or not length.isdigit():
        raise Damaged("no length")
    end = begin + int(length)
    if data[end : end + 4] != 2 * LINE:
        raise Damaged("wrong length")
    block = data[begin:end]
    check_digest(headers.get("warc-block-digest"), block)
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(2 * LINE)
        size = len(payload)
        if headers.get("warc-type") == "revisit":
            told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
            size = int(told[1]) if told else size
    if headers.get("warc-type") != "revisit":
        check_digest(headers.get("warc-payload-digest"), payload)
    return Record(headers, payload, size, end + 4)


def check_digest(told: str | None, data: bytes) -> None:
    """Fail if a digest in hexadecimal SHA-256 is given and differs."""
    if told and told.startswith("sha256:") and told[7:].lower() != hashlib.sha256(data).hexdigest():
        raise Damaged("wrong digest")


def unpacked(data: bytes, at: int) -> tuple[bytes, int]:
    """What the gzip member at ``at`` holds, and where it ends."""
    reader, parts, step = zlib.decompressobj(31), [], LARGE_MEMBER
    try:
        while not reader.eof and at < len(data):
            parts.append(reader.decompress(data[at : at + step]))
            at += step
    except zlib.error:
        raise Damaged("broken member") from None
    if not reader.eof:
        raise Damaged("cut member")
    return b"".join(parts), min(at, len(data)) - len(reader.unused_data)


def salvage(data: bytes) -> Iterator[Record | tuple[int, int, str]]:
    """Sound records of an archive, and the gaps (first byte, end, reason) between them."""
    at, gap, reason = 0, -1, ""
    while at < len(data):
        try:
            if data.startswith(MEMBER, at):
                text, end = unpacked(data, at)
                found, place = [], 0
                while place < len(text):
                    found.append(parse_record(text, place))
                    place = found[-1].end
            else:
                found = [parse_record(data, at)]
                end = found[0].end
        except Damaged as why:
            if gap < 0:
                gap, reason = at, str(why)
            following = START.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap >= 0 and found:
            yield gap, at, reason
            gap = -1
        yield from found
        at = end
    if gap >= 0:
        yield gap, len(data), reason


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of all WARC files below ``path``, packed or plain.

    A row has either ``record`` or ``gap``, with the ``file`` it is in; a gap
    is a quarantined stretch of bytes and the check that failed at its start.
    An archive is read as a whole by one task, so files should be well below
    the memory of an executor.  No files or empty ones give no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema({"file": pa.string(), "record": record_type, "gap": gap_type})
        for batch in batches:
            for file, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    if isinstance(found, Record):
                        size += len(found.payload)
                        rows.append({"file": file, "record": fields(found), "gap": None})
                    else:
                        first, end, reason = found
                        rows.append({"file": file, "record": None, "gap": {"first_byte": first, "last_byte": end - 1, "reason": reason}})
                    if size > 1 << 22 or len(rows) >= 1000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    record_type = pa.struct(
        {
            **dict.fromkeys(("record_id", "record_type", "refers_to", "target_uri"), pa.string()),
            "payload": pa.binary(),
            "payload_bytes": pa.int64(),
            "payload_digest": pa.string(),
        }
    )
    gap_type = pa.struct({"first_byte": pa.int64(), "last_byte": pa.int64(), "reason": pa.string()})
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, f"file string, record struct<{as_fields(RECORD)}>, gap struct<{as_fields(GAP)}>")


def as_fields(columns: str) -> str:
    """``name type, ...`` as the fields of a struct type."""
    return ", ".join(": ".join(c.split()) for c in columns.split(","))


def fields(record: Record) -> dict:
    told = record.headers.get("warc-payload-digest", "")
    return {
        "record_id": record.headers.get("warc-record-id", "").strip("<>"),
        "record_type": record.headers.get("warc-type"),
        "refers_to": record.headers.get("warc-refers-to", "").strip("<>") or None,
        "target_uri": record.headers.get("warc-target-uri"),
        "payload": record.payload,
        "payload_bytes": record.payload_bytes,
        "payload_digest": told[7:] if told.startswith("sha256:") else hashlib.sha256(record.payload).hexdigest(),
    }


def page_of(record_id: Column | str) -> Column:
    """Page id in the id of a record that :func:`write_pages` wrote."""
    return F.nullif(F.replace(record_id, F.lit(PAGE_ID), F.lit("")), F.lit("")).cast("long")
