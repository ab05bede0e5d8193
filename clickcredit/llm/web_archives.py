"""Convert legacy ARC web archives to WARC, and read WARC archives.

An ARC file opens with a version block that names the fields of all later header
lines; versions 1 and 2 have different ones. A record is such a line and as many
bytes as its last field declares. WARC needs more than ARC tells, so identifiers
are derived from a record's place in its file, timestamps from the archive date,
types from the content, and digests from the bytes.

Equal payloads are kept once: the latest capture is a ``response``, the others are
``revisit`` records that refer to it and keep their own HTTP headers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.store import saved

PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_RECORDS = (
    "record_id string, date string, uri string, ip string, kind string, head binary, payload binary, digest string"
)
_CHUNK = 4 << 20


def _unpacked(content: bytes) -> bytes:
    """Bytes of a file that may be gzipped, as a whole or record by record."""
    if content[:2] != b"\x1f\x8b":
        return content
    parts = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        parts.append(member.decompress(content))
        content = member.unused_data
    return b"".join(parts)


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and body of each record of an ARC file, without the version block.

    A declared length that runs past the end of the file gives what is there.
    Lines between records that are no header are skipped.
    """
    content, at = _unpacked(content), 0
    names = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while at < len(content):
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        # The address may hold spaces; the fields after it don't.
        values = content[at:end].decode("utf-8", "replace").rsplit(" ", len(names) - 1)
        start_block = values[0].startswith("filedesc:")
        if start_block:
            values = content[at:end].decode("utf-8", "replace").split(" ")
        if len(values) < 2 or not values[-1].isdigit() or not (start_block or len(values) == len(names)):
            at = end + 1
            continue
        body = content[end + 1 : end + 1 + int(values[-1])]
        if start_block:
            lines = body.decode("utf-8", "replace").split("\n")
            names = lines[1].split(" ") if len(lines) > 1 and lines[1] else names
        else:
            yield at, dict(zip(names, values, strict=True)), body
        at = end + 1 + len(body)


_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def _split_http(body: bytes) -> tuple[bytes, bytes]:
    """The header lines with the first blank line, however lines end, and what follows."""
    gap = _BLANK_LINE.search(body)
    return (body[: gap.end()], body[gap.end() :]) if gap else (b"", body)


def _parse_arc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(name, pa.binary() if name in ("head", "payload") else pa.string()) for name in _names(_RECORDS)])
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows, size = [], 0
            for at, fields, body in arc_records(content.as_py()):
                http = body[:5] == b"HTTP/"
                head, payload = _split_http(body) if http else (b"", body)
                stamp = fields["Archive-date"].ljust(14, "0")
                date = "{}-{}-{}T{}:{}:{}Z".format(stamp[:-10], stamp[-10:-8], stamp[-8:-6], stamp[-6:-4], stamp[-4:-2], stamp[-2:])
                record = uuid.uuid5(uuid.NAMESPACE_URL, f"{path.rsplit('/', 1)[-1]}#{at}")
                kind = "http" if http else fields["Content-type"]
                rows.append((f"<urn:uuid:{record}>", date, fields["URL"], fields["IP-address"], kind, head, payload, digest(payload)))
                size += len(body)
                if size > _CHUNK:
                    yield _batch(rows, schema)
                    rows, size = [], 0
            yield _batch(rows, schema)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _warc_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    # The writer adds the last line feed.
    return f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r"


def _write_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            http, revisit = row["kind"] == "http", row["original_id"] is not None
            headers = {
                "WARC-Type": "revisit" if revisit else "response" if http else "resource",
                "WARC-Record-ID": row["record_id"],
                "WARC-Date": row["date"],
                "WARC-Target-URI": row["uri"],
                "WARC-IP-Address": row["ip"],
                "WARC-Payload-Digest": f"sha1:{row['digest']}",
                "Content-Type": "application/http; msgtype=response" if http else row["kind"],
            }
            block = row["head"] + (b"" if revisit else row["payload"])
            headers["WARC-Block-Digest"] = f"sha1:{digest(block)}"
            if revisit:
                headers |= {"WARC-Refers-To": row["original_id"], "WARC-Profile": PROFILE}
                headers["X-Payload-Length"] = str(len(row["payload"]))
            out.append(_warc_record(headers, block))
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])


def convert(spark: SparkSession, arc_folder: str, warc_folder: str) -> None:
    """Write the records of all ARC files in a folder as gzipped WARC files to a new folder.

    A task reads an archive file whole, so files should be of the usual hundred
    megabytes at most. Of captures with equal dates the larger identifier is kept.
    """
    files = spark.read.format("binaryFile").load(arc_folder).select("path", "content")
    records = files.mapInArrow(_parse_arc, _RECORDS)
    captures = records.select("digest", F.struct("date", "record_id").alias("capture"))
    latest = captures.groupBy("digest").agg(F.max("capture").alias("last"), F.count(F.lit(1)).alias("times")).where("times > 1")
    # Only payloads that occur again are stored here. If they are few, Spark sees so from the table's size and
    # leaves the records with their payloads where they are.
    latest = saved(latest.select("digest", F.col("last.record_id").alias("last_id")), "web_archives/repeated")
    records = records.join(latest, "digest", "left")
    records = records.withColumn("original_id", F.when(F.col("last_id") != F.col("record_id"), F.col("last_id"))).drop("last_id")
    text = records.mapInArrow(_write_warc, "record binary").select(F.col("record").cast("string").alias("value"))
    text.write.option("compression", "gzip").option("lineSep", "\n").text(warc_folder)


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a WARC file."""
    content, at = _unpacked(content), 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(headers["Content-Length"])
        yield headers, content[end + 4 : at]


_READ = (
    "record_id string, record_type string, uri string, date string, refers_to string, http_head string, "
    "payload binary, payload_bytes long, payload_digest string"
)


def _read_warc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in _names(_READ)])
    for batch in batches:
        for content in batch["content"]:
            rows, size = [], 0
            for headers, block in warc_records(content.as_py()):
                kind = headers["WARC-Type"]
                head, payload = _split_http(block) if "http" in headers["Content-Type"] else (b"", block)
                revisit = kind == "revisit"
                rows.append((
                    headers["WARC-Record-ID"], kind, headers["WARC-Target-URI"], headers["WARC-Date"], headers.get("WARC-Refers-To"),
                    head.decode("utf-8", "replace"), None if revisit else payload,
                    int(headers["X-Payload-Length"]) if revisit else len(payload),
                    headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest(payload),
                ))
                size += len(block)
                if size > _CHUNK:
                    yield _batch(rows, schema)
                    rows, size = [], 0
            yield _batch(rows, schema)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in a folder; a revisit has no payload, but its length and digest."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_read_warc, _READ)
