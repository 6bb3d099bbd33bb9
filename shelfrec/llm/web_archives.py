"""Conversion of legacy ARC web archives to WARC.

An ARC file starts with a ``filedesc`` record whose body names the version of the
format and so the fields of every record's header line. Records follow each other
by their declared lengths. They become WARC records with identifiers, timestamps,
types and payload digests made from what the old header and the stored HTTP
response say. A payload that has been stored before becomes a revisit.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrec.llm.binary_files import read_files, write_files
from shelfrec.session import ship_package

# Fields of the header line by version.
ARC_FIELDS = {
    "1": "url ip date mime length".split(),
    "2": "url ip date mime status checksum location offset filename length".split(),
}
RECORD_END = "\r\n\r\n"
GZIP_START = b"\x1f\x8b"
# A member ends with its length, lowest byte first; below 16 MB the last byte is zero,
# which the writer puts behind each row.
MEMBER_BYTES, MEMBER_END = (1 << 24) - 1, "\0"
BATCH_BYTES = 1 << 23
ARC_SCHEMA = (
    "url string, ip string, date string, mime string, http string, payload binary, payload_bytes long, "
    "payload_digest string, record_uuid string"
)
WARC_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "refers_to string, payload_bytes long, http string, payload binary"
)


def expanded(content: bytes) -> bytes:
    """The content of a file, gzip members expanded."""
    if not content.startswith(GZIP_START):
        return content
    with gzip.open(io.BytesIO(content)) as file:
        return file.read()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_arc(content: bytes) -> Iterator[dict[str, object]]:
    """The records of an ARC file after its description, in order.

    Raises ValueError where a header line or declared length doesn't fit the file,
    as everything after it would be misread.
    """
    at, fields = 0, ARC_FIELDS["1"]
    while at < len(content):
        if content[at : at + 1] in b"\r\n":
            at += 1
            continue
        line_end = content.find(b"\n", at)
        # only the URL may hold spaces, so the fields are counted from the end
        values = content[at:line_end].decode("utf-8", "replace").strip().split(" ")
        described = values[0].startswith("filedesc://")
        names = ARC_FIELDS["1"] if described and len(values) < len(ARC_FIELDS["2"]) else fields
        if described and len(values) >= len(ARC_FIELDS["2"]):
            names = ARC_FIELDS["2"]
        if line_end < 0 or len(values) < len(names) or not values[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {at}")
        extra = len(values) - len(names)
        header = dict(zip(names, [" ".join(values[: extra + 1]), *values[extra + 1 :]], strict=True))
        begin, end = line_end + 1, line_end + 1 + int(header["length"])
        if end > len(content):
            raise ValueError(f"the ARC record at byte {at} is longer than the file")
        body, place, at = content[begin:end], at, end
        if described:
            version = body.decode("ascii", "replace").split(" ")[0]
            if version not in ARC_FIELDS:
                raise ValueError(f"unknown ARC version {version!r}")
            fields = ARC_FIELDS[version]
            continue
        http, payload = "", body
        if body.startswith(b"HTTP/") and (cut := body.find(b"\r\n\r\n")) >= 0:
            http, payload = body[: cut + 4].decode("latin-1"), body[cut + 4 :]
        name = f"{header['url']} {header['date']} {place} {http}"
        yield {
            **{key: header[key] for key in ("url", "ip", "date", "mime")}, "http": http, "payload": payload,
            "payload_bytes": len(payload), "payload_digest": payload_digest(payload),
            "record_uuid": str(uuid.uuid5(uuid.NAMESPACE_URL, name)),
        }


def parse_warc(content: bytes) -> Iterator[dict[str, object]]:
    """The records of a WARC file, in order."""
    at = 0
    while at < len(content):
        cut = content.find(b"\r\n\r\n", at)
        if not content.startswith(b"WARC/", at) or cut < 0:
            raise ValueError(f"no WARC record at byte {at}")
        lines = content[at:cut].decode().split("\r\n")[1:]
        header = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        begin, end = cut + 4, cut + 4 + int(header["content-length"])
        block, at = content[begin:end], end + len(RECORD_END)
        http_end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
        yield {
            "record_id": header["warc-record-id"], "record_type": header["warc-type"],
            "target_uri": header.get("warc-target-uri"), "date": header.get("warc-date"),
            "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "refers_to": header.get("warc-refers-to"), "http": block[:http_end].decode("latin-1"),
            "payload_bytes": int(header.get("x-payload-length", end - begin - http_end)), "payload": block[http_end:],
        }


def _batches(records: Iterator[dict[str, object]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for record in records:
        rows.append(record)
        size += len(record["payload"])
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def _arc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            yield from _batches(parse_arc(expanded(content.as_py())), _arrow_schema(ARC_SCHEMA))


def _warc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            yield from _batches(parse_warc(expanded(content.as_py())), _arrow_schema(WARC_SCHEMA))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files below ``path``, plain or gzipped."""
    ship_package(spark)
    return read_files(spark, path).select("content").mapInArrow(_arc_records, ARC_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files below ``path``, plain or gzipped.

    ``payload_bytes`` is the length of the full payload, also for a revisit, which
    doesn't hold it.
    """
    ship_package(spark)
    return read_files(spark, path).select("content").mapInArrow(_warc_records, WARC_SCHEMA)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without MEMBER_END, or several for a very long one."""
    for batch in batches:
        for content in batch["content"]:
            record = memoryview(content.as_buffer())
            parts = [gzip.compress(record[i : i + MEMBER_BYTES], 6, mtime=0) for i in range(0, len(record), MEMBER_BYTES)]
            yield pa.record_batch([pa.array([b"".join(parts).removesuffix(MEMBER_END.encode())], pa.binary())], ["content"])


def _urn(record_uuid: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), record_uuid, F.lit(">"))


def write_warc(records: DataFrame, path: str, order: str, min_revisit_bytes: int = 0) -> None:
    """Write records as read by ``read_arc`` to WARC files below ``path``, each gzipped by itself.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with
    the smallest value in column ``order`` keeps the payload as a response; ties go
    to the smallest record id. The others become revisits that refer to it.
    """
    long_enough = F.col("payload_bytes") >= min_revisit_bytes
    firsts = records.where(long_enough).groupBy("payload_digest").agg(
        F.min(F.struct(F.col(order).isNull().alias("last"), F.col(order).alias("order"), "record_uuid")).alias("first")
    ).select("payload_digest", F.col("first.record_uuid").alias("first_uuid"))
    marked = records.join(firsts, "payload_digest", "left")
    revisit = long_enough & (F.col("first_uuid") != F.col("record_uuid"))
    digits = F.rpad("date", 14, "0")
    date = F.regexp_replace(digits, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    block = F.concat("http", F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string")))
    http = F.col("http") != ""
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), _urn(F.col("record_uuid"))),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-IP-Address: "), F.col("ip")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _urn(F.col("first_uuid")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string"))),
        F.concat(F.lit("Content-Type: "), F.when(http, "application/http; msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    ]
    contents = marked.select(
        F.concat(F.concat_ws("\r\n", *lines), F.lit(RECORD_END), block, F.lit(RECORD_END)).cast("binary").alias("content")
    )
    write_files(contents.mapInArrow(_members, "content binary"), path, separator=MEMBER_END, one_per_row=False)
