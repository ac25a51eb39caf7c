"""Convert legacy ARC archives to WARC, and read WARC archives.

An ARC file starts with a version block that declares the fields of the record
headers after it: five in version 1, ten in version 2. Every record has one header
line and as many bytes of content as that line declares. Converted records get what
ARC lacks: an identifier derived from the record's place, an ISO timestamp, a record
type, and digests. Payloads that repeat an earlier record are written as revisits.

Archives are read whole, one file at a time in a task, so they should be of moderate
size; those written here are.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are always written out.
LEAST_REVISIT_BYTES = 100
_NAMES = uuid.UUID("6f1d0f3e-6f0e-4f6e-9f57-0a5f3f3b9f10")
RECORD = (
    "record_id string, uri string, ip string, date string, content_type string, content binary, "
    "head_bytes int, payload_bytes bigint, payload_digest string, block_digest string"
)


def unpacked(data: bytes) -> bytes:
    """The content of a gzip file of one or more members; other data as it is."""
    if data[:2] != b"\x1f\x8b":
        return data
    parts = []
    while data:
        member = zlib.decompressobj(31)
        parts += [member.decompress(data), member.flush()]
        data = member.unused_data
    return b"".join(parts)


def arc_records(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and content of each record, by the version block's field names.

    Header lines are split from the right, so a URL may hold spaces. Raises ValueError
    on a header that does not fit or a declared length beyond the end of the file.
    """
    at, fields = 0, []
    while at < len(data):
        if data[at : at + 1] in (b"\n", b"\r"):  # between records
            at += 1
            continue
        end = data.index(b"\n", at)
        line = data[at:end].decode("utf-8", "replace").rstrip("\r")
        names = fields or ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
        if line.startswith("filedesc://") and len(line.split(" ")) == 10:
            names = ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"]
        values = line.rsplit(" ", len(names) - 1)
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"no ARC record header at byte {at}: {line[:80]!r}")
        length = int(values[-1])
        content = data[end + 1 : end + 1 + length]
        if len(content) < length:
            raise ValueError(f"ARC record at byte {at} declares {length} bytes; {len(content)} are left")
        if line.startswith("filedesc://"):  # version line, then the names of the fields
            fields = content.decode("utf-8", "replace").splitlines()[1].split(" ")
        else:
            yield at, dict(zip(names, values)), content
        at = end + 1 + length


def _timestamp(date: str) -> str:
    """The 14 digits of an ARC date in ISO form; the epoch if they are no date."""
    try:
        return datetime.strptime(date[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def _head_size(content: bytes) -> int:
    """Bytes of the HTTP head with its empty line; 0 if the content is no HTTP response."""
    if not content.startswith(b"HTTP/"):
        return 0
    found = re.search(rb"\r?\n\r?\n", content)
    return found.end() if found else len(content)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all ARC files below ``path`` with what WARC asks for (columns of ``RECORD``)."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column("name").to_pylist(), batch.column("content")):
                rows, held = [], 0
                for offset, head, content in arc_records(unpacked(packed.as_py())):
                    start = _head_size(content)
                    rows.append((
                        f"<urn:uuid:{uuid.uuid5(_NAMES, f'{name}:{offset}')}>", head["URL"], head["IP-address"], _timestamp(head["Archive-date"]),
                        head["Content-type"], content, start, len(content) - start,
                        hashlib.sha256(content[start:]).hexdigest(), hashlib.sha256(content).hexdigest(),
                    ))
                    held += len(content)
                    if held > 4_000_000:
                        yield _batch(rows)
                        rows, held = [], 0
                if rows:
                    yield _batch(rows)

    files = spark.read.format("binaryFile").load(path)
    name = F.regexp_extract("path", "[^/]+$", 0).alias("name")
    return files.select(name, "content").mapInArrow(parse, RECORD)


_TYPES = [pa.string()] * 5 + [pa.binary(), pa.int32(), pa.int64(), pa.string(), pa.string()]
_COLUMNS = [field.split()[0] for field in RECORD.split(", ")]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_COLUMNS)


def with_revisits(records: DataFrame, first: Column, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Add ``refers_to`` and ``refers_uri``: the record with the same payload that comes first.

    Both are null for that record itself and for payloads below ``least_bytes``. ``first``
    orders the records; ties go to the smaller identifier. Only digests that occur more
    than once are looked up, and contents are not grouped.
    """
    large = records.where(F.col("payload_bytes") >= least_bytes)
    order = F.struct(first.isNull(), first, "record_id", "uri")
    originals = (
        large.groupBy("payload_digest").agg(F.min(order).alias("original"), F.count("*").alias("n")).where("n > 1")
        .select(F.col("payload_digest").alias("digest"), F.col("original.record_id").alias("refers_to"), F.col("original.uri").alias("refers_uri"))
    )
    same = (F.col("payload_digest") == F.col("digest")) & (F.col("payload_bytes") >= least_bytes) & (F.col("record_id") != F.col("refers_to"))
    return records.join(originals, same, "left").drop("digest")


def write_warc(records: DataFrame, path: str) -> None:
    """Write records (``RECORD`` and ``refers_to``, ``refers_uri``) as gzip WARC 1.1 files.

    Content with an HTTP head becomes a ``response``, other content a ``resource``, and a
    repeated payload a ``revisit`` that keeps only the head.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.col("head_bytes") > 0
    kind = F.when(revisit, "revisit").when(http, "response").otherwise("resource")
    body = F.when(revisit, F.substring("content", F.lit(1), F.col("head_bytes"))).otherwise(F.col("content"))

    def field(name: str, value: Column) -> Column:
        return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")

    head = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", kind), field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.col("uri")), field("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Block-Digest", F.when(~revisit, F.concat(F.lit("sha256:"), "block_digest"))),
        field("WARC-Refers-To", F.col("refers_to")), field("WARC-Refers-To-Target-URI", F.col("refers_uri")),
        field("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    lines = records.select(F.concat(head.cast("binary"), body).cast("string").alias("record"))
    # A record ends with two line breaks, which are the line separator of Spark's text
    # writer; it puts out the bytes of a string as they are.
    lines.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def warc_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, names in lower case, and content of each record by its declared length."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        head = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
        start, length = end + 4, int(head["content-length"])
        yield head, data[start : start + length]
        at = start + length + 4


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row a record: identifier, URI, date, type, payload size and digest, and what it revisits.

    The digest of a payload that is there is computed anew and must match its header;
    a revisit's is that of the payload it stands for.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in batch.column("content"):
                rows = []
                for head, content in warc_records(unpacked(packed.as_py())):
                    digest = head["warc-payload-digest"].partition(":")[2]
                    size = int(head["x-payload-length"])
                    if head["warc-type"] != "revisit":
                        payload = content[_head_size(content) :]
                        size = len(payload)
                        if hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload of record {head['warc-record-id']}")
                    rows.append((head["warc-record-id"], head.get("warc-target-uri"), head["warc-date"], head["warc-type"], size, digest,
                                 head.get("warc-refers-to"), head.get("warc-refers-to-target-uri")))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, pa.int64() if i == 4 else pa.string()) for i, c in enumerate(zip(*rows))],
                        names=["record_id", "uri", "date", "type", "payload_bytes", "payload_digest", "refers_to", "refers_uri"],
                    )

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, "record_id string, uri string, date string, type string, payload_bytes bigint, payload_digest string, refers_to string, refers_uri string"
    )


def convert_arc(spark: SparkSession, arc_path: str, warc_path: str, first: Column | None = None) -> None:
    """Convert all ARC files below ``arc_path``; of equal payloads the earliest stays a full record."""
    records = read_arc(spark, arc_path)
    write_warc(with_revisits(records, F.col("date") if first is None else first), warc_path)
