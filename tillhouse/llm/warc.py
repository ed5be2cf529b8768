"""Read and write web archives in the WARC 1.1 format, with one row per record."""

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    inline,
    lit,
    lpad,
    map_entries,
    md5,
    regexp_replace,
    struct,
    substring,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.files import read_files, write_files
from tillhouse.llm.rows import left_join_lookup, deduplicate_by_id

# Maps column names to standard WARC header field names.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_CONCURRENT_TO = "WARC-Concurrent-To"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD = pa.schema(
    {
        **dict.fromkeys(FIELDS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
    }
)

_CONTENT_TYPES = ("response", "resource")
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")
_BATCH_BYTES = 4 << 20


def build_capture_records(
    captures: DataFrame, *, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build a request, response and metadata record for each capture, linked by ``WARC-Concurrent-To``.

    Expects ``capture_id``, ``url``, ``date`` (in WARC format), ``request_head`` and ``response_head`` (HTTP start
    line and headers), ``payload`` (binary) and ``metadata`` (a map of strings). Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the capture with the largest ID gets the response record, and the others
    get a revisit record that refers to it and has no payload. Record IDs are derived from the capture ID, so they
    are stable across reruns.

    A null payload, head or metadata defaults to empty, a null date to the Unix epoch and a null URL to
    ``about:blank``. Rows with a null ID are dropped, and for duplicate IDs the row whose payload sorts highest is
    kept. Other columns are ignored, and empty input produces no records.
    """
    value_columns = ["payload", "url", "date", "request_head", "response_head"]
    captures = deduplicate_by_id(
        captures.select("capture_id", *value_columns, "metadata"),
        "capture_id",
        value_columns,
    )
    captures = captures.withColumn("payload", coalesce("payload", lit(b""))).withColumn(
        "sha1", F.sha1("payload")
    )
    by_payload = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "sha1"
    )
    originals = by_payload.agg(
        F.max("capture_id").alias("original"), count("*").alias("copies")
    )
    captures = left_join_lookup(
        captures, originals.where(col("copies") > 1).drop("copies"), "sha1"
    )

    is_revisit = col("original") != col("capture_id")
    response_id = _build_record_id("response", "capture_id")
    lines = transform(
        map_entries("metadata"),
        lambda field: concat(_format_field_line(field), lit("\r\n")),
    )
    request = _build_record_struct(
        record_type=lit("request"),
        record_id=_build_record_id("request", "capture_id"),
        concurrent_to=array(response_id),
        content_type=lit("application/http;msgtype=request"),
        http_head=coalesce("request_head", lit("")),
    )
    response = _build_record_struct(
        record_type=when(is_revisit, "revisit").otherwise("response"),
        record_id=response_id,
        refers_to=when(is_revisit, _build_record_id("response", "original")),
        profile=when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        payload_digest=concat(lit("sha1:"), _hex_to_base32("sha1")),
        content_type=lit("application/http;msgtype=response"),
        http_head=coalesce("response_head", lit("")),
        payload=when(is_revisit, None).otherwise(col("payload")),
    )
    metadata = _build_record_struct(
        record_type=lit("metadata"),
        record_id=_build_record_id("metadata", "capture_id"),
        concurrent_to=array(response_id),
        content_type=lit("application/warc-fields"),
        payload=array_join(lines, "").cast("binary"),
    )
    captures = captures.fillna({"url": "about:blank", "date": "1970-01-01T00:00:00Z"})
    return captures.select("url", "date", inline(array(request, response, metadata)))


def _build_record_struct(**values: Column) -> Column:
    fields = [
        field
        for field in from_arrow_schema(RECORD)
        if field.name not in ("url", "date", "payload_bytes")
    ]
    return struct(
        *(
            values.get(field.name, lit(None)).cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def _build_record_id(record_type: str, id_column: str) -> Column:
    """Build a deterministic record ID formatted as a name-based (version 3) UUID."""
    digest = md5(concat_ws(" ", lit(record_type), id_column))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_field_line(field: Column) -> Column:
    return translate(concat_ws(": ", field.key, field.value), "\r\n", "  ")


def _hex_to_base32(sha1: str) -> Column:
    """Convert a hex SHA-1 digest to RFC 4648 base32, encoding each group of ten hex digits as eight characters."""
    groups = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    )
    return translate(
        concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def write_warc(records: DataFrame, output_dir: str, *, level: int = 4) -> None:
    """Write one archive per partition to the new directory ``output_dir``, with one gzip member per record.

    Null fields are omitted, and line breaks in a field are percent-encoded. ``files.read_manifest`` lists the archives.
    """

    def write_partition(batches: Iterator[pa.RecordBatch], file: BinaryIO) -> int:
        record_count = 0
        for batch in batches:
            record_count += len(batch)
            for start in range(0, len(batch), 512):
                for record in batch.slice(start, 512).to_pylist():
                    file.write(gzip.compress(format_record(record), level, mtime=0))
        return record_count

    write_files(
        records.select(*FIELDS, "concurrent_to", "http_head", "payload"),
        output_dir,
        ".warc.gz",
        write_partition,
    )


def format_record(record: dict) -> bytes:
    """Serialize one record to WARC bytes."""
    head = record["http_head"]
    block = (b"" if head is None else head.rstrip("\r\n").encode() + b"\r\n\r\n") + (
        record["payload"] or b""
    )
    fields = [
        (name, record[column])
        for column, name in FIELDS.items()
        if record[column] is not None
    ]
    fields += [
        (_CONCURRENT_TO, record_id) for record_id in record["concurrent_to"] or ()
    ]
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def read_warc(files: DataFrame, *, contents: bool = True) -> DataFrame:
    """Read records from the plain or gzipped archives at the URIs in ``path``. Each archive is streamed by one task.

    Blocks of type ``application/http`` are split into ``http_head`` and ``payload``. ``payload_digest`` is computed
    for responses and resources, and read from the header for other records. If ``contents`` is false, response and
    resource payloads are omitted, but their size and digest are still returned. A corrupt archive fails the job.
    """

    def read_archive(_: dict, file: BinaryIO) -> Iterator[pa.RecordBatch]:
        is_gzip = file.read(2) == b"\x1f\x8b"
        file.seek(0)
        stream = io.BufferedReader(
            gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else file, 1 << 16
        )
        batch, batch_bytes = [], 0
        for record in parse_records(stream):
            if not contents and record["record_type"] in _CONTENT_TYPES:
                record["payload"] = None
            batch.append(record)
            batch_bytes += 1024 + len(record["payload"] or b"")
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(batch, RECORD)
                batch, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(batch, RECORD)

    return read_files(files.select("path"), read_archive, from_arrow_schema(RECORD))


def parse_records(stream: BinaryIO) -> Iterator[dict]:
    """Parse WARC records from an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"Expected the start of a WARC record, found {line[:40]!r}"
            )
        header = _parse_header(stream)
        length = int(header.get("content-length", [-1])[0])
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"WARC record {header.get('warc-record-id')} has no length or is cut short"
            )
        record = {
            column: header.get(name.lower(), [None])[0]
            for column, name in FIELDS.items()
        }
        head, payload = None, block
        if (record["content_type"] or "").lower().startswith("application/http"):
            head, payload, *_ = *_HEADER_END_PATTERN.split(block, maxsplit=1), b""
            head = head.decode(errors="replace")
        if record["record_type"] in _CONTENT_TYPES:
            record["payload_digest"] = (
                "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
            )
        record["concurrent_to"] = header.get(_CONCURRENT_TO.lower(), [])
        yield record | {
            "http_head": head,
            "payload": payload,
            "payload_bytes": len(payload),
        }


def _parse_header(stream: BinaryIO) -> dict[str, list[str]]:
    """Parse a header into lists of values keyed by lowercase field name. Indented lines continue the previous value."""
    header, values = {}, [""]
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t":
            values[-1] = f"{values[-1]} {line.strip()}".strip()
        else:
            name, _, value = line.partition(":")
            values = header.setdefault(name.lower(), [])
            values.append(value.strip(" \t"))
    return header
