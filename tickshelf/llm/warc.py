"""Write web pages to WARC archives and read them back, with one task per file."""

import base64
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tickshelf.llm.text import null_to_empty
from tickshelf.llm.warc_format import (
    Record,
    encode_record,
    gzip_member,
    read_records,
    parse_int64,
)
from tickshelf.llm.words import text_chunk_slices
from tickshelf.plans.lookups import lookup_join
from tickshelf.plans.sharing import checkpoint

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
_BATCH_BYTES = 4 << 20
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_FIELD = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    records_per_file: int = 5000,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads are deduplicated:
    the page with the highest id becomes a response record, and the others become revisit records
    that carry the HTTP headers and digest but no payload. Duplicate rows are written as is, and a
    row with a null id is always a response. Spaces and control characters in URLs are
    percent-encoded, and a null URL becomes ``about:blank``. Pages are never split across records.
    Other columns are ignored, and empty input produces a directory with no records.

    Files are written through Spark's output committer, so task retries leave no partial or
    duplicate archives on any storage backend. They are named ``part-*.txt`` but contain standard
    ``.warc.gz`` data.

    Args:
        min_revisit_bytes: Payloads smaller than this are not deduplicated.
        captured_at: Timestamp for all records. Defaults to the current time.
    """
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("sha1", unhex(F.sha1("payload")))
    duplicate_digests = checkpoint(
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page_id").alias("least_id"), F.max("page_id").alias("original_id"))
        .where(col("least_id") < col("original_id"))
        .drop("least_id")
    )
    refers_to = when(col("page_id") < col("original_id"), col("original_id"))
    pages_with_refs = lookup_join(payloads, duplicate_digests, ["sha1"]).select(
        "page_id", "url", "payload", "sha1", refers_to.alias("refers_to")
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["payload"]):
                records = (
                    _build_page_record(warc_date, **page)
                    for page in batch[chunk].to_pylist()
                )
                lines = [
                    _member_to_line(encode_record(*record, compression_level))
                    for record in records
                ]
                yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = pages_with_refs.mapInArrow(encode, "line binary").select(
        col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )


def read_archives(spark: SparkSession, path: str, *, stream: bool = False) -> DataFrame:
    """Read and validate every record in the compressed WARC files under a path.

    A record that is truncated, malformed or fails digest validation still produces a row, with
    the reason in ``error``, and does not affect subsequent records.

    Args:
        stream: Stream files through Arrow's file systems; use this for multi-gigabyte files. By
            default Spark loads each compressed file whole, which works on any storage backend.

    Returns:
        ``file``, ``offset``, ``record_type``, ``record_id``, ``refers_to_record``, ``url``,
        ``payload``, ``payload_bytes``, ``payload_digest`` and ``error``, plus ``page_id`` and
        ``refers_to`` if ``write_archives`` wrote them. A revisit record has no payload, but
        reports the size and digest of the payload it refers to.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, uri in enumerate(batch["path"].to_pylist()):
                if stream:
                    filesystem, file_path = FileSystem.from_uri(quote(uri, safe="/:@"))
                    source = filesystem.open_input_file(file_path)
                else:
                    source = pa.BufferReader(batch["content"][row].as_buffer())
                with source:
                    yield from _to_record_batches(
                        _record_to_row(uri, x) for x in read_records(source)
                    )

    files = spark.read.format("binaryFile").load(path)
    files = files.select("path") if stream else files.select("path", "content")
    return files.mapInArrow(decode, from_arrow_schema(_RECORD_SCHEMA))


def _build_page_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: bytes,
    refers_to: int | None,
) -> tuple[dict[str, object], bytes]:
    def build_record_id(page_key: object) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_date} {page_key} {sha1.hex()}')}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(url if page_id is None else page_id),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _UNSAFE_IN_FIELD.sub(
            lambda x: quote(x[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_head = _HTTP_HEAD % len(payload)
    if refers_to is None:
        return headers, http_head + payload
    return (
        headers
        | {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(refers_to),
            "Refers-To-Page-ID": refers_to,
        },
        http_head,
    )


def _member_to_line(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which the text writer restores as line separator.

    This is the most significant byte of the uncompressed size. When it is nonzero (16 MB or more),
    an empty member is appended first, which readers skip.
    """
    return (member if member.endswith(b"\0") else member + gzip_member(b""))[:-1]


def _record_to_row(file: str, record: Record) -> dict[str, object]:
    get_header = record.headers.get
    content_length = parse_int64(record.http_headers.get("content-length"))
    return {
        "file": file,
        "offset": record.offset,
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to_record": get_header("warc-refers-to"),
        "url": get_header("warc-target-uri"),
        "page_id": parse_int64(get_header("page-id")),
        "refers_to": parse_int64(get_header("refers-to-page-id")),
        "payload": record.payload,
        "payload_bytes": (
            content_length if record.payload is None else len(record.payload)
        ),
        "payload_digest": get_header("warc-payload-digest", "").rpartition(":")[2]
        or None,
        "error": record.error,
    }


def _to_record_batches(rows: Iterable[dict[str, object]]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += 512 + len(row["payload"] or b"")
        if buffer_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
