"""Tests for writing and reading WARC archives. The corrupt files are synthetic."""

import gzip
import io
import random

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df
from tickshelf.llm import warc_format
from tickshelf.llm.warc import read_archives, write_archives
from tickshelf.llm.warc_format import digest, encode_record, read_records

EDGE_CASE_PAYLOAD = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
PAGES = [
    *(
        (1, "http://a.example/1", EDGE_CASE_PAYLOAD),
        (2, "http://a.example/a b\r\nX: y", EDGE_CASE_PAYLOAD),
    ),
    *(
        (3, None, None),
        (4, "http://a.example/é", ""),
        (None, "http://a.example/", EDGE_CASE_PAYLOAD),
    ),
    *((5, "http://a.example/5", "twice"), (5, "http://a.example/5", "twice")),
]


def write_test_archive(spark, archive_dir, pages, **options):
    pages_df = create_df(spark, pages, "page_id BIGINT, url STRING, html STRING")
    write_archives(with_conflicting_columns(pages_df), str(archive_dir), **options)
    return str(archive_dir)


@pytest.mark.parametrize("stream", [False, True])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, any_slicing, stream
):
    archive_dir = write_test_archive(
        spark, tmp_path / "my archives", PAGES, records_per_file=2
    )
    rows = read_archives(spark, archive_dir, stream=stream).collect()
    rows.sort(key=lambda row: str(row.page_id))
    assert [
        (x.page_id, x.record_type, x.refers_to, x.url, x.payload) for x in rows
    ] == [
        (1, "revisit", 2, "http://a.example/1", None),
        (
            2,
            "response",
            None,
            "http://a.example/a%20b%0D%0AX:%20y",
            EDGE_CASE_PAYLOAD.encode(),
        ),
        (3, "revisit", 4, "about:blank", None),
        (4, "response", None, "http://a.example/é", b""),
        *[(5, "response", None, "http://a.example/5", b"twice")] * 2,
        (None, "response", None, "http://a.example/", EDGE_CASE_PAYLOAD.encode()),
    ]
    assert rows[0].refers_to_record == rows[1].record_id
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    for row in rows:
        payload = payloads[row.page_id]
        assert (row.payload_bytes, row.payload_digest, row.error) == (
            len(payload),
            digest(payload),
            None,
        )
    assert rows[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_writes_one_gzip_member_per_record_including_large_pages(spark, tmp_path):
    pages = [(9, "http://a.example/9", "x" * 17_000_000), *PAGES]
    archive_dir = write_test_archive(
        spark, tmp_path / "archives", pages, min_revisit_bytes=1
    )
    rows = read_archives(spark, archive_dir).drop("payload").collect()
    assert [row.page_id for row in rows if row.record_type == "revisit"] == [1]
    assert max(row.payload_bytes for row in rows) == 17_000_000
    assert len(rows) == len(pages)
    for row in rows:
        content = (tmp_path / "archives" / row.file.rpartition("/")[2]).read_bytes()
        header_prefix = f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\nWARC-Record-ID: {row.record_id}"
        assert gzip.decompress(content[row.offset :]).startswith(header_prefix.encode())


VALID_RECORD = encode_record(
    {"WARC-Type": "resource"}, random.Random(1).randbytes(300) + b"abc", 1
)


def corrupt_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


@pytest.mark.parametrize("read_bytes", [1, 7, len(VALID_RECORD), 1 << 14])
@pytest.mark.parametrize(
    "damage, error",
    [
        (corrupt_record(b"abc", b"abd"), "wrong block digest"),
        (corrupt_record(b"Length: 303", b"Length: 302"), "wrong Content-Length"),
        (corrupt_record(b"Length: 303", b"Length: many"), "wrong Content-Length"),
        (corrupt_record(b"WARC/1.1", b"HTTP/1.1"), "not a WARC record"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:AAAA"}, b"abc", 1),
            "wrong payload digest",
        ),
        (VALID_RECORD[:100], "broken gzip member"),
        (b"stray bytes", "broken gzip member"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_records_and_continues(
    monkeypatch, read_bytes, damage, error
):
    monkeypatch.setattr(warc_format, "_READ_BYTES", read_bytes)
    records = list(
        read_records(
            io.BytesIO(VALID_RECORD + damage + VALID_RECORD + VALID_RECORD[:-1])
        )
    )
    assert [record.error for record in records] == [
        None,
        error,
        None,
        "broken gzip member",
    ]
    assert [record.offset for record in records[:3]] == [
        0,
        len(VALID_RECORD),
        len(VALID_RECORD + damage),
    ]
    assert records[2].payload.endswith(b"abc")
