"""Encode and parse compressed WARC files (ISO 28500), with one gzip member per record."""

import base64
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 14


@dataclass(frozen=True)
class Record:
    """A WARC record parsed from one gzip member.

    Attributes:
        offset: Byte offset of the member in its file.
        headers: WARC headers, keyed by lowercase name.
        http_headers: HTTP headers, keyed by lowercase name, if the record contains an HTTP message.
        payload: The content after all headers, exactly as stored.
        error: The reason the record is invalid, or None if it is valid.
    """

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    error: str | None


def digest(content: bytes, algorithm: str = "sha1") -> str:
    """Return the base32-encoded digest, without the WARC algorithm prefix."""
    return base64.b32encode(hashlib.new(algorithm, content).digest()).decode()


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member with its length and block digest, omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines]).encode()
    return gzip_member(b"".join((head, _BLANK_LINE, block, _BLANK_LINE)), level)


def gzip_member(content: bytes, level: int = 1) -> bytes:
    """Compress the content into a single gzip member."""
    return zlib.compress(content, level, _GZIP_WBITS)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Read a file sequentially, keeping one record in memory at a time.

    Corrupt data is reported as a record with an ``error``, and reading resumes at the next member.
    """
    for offset, content in _iter_members(file):
        if content is None:
            yield Record(offset, {}, {}, None, "broken gzip member")
        elif content:
            yield _parse_record(offset, content)


def _iter_members(file: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    offset, pending = 0, file.read(_READ_BYTES)
    while pending:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        try:
            while pending and not decompressor.eof:
                chunks.append(decompressor.decompress(pending))
                pending = decompressor.unused_data or file.read(_READ_BYTES)
        except zlib.error:
            chunks.clear()
        yield offset, b"".join(chunks) if decompressor.eof else None
        if not decompressor.eof:
            pending = _seek_next_member(file, offset + 1)
        offset = file.tell() - len(pending)


def _seek_next_member(file: BinaryIO, start: int) -> bytes:
    """Scan for the next gzip magic number and return the bytes read from that point on."""
    file.seek(start)
    buffer = b""
    while chunk := file.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if (magic_idx := buffer.find(_GZIP_MAGIC)) >= 0:
            return buffer[magic_idx:]
    return b""


def _parse_record(offset: int, content: bytes) -> Record:
    head, _, body = content.partition(_BLANK_LINE)
    if not head.startswith(b"WARC/"):
        return Record(offset, {}, {}, None, "not a WARC record")
    headers = _fields(head)
    length = parse_int64(headers.get("content-length"))
    if length is None or length < 0 or body[length:] != _BLANK_LINE:
        return Record(offset, headers, {}, None, "wrong Content-Length")

    block = payload = body[:length]
    http_headers = {}
    if headers.get("content-type", "").startswith("application/http"):
        http_head, _, payload = block.partition(_BLANK_LINE)
        http_headers = _fields(http_head)

    error = None
    # A revisit's payload digest belongs to the record it refers to, so it can't be checked here.
    has_payload = headers.get("warc-type") != "revisit"
    if not _digest_matches(headers.get("warc-block-digest"), block):
        error = "wrong block digest"
    elif has_payload and not _digest_matches(
        headers.get("warc-payload-digest"), payload
    ):
        error = "wrong payload digest"
    return Record(
        offset, headers, http_headers, payload if has_payload else None, error
    )


def parse_int64(text: str | None) -> int | None:
    """Parse a signed 64-bit integer, returning None if it is missing, invalid or out of range."""
    try:
        number = int(text or "")
    except ValueError:
        return None
    return number if -(1 << 63) <= number < 1 << 63 else None


def _fields(head: bytes) -> dict[str, str]:
    unfolded = (
        head.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}


def _digest_matches(digest_header: str | None, content: bytes) -> bool:
    if digest_header is None:
        return True
    algorithm, _, expected = digest_header.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    actual = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        base64.b32encode(actual).decode().lower().rstrip("="),
        actual.hex(),
    )
