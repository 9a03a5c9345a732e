"""Parse and serialize WARC records, streaming one chunk at a time."""

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import count
from typing import BinaryIO

# Maximum payload bytes per row of a chunk table.
CHUNK_BYTES = 2**16

# A WARC header, or the HTTP header in a record's block, is considered corrupt above this size.
MAX_HEADER_BYTES = 2**20

CHUNK_SCHEMA = (
    "record_id string, chunk_no bigint, data binary, payload_bytes bigint, payload_digest string, "
    "is_last boolean, fields map<string, string>, http_header binary"
)

_CRLF = b"\r\n"
_EMPTY_LINES = _CRLF, b"\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def compress_record(
    fields: Sequence[tuple[str, str | None]],
    http_header: bytes,
    payload_bytes: int,
    chunks: Iterable[bytes],
    level: int,
) -> Iterator[bytes]:
    """Compress a record into one gzip member, yielded in parts that each contain a zero byte.

    Null fields are omitted. Raises ValueError if a field contains a line break, or if the chunk
    lengths do not add up to `payload_bytes`.
    """
    header_fields = [*fields, ("Content-Length", len(http_header) + payload_bytes)]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in header_fields if value is not None),
    ]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError(f"a field holds a line break: {lines}")
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    compressed = compressor.compress(
        "\r\n".join([*lines, "", ""]).encode() + http_header
    )
    for chunk_no, chunk in enumerate(chunks):
        if chunk_no:
            yield compressed + compressor.flush(zlib.Z_SYNC_FLUSH)
            compressed = b""
        compressed += compressor.compress(chunk)
        payload_bytes -= len(chunk)
    if payload_bytes:
        raise ValueError(
            f"the chunks do not add up to the length of the record: {lines}"
        )
    yield compressed + compressor.compress(2 * _CRLF) + compressor.flush()


def _read_header_lines(stream: BinaryIO, limit: int) -> list[bytes]:
    """Read lines up to and including the first empty line, consuming at most `limit` bytes."""
    lines = []
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in _EMPTY_LINES:
            break
    return lines


def _fields(stream: BinaryIO) -> dict[str, str] | None:
    """Parse the next record's header fields, keyed by lowercase name. Returns None at EOF."""
    while (version := stream.readline(MAX_HEADER_BYTES)) in _EMPTY_LINES:
        continue
    if not version:
        return None
    lines = _read_header_lines(stream, MAX_HEADER_BYTES)
    if not version.startswith(b"WARC/") or not lines or lines.pop() not in _EMPTY_LINES:
        raise ValueError(f"no complete WARC header begins with {version[:40]!r}")
    fields, name = {}, None
    for line in (line.decode(errors="replace") for line in lines):
        if name and line[0] in " \t":
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    if not fields.get("content-length", "").isdecimal():
        raise ValueError(f"record {fields.get('warc-record-id')} has no length")
    return fields


def chunk_rows(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    """Yield `CHUNK_SCHEMA` rows from a decompressed archive. Raises ValueError on a bad record."""
    while fields := _fields(stream):
        record_id = fields.get("warc-record-id")
        remaining = int(fields["content-length"])
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        http_header = b"".join(
            _read_header_lines(stream, is_http * min(remaining, MAX_HEADER_BYTES))
        )
        remaining = remaining - len(http_header)
        bytes_read = 0
        hasher = hashlib.sha1(usedforsecurity=False)
        for chunk_no in count():
            data = stream.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise ValueError(f"record {record_id} is cut off")
            hasher.update(data)
            remaining = remaining - len(data)
            bytes_read = bytes_read + len(data)
            headers = (None, None) if remaining else (list(fields.items()), http_header)
            yield record_id, chunk_no, data, bytes_read, encode_base32(
                hasher.digest()
            ), not remaining, *headers
            if not remaining:
                break
