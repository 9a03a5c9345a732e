"""Decode crawled HTTP response bodies, handling chunked encoding, compression and charsets."""

import codecs
import io
import re
import zlib
from functools import partial

import pyarrow as pa

# A body that decompresses to more than this is treated as a decompression bomb.
MAX_UNPACKED_BYTES = 2**28

_READ_BYTES = 2**16

# HTML must declare its charset within this many bytes of the start.
_CHARSET_SNIFF_BYTES = 1_024

_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9a-f]{1,15})[ \t]*(?:;.*)?\r?\n", re.IGNORECASE)
_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_META_CHARSET_PATTERN = re.compile(
    rb"<meta\s[^>]*?" + _CHARSET_PATTERN.pattern, re.IGNORECASE
)

_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# Browsers decode these charsets as a superset encoding, and pages rely on that.
_SUPERSET_ENCODINGS = {
    "ascii": "cp1252",
    "iso8859-1": "cp1252",
    "gb2312": "gb18030",
    "euc_kr": "cp949",
    "shift_jis": "cp932",
}


def _get_header_field(http_header: bytes, name: bytes) -> bytes:
    """Return all values of a header field, lowercased and comma-separated."""
    return b",".join(re.findall(rb"(?m)^%b[ \t]*:(.*)" % name, http_header.lower()))


def _decode_chunked(body: bytes) -> bytes:
    if not _CHUNK_SIZE_PATTERN.match(body):
        return body
    stream, chunks = io.BytesIO(body), []
    while (size_match := _CHUNK_SIZE_PATTERN.match(stream.readline())) and (
        size := int(size_match[1], 16)
    ):
        chunks.append(stream.read(size))
        stream.readline()
    return b"".join(chunks)


def _inflate(body: bytes, window_bits: int) -> bytes:
    return zlib.decompressobj(window_bits).decompress(body, MAX_UNPACKED_BYTES + 1)


def _decode_gzip(body: bytes) -> bytes:
    if not body.startswith(b"\x1f\x8b"):
        return body
    decompressed = bytearray()
    while body.startswith(b"\x1f\x8b") and len(decompressed) <= MAX_UNPACKED_BYTES:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        decompressed += decompressor.decompress(
            body, MAX_UNPACKED_BYTES + 1 - len(decompressed)
        )
        body = decompressor.unused_data
    return bytes(decompressed)


def _decode_deflate(body: bytes) -> bytes:
    """Decompress zlib-wrapped or raw deflate data, since servers send both."""
    try:
        return _inflate(body, zlib.MAX_WBITS)
    except zlib.error:
        return _inflate(body, -zlib.MAX_WBITS)


def _decompress_with_arrow(body: bytes, codec: str) -> bytes:
    stream = pa.CompressedInputStream(pa.BufferReader(body), codec)
    decompressed = bytearray()
    while len(decompressed) <= MAX_UNPACKED_BYTES and (
        chunk := stream.read(_READ_BYTES)
    ):
        decompressed += chunk
    return bytes(decompressed)


_DECODERS = {
    b"chunked": _decode_chunked,
    b"gzip": _decode_gzip,
    b"x-gzip": _decode_gzip,
    b"deflate": _decode_deflate,
    b"br": partial(_decompress_with_arrow, codec="brotli"),
    b"zstd": partial(_decompress_with_arrow, codec="zstd"),
}


def _transcode_to_utf8(body: bytes, content_type: bytes) -> bytes:
    bom_charsets = [
        name for bom, name in _BOM_ENCODINGS.items() if body.startswith(bom)
    ]
    meta_charsets = _META_CHARSET_PATTERN.findall(body[:_CHARSET_SNIFF_BYTES].lower())
    # A page whose <meta> tag is readable as ASCII cannot be UTF-16, whatever it declares.
    valid_meta_charsets = [
        name for name in meta_charsets if not name.startswith(b"utf-16")
    ]
    for name in [
        *bom_charsets,
        *map(
            bytes.decode, _CHARSET_PATTERN.findall(content_type) + valid_meta_charsets
        ),
    ]:
        try:
            charset = codecs.lookup(name).name
            return body.decode(
                _SUPERSET_ENCODINGS.get(charset, charset), "replace"
            ).encode(errors="replace")
        except (LookupError, UnicodeError):
            continue
    return body.decode(errors="replace").encode()


def decode_body(http_header: bytes, payload: bytes) -> bytes | None:
    """Decode a response's transfer and content encodings and return the payload as valid UTF-8.

    Uses the first recognized charset from the byte order mark, the header or a ``<meta>`` tag, and
    defaults to UTF-8. Invalid bytes become U+FFFD. Unknown encodings are ignored, as are "chunked"
    and "gzip" if the crawler has already decoded them. If it truncated them, the available prefix
    is kept. Returns None if the compressed data is corrupt or expands beyond `MAX_UNPACKED_BYTES`.
    """
    encoding_headers = [
        _get_header_field(http_header, name)
        for name in (b"content-encoding", b"transfer-encoding")
    ]
    for encoding in reversed(re.findall(rb"[\w-]+", b",".join(encoding_headers))):
        if payload and encoding in _DECODERS:
            try:
                encoded, payload = payload, _DECODERS[encoding](payload)
            except (zlib.error, OSError):
                return None
            if (
                encoding != b"chunked"
                and payload is not encoded
                and len(payload) > MAX_UNPACKED_BYTES
            ):
                return None
    return _transcode_to_utf8(payload, _get_header_field(http_header, b"content-type"))
