"""Tests for decoding HTTP bodies stored by crawlers. All pages and corrupt bodies are synthetic."""

import gzip
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.warc import bodies
from millrace.llm.warc.bodies import decode_body
from millrace.llm.warc.records import compress_record
from millrace.llm.warc.restoring import restore_pages

PAGE = "".join(f"<p>Привет {number}</p>\r\n" for number in range(9_000))

COMPRESSORS = {
    "gzip": gzip.compress,
    "X-GZIP": lambda body: gzip.compress(body[:99]) + gzip.compress(body[99:]),
    "deflate": zlib.compress,
    "Deflate": lambda body: zlib.compress(body, wbits=-15),
    "br": lambda body: pa.compress(body, "brotli", asbytes=True),
    "zstd": lambda body: pa.compress(body, "zstd", asbytes=True),
    "deflate, gzip": lambda body: gzip.compress(zlib.compress(body)),
}


def make_http_header(*lines):
    return "\r\n".join(["HTTP/1.1 200 OK", *lines, "", ""]).encode()


def encode_chunked(body):
    chunks = [body[start : start + 251] for start in range(0, len(body), 251)]
    return (
        b"".join(b"%X;a=b\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nA: b\r\n\r\n"
    )


@pytest.mark.parametrize("coding", COMPRESSORS)
def test_decodes_content_encodings_and_rejects_decompression_bombs(coding, monkeypatch):
    header = make_http_header(
        "transfer-encoding: chunked", f"Content-Encoding: {coding}"
    )
    payload = encode_chunked(COMPRESSORS[coding](PAGE.encode()))
    monkeypatch.setattr(bodies, "MAX_UNPACKED_BYTES", len(PAGE.encode()))
    assert (
        decode_body(header, payload) == PAGE.encode()
        and decode_body(header, b"") == b""
    )
    monkeypatch.setattr(bodies, "MAX_UNPACKED_BYTES", len(PAGE.encode()) - 1)
    assert decode_body(header, payload) is None


def test_handles_already_decoded_truncated_and_corrupt_bodies():
    header = make_http_header("Transfer-Encoding: chunked", "Content-Encoding: gzip")
    page = PAGE.encode()
    assert decode_body(header, page) == page
    assert (
        decode_body(
            make_http_header("X-Content-Encoding: br", "Content-Encoding: none"), page
        )
        == page
    )
    assert decode_body(header, encode_chunked(gzip.compress(page))[:5_000]).startswith(
        page[:9_000]
    )
    assert decode_body(header, gzip.compress(page)[:10] + b"\xff" * 50) is None


@pytest.mark.parametrize(
    ("declared", "text", "charset"),
    [
        ('"Windows-1251"', "<meta charset=utf-8>Привет", "cp1251"),
        ("ISO-8859-1", "“café” for 3 €", "cp1252"),
        ("", "<META CHARSET='Shift_JIS'>こんにちは", "shift_jis"),
        ("nonsense", '<meta content="text/html; charset=koi8-r">Привет', "koi8-r"),
        ("", "<meta charset=utf-16>é", "utf-8"),
        ("hex", "é", "utf-8"),
        ("idna", "é", "utf-8"),
        ("latin1", "é😀", "utf-16"),
        ("latin1", "\ufeffé", "utf-8"),
    ],
)
def test_charset_precedence_is_bom_then_header_then_meta_tag(declared, text, charset):
    header = make_http_header(f"Content-Type: text/html; charset={declared}")
    assert decode_body(header, text.encode(charset)) == text.encode()


@given(
    st.binary(),
    st.sampled_from(["", "chunked", *COMPRESSORS]),
    st.sampled_from(["utf7", "utf16"]),
)
@settings(deadline=None, database=None)
def test_arbitrary_bytes_decode_to_valid_utf8_or_none(payload, coding, charset):
    header = make_http_header(
        f"Content-Encoding: {coding}", f"Content-Type: text/html; charset={charset}"
    )
    decoded = decode_body(header, payload)
    assert decoded is None or decoded.decode().encode() == decoded


def test_restore_pages_decodes_responses_and_revisits(spark, tmp_path):
    encoding_headers = "Transfer-Encoding: chunked", "Content-Encoding: gzip"
    header = make_http_header(
        "Content-Type: text/html; charset=koi8-r", *encoding_headers
    )
    records = [
        (
            "response",
            None,
            encode_chunked(gzip.compress(PAGE.encode("koi8-r"), compresslevel=0)),
        ),
        ("revisit", "<0>", b""),
        ("response", None, b"\x1f\x8b" + b"\xff" * 50),
    ]
    field_names = (
        "WARC-Record-ID",
        "Page-ID",
        "WARC-Type",
        "WARC-Refers-To",
        "Content-Type",
    )
    with open(tmp_path / "crawl.warc.gz", "wb") as file:
        for i, (record_type, refers_to, payload) in enumerate(records):
            fields = list(
                zip(
                    field_names,
                    (f"<{i}>", i, record_type, refers_to, "application/http"),
                )
            )
            file.writelines(compress_record(fields, header, len(payload), [payload], 1))
    actual = restore_pages(spark, tmp_path).select("page_id", "html").collect()
    assert dict(actual) == {0: PAGE, 1: PAGE, 2: None}
