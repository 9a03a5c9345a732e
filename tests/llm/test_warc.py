"""Tests for reading and writing WARC files. All pages, URLs and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import re
import tracemalloc
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from millrace.llm import jobs, survivors
from millrace.llm.warc.pages import archive_pages, list_archived_pages
from millrace.llm.warc.reading import read_chunks, read_records
from millrace.llm.warc.records import chunk_rows, compress_record
from millrace.llm.warc.restoring import restore_pages
from millrace.operators import joins
from millrace.sources import byte_streams
from tests.llm.samples import as_multiset

PAGES_SCHEMA = "page_id bigint, url string, html string"

THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <a>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    b"WARC/1.0\nWARC-Type: resource\nWARC-Record-ID: <b>\nNote: folded\n\tline\nNote: again\n"
    b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\nContent-Length: 6\n\na\r\n\r\nb\n\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <gone>\r\nContent-Length: 0\r\n\r\n"
)


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def reference_listing(rows, min_revisit_bytes=0):
    listing, original_ids = [], {}
    for page_id, _, html in sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0))
    ):
        payload = (html or "").encode()
        is_revisit = payload in original_ids and len(payload) >= min_revisit_bytes
        type_and_original = (
            ("revisit", original_ids[payload]) if is_revisit else ("response", None)
        )
        original_ids.setdefault(payload, page_id)
        listing.append((page_id, len(payload), sha1(payload), *type_and_original, True))
    return as_multiset(listing)


def reference_read_records(archive_dir):
    """Yield each record's header fields and block. Each gzip member must hold one complete record or be empty."""
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            record = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            assert decompressor.eof
            if record:
                header, block = record.split(b"\r\n\r\n", 1)
                version, *lines = header.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                assert version == "WARC/1.1"
                assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
                yield fields, block[:-4]


def make_edge_case_pages():
    nested_warc = "WARC/1.1\r\nContent-Length: 9\r\n\r\n\0é😀\r\n\r\n"
    htmls = [
        None,
        "",
        "same",
        "same",
        nested_warc,
        "x" * 100,
        "😀" * 1_001,
        "😀" * 1_001,
    ]
    rows = [(i - 2, f"https://host.example/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[3],
        (1, "other", "same"),
        (None, None, "same"),
        (None, "", "nameless"),
    ] * 2
    return rows + [(9, "https://host.example/é a\r\nWARC-Type: forged", "own")]


def test_job_matches_reference_implementation(spark, medium_dir):
    expected = reference_listing(jobs.read_input(spark, medium_dir, "pages").collect())
    assert (
        as_multiset(
            jobs.web_archive_round_trip(spark, medium_dir).drop("url").collect()
        )
        == expected
    )


@pytest.mark.parametrize("least", [0, 5])
def test_edge_case_pages_round_trip_through_valid_archives(spark, tmp_path, least):
    conflicting_columns = {
        name: F.lit(7) for name in ("payload", "record_id", "content", "row_no", "size")
    }
    pages = spark.createDataFrame(make_edge_case_pages(), PAGES_SCHEMA)
    archive_dir = f"{tmp_path}/a folder"
    archive_pages(
        pages.withColumns(conflicting_columns), archive_dir, least, chunk_bytes=100
    )
    actual = list_archived_pages(spark, archive_dir).drop("url").collect()
    assert as_multiset(actual) == reference_listing(make_edge_case_pages(), least)

    records = list(reference_read_records(archive_dir))
    payloads_by_id = {
        fields["WARC-Record-ID"]: block.split(b"\r\n\r\n", 1)[1]
        for fields, block in records
    }
    assert len(payloads_by_id) == len(records) == len(make_edge_case_pages())
    for fields, _ in records:
        record_id = fields["WARC-Record-ID"]
        assert re.fullmatch(r"<urn:uuid:[0-9a-f-]{36}>", record_id)
        assert " " not in fields["WARC-Target-URI"]
        assert fields["WARC-Type"] == "response" or payloads_by_id[record_id] == b""
        payload = payloads_by_id[fields.get("WARC-Refers-To", record_id)]
        assert fields["WARC-Payload-Digest"] == f"sha1:{sha1(payload)}"


def test_restored_pages_match_archived_pages(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    rows = [
        *jobs.read_input(spark, small_dir, "pages").collect(),
        *make_edge_case_pages()[:-1],
    ]
    rows += [(i, "u", "copy") for i in range(150)] + [(7, "u", "a" + "😀" * 50_000)] * 2
    archive_pages(spark.createDataFrame(rows, PAGES_SCHEMA), f"{tmp_path}/archives")
    expected = [
        (page_id, url or "about:blank", html or "") for page_id, url, html in rows
    ]
    assert as_multiset(jobs.restored_pages(spark, tmp_path).collect()) == as_multiset(
        expected
    )


def test_restore_returns_null_for_missing_originals_and_replaces_invalid_utf8(
    spark, tmp_path
):
    latin1_record = (
        b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\ncaf\xe9\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC + latin1_record)
    assert {row.html for row in restore_pages(spark, tmp_path).collect()} == {
        None,
        "caf\ufffd",
    }


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    pages = spark.createDataFrame([], PAGES_SCHEMA)
    archive_pages(pages, f"{tmp_path}/archives")
    assert list_archived_pages(spark, f"{tmp_path}/archives").collect() == []
    assert restore_pages(spark, f"{tmp_path}/archives").collect() == []
    with pytest.raises(FileExistsError):
        archive_pages(pages, f"{tmp_path}/archives")


def test_archiving_handles_skew_from_duplicate_payloads(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(survivors, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    rows = [
        (i, "u", "copy" if i % 3 == 0 else f"page {i} " * 200) for i in range(3_000)
    ]
    archive_pages(spark.createDataFrame(rows, PAGES_SCHEMA), f"{tmp_path}/archives")
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) > 1
    assert as_multiset(
        list_archived_pages(spark, tmp_path).drop("url").collect()
    ) == reference_listing(rows)


@pytest.mark.parametrize("streamed", [True, False])
def test_chunks_include_running_digest(spark, tmp_path, monkeypatch, streamed):
    if not streamed:
        monkeypatch.setattr(byte_streams, "_arrow_can_open", lambda uri: False)
    payload = random.Random(0).randbytes(1_250).hex().encode()
    archive_pages(
        spark.createDataFrame([(1, "u", payload.decode())], PAGES_SCHEMA),
        f"{tmp_path}/out",
    )
    chunks = (
        read_chunks(spark, tmp_path, chunk_bytes=1_000).orderBy("chunk_no").collect()
    )
    assert [row[2:7] for row in chunks] == [
        (i, payload[1_000 * i : end], end, sha1(payload[:end]), i == 2)
        for i, end in enumerate([1_000, 2_000, 2_500])
    ]


def test_payload_round_trips_when_length_has_nonzero_high_byte(spark, tmp_path):
    pages = spark.sql("SELECT 1 page_id, 'u' url, repeat('0123456789', 1700000) html")
    archive_pages(pages, f"{tmp_path}/out")
    ((_, block),) = reference_read_records(f"{tmp_path}/out")
    (record,) = read_records(spark, tmp_path).collect()
    assert block.endswith(b"\r\n" + b"0123456789" * 1_700_000)
    assert (record.payload_bytes, record.n_chunks, record.intact) == (
        17_000_000,
        260,
        True,
    )


def test_large_record_is_streamed_with_bounded_memory():
    tracemalloc.start()
    compressed = b"".join(
        compress_record([], b"", 2**26, (bytes(2**16) for _ in range(2**10)), 6)
    )
    sizes = [
        row[3]
        for row in chunk_rows(gzip.GzipFile(fileobj=io.BytesIO(compressed)), 2**16)
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes[-1] == 2**26 and peak_bytes < 2**21


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    columns = "record_type", "payload_digest", "intact", "fields.note"
    assert as_multiset(read_records(spark, tmp_path).select(*columns).collect()) == {
        ("warcinfo", sha1(b""), None, None): 2,
        ("resource", sha1(b"a\r\n\r\nb"), False, "folded line, again"): 2,
        ("revisit", sha1(b""), None, None): 2,
    }
    assert set(list_archived_pages(spark, tmp_path).collect()) == {
        (*[None] * 3, "revisit", *[None] * 3)
    }


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        (b"no archive", "no complete WARC header"),
        (b"WARC/1.1\r\nContent-Length: 5\r\n", "no complete WARC header"),
        (b"WARC/1.1\r\nContent-Length: -5\r\n\r\n", "has no length"),
        (b"WARC/1.1\r\nContent-Length: 5\r\n\r\nabc", "is cut off"),
    ],
)
def test_reader_rejects_malformed_records(content, fault):
    with pytest.raises(ValueError, match=fault):
        list(chunk_rows(io.BytesIO(content), 100))


def test_writer_rejects_malformed_records():
    with pytest.raises(ValueError, match="line break"):
        list(compress_record([("Note", "a\nb")], b"", 0, [], 1))
    with pytest.raises(ValueError, match="do not add up"):
        list(compress_record([], b"", 4, [b"abc"], 1))
