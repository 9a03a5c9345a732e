"""Restore WARC archives to a table of pages, e.g. as input for main-text extraction."""

from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.survivors import skew_safe_left_join, materialise_with_row_no
from millrace.llm.warc.bodies import decode_body
from millrace.llm.warc.pages import PAGE_ID_FIELD
from millrace.llm.warc.records import CHUNK_BYTES, chunk_rows
from millrace.operators.joins import broadcast_if_small
from millrace.sources.byte_streams import map_files

_PAYLOAD_SCHEMA = "record_id string, fields map<string, string>, payload binary"


def _reassemble_payloads(stream: BinaryIO) -> Iterator[tuple]:
    """Concatenate and decode each record's chunks. They are contiguous, so no shuffle is needed."""
    chunks = []
    for record_id, _, data, _, _, is_last, fields, http_header in chunk_rows(
        stream, CHUNK_BYTES
    ):
        chunks.append(data)
        if is_last:
            yield record_id, fields, decode_body(http_header, b"".join(chunks))
            chunks = []


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``page_id``, ``url`` and ``html`` of every response and revisit under `folder`.

    A revisit gets the HTML of the response it refers to, which may be in any file, or null if that
    response is missing. Payloads are decompressed and transcoded by `decode_body`, and are null if
    decoding fails. Each page is a single column value and must fit in its task's memory; use
    `read_chunks` for larger payloads.

    A missing page id becomes null, duplicate records each produce a row, and an empty payload
    produces empty HTML. Archives with no records produce an empty DataFrame.
    """
    parsed_df = map_files(
        spark, folder, _reassemble_payloads, _PAYLOAD_SCHEMA
    ).selectExpr(
        f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS bigint) page_id",
        "fields['warc-target-uri'] url",
        "fields['warc-type'] record_type",
        "IF(record_type = 'revisit', fields['warc-refers-to'], record_id) original_id",
        "string(payload) html",
    )
    records_df = materialise_with_row_no(
        parsed_df.filter("record_type IN ('response', 'revisit')")
    )
    responses_df = records_df.filter("record_type = 'response'")
    revisits_df = records_df.filter("record_type = 'revisit'").drop("html")
    referenced_ids_df = broadcast_if_small(revisits_df.select("original_id").distinct())
    referenced_responses_df = responses_df.join(
        referenced_ids_df, "original_id", "left_semi"
    )
    originals_df = referenced_responses_df.groupBy("original_id").agg(
        F.max("html").alias("html")
    )
    resolved_df = skew_safe_left_join(
        revisits_df, originals_df, "original_id", narrow=False
    )
    return responses_df.unionByName(resolved_df).select("page_id", "url", "html")
