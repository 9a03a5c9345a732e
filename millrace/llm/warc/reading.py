"""Read plain or gzipped WARC files as DataFrames. Each file is streamed by a single task."""

from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.warc.records import CHUNK_BYTES, CHUNK_SCHEMA, chunk_rows
from millrace.sources.byte_streams import map_files


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all record payloads under `path` as rows with at most `chunk_bytes` of ``data``.

    Each row has ``file_path``, ``record_id`` and ``chunk_no``, plus the cumulative
    ``payload_bytes`` and base32 SHA-1 ``payload_digest`` through that chunk. On the ``is_last`` row
    these cover the whole payload, and the record's ``fields`` (keyed by lowercase name) and
    ``http_header`` are also set. An empty payload produces one empty chunk. Records are streamed
    rather than buffered in full.

    Payloads are returned as transferred, without decoding. A corrupt or truncated archive fails the
    job with an error that names the file.
    """
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")
    return map_files(
        spark, path, partial(chunk_rows, chunk_bytes=chunk_bytes), CHUNK_SCHEMA
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's last `read_chunks` row, discarding the payload data within the task.

    ``intact`` indicates whether the payload matches the SHA-1 declared in the record. It is null if
    no SHA-1 is declared, and for revisits, whose payload is stored in another record.
    """

    def iter_last_chunks(stream: BinaryIO) -> Iterator[tuple]:
        for (
            record_id,
            chunk_no,
            _,
            payload_bytes,
            digest,
            is_last,
            *headers,
        ) in chunk_rows(stream, CHUNK_BYTES):
            if is_last:
                yield record_id, chunk_no, None, payload_bytes, digest, is_last, *headers

    record_type = F.col("fields")["warc-type"]
    declared_digest = F.regexp_substr(
        F.col("fields")["warc-payload-digest"], F.lit("(?<=^sha1:).{32}$")
    )
    is_intact = F.when(
        record_type != "revisit", F.upper(declared_digest) == F.col("payload_digest")
    )
    derived_cols = {
        "record_type": record_type,
        "n_chunks": F.col("chunk_no") + 1,
        "intact": is_intact,
    }
    records_df = map_files(spark, path, iter_last_chunks, CHUNK_SCHEMA).withColumns(
        derived_cols
    )
    return records_df.drop("chunk_no", "data", "is_last")
