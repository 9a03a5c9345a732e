"""Write WARC records and their payload chunks as ``.warc.gz`` files, one gzip member per record."""

import gzip
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import ddl_to_arrow_schema
from millrace.llm.warc.records import CHUNK_BYTES, encode_base32, compress_record
from millrace.llm.words import slice_by_bytes
from millrace.operators.sizing import get_shuffle_partitions
from millrace.sources.byte_streams import to_record_batches
from millrace.sources.files import SharedPath

# Target uncompressed payload bytes per archive. Smaller archives are used to keep all tasks busy.
ARCHIVE_BYTES = 2**29
_MIN_ARCHIVE_BYTES = 2**20

_TYPICAL_HEADER_BYTES = 500
_HEADER_CHUNK_NO = -1


def chunk_payloads(
    df: DataFrame, record_id: Column, payload: Column, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Split a binary column into rows of ``record_id``, zero-based ``chunk_no`` and ``data``."""
    if chunk_bytes < 1:
        raise ValueError("chunk_bytes must be at least 1")
    payloads_df = df.select(record_id.alias("record_id"), payload.alias("payload"))
    starts_sql = f"sequence(1, greatest(length(payload), 1), {chunk_bytes})"
    split_sql = (
        f"transform({starts_sql}, start -> substring(whole, start, {chunk_bytes}))"
    )
    # Wrap the payload in a one-element array so it is copied once per row, not once per chunk.
    chunks_sql = f"transform(array(payload), whole -> {split_sql})[0]"
    return payloads_df.selectExpr(
        "record_id", f"posexplode({chunks_sql}) AS (chunk_no, data)"
    )


def _compress_records(rows: Iterable[dict], compression_level: int) -> Iterator[bytes]:
    """Compress records from rows sorted so that each record's header precedes its chunks."""
    for record_id, record_rows in groupby(rows, itemgetter("record_id")):
        unique_rows = (
            next(group) for _, group in groupby(record_rows, itemgetter("chunk_no"))
        )
        if header := next(unique_rows)["header"]:
            digest = (
                header["payload_sha1"]
                and f"sha1:{encode_base32(header['payload_sha1'])}"
            )
            fields = [("WARC-Record-ID", record_id), *header["fields"]]
            fields.append(("WARC-Payload-Digest", digest))
            block_args = header["http_header"] or b"", header["payload_bytes"] or 0
            chunks = (row["data"] or b"" for row in unique_rows)
            yield from compress_record(fields, *block_args, chunks, compression_level)


def _split_on_null_bytes(segments: Iterable[bytes]) -> Iterator[tuple[bytes]]:
    """Split a gzip stream into rows that reproduce it when written with a null byte terminator.

    This lets Spark's text sink write the archives on any file system, safely under task retries. A
    member under 16 MB ends in a null byte, the most significant byte of its length. A larger final
    member may not, in which case an empty member is appended.
    """
    remainder = b""
    for segment in segments:
        row, _, remainder = (remainder + segment).rpartition(b"\0")
        yield (row,)
    if remainder:
        yield (remainder + gzip.compress(b"", mtime=0)[:-1],)


def write_archives(
    records_df: DataFrame,
    chunks_df: DataFrame,
    output_dir: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 4,
) -> None:
    """Write archives to a new `output_dir`, which becomes visible only once it is complete.

    `records_df` should be materialized, with a unique ``record_id``, a map of extra ``fields``,
    the ``http_header`` that starts the block, the payload length ``payload_bytes`` and the binary
    ``payload_sha1``. `chunks_df` has the schema returned by `chunk_payloads` and `read_chunks`, in
    any order. Both are shuffled once by record id, and a task holds at most one batch of a
    record's chunks in memory.

    Chunks are deduplicated, and orphan chunks are skipped. The job fails if a record's chunks do
    not add up to its ``payload_bytes``. Empty input produces one archive with no records.
    """
    size_expr = F.sum(F.coalesce("payload_bytes", F.lit(0)) + _TYPICAL_HEADER_BYTES)
    total_bytes = records_df.agg(size_expr).first()[0] or 0
    parallelism = min(
        get_shuffle_partitions(records_df), total_bytes // _MIN_ARCHIVE_BYTES
    )
    num_archives = max(math.ceil(total_bytes / archive_bytes), parallelism, 1)
    header = F.struct("fields", "http_header", "payload_bytes", "payload_sha1").alias(
        "header"
    )
    combined_df = records_df.select(
        "record_id", F.lit(_HEADER_CHUNK_NO).alias("chunk_no"), header
    ).unionByName(
        chunks_df.select("record_id", "chunk_no", "data"), allowMissingColumns=True
    )
    schema = ddl_to_arrow_schema("piece binary")

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[span] for batch in batches for span in slice_by_bytes(batch["data"])
        )
        members = _compress_records(
            (row for part in slices for row in part.to_pylist()), compression_level
        )
        return to_record_batches(_split_on_null_bytes(members), schema)

    sorted_df = combined_df.repartition(num_archives, "record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    compressed_df = sorted_df.mapInArrow(compress_partition, "piece binary").selectExpr(
        "string(piece)"
    )
    with SharedPath(records_df.sparkSession, output_dir).drafted() as staging_dir:
        writer = compressed_df.write.option("maxRecordsPerFile", 0)
        writer.text(str(staging_dir), compression="none", lineSep="\0")
        for name in staging_dir.names(".txt"):
            (staging_dir / name).rename(
                staging_dir / f"{name.removesuffix('.txt')}.warc.gz"
            )
