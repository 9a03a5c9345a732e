"""Read files as byte streams in Spark tasks, without loading whole files into memory."""

import gzip
import io
import re
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**18

# A batch is flushed to the JVM when it reaches either limit.
_BATCH_ROWS, _BATCH_BYTES = 4_096, 8 * 2**20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI, mapping Hadoop's ``s3a`` to ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _arrow_can_open(uri: str) -> bool:
    try:
        filesystem, path = _resolve_filesystem(uri)
        return filesystem.get_file_info(path).is_file
    except (pa.ArrowException, OSError):
        return False


def _open_input_stream(file: dict[str, pa.Scalar]) -> pa.NativeFile:
    if "content" in file:
        return pa.BufferReader(file["content"].as_buffer())
    filesystem, path = _resolve_filesystem(file["file_path"].as_py())
    return filesystem.open_input_stream(path, compression=None)


def to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group a stream of rows into Arrow record batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += sum(
            len(value) for value in row if isinstance(value, (bytes, str))
        )
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(map(list, zip(*buffer))), schema=schema)


def map_files(
    spark: SparkSession,
    path: str,
    read: Callable[[BinaryIO], Iterable[tuple]],
    columns: str,
) -> DataFrame:
    """Apply `read` to each non-empty file under `path` and prepend ``file_path`` to its rows.

    Gzip files are decompressed on the fly. Spark lists the files and distributes them to tasks,
    which stream them through Arrow. If Arrow cannot open the file system, Spark loads each file's
    raw content instead, so each file must fit in a task's memory.
    """
    files_df = spark.read.format("binaryFile").load(str(path), recursiveFileLookup=True)
    input_df = files_df.select("_metadata.file_path")
    sample_file = input_df.first()
    if sample_file and not _arrow_can_open(sample_file.file_path):
        input_df = files_df.select("_metadata.file_path", "content")
    output_schema = StructType.fromDDL(f"file_path string, {columns}")
    schema = to_arrow_schema(output_schema)

    def read_rows(file: dict[str, pa.Scalar]) -> Iterator[tuple]:
        file_path = file["file_path"].as_py()
        with io.BufferedReader(_open_input_stream(file), _BUFFER_BYTES) as stream:
            is_gzip = stream.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC)
            try:
                for row in read(
                    gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream
                ):
                    yield file_path, *row
            except Exception as error:
                error.add_note(f"while reading {file_path}")
                raise

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        files = (
            dict(zip(batch.column_names, row))
            for batch in batches
            for row in zip(*batch)
        )
        return to_record_batches(
            (row for file in files for row in read_rows(file)), schema
        )

    return input_df.mapInArrow(process_partition, output_schema)
