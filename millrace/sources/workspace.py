"""Storage for intermediate tables and job results.

Everything is written to storage shared by all executors, so losing an executor loses no data.
"""

import logging
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.functions.names import quoted
from millrace.session import setting
from millrace.sources.files import ScratchFolder, SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# A task keeps one file open per output partition up to this limit, then falls back to sorting.
_MAX_CONCURRENT_WRITERS = 100

# Every open file buffers a row group and one page per column in memory, so both are kept small.
CONCURRENT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(10 * 2**20),
    "parquet.page.row.count.limit": "8000",
}

log = logging.getLogger(__name__)


class _ScratchTableRegistry(threading.local):
    """Thread-local registry of scratch table folders and the tables created by each active step."""

    def __init__(self):
        self.folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
        self.steps: list[list[DataFrame]] = []

    def __reduce__(self) -> tuple:
        """Pickle as an empty registry, since task closures may reference `materialize`."""
        return type(self), ()


_scratch_registry = _ScratchTableRegistry()


def get_shared_folder(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        folder = context.getCheckpointDir()
    return SharedPath(spark, folder)


def enable_checkpoints(spark: SparkSession) -> None:
    """Use the shared folder for checkpoints, in case it was configured after session startup."""
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(str(folder))


def create_local_df(spark: SparkSession, records: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from a few records without starting Python workers."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records)))


def read_parquet_with_schema(
    spark: SparkSession, schema: StructType, *paths: str
) -> DataFrame:
    """Read Parquet with a known schema, preserving the position and type of partition columns."""
    return (
        spark.read.schema(schema).parquet(*paths).selectExpr(*map(quoted, schema.names))
    )


def concurrent_partition_writes(spark: SparkSession) -> AbstractContextManager:
    """Enable concurrent output writers in this context, to avoid sorting rows by partition."""
    return setting(spark, _CONCURRENT_WRITERS_SETTING, str(_MAX_CONCURRENT_WRITERS))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a new Parquet table.

    Partitioned writes use concurrent writers, because sorting wide rows spills many times their
    stored size. They also clean up upstream shuffle files afterwards.
    """
    if not partition_by:
        df.write.parquet(path)
        return
    spark = df.sparkSession
    with concurrent_partition_writes(spark), setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        df.write.options(**CONCURRENT_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
            path
        )


def materialize(df: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `df` to a scratch table and read it back, truncating lineage and making its size known.

    Upstream shuffle files are cleaned up immediately. `options` are passed to the Parquet writer.
    """
    folder = ScratchFolder(get_shared_folder(df.sparkSession))
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.options(**options or {}).parquet(f"{folder}/rows")
    materialized_df = read_parquet_with_schema(
        df.sparkSession, df.schema, f"{folder}/rows"
    )
    _scratch_registry.folders[materialized_df] = folder
    if _scratch_registry.steps:
        _scratch_registry.steps[-1].append(materialized_df)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. They must not be read afterwards.

    Any other DataFrame is ignored, including one derived from a materialized table.
    """
    for table in tables:
        if folder := _scratch_registry.folders.pop(table, None):
            folder.remove()


def materialize_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of `step` and release the intermediate scratch tables it created."""
    _scratch_registry.steps.append([])
    try:
        result = step(*args)
    finally:
        intermediate_tables = _scratch_registry.steps.pop()
    materialized_df = materialize(result)
    release(*intermediate_tables)
    return materialized_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse within the context. Lost blocks are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class JobOutput:
    """The output folder of one job run. Existing results are never overwritten.

    Writing a result that already exists is an error, unless the job is `resumable`. In that case
    each result is committed atomically, and those completed before an interruption are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        folder: str | None = None,
        resumable: bool = False,
    ):
        self.folder = str(
            folder or get_shared_folder(spark) / f"{job}-{uuid.uuid4().hex}"
        )
        self._spark = spark
        self._resumable = resumable
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Write the result `name` by calling `write_fn` with the path to write to."""
        target = SharedPath(self._spark, self.path(name))
        if not self._resumable:
            write_fn(str(target))
        elif not target.exists():
            with target.drafted() as staging_path:
                write_fn(str(staging_path))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write `df` as the Parquet table `name` and return a DataFrame that reads it back."""
        self.write(name, lambda path: write_table(df, path, partition_by))
        return read_parquet_with_schema(self._spark, df.schema, self.path(name))

    def report(self, name: str, records: Sequence[dict]) -> None:
        """Write a few driver-side records as the Parquet table `name`."""
        self.table(name, create_local_df(self._spark, records).coalesce(1))

    def append(self, name: str, record: dict) -> None:
        """Append a row to the Parquet table `name` immediately, so long jobs can be monitored."""
        buffer = pa.BufferOutputStream()
        pq.write_table(pa.Table.from_pylist([record]), buffer)
        file = SharedPath(self._spark, self.path(f"{name}/{uuid.uuid4().hex}.parquet"))
        file.publish(buffer.getvalue().to_pybytes())
