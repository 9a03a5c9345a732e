"""Run file streams over all available input with exactly-once semantics.

Append-only rows go to Spark's file sink. Keyed rows are upserted into Spark's state store, so a
batch only processes the keys it touches, and each run ends by publishing the state as Parquet.
"""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from millrace.session import setting
from millrace.sources.editions import SnapshotStore
from millrace.sources.files import SharedPath
from millrace.sources.tables import SCHEMAS
from millrace.sources.workspace import (
    CONCURRENT_WRITE_OPTIONS,
    JobOutput,
    read_parquet_with_schema,
    concurrent_partition_writes,
)

# Maximum files per micro-batch, which limits the work lost when a run is interrupted.
FILES_PER_BATCH = 10_000

_JVM_TRACE_SETTING = "spark.sql.pyspark.jvmStacktrace.enabled"


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table's Parquet files as a stream, with its declared schema."""
    # Use a glob so that the path can match a single file as well as a folder.
    pattern = f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.parquet(pattern)


def _checkpoint_path(output: JobOutput, name: str) -> str:
    return output.path(f"_progress/{name}")


def _file_sink(
    output: JobOutput, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
) -> DataStreamWriter:
    sink = rows.writeStream.format("parquet").option("path", output.path(name))
    return (
        sink.options(**CONCURRENT_WRITE_OPTIONS).partitionBy(*partition_by)
        if partition_by
        else sink
    )


def _run(output: JobOutput, sinks: Mapping[str, DataStreamWriter]) -> None:
    """Run the streaming queries concurrently until they have processed all available input."""
    queries = []
    try:
        for name, sink in sinks.items():
            writer = sink.option("checkpointLocation", _checkpoint_path(output, name))
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    except StreamingQueryException as error:
        # The message names the failing file, but only the JVM stack trace has the root cause.
        with setting(SparkSession.active(), _JVM_TRACE_SETTING, "true"):
            for cause in re.findall("Caused by: .*", str(error))[-1:]:
                error.add_note(cause)
        raise
    finally:
        for query in queries:
            query.stop()


def append_streams(
    output: JobOutput,
    streams: Mapping[str, DataFrame],
    partition_by: Sequence[str] = (),
) -> list[DataFrame]:
    """Append each stream's new rows to the table of the same name, and return the full tables.

    Spark reads these tables through the sink's commit log, so uncommitted files are ignored.
    """
    sinks = {
        name: _file_sink(output, name, rows, partition_by)
        for name, rows in streams.items()
    }
    spark = next(iter(streams.values())).sparkSession
    with concurrent_partition_writes(spark):
        _run(output, sinks)
    return [
        read_parquet_with_schema(spark, df.schema, output.path(name))
        for name, df in streams.items()
    ]


def _read_aggregation_state(
    agg_df: DataFrame, checkpoint: str
) -> tuple[int, DataFrame]:
    """Return a streaming aggregation's number of completed batches and its current state rows."""
    spark = agg_df.sparkSession
    if not SharedPath(spark, f"{checkpoint}/state").exists():
        return 0, spark.createDataFrame([], agg_df.schema)
    last_batch_id = (
        spark.read.format("state-metadata").load(checkpoint).first().maxBatchId
    )
    state_df = spark.read.format("statestore").load(checkpoint, batchId=last_batch_id)
    value_schema = StructType(
        agg_df.schema.fields[len(state_df.schema["key"].dataType) :]
    )
    # The state store names value fields after their aggregate functions, so match them by position.
    renamed_df = state_df.withColumn(
        "value", F.col("value").cast(value_schema.toNullable())
    )
    return last_batch_id + 1, renamed_df.select("key.*", "value.*").toDF(
        *agg_df.columns
    )


def refresh_aggregate(
    output: JobOutput,
    name: str,
    agg_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
    quarantine: DataFrame | None = None,
) -> DataFrame:
    """Update a streaming aggregation, apply `finalize` to its full state and publish the result.

    `agg_df` must have its grouping keys first, followed by sum, count, min or max aggregates, whose
    state equals their result. No aggregate may be repeated. The result is the ``rows`` table of the
    latest snapshot under `name`; a run without new input publishes no new snapshot. An optional
    stream of rejected rows is appended to ``quarantine`` concurrently.
    """
    sinks = {name: agg_df.writeStream.outputMode("update").format("noop")}
    if quarantine is not None:
        sinks["quarantine"] = _file_sink(output, "quarantine", quarantine)
    _run(output, sinks)

    batch_count, state = _read_aggregation_state(agg_df, _checkpoint_path(output, name))
    store = SnapshotStore(agg_df.sparkSession, output.path(name))
    snapshot_name = f"after {batch_count} batches"
    if not store.has(snapshot_name):
        with store.publishing(snapshot_name) as snapshot:
            snapshot.write("rows", finalize(state))
    return store.latest().read("rows")
