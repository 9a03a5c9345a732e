"""SparkSession tuned for these jobs. They also run on any other session, slightly slower."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Streaming queries keep state for every key seen, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Iterative training checkpoints every few steps, and only the latest checkpoint is needed.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stage codegen over all the panel's columns costs more than it saves.
    "spark.sql.codegen.maxFields": "64",
    # Building the panel generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    name: str = "millrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and shared directory come from the Spark config."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for actions run in the block, and restore it on exit."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)
