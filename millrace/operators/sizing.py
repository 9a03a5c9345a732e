"""Size-based tuning of broadcasts, partitioning and code generation."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from millrace.session import setting

# For narrow rows (a few numbers or short strings), this is a broadcast of some tens of megabytes.
BROADCAST_ROWS = 500_000

# The typical size of a Parquet row group, which is the smallest unit that a scan task can read.
ROW_GROUP_BYTES = 128 * 2**20

# With this many buckets, no task merges more than a thousand sketches from a million scan tasks.
SKETCH_LANES = 1_000

_MIN_TASK_ROWS, _MAX_TASK_ROWS = 4_000, 1_000_000

# Key weights are aggregated into at most this many hash buckets.
_CLUSTERS = 4_096

# Narrow numeric rows take about twenty times their stored size while being grouped or sorted.
_TASK_BYTES = 8 * 2**20
_PARTITION_BYTES = 3 * 2**20
_PARTITION_BYTES_CONFS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_UNKNOWN_BYTES = 2**63 - 1

# A generated method with more bytecode than this takes many seconds to JIT-compile.
_HUGE_METHOD_LIMIT_CONF = "spark.sql.codegen.hugeMethodLimit"
_HUGE_METHOD_LIMIT = "2500"


def has_at_most_rows(df: DataFrame, rows: int) -> bool:
    """Return whether `df` has at most `rows` rows, without running a full count."""
    return df.select(F.lit(1)).limit(rows + 1).count() <= rows


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for a shuffle that precedes row-multiplying or expensive work.

    Adaptive execution sizes partitions by input bytes, so it would give such work too few.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_max_tasks(df: DataFrame) -> int:
    """Return a task count high enough to keep the cluster busy."""
    return max(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )


def estimate_bounded_partitions(df: DataFrame, values_per_task: int) -> int:
    """Count `df` and return the partitions needed for at most about `values_per_task` values each."""
    return math.ceil(df.count() * len(df.columns) / values_per_task)


def get_balanced_task_count(
    spark: SparkSession, rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count that fills all cores evenly with at most `max_rows` rows per task.

    Small inputs get fewer tasks, of about `min_rows` rows each.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        min(
            math.ceil(rows / max_rows / num_cores) * num_cores,
            math.ceil(rows / min_rows),
        ),
        1,
    )


def repartition_by_weight(
    df: DataFrame,
    key: str,
    split_by: Sequence[str],
    weights: DataFrame,
    min_rows: int,
    max_rows: int,
) -> DataFrame:
    """Repartition `df` to balance output rows across tasks, with as few keys per task as possible.

    Summing ``n_rows`` in `weights` gives the output row count of each `key`. Keys are assigned to
    partitions by cumulative weight, and a key that spans several is split by its `split_by`
    columns. Unlike range partitioning, this does not recompute `df` to sample it.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_CLUSTERS))
    bucket_sizes = dict(sorted(weights.groupBy(bucket).agg(F.sum("n_rows")).collect()))
    total_rows = sum(bucket_sizes.values())
    if not total_rows:
        return df

    def look_up_by_bucket(rows: Iterable[int]) -> Column:
        return F.expr(f"map({', '.join(map('{}L, {}L'.format, bucket_sizes, rows))})")[
            bucket
        ]

    offset = look_up_by_bucket(accumulate(bucket_sizes.values(), initial=0))
    size = look_up_by_bucket(bucket_sizes.values())
    position = offset + F.pmod(F.xxhash64(*split_by), F.greatest(size, F.lit(1)))
    num_partitions = get_balanced_task_count(
        df.sparkSession, total_rows, min_rows, max_rows
    )
    return df.repartitionById(
        num_partitions, F.floor(position / total_rows * num_partitions).cast("int")
    )


def _largest_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


@contextmanager
def small_tasks(df: DataFrame) -> Iterator[None]:
    """Temporarily cap partition sizes, so a larger input to `df` gets more tasks, not larger ones."""
    spark = df.sparkSession
    input_bytes = _largest_input_bytes(df)
    with ExitStack() as stack:
        if input_bytes > _TASK_BYTES:
            num_partitions = max(
                get_shuffle_partitions(df), math.ceil(input_bytes / _PARTITION_BYTES)
            )
            stack.enter_context(
                setting(spark, "spark.sql.shuffle.partitions", str(num_partitions))
            )
            for conf_key in _PARTITION_BYTES_CONFS:
                stack.enter_context(setting(spark, conf_key, str(_TASK_BYTES)))
        yield


def group_by_task_bucket(df: DataFrame, *keys: str) -> GroupedData:
    """Group by `keys` and a bucket of partition IDs, as the first step of a two-level sketch merge."""
    return df.withColumn("lane", F.spark_partition_id() % SKETCH_LANES).groupBy(
        *keys, "lane"
    )


def get_training_partitions(rows: int) -> int:
    """Return the number of partitions for fitting a model on `rows` rows.

    Task count and task size grow together, since each task sends fixed-size partial aggregates.
    The result depends only on the row count, because partitioning affects MLlib's random choices.
    """
    return math.ceil(max(math.sqrt(rows / _MIN_TASK_ROWS), rows / _MAX_TASK_ROWS, 1))


def ensure_parallelism(table: DataFrame, unique_key: str) -> DataFrame:
    """Distribute a stored table whose rows are expensive to process across all cores.

    A table with less than one row group per core is repartitioned; a larger one is left unchanged.
    """
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    stored_bytes = int(
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        table.repartition(num_cores, unique_key)
        if stored_bytes < num_cores * ROW_GROUP_BYTES
        else table
    )


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap generated method size, so wide scans are not fused into one huge method."""
    return setting(spark, _HUGE_METHOD_LIMIT_CONF, _HUGE_METHOD_LIMIT)
