"""Vectorised NumPy operations on array columns, run on Arrow batches inside Spark tasks."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batch = list[np.ndarray]
ArraySums = dict[object, np.ndarray]

# Maximum number of partial aggregates merged in a single reduce step.
FAN_IN = 32

# Output is flushed to the JVM after each input batch, or earlier once it reaches this size.
_BATCH_BYTES = 16 * 2**20


def to_tensor(column: pa.Array) -> np.ndarray:
    """Convert a column of scalars or equal-length, possibly nested arrays to a rows-first array."""
    shape = [len(column)]
    while pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        lengths = column.value_lengths().unique().to_pylist()
        if len(lengths) != 1 or None in lengths:
            raise ValueError(f"a tensor needs arrays of one length, not {lengths[:5]}")
        shape.extend(lengths)
        column = column.flatten()
    return column.to_numpy(zero_copy_only=False).reshape(shape)


def from_tensor(tensor: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    """Convert a tensor to an Arrow array of the given type. This is the inverse of `to_tensor`."""
    if not pa.types.is_list(arrow_type):
        return pa.array(tensor).cast(arrow_type, safe=False)
    rows, width, *inner_dims = tensor.shape
    values = from_tensor(
        tensor.reshape(rows * width, *inner_dims), arrow_type.value_type
    )
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, values, arrow_type
    )


def map_tensors(
    df: DataFrame,
    func: Callable[..., Sequence[np.ndarray]],
    input_cols: Sequence[str],
    output_ddl: str,
    rows_per_call: int = 512,
) -> DataFrame:
    """Replace `input_cols` with the columns in `output_ddl`, passing all other columns through.

    `func` takes one tensor per input column and returns one per output column. It always receives
    `rows_per_call` rows; short chunks are padded by repeating their rows. This bounds memory use
    and keeps floating-point rounding in matrix products independent of how rows are batched.
    """
    passthrough = [field for field in df.schema if field.name not in input_cols]
    schema = StructType([*passthrough, *StructType.fromDDL(output_ddl)])
    names = schema.fieldNames()
    passthrough_names = [field.name for field in passthrough]
    output_types = to_arrow_schema(schema).types[len(passthrough) :]

    def process_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        padded_indices = np.arange(rows_per_call) % chunk.num_rows
        results = func(*[to_tensor(chunk[name])[padded_indices] for name in input_cols])
        results = [result[: chunk.num_rows] for result in results]
        outputs = [
            from_tensor(*pair) for pair in zip(results, output_types, strict=True)
        ]
        return pa.record_batch(
            [*(chunk[name] for name in passthrough_names), *outputs], names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffer_bytes = [], 0
            for start in range(0, batch.num_rows, rows_per_call):
                buffer.append(process_chunk(batch.slice(start, rows_per_call)))
                buffer_bytes += buffer[-1].nbytes
                if (
                    buffer_bytes >= _BATCH_BYTES
                    or start + rows_per_call >= batch.num_rows
                ):
                    yield pa.concat_batches(buffer)
                    buffer, buffer_bytes = [], 0

    return df.mapInArrow(process_partition, schema)


def raise_malloc_trim_threshold() -> None:
    """Raise glibc's trim threshold so that a task's batches reuse memory without new page faults.

    After freeing a block of this size, glibc retains up to twice as much freed memory for reuse.
    """
    np.empty(30 * 2**20, np.uint8)


def merge_sums(partials: Iterable[ArraySums]) -> ArraySums:
    """Sum dictionaries of arrays by key."""
    total = {}
    for partial in partials:
        for key, value in partial.items():
            total[key] = total[key] + value if key in total else value
    return total


def map_to_pickled(
    df: DataFrame, func: Callable[[Iterator[Batch]], Iterable]
) -> DataFrame:
    """Apply `func` to each partition's batches and return one row per pickled output object."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tensors = (
            [*map(to_tensor, batch.columns)] for batch in batches if batch.num_rows
        )
        for item in func(tensors):
            yield pa.record_batch([[cloudpickle.dumps(item)]], ["item"])

    renamed = df.toDF(*[f"column_{index}" for index in range(len(df.columns))])
    return renamed.mapInArrow(process_partition, "item binary")


def _unpickle(row: Row) -> object:
    return cloudpickle.loads(row.item)


def to_unpickled_rdd(pickled_df: DataFrame) -> RDD:
    """Deserialise the output of `map_to_pickled` into an RDD of objects."""
    return pickled_df.rdd.map(_unpickle)


def _tree_reduce_sums(partials: RDD) -> ArraySums:
    depth = math.ceil(math.log(partials.getNumPartitions(), FAN_IN))
    return partials.treeReduce(lambda *pair: merge_sums(pair), depth)


def sum_item_partitions(
    items: RDD, aggregate: Callable[[Iterator], ArraySums]
) -> ArraySums:
    """Apply `aggregate` to each RDD partition and sum the results."""
    partials = items.mapPartitions(lambda partition: [aggregate(partition)])
    if partials.getNumPartitions() > FAN_IN:
        return _tree_reduce_sums(partials)
    return merge_sums(partials.collect())


def sum_items(items: RDD, aggregate: Callable[..., ArraySums]) -> ArraySums:
    """Sum `aggregate` over all items. Cached items are reused across passes without conversion."""
    return sum_item_partitions(
        items, lambda partition: merge_sums(map(aggregate, partition))
    )


def sum_partitions(
    df: DataFrame, aggregate: Callable[[Iterator[Batch]], ArraySums]
) -> ArraySums:
    """Apply `aggregate` to each partition's batches (one tensor per column) and sum the results.

    The size of a partial aggregate must not depend on the row count. Uses a tree reduction when
    there are more than `FAN_IN` partitions.
    """
    partials = map_to_pickled(df, lambda batches: [aggregate(batches)])
    if partials.rdd.getNumPartitions() > FAN_IN:
        return _tree_reduce_sums(to_unpickled_rdd(partials))
    return merge_sums(map(_unpickle, partials.collect()))


def sum_tensors(df: DataFrame, aggregate: Callable[..., ArraySums]) -> ArraySums:
    """Apply `aggregate` to each batch, passed as one tensor per column, and sum the results."""
    return sum_partitions(
        df, lambda batches: merge_sums(aggregate(*batch) for batch in batches)
    )
