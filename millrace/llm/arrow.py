"""Helpers for running NumPy and Arrow code over a DataFrame of texts in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.llm.words import SLICE_BYTES, slice_by_bytes


class _PickleByValueWrapper:
    """Serialises a value along with any classes it uses from this package; unpickles to the value."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size without requiring executors to import its class."""
    return spark.sparkContext.broadcast(_PickleByValueWrapper(value))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_text_batches(
    df: DataFrame,
    func: Callable[..., Sequence],
    output_schema: str,
    batch_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to batches holding roughly `batch_bytes` bytes of the ``text`` column.

    `func` takes one Arrow array per column of `df` and returns one per column of `output_schema`.
    """
    arrow_schema = ddl_to_arrow_schema(output_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], batch_bytes):
                yield pa.record_batch(
                    list(func(*batch[row_slice].columns)), schema=arrow_schema
                )

    return df.mapInArrow(map_partition, output_schema)
