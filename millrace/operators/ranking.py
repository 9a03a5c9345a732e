"""Exact global row numbering and ranking without sorting a whole table in a single task."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.sizing import has_at_most_rows
from millrace.sources.workspace import materialize

# monotonically_increasing_id stores the row index in this many low bits and the partition ID above.
ROW_BITS = 33

# A dimension table with at most this many rows is ranked in a single task.
SMALL_DIMENSION_ROWS = 10_000


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    count: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> NumberedRows:
    """Add `output_col`, a zero-based bigint row number ascending by the unique key `order_by`.

    Range partitions are sorted in parallel and materialized, so a task retry cannot renumber them.
    Only one count per partition is collected, to convert local row numbers to global ones.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0]
        + [
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ]
    )
    row_number = F.get(F.lit(offsets), partition_id) + F.col(output_col) % 2**ROW_BITS
    return NumberedRows(sorted_df.withColumn(output_col, row_number), int(offsets[-1]))


def label_encode(
    df: DataFrame, encodings: dict[str, str], small_rows: int = SMALL_DIMENSION_ROWS
) -> DataFrame:
    """Encode each label column's distinct values from 0 in sorted order; nulls stay null.

    `encodings` maps the name of each new int column to the label column it encodes.
    """
    output_cols = [*df.columns, *encodings]
    is_small = has_at_most_rows(df, small_rows)
    for code_col, label_col in encodings.items():
        has_label = F.col(label_col).isNotNull()
        if is_small:
            rank = F.dense_rank().over(Window.partitionBy(has_label).orderBy(label_col))
            df = df.withColumn(code_col, F.when(has_label, rank - 1))
        else:
            label_codes = add_row_numbers(
                df.filter(has_label).select(label_col).distinct(), [label_col], code_col
            ).rows
            df = df.join(
                label_codes.withColumn(code_col, F.col(code_col).cast("int")),
                label_col,
                "left",
            )
    return df.select(*output_cols)


def top_n_rows(df: DataFrame, order_by: Sequence, n: int, output_col: str) -> DataFrame:
    """Return the first `n` rows by `order_by`, numbered from 0 in the int column `output_col`.

    Each task keeps only its local top `n` rows, which avoids a full sort.
    """
    row_number = F.row_number().over(Window.orderBy(*order_by)) - 1
    return df.orderBy(*order_by).limit(n).withColumn(output_col, row_number)
