"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def add_prefix_sums(
    df: DataFrame,
    group_col: str,
    bucket_col: str,
    order_cols: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add an exclusive prefix sum column for each of `values`, partitioned by `group_col`.

    Rows are ordered by `bucket_col`, then `order_cols`. Buckets are summed in parallel, and only
    one total per bucket is combined across the group. Group and bucket values must not be null.
    """
    totals = df.groupBy(group_col, bucket_col).agg(
        *[F.sum(v).alias(name) for name, v in values.items()]
    )
    group_window = Window.partitionBy(group_col).orderBy(bucket_col)
    offset_cols = {
        name: F.sum(name).over(group_window) - F.col(name) for name in values
    }
    bucket_offsets = totals.withColumns(offset_cols)
    bucket_window = Window.partitionBy(group_col, bucket_col).orderBy(*order_cols)
    bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.join(bucket_offsets.hint("merge"), [group_col, bucket_col]).withColumns(
        {
            name: F.col(name) + F.sum(value).over(bucket_window) - value
            for name, value in values.items()
        }
    )
