"""Lag features for tables with one row per key and period, allowing for missing periods."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.tables import require_columns


def with_lags(
    df: DataFrame, keys: Sequence[str], period: str, lags: Mapping[str, Iterable[int]]
) -> DataFrame:
    """Add ``<column>_lag_<k>``, the column's value for the same key exactly k periods earlier.

    `lags` maps each column to its values of k. A lag is null if that row is missing or the period
    is null; gaps are not forward-filled. Null is treated as a regular key value. The job fails if
    a key has duplicate periods. All lags share one shuffle and one sort.
    """
    require_columns(df, [*keys, period, *lags], "the table to lag")
    lag_specs = {
        f"{column}_lag_{k}": (column, k)
        for column, offsets in lags.items()
        for k in offsets
    }
    if not keys or any(k < 1 for _, k in lag_specs.values()):
        raise ValueError("lags need a key, and must be 1 or more")
    if conflicting_cols := sorted(lag_specs.keys() & set(df.columns)):
        raise ValueError(
            f"the table to lag already has the columns: {', '.join(conflicting_cols)}"
        )

    period_index = df[period].cast("bigint")
    window = Window.partitionBy(*keys).orderBy(period_index)
    is_duplicate = F.count("*").over(window.rangeBetween(0, 0)) > 1
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"a key has two rows for {period} "), period_index)
    )
    period_guard = F.when(period_index.isNull(), None).when(
        is_duplicate, duplicate_error
    )
    return df.withColumns(
        {
            name: period_guard.otherwise(
                F.first(df[column]).over(window.rangeBetween(-k, -k))
            )
            for name, (column, k) in lag_specs.items()
        }
    )
