"""Lossless downcasting of integer columns."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

# Spark's signed integer types and their widths in bits, narrowest first.
INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


class ValueRange(NamedTuple):
    """A column's minimum and maximum; both are None if it has no non-null values."""

    low: int | None
    high: int | None

    def fit(self, integer_type: str) -> bool:
        limit = 2 ** (INTEGER_BITS[integer_type] - 1)
        return self.low is None or (-limit <= self.low and self.high < limit)


def profile_integer_columns(df: DataFrame) -> DataFrame:
    """Return one row per integer column with its min, max, null count and type, in one pass."""
    profile_structs = ", ".join(
        f"struct('{name}' AS column_name, bigint(min(`{name}`)) AS min_value, "
        f"bigint(max(`{name}`)) AS max_value, count_if(`{name}` IS NULL) AS n_nulls, "
        f"'{dtype}' AS column_type)"
        for name, dtype in df.dtypes
        if dtype in INTEGER_BITS
    )
    return df.selectExpr(f"array({profile_structs}) AS profiles").selectExpr(
        "inline(profiles)"
    )


def downcast_integers(
    df: DataFrame, type_overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Cast each integer column to the narrowest type that fits, or to its `type_overrides` entry.

    Raises ValueError if a value would overflow a requested type, regardless of ANSI mode.
    """
    value_ranges = {
        row.column_name: ValueRange(row.min_value, row.max_value)
        for row in profile_integer_columns(df).collect()
    }
    target_types = {
        name: next(filter(value_range.fit, INTEGER_BITS))
        for name, value_range in value_ranges.items()
    }
    for name, dtype in (type_overrides or {}).items():
        if name not in value_ranges or dtype not in INTEGER_BITS:
            raise ValueError(f"cannot narrow {name} to {dtype}: both must be integers")
        if not value_ranges[name].fit(dtype):
            low, high = value_ranges[name]
            raise ValueError(
                f"{name} runs from {low} to {high}, which does not fit {dtype}"
            )
        target_types[name] = dtype
    return df.withColumns(
        {name: df[name].cast(dtype) for name, dtype in target_types.items()}
    )
