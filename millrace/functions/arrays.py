"""Helpers for sequences and small tensors stored in array columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PADDING_ID = 0


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles, replacing nulls with 0."""
    return F.expr(
        f"array({', '.join(f'coalesce(double(`{name}`), 0D)' for name in columns)})"
    )


def pad_sequence(ids: Column, length: int) -> Column:
    """Right-pad or left-truncate a sequence to exactly `length` ids."""
    padded = F.concat(ids, F.array_repeat(F.lit(PADDING_ID), length))
    return F.slice(padded, F.greatest(F.size(ids) - length, F.lit(0)) + 1, length)


def next_ids(ids: Column) -> Column:
    """Shift a padded sequence left by one, giving the next id at each time step."""
    return F.array_append(F.slice(ids, 2, F.size(ids)), PADDING_ID)


def one_hot(index: Column, width: int, element_type: str) -> Column:
    """One-hot encode the 0-based `index` as an array of `width` numbers; null if out of range.

    Rows are looked up in a constant identity matrix, which suits alphabets and class labels.
    """
    identity_rows = [
        f"concat(array_repeat(0, {i}), array(1), array_repeat(0, {width - i - 1}))"
        for i in range(width)
    ]
    return F.get(
        F.expr(
            f"CAST(array({', '.join(identity_rows)}) AS array<array<{element_type}>>)"
        ),
        index,
    )


def one_hot_bytes(index: Column, width: int) -> Column:
    """One-hot encode the 0-based `index` as a binary value of `width` bytes."""
    zeros = bytes(width - 1)
    return F.substring(F.lit(zeros + b"\1" + zeros), width - index, width)


def argmax(values: Column) -> Column:
    """Return the 0-based index of the first occurrence of the maximum."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def collect_in_order(value_col: str, position_col: str) -> Column:
    """Aggregate non-null values into an array ordered by position, reversing a posexplode."""
    entry = f"IF({value_col} IS NULL, NULL, struct({position_col}, {value_col}))"
    return F.expr(f"sort_array(collect_list({entry})).{value_col}")
