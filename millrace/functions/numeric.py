"""Numeric column expressions. Nulls propagate unless noted otherwise."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller differences are floating-point rounding error, which depends on summation order.
FLOAT_TOLERANCE = 1e-9


def is_finite(value: Column, below: float = math.inf) -> Column:
    """Check that a value is finite and less than `below`. Never returns null.

    Spark orders NaN above every number, so NaN fails the upper bound check.
    """
    return value.isNotNull() & (value > -math.inf) & (value < below)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinity with null."""
    return F.when(is_finite(value), value)


def clip(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clip a value to [low, high]. Null bounds are ignored."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def relative_delta(value: Column, base: Column) -> Column:
    """Return (value - base) / base; null for a zero base, and exactly 0 if within tolerance."""
    delta = F.try_divide(value - base, base)
    return F.when(F.abs(delta) < FLOAT_TOLERANCE, 0.0).otherwise(delta)


def values_differ(left: Column, right: Column) -> Column:
    """Check whether the values differ by more than the tolerance, or exactly one is null."""
    return F.coalesce(
        F.abs(left - right) > FLOAT_TOLERANCE, left.isNull() != right.isNull()
    )


def minmax_scale(value: Column, low: float, high: float) -> Column:
    """Scale [low, high] to [0, 1], or to 0 if the bounds are equal."""
    return (value - low) / (high - low or 1.0)


def remap_values(value: Column, replacements: Mapping) -> Column:
    """Apply the replacements without chaining them, leaving unmapped values unchanged."""
    replaced = value
    for old, new in replacements.items():
        replaced = F.when(value == old, new).otherwise(replaced)
    return replaced
