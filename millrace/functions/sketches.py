"""Approximate aggregates in bounded memory, using HyperLogLog and KLL sketches."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**16 registers give a standard error of 0.4%.
_LOG2_REGISTERS = 16

# A KLL sketch is exact for fewer values than its size. Above that, the rank error at this size is
# below 0.0002 with 99% confidence, and practically never reaches 0.0005.
QUANTILE_SKETCH_SIZE = 2**14


def distinct_sketch(*values: Column | str, where: Column | None = None) -> Column:
    """Build an HLL sketch of the distinct combinations of `values` in rows matching `where`.

    The values are hashed first, because the sketch itself would skip empty strings.
    """
    hashed = F.xxhash64(*values)
    filtered = hashed if where is None else F.when(where, hashed)
    return F.hll_sketch_agg(filtered, _LOG2_REGISTERS)


def estimate_distinct_count(sketches: Column | str) -> Column:
    """Merge a group's HLL sketches and estimate the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def quantile_sketch(value: Column | str) -> Column:
    """Build a KLL quantile sketch of a double column, ignoring nulls."""
    return F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE)


def estimate_quantiles(
    sketches: Column | str, count: Column, probabilities: Sequence[float]
) -> Column:
    """Merge a group's KLL sketches and estimate the given quantiles; null if `count` is 0."""
    ranks = F.split(F.lit(",".join(map(str, probabilities))), ",").cast("array<double>")
    merged = F.kll_merge_agg_double(sketches, QUANTILE_SKETCH_SIZE)
    return F.when(count > 0, F.kll_sketch_get_quantile_double(merged, ranks))
