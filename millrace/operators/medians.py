"""Exact medians that stay efficient when group sizes are heavily skewed.

An exact median needs a group's distinct values in one partition. For a large group, a KLL sketch
proposes a bracket (lower and upper bound) around the median, and an exact count verifies it. This
repeats within the bracket until few values remain. Clipping to the bracket preserves the median and
collapses everything outside it into two distinct values. Sketches are merged in two levels, so
scans keep their parallelism.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.numeric import clip
from millrace.functions.sketches import (
    QUANTILE_SKETCH_SIZE,
    quantile_sketch,
    estimate_quantiles,
)
from millrace.operators.joins import (
    LARGE_GROUP_ROWS,
    repartition_for_aggregation,
    find_large_groups,
    look_up,
)
from millrace.operators.sizing import group_by_task_bucket
from millrace.sources.workspace import materialize, release

# Number of quantile intervals. A bracket spans three, each over twice the sketch's rank error.
_STEPS = 2_048


def _filter_wide_bracket_rows(
    values: DataFrame, brackets: DataFrame, keys: list[str]
) -> DataFrame:
    return look_up(values, brackets, keys, salt_by=["value"]).filter("is_wide")


def _proposed(values: DataFrame, wide: DataFrame, keys: list[str]) -> DataFrame:
    """Add candidate bounds ``new_low`` and ``new_high``, values in each bracket near the median.

    A null bound means the bracket is unbounded on that side.
    """
    value_in_bracket = F.expr("IF(value <= low OR value >= high, NULL, value)")
    partial_sketches = group_by_task_bucket(
        _filter_wide_bracket_rows(values, wide, keys), *wide.columns
    ).agg(
        quantile_sketch(value_in_bracket).alias("sketch"),
        F.count(value_in_bracket).alias("inside"),
        F.expr("count(value) / 2 - count_if(value <= low) AS to_middle"),
    )
    quantiles = estimate_quantiles(
        "sketch", F.sum("inside"), np.linspace(0, 1, _STEPS + 1)
    )
    median_index = F.try_divide(F.sum("to_middle"), F.sum("inside")) * _STEPS
    merged_df = partial_sketches.groupBy(*wide.columns).agg(
        quantiles.alias("steps"), F.floor(median_index).alias("middle")
    )
    new_bounds = [
        F.coalesce(
            F.get("steps", clip(F.col("middle") + offset, 0, _STEPS).cast("int")), bound
        )
        for bound, offset in (("low", -1), ("high", 2))
    ]
    return merged_df.select(*wide.columns, *new_bounds).toDF(
        *wide.columns, "new_low", "new_high"
    )


def _verify_bounds(
    values: DataFrame, candidates: DataFrame, keys: list[str], max_bracket_rows: int
) -> DataFrame:
    """Accept each bound with under half of the group's values beyond it. At least one qualifies."""
    bound_checks = (
        _filter_wide_bracket_rows(values, candidates, keys)
        .groupBy(*candidates.columns)
        .agg(
            F.expr("2 * count_if(value < new_low) < count(value) AS low_holds"),
            F.expr("2 * count_if(value > new_high) < count(value) AS high_holds"),
            F.expr("count_if(value > new_low AND value < new_high) AS inside"),
        )
    )
    return bound_checks.selectExpr(
        *keys,
        "IF(low_holds, new_low, low) AS low",
        "IF(high_holds, new_high, high) AS high",
        f"NOT (low_holds AND high_holds) OR inside > {max_bracket_rows} AS is_wide",
    )


def _clip_large_groups(
    values: DataFrame, keys: list[str], large_rows: int
) -> DataFrame:
    """Clip `value` in groups of roughly `large_rows` rows or more, preserving each median."""
    large_groups = find_large_groups(
        values.filter("value IS NOT NULL"), keys, large_rows
    )
    initial_bounds = "double(NULL) AS low", "double(NULL) AS high", "TRUE AS is_wide"
    brackets = materialize(large_groups.selectExpr(*keys, *initial_bounds))
    clipped_df = values
    while not (wide_brackets := brackets.filter("is_wide")).isEmpty():
        previous_brackets = brackets
        candidates = materialize(_proposed(values, wide_brackets, keys))
        narrowed_brackets = _verify_bounds(values, candidates, keys, large_rows)
        brackets = materialize(
            previous_brackets.filter("NOT is_wide").union(narrowed_brackets)
        )
        release(previous_brackets, candidates)
        clipped_value = clip(F.col("value"), F.col("low"), F.col("high"))
        clipped_df = look_up(values, brackets, keys, salt_by=["value"]).withColumn(
            "value", clipped_value
        )
    return clipped_df


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    count_conditions: dict[str, Column],
    large_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Return each group's keys, conditional counts and the `median` of its non-null values.

    `count_conditions` maps output columns to conditions whose matches are counted in the same pass.
    """
    flags = [condition.alias(name) for name, condition in count_conditions.items()]
    values = df.select(*keys, value.cast("double").alias("value"), *flags)
    indicators = {
        "copies": F.col("value").isNotNull(),
        **{name: F.col(name) for name in count_conditions},
    }
    clipped_df = _clip_large_groups(values, list(keys), large_rows).select(
        *keys,
        "value",
        *[
            F.when(flag, 1).otherwise(0).alias(name)
            for name, flag in indicators.items()
        ],
    )
    value_counts = (
        repartition_for_aggregation(clipped_df, keys, list(indicators), large_rows)
        .groupBy(*keys, "value")
        .agg(*[F.sum(name).alias(name) for name in indicators])
    )
    window = Window.partitionBy(*keys).orderBy("value")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    cumulative_count = F.sum("copies").over(
        window.rowsBetween(start, Window.currentRow)
    )
    total_count = F.sum("copies").over(window.rowsBetween(start, end))
    ranked_df = value_counts.withColumns(
        {"up_to": cumulative_count, "half": total_count / 2}
    )
    is_middle_value = F.col("half").between(
        F.col("up_to") - F.col("copies"), F.col("up_to")
    )
    return ranked_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_conditions],
        F.avg(F.when(is_middle_value, F.col("value"))).alias("median"),
    )


def column_median(df: DataFrame, column: str) -> float | None:
    """Return the exact median of a column, or None if it has no non-null values.

    Small inputs need only one pass, because the sketch retains all of their values.
    """
    values = df.select(
        F.lit("all").alias("rows"), F.col(column).cast("double").alias("value")
    )
    sketch = quantile_sketch("value").alias("sketch")
    partial_sketches = group_by_task_bucket(values).agg(
        sketch, F.count("value").alias("n")
    )
    middle_ranks = [0.5, 0.5 + 1 / (4 * QUANTILE_SKETCH_SIZE)]
    count, middle_values = partial_sketches.agg(
        F.sum("n"), estimate_quantiles("sketch", F.sum("n"), middle_ranks)
    ).first()
    if not count:
        return None
    if count < QUANTILE_SKETCH_SIZE:
        return sum(middle_values) / 2
    return grouped_median(values, ["rows"], F.col("value"), {}).first()["median"]
