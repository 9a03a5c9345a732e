"""Scans over per-epoch training curves, split into blocks so no task holds an entire long curve."""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.workspace import materialize

BLOCK_EPOCHS = 2**15

_INITIAL_STATE_SQL = """named_struct(
    'stop_epoch', int(NULL), 'kept_epoch', int(NULL), 'kept_value', double(NULL),
    'waited', 0, 'seen', 0L)"""

_UPDATE_STATE_SQL = """aggregate(points, state, (s, p) -> CASE
    WHEN s.stop_epoch IS NOT NULL THEN s
    WHEN p.value IS NOT NULL AND (s.kept_value IS NULL OR p.value + margin < s.kept_value)
    THEN named_struct(
        'stop_epoch', int(NULL), 'kept_epoch', p.epoch, 'kept_value', p.value,
        'waited', 0, 'seen', s.seen + 1)
    ELSE named_struct(
        'stop_epoch', IF(s.waited + 1 = {patience}, p.epoch, NULL),
        'kept_epoch', s.kept_epoch, 'kept_value', s.kept_value,
        'waited', s.waited + 1, 'seen', s.seen + 1)
    END)"""


def with_running_min(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    output_col: str,
    block_epochs: int = BLOCK_EPOCHS,
) -> DataFrame:
    """Add `output_col`, the running minimum of each curve's non-null values in `epoch` order."""
    blocked_df = df.withColumns(
        {"block": F.floor(F.col("epoch") / block_epochs), output_col: value}
    )
    prior_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_mins = blocked_df.groupBy(*keys, "block").agg(F.min(output_col).alias("low"))
    prior_mins = block_mins.select(
        *keys, "block", F.min("low").over(prior_blocks).alias("carried")
    )
    min_in_block = F.min(output_col).over(
        Window.partitionBy(*keys, "block").orderBy("epoch")
    )
    joined_df = blocked_df.join(prior_mins, [*keys, "block"])
    return joined_df.select(
        *df.columns, F.least("carried", min_in_block).alias(output_col)
    )


def _chunk_curves(curves: DataFrame, keys: list[str], block_epochs: int) -> DataFrame:
    """Split curves into consecutive, bounded-size chunks of `points`, indexed by `stretch` from 0."""
    blocked_df = curves.withColumn("block", F.floor(F.col("epoch") / block_epochs))
    block_sizes = blocked_df.groupBy(*keys, "block").agg(
        F.count("*").alias("n"), F.count("value").alias("n_values")
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    chunk_assignments = block_sizes.selectExpr(
        *keys,
        "block",
        f"(sum(n) OVER ({partition_clause} ORDER BY block) - n) DIV {block_epochs} AS stretch",
        f"sum(n) OVER ({partition_clause}) AS length",
        f"sum(n_values) OVER ({partition_clause}) > 0 AS has_values",
    )
    return (
        blocked_df.join(chunk_assignments.filter("has_values"), [*keys, "block"])
        .groupBy(*keys, "margin", "length", "stretch")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(int(epoch) AS epoch, value))) AS points"
            )
        )
    )


def simulate_early_stopping(
    curves: DataFrame,
    keys: Sequence[str],
    patience: int,
    block_epochs: int = BLOCK_EPOCHS,
) -> DataFrame:
    """Simulate early stopping on curves of `epoch` and `value`, each with its own `margin`.

    An epoch improves if its value is below the last improving epoch's by more than the margin.
    Returns one row per curve that has a non-null value, with `stop_epoch` (the epoch that completes
    `patience` consecutive epochs without improvement), `kept_epoch` and `kept_value` (the last
    improvement), and `epochs_saved` (the number of epochs after the stop).

    The rule is sequential, so each iteration processes one chunk of every curve. Only curves longer
    than `block_epochs` that have not stopped in their first chunk need a second iteration.
    """
    keys = list(keys)
    chunks = materialize(_chunk_curves(curves, keys, block_epochs))
    next_state_sql = f"{_UPDATE_STATE_SQL.format(patience=patience)} AS state"
    is_active = F.expr("state.stop_epoch IS NULL AND state.seen < length")
    current_chunks = chunks.filter("stretch = 0").withColumn(
        "state", F.expr(_INITIAL_STATE_SQL)
    )
    finished_dfs = []
    for chunk_index in count(1):
        states = current_chunks.selectExpr(*keys, "length", next_state_sql)
        finished_dfs.append(states.filter(~is_active))
        active_states = states.filter(is_active).select(*keys, "state")
        if active_states.isEmpty():
            break
        current_chunks = materialize(
            chunks.filter(F.col("stretch") == chunk_index).join(active_states, keys)
        )
    return reduce(DataFrame.union, finished_dfs).selectExpr(
        *keys,
        "state.stop_epoch",
        "state.kept_epoch",
        "state.kept_value",
        "length - state.seen AS epochs_saved",
    )
