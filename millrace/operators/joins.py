"""Join helpers that check a table's size before broadcasting and salt hot keys to handle skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.sizing import (
    BROADCAST_ROWS,
    estimate_bounded_partitions,
    has_at_most_rows,
    get_shuffle_partitions,
)
from millrace.sources.workspace import create_local_df, materialize

# Salt buckets per key when a lookup table is too large to broadcast.
LOOKUP_SALT_BUCKETS = 32

# Keys with up to this many rows are processed too quickly for salting to pay off.
HOT_KEY_ROWS = 5_000
_SPLITS_PER_PARTITION = 4

LARGE_GROUP_ROWS = 1_000_000

# Large groups are detected from a sample expected to contain at least this many rows of each.
_SAMPLES_PER_LARGE_GROUP = 100

# A task can group this many values in about 200 MB.
_GROUPED_VALUES = 4_000_000


def with_join_hint(
    table: DataFrame, rows: int, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Hint a broadcast or sort-merge join, given `rows` as an upper bound on the row count."""
    return table.hint("broadcast" if rows <= max_rows else "merge")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Count a narrow, cheap-to-compute table and hint a broadcast join if it is small."""
    return table.hint(
        "broadcast" if has_at_most_rows(table, BROADCAST_ROWS) else "merge"
    )


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    max_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join a narrow lookup `table` that is much smaller than `rows`, such as a vocabulary.

    A table of at most `max_rows` rows is broadcast. A larger one is replicated once per salt
    bucket, and `rows` is salted by a hash of its `salt_by` columns.
    """
    if has_at_most_rows(table, max_rows):
        return rows.join(F.broadcast(table), list(on), "left")
    salted_df = rows.withColumn("salt", F.pmod(F.hash(*salt_by), LOOKUP_SALT_BUCKETS))
    replicated_df = table.selectExpr(
        "*", f"explode(sequence(0, {LOOKUP_SALT_BUCKETS - 1})) AS salt"
    )
    return salted_df.join(replicated_df.hint("merge"), [*on, "salt"], "left").drop(
        "salt"
    )


def find_large_groups(
    rows: DataFrame, keys: Sequence[str], large_rows: int
) -> DataFrame:
    """Return the `keys` of groups with roughly `large_rows` rows or more, estimated by sampling."""
    fraction = min(1.0, _SAMPLES_PER_LARGE_GROUP / large_rows)
    sample_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return sample_counts.filter(F.col("count") >= large_rows * fraction / 2).select(
        *keys
    )


def repartition_for_aggregation(
    rows: DataFrame,
    keys: Sequence[str],
    sum_cols: Sequence[str],
    large_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Repartition `rows` by `keys` into partitions of bounded size, ahead of summing `sum_cols`.

    Map-side aggregation would hold every group of a file split in memory. Here only large groups
    are pre-aggregated, by all other columns, so that their raw rows do not end up in one task.
    """
    if not keys:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        estimate_bounded_partitions(rows, _GROUPED_VALUES),
        min(get_shuffle_partitions(rows), num_cores),
    )
    hashed_df = rows.withColumn("_key", F.xxhash64(*keys))
    large_groups = materialize(
        find_large_groups(hashed_df, ["_key"], large_rows).selectExpr(
            "*", "TRUE _large"
        )
    )
    if not large_groups.isEmpty():
        flagged_df = look_up(hashed_df, large_groups, ["_key"], salt_by=rows.columns)
        grouped = flagged_df.filter("_large").groupBy(
            *[name for name in rows.columns if name not in sum_cols]
        )
        partial_sums = grouped.agg(*[F.sum(name).alias(name) for name in sum_cols])
        rows = (
            flagged_df.filter("_large IS NULL")
            .select(*rows.columns)
            .unionByName(partial_sums)
        )
    return rows.repartition(num_partitions, *keys)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and a salted join that handles the skew.

    Needed because adaptive execution cannot split a skewed join whose other side is an aggregate.
    `pieces` holds each hot key's hash and its number of salt buckets.
    `tasks` is the partition count for salted joins, and defaults to that of other shuffles.
    """

    key: Sequence[str]
    salt_by: str
    pieces: DataFrame | None
    tasks: int | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, *key: str, salt_by: str, tasks: int | None = None
    ) -> "HotKeys":
        """Detect hot keys and size their salt buckets to be smaller than a partition.

        Only a few keys per partition can need multiple buckets, which bounds the size of `pieces`.
        """
        num_partitions = max(get_shuffle_partitions(rows), tasks or 0)
        bucket_rows = max(
            HOT_KEY_ROWS, rows.count() / num_partitions / _SPLITS_PER_PARTITION
        )
        hot_key_counts = (
            rows.groupBy(F.xxhash64(*key))
            .count()
            .filter(F.col("count") > bucket_rows)
            .collect()
        )
        salt_counts = [
            {"_key": key_hash, "_salts": math.ceil(count / bucket_rows)}
            for key_hash, count in hot_key_counts
        ]
        return cls(
            key,
            salt_by,
            create_local_df(rows.sparkSession, salt_counts) if salt_counts else None,
            tasks,
        )

    def _salted(self, df: DataFrame, salt_sql: str) -> DataFrame:
        hashed_df = df.withColumn("_key", F.xxhash64(*self.key))
        joined_df = hashed_df.join(F.broadcast(self.pieces), "_key", "left").fillna(
            1, "_salts"
        )
        return joined_df.withColumn("_salt", F.expr(salt_sql)).drop("_key", "_salts")

    def join(
        self, rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Sort-merge join a table that grows with the data and so must not be broadcast.

        Rows with hot keys are salted, and only the table's rows for those keys are replicated.
        The key columns must have the same types on both sides.
        """
        if self.pieces is None:
            return rows.join(table.hint("merge"), list(on), how)
        salted_df = self._salted(rows, f"pmod(xxhash64({self.salt_by}), _salts)")
        replicated_df = self._salted(table, "explode(sequence(0L, _salts - 1))")
        if self.tasks:
            salted_df, replicated_df = (
                df.repartition(self.tasks, *on, "_salt")
                for df in (salted_df, replicated_df)
            )
        return salted_df.join(replicated_df.hint("merge"), [*on, "_salt"], how).drop(
            "_salt"
        )
