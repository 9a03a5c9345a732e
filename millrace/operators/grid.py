"""Dense grids: the per-period cross join of two dimensions, such as active shops and active items.

A grid is built from its sparse *cells*, the combinations that have fact rows. `small_dim` is the
dimension with fewer entities and `large_dim` is the one that grows with the data.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.sizing import get_shuffle_partitions


class GridDimension(NamedTuple):
    """A grid dimension: its entity column and the columns to group the entities by."""

    entity: str
    by: Sequence[str]


def salted_join_on_period(
    small_df: DataFrame, large_df: DataFrame, period: str
) -> DataFrame:
    """Join on the period alone, salting `large_df` as the key has too few values to parallelize."""
    num_partitions = get_shuffle_partitions(large_df)
    salted_df = large_df.selectExpr("*", f"pmod(hash(*), {num_partitions}) AS salt")
    replicated_df = small_df.selectExpr(
        "*", f"explode(sequence(0, {num_partitions - 1})) AS salt"
    )
    partitioned_df = salted_df.repartition(num_partitions, period, "salt")
    return partitioned_df.join(
        replicated_df.hint("shuffle_hash"), [period, "salt"]
    ).drop("salt")


def aggregate_grid_blocks(
    cells: DataFrame,
    period: str,
    value: str,
    small_dim: GridDimension,
    large_dim: GridDimension,
) -> DataFrame:
    """Return partial aggregates that sum to the dense grid's `n_rows` and `total` for each block.

    A block is one combination of the period and both dimensions' grouping columns. Its row count
    is the product of its entity counts in each dimension and its total comes from the cells, so
    zero-valued rows are counted without being generated.
    """

    def count_entities(dimension: GridDimension, output_col: str) -> DataFrame:
        return cells.groupBy(period, *dimension.by).agg(
            F.count_distinct(dimension.entity).alias(output_col)
        )

    keys = [period, *small_dim.by, *large_dim.by]
    entity_counts = salted_join_on_period(
        count_entities(small_dim, "n_few"), count_entities(large_dim, "n_many"), period
    )
    totals = cells.groupBy(*keys).agg(F.sum(value).alias("total"))
    return entity_counts.selectExpr(
        *keys, "n_few * n_many AS n_rows", "0D AS total"
    ).union(totals.selectExpr(*keys, "0L AS n_rows", "total"))


def roll_up_block_means(
    blocks: DataFrame, period: str, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Roll blocks up to several groupings of up to two integer columns each, in one shuffle.

    Returns `group_name`, the period, `key_1`, `key_2`, `n_rows` and `mean`. A block with a null
    in any of a grouping's columns is excluded from that grouping.
    """

    def build_grouping_struct(name: str, columns: Sequence[str]) -> str:
        key_1, key_2, *_ = (*columns, "NULL", "NULL")
        keys_not_null = (
            " AND ".join(f"{column} IS NOT NULL" for column in columns) or "TRUE"
        )
        return (
            f"struct('{name}' AS group_name, bigint({key_1}) AS key_1, bigint({key_2}) AS key_2, "
            f"{keys_not_null} AS belongs)"
        )

    grouping_structs = ", ".join(
        build_grouping_struct(name, columns) for name, columns in groupings.items()
    )
    return (
        blocks.selectExpr(
            period, "n_rows", "total", f"inline(array({grouping_structs}))"
        )
        .filter("belongs")
        .groupBy("group_name", period, "key_1", "key_2")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("total") / F.sum("n_rows")).alias("mean"),
        )
    )
