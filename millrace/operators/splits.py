"""Train/validation splits with exact sizes."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import add_row_numbers


def split_ordered(
    df: DataFrame, order_by: Sequence[str], valid_fraction: Fraction, position: str
) -> DataFrame:
    """Add a row number column named `position` and a `split` column that holds out the last rows.

    `order_by` must order the rows uniquely. The last `valid_fraction` of the rows, rounded up, are
    labelled "valid" and the rest "train".
    """
    ranked, count = add_row_numbers(df, order_by, position)
    n_train = count - math.ceil(count * valid_fraction)
    return ranked.withColumn(
        "split", F.when(F.col(position) < n_train, "train").otherwise("valid")
    )


def random_split(
    df: DataFrame,
    id_column: str,
    fractions: Mapping[str, Fraction],
    default_split: str,
    seed: int,
) -> Column:
    """Return an expression that assigns each row of `df` to a random split by its unique bigint id.

    Each split in `fractions` gets that fraction of the rows, rounded down, and `default_split` gets
    the remainder. Rows are ranked by a collision-free hash of the seed and id. Only the hashes are
    sorted, to find the split boundaries, so the rows themselves need no shuffle or join.
    """
    id_hash = F.xxhash64(F.lit(seed), id_column)
    ranked, count = add_row_numbers(df.select(id_hash.alias("draw")), ["draw"], "place")
    ends = list(
        accumulate(math.floor(count * fraction) for fraction in fractions.values())
    )
    thresholds = dict(
        ranked.filter(F.col("place").isin(ends)).select("place", "draw").collect()
    )
    split = F.lit(default_split)
    for name, end in reversed(list(zip(fractions, ends))):
        below_threshold = id_hash < thresholds[end] if end < count else F.lit(True)
        split = F.when(below_threshold, name).otherwise(split)
    return split
