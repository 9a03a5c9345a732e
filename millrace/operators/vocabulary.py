"""Token counting and vocabulary indexing for word or character tokens."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.ranking import top_n_rows


def count_tokens(
    df: DataFrame, tokens: Column, order: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct `token` with its `freq`, `last_position` in any row and `first_seen`.

    `first_seen` is a sort key for the first occurrence: the integer column `order`, then position.
    Both are packed into one decimal because taking the min of a struct would sort all tokens.
    """
    row_offset = f"CAST({order} AS decimal(19)) * {2**31} AS row_place"
    rows = df.select(*by, F.expr(row_offset), tokens.alias("tokens"))
    occurrences = rows.selectExpr(
        *by, "row_place", "posexplode_outer(tokens) AS (position, token)"
    )
    return (
        occurrences.filter("token IS NOT NULL")
        .groupBy(*by, "token")
        .agg(
            F.expr("count(*) AS freq"),
            F.expr("max(position) AS last_position"),
            F.expr("min(row_place + position) AS first_seen"),
        )
    )


def merge_token_counts(counts: DataFrame, token_expr: Column) -> DataFrame:
    """Map each token through `token_expr` and re-aggregate the counts."""
    return counts.groupBy(token_expr.alias("token")).agg(
        F.sum("freq").alias("freq"), F.min("first_seen").alias("first_seen")
    )


def vocabulary_order() -> list[Column]:
    """Return the vocabulary sort order: descending frequency, then first occurrence."""
    return [F.desc("freq"), F.asc("first_seen")]


def top_tokens(counts: DataFrame, size: int) -> DataFrame:
    """Return the `size` most frequent tokens with a 1-based `token_id`; 0 is the padding id."""
    ranked = top_n_rows(counts, vocabulary_order(), size, "token_id")
    return ranked.withColumn("token_id", F.col("token_id") + 1)
