"""Select the surviving row in each group of duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import HotKeys
from millrace.operators.sizing import BROADCAST_ROWS, has_at_most_rows
from millrace.sources.workspace import materialize


def identity() -> Column:
    """Build a document key that handles null or duplicate ids and sorts by id, nulls last.

    The key is cast to the exact type it has once materialized. Otherwise a join would cast it and
    trigger an extra shuffle.
    """
    key_struct = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64("text"))
    return key_struct.cast(
        "struct<nameless boolean, doc_id bigint, text_hash bigint>"
    ).alias("identity")


def skew_safe_left_join(
    rows: DataFrame, table: DataFrame, key: str, narrow: bool = True
) -> DataFrame:
    """Left-join `rows` with `table`, salting hot keys to handle skew.

    Both inputs should be materialized, and `rows` must have a ``row_no`` column. A `narrow` table
    (one with fixed-size rows) is broadcast instead if its row count is small enough.
    """
    if narrow and has_at_most_rows(table, BROADCAST_ROWS):
        return rows.join(F.broadcast(table), key, "left")
    return HotKeys.of(rows, key, salt_by="row_no").join(rows, table, [key])


def materialise_with_row_no(rows: DataFrame) -> DataFrame:
    """Materialize the rows with a unique ``row_no`` that distinguishes even identical rows."""
    return materialize(rows.withColumn("row_no", F.monotonically_increasing_id()))


def mark_survivors(rows: DataFrame, group_col: str, narrow: bool = True) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and a ``kept`` flag that is true for one row per group.

    The row with the smallest ``identity`` is kept. `group_col` must not contain nulls; set `narrow`
    if its values have a fixed size. Only groups with more than one row are joined back.
    """
    rows = materialise_with_row_no(rows)
    row_key = F.struct("identity", "row_no")
    groups_df = rows.groupBy(group_col).agg(
        F.min(row_key).alias("first"), F.count("*").alias("group_size")
    )
    joined_df = skew_safe_left_join(
        rows, materialize(groups_df.filter("group_size > 1")), group_col, narrow
    )
    survivor = F.coalesce("first", row_key)
    survivor_cols = {
        "keep_id": survivor["identity"]["doc_id"],
        "kept": survivor["row_no"] == F.col("row_no"),
    }
    return (
        joined_df.withColumns(survivor_cols)
        .fillna(1, "group_size")
        .drop("first", "row_no")
    )


def filter_survivors(docs: DataFrame, marked_df: DataFrame) -> DataFrame:
    """Return the kept rows with all columns, breaking ties on id and text by a hash of the rest."""
    selected_row = F.min_by(
        "row", F.xxhash64(F.col("row").dropFields("text").cast("string"))
    )
    keyed_df = docs.select(identity(), F.struct("*").alias("row"))
    keyed_df = keyed_df.groupBy("identity").agg(selected_row.alias("row"))
    survivor_keys_df = marked_df.filter("kept").select("identity")
    return keyed_df.join(survivor_keys_df.hint("merge"), "identity").select("row.*")
