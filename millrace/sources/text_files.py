"""Read and write plain UTF-8 text files, preserving line order."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.ranking import ROW_BITS
from millrace.sources.workspace import materialize

_BYTE_ORDER_MARK = "\ufeff"


def write_lines(df: DataFrame, order_col: str, text_col: str, path: str) -> None:
    """Write one line per row to a new folder of part files, globally sorted by `order_col`.

    Nulls become empty lines, and embedded line breaks become spaces.
    """
    sorted_df = (
        df.select(order_col, text_col)
        .repartitionByRange(order_col)
        .sortWithinPartitions(order_col)
    )
    lines = sorted_df.select(
        F.translate(F.coalesce(text_col, F.lit("")), "\r\n", "  ").alias("line"),
        (F.monotonically_increasing_id() % 2**ROW_BITS == 0).alias("opens_file"),
    )
    # Readers strip a byte order mark at the start of a file, so double one that is part of the text.
    has_bom = F.col("opens_file") & F.col("line").startswith(_BYTE_ORDER_MARK)
    lines.select(
        F.concat(F.when(has_bom, _BYTE_ORDER_MARK).otherwise(""), "line")
    ).write.text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or a folder of files as `line_text` with a zero-based `line_index`.

    Files are taken in natural sort order (numbers in names compare by value). Large files are read
    in parallel splits; only the per-split line counts are sorted, not the lines.
    """
    split_key = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).selectExpr(
            "value AS line_text",
            *[f"_metadata.{field}" for field in split_key],
            "monotonically_increasing_id() AS serial",
        )
    )
    padded_path = F.regexp_replace("file_path", "[0-9]+", "0" * 20 + "$0")
    natural_sort_key = F.regexp_replace(padded_path, "0*([0-9]{20})", "$1")
    lines_before = F.sum("n").over(
        Window.orderBy(natural_sort_key, *split_key)
    ) - F.col("n")
    offsets = (
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("n"), F.min("serial").alias("first_serial"))
        .select(*split_key, (lines_before - F.col("first_serial")).alias("shift"))
    )
    return lines.join(offsets, split_key).selectExpr(
        "serial + shift AS line_index", "line_text"
    )
