"""The input tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.sizing import ensure_parallelism
from millrace.sources.csv_files import read_csv
from millrace.sources.files import SharedPath

_IMAGE_SCHEMA = (
    "image_id bigint, image_set string, height int, width int, channels int, "
    "pixels array<smallint>, label int"
)

SCHEMAS = {
    "daily_sales": (
        "sale_date string, date_block_num int, shop_id bigint, item_id bigint, "
        "item_price double, item_cnt_day double"
    ),
    "shops": "shop_id bigint, shop_name string",
    "catalog_items": "item_id bigint, item_name string, item_category_id bigint",
    "item_categories": "item_category_id bigint, item_category_name string",
    "scoring_keys": "id bigint, shop_id bigint, item_id bigint",
    "corpus_lines": "line_no bigint, corpus string, line_text string",
    "translation_log": (
        "request_id bigint, requested_at timestamp, system_name string, corpus string, "
        "source_text string, hypothesis string"
    ),
    "documents": "doc_id bigint, text string, lang string",
    "word_vectors": "word string, embedding array<float>",
    "colour_images": _IMAGE_SCHEMA,
    "grey_images": _IMAGE_SCHEMA,
    "training_history": (
        "run_id string, epoch int, split string, metric string, metric_value double, "
        "logged_at timestamp"
    ),
    "network_layers": (
        "layer_name string, kernel array<float>, recurrent_kernel array<float>, bias array<float>"
    ),
}

# Tables without free text. Their CSV files have one row per line, so they are splittable.
_SINGLE_LINE_TABLES = {"daily_sales", "scoring_keys", "training_history"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema.

    The table is the file or folder ``<name>.parquet``, ``<name>.csv`` or ``<name>.csv.gz``. A gzip
    file is read by a single task, so its rows are rebalanced before further processing.
    """
    for suffix in ("parquet", "csv", "csv.gz"):
        path = f"{data_dir}/{name}.{suffix}"
        if not SharedPath(spark, path).exists():
            continue
        if suffix == "parquet":
            return spark.read.schema(SCHEMAS[name]).parquet(path)
        if suffix == "csv.gz":
            return read_csv(spark, path, SCHEMAS[name]).hint("rebalance")
        return read_csv(
            spark, path, SCHEMAS[name], multi_line=name not in _SINGLE_LINE_TABLES
        )
    raise FileNotFoundError(f"{data_dir} holds no table {name}")


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, partitioned to use every core. Its first column must be a unique id."""
    df = read_table(spark, data_dir, name)
    return ensure_parallelism(df, df.columns[0])


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ValueError listing any `columns` that are missing from `df`."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{description} lacks the columns: {', '.join(missing)}")
