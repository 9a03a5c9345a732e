"""Ingest sales and catalog CSV files into tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import parse_day_first
from millrace.functions.numeric import is_finite
from millrace.plans.retail.rules import CATEGORY, ITEM, MONTH, SHOP
from millrace.sources.csv_files import RAW_LINE, read_csv_stream
from millrace.sources.mapped_csv import Layouts, read_mapped_csv
from millrace.sources.tables import SCHEMAS, read_table
from millrace.sources.workspace import JobOutput, materialize, release
from millrace.streaming.runner import FILES_PER_BATCH, append_streams

# Column names for each catalog table in the unioned output.
CATALOG_TABLES = {
    "shops": ("record_id", "name"),
    "catalog_items": ("record_id", "name", CATEGORY),
    "item_categories": ("record_id", "name"),
    "scoring_keys": ("record_id", SHOP, ITEM),
}

_SALES_COLUMNS = (
    "sale_day",
    MONTH,
    SHOP,
    ITEM,
    "item_price",
    "item_cnt_day",
    "status",
    RAW_LINE,
)


def _checked(raw: DataFrame) -> DataFrame:
    """Rebalance by month, then add the parsed date and the first matching validation status.

    Gzip files are not splittable, so rows are redistributed across tasks before dates are parsed.
    """
    has_measures = is_finite(F.col("item_price")) & is_finite(F.col("item_cnt_day"))
    status = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("sale_day").isNull(), "bad_date")
        .when(~has_measures, "no_measure")
        .when(F.expr(f"{MONTH} IS NULL OR {SHOP} IS NULL OR {ITEM} IS NULL"), "no_key")
        .otherwise("ok")
    )
    parsed_df = raw.hint("rebalance", MONTH).withColumn(
        "sale_day", parse_day_first(F.col("sale_date"))
    )
    return parsed_df.withColumn("status", status).drop("fault")


def load_sales_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load the plain or gzip CSV sales files in `data_dir` and return all rows loaded so far.

    Rows are appended to ``sales`` in a single pass, partitioned by verdict and month. Valid rows go
    to ``verdict=usable``, and invalid rows go to ``verdict=quarantine`` with their status and raw
    date. A line with the wrong field count or an unparseable number is stored as raw text instead
    of parsed values.

    Files already loaded into the same `output_dir` are skipped. Uncompressed files are split across
    tasks unless `multi_line` is set to allow line breaks within fields.
    """
    output = JobOutput(spark, "load_sales_files", output_dir)
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    raw_df = read_csv_stream(reader, str(data_dir), SCHEMAS["daily_sales"], multi_line)
    sales_df = _checked(raw_df).selectExpr(
        *_SALES_COLUMNS,
        "IF(status = 'ok', NULL, sale_date) AS sale_date",
        "IF(status = 'ok', 'usable', 'quarantine') AS verdict",
    )
    (loaded_df,) = append_streams(
        output, {"sales": sales_df}, partition_by=["verdict", MONTH]
    )
    return loaded_df.select(*_SALES_COLUMNS)


def load_mapped_sales_files(
    spark: SparkSession,
    data_dir: str,
    layouts: Layouts,
    output_dir: str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Load the CSV sales files under `data_dir`, mapping their headers to the sales schema.

    `layouts` maps each layout name to a mapping from header names to ``daily_sales`` columns; pass
    it as JSON on the command line. Nothing is written if any file matches no layout. Rows from all
    layouts are written to ``sales`` or ``quarantine``, tagged with their source layout. Malformed
    lines are quarantined with their raw text.
    """
    output = JobOutput(spark, "load_mapped_sales_files", output_dir)
    raw = read_mapped_csv(
        spark, str(data_dir), SCHEMAS["daily_sales"], layouts, multi_line
    )
    sales_df = materialize(_checked(raw))
    columns = ["layout", *_SALES_COLUMNS]
    valid_df = output.table(
        "sales", sales_df.filter("status = 'ok'").select(columns), [MONTH]
    )
    quarantined_df = output.table("quarantine", sales_df.filter("status != 'ok'"))
    release(sales_df)
    return valid_df.union(quarantined_df.select(columns))


def _validate_ids(catalog_df: DataFrame) -> None:
    id_counts = catalog_df.groupBy("table_name", "record_id").count()
    invalid_row = id_counts.filter("record_id IS NULL OR count > 1").first()
    if invalid_row:
        reason = (
            "a row without id"
            if invalid_row.record_id is None
            else f"id {invalid_row.record_id} twice"
        )
        raise ValueError(f"{invalid_row.table_name} holds {reason}")


def _union_catalog_tables(tables: dict[str, DataFrame]) -> DataFrame:
    tagged_dfs = [
        table.toDF(*CATALOG_TABLES[name]).selectExpr(f"'{name}' AS table_name", "*")
        for name, table in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def load_catalog_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the four catalog tables from ``<table>.csv`` or ``<table>.csv.gz`` and union them.

    Nothing is written unless all ids are non-null and unique per table. Tables are written under
    the names that downstream jobs read, so `output_dir` can be used as their input.
    """
    output = JobOutput(spark, "load_catalog_files", output_dir)
    tables = {name: read_table(spark, data_dir, name) for name in CATALOG_TABLES}
    _validate_ids(_union_catalog_tables(tables))
    return _union_catalog_tables(
        {name: output.table(f"{name}.parquet", df) for name, df in tables.items()}
    )
