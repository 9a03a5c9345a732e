"""Pivot tables from long to wide format, with one column per period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.pivoting import pivot_periods
from millrace.plans.retail.cleaning import clean_daily_sales
from millrace.plans.retail.rules import FORECAST_MONTH, ITEM, MONTH, SHOP


def pivot_stored_table(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str],
    period: str,
    value: str,
    periods: Sequence[str] | None = None,
    fill: float = 0.0,
) -> DataFrame:
    """Pivot the Parquet table at `data_dir` to one row per key and one column per period.

    Multiple values for the same key and period are averaged, and missing values are set to `fill`.
    If `periods` is omitted, all periods are included.
    """
    return pivot_periods(
        spark.read.parquet(str(data_dir)), keys, period, value, periods, fill
    )


def table_period_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean daily price by historical month for each item and shop, filling gaps with 0."""
    sales = clean_daily_sales(spark, data_dir)
    return pivot_periods(
        sales, [ITEM, SHOP], MONTH, "item_price", range(FORECAST_MONTH)
    )
