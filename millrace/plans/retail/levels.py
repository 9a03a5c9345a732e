"""Monthly totals, and monthly price and revenue deltas relative to their all-time means.

The means cover all months, including later ones. Features derived from them therefore have slight
look-ahead bias, and their values for past months change when a new month arrives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import relative_delta
from millrace.plans.retail.cleaning import clean_daily_sales, row_revenue, prepare_sales
from millrace.plans.retail.rules import ITEM, MONTH, PAIR_KEY, SHOP, TARGET
from millrace.sources.tables import read_table

_SUM_COLUMNS = ("units", "price_sum", "priced_rows", "revenue", TARGET)


def aggregate_monthly_totals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate sales by booking month and `keys` into additive totals that can be rolled up."""
    return sales.groupBy(MONTH, *keys).agg(
        F.sum("item_cnt_day").alias("units"),
        F.sum("item_price").alias("price_sum"),
        F.count("item_price").alias("priced_rows"),
        F.sum(row_revenue()).alias("revenue"),
    )


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up monthly totals by month and `keys`."""
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in _SUM_COLUMNS
        if name in totals.columns
    ]
    return totals.groupBy(MONTH, *keys).agg(*sum_exprs)


def read_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly totals for each shop-item pair."""
    return aggregate_monthly_totals(clean_daily_sales(spark, data_dir), PAIR_KEY)


def read_pair_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the `units` measure of `read_pair_totals`, which needs no price imputation."""
    sales = prepare_sales(read_table(spark, data_dir, "daily_sales"))
    return aggregate_monthly_totals(sales, PAIR_KEY).select(MONTH, *PAIR_KEY, "units")


def with_price_levels(item_totals: DataFrame) -> DataFrame:
    """Add each item's monthly and all-time mean price over daily rows, and their relative delta."""
    item_window = f"OVER (PARTITION BY {ITEM})"
    return item_totals.selectExpr(
        "*",
        "try_divide(price_sum, priced_rows) AS month_price",
        f"try_divide(sum(price_sum) {item_window}, sum(priced_rows) {item_window}) AS overall_price",
    ).withColumn(
        "price_delta", relative_delta(F.col("month_price"), F.col("overall_price"))
    )


def with_revenue_levels(shop_totals: DataFrame) -> DataFrame:
    """Add each shop's mean revenue over its active months, and each month's relative delta."""
    return shop_totals.selectExpr(
        "*", f"avg(revenue) OVER (PARTITION BY {SHOP}) AS mean_revenue"
    ).withColumn(
        "revenue_delta", relative_delta(F.col("revenue"), F.col("mean_revenue"))
    )


def item_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's monthly mean price with its all-time mean price."""
    levels = with_price_levels(
        aggregate_monthly_totals(clean_daily_sales(spark, data_dir), [ITEM])
    )
    return levels.select(MONTH, ITEM, "month_price", "overall_price", "price_delta")


def shop_revenue_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's monthly revenue with its mean monthly revenue."""
    levels = with_revenue_levels(
        aggregate_monthly_totals(clean_daily_sales(spark, data_dir), [SHOP])
    )
    return levels.select(MONTH, SHOP, "revenue", "mean_revenue", "revenue_delta")
