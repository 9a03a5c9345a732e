"""Cleaning of daily sales and scoring keys, the first step of every sales job."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.dates import parse_day_first
from millrace.functions.numeric import clip, is_finite, remap_values
from millrace.operators.medians import grouped_median, column_median
from millrace.operators.period_sets import PeriodSets, choose_period_sets
from millrace.plans.retail import rules
from millrace.plans.retail.rules import ITEM, MONTH, SHOP
from millrace.sources.tables import read_table

IS_PRICE_DONOR = " AND ".join(
    f"{name} = {value}" for name, value in rules.PRICE_DONOR_FILTER.items()
)


def is_within_limits() -> Column:
    """True if a raw row's price and count are finite and below the outlier limits; never null."""
    price = F.col("item_price")
    count = F.col("item_cnt_day")
    return is_finite(price, below=rules.PRICE_LIMIT) & is_finite(
        count, below=rules.COUNT_LIMIT
    )


@dataclass(frozen=True)
class Calendar:
    """The historical months, indexed from 0, followed by the forecast month."""

    forecast_month: int = rules.FORECAST_MONTH

    def __post_init__(self):
        if self.forecast_month <= rules.FIRST_MODEL_MONTH:
            raise ValueError(
                f"the month to forecast must be later than {rules.FIRST_MODEL_MONTH}"
            )

    @property
    def last_month(self) -> int:
        return self.forecast_month - 1

    @property
    def sets(self) -> PeriodSets:
        return choose_period_sets(self.forecast_month)

    def in_history(self) -> Column:
        """True if the row's month is one of the historical months."""
        return F.col(MONTH).between(0, self.last_month)


CALENDAR = Calendar()
in_history = CALENDAR.in_history


def clip_target(units: Column) -> Column:
    """Clip a monthly count or forecast to the target range."""
    return clip(units, *rules.TARGET_RANGE)


def row_revenue() -> Column:
    """Compute price times count. Returns give negative revenue, and a null price gives 0."""
    return F.expr("coalesce(item_price * item_cnt_day, 0)")


def merge_duplicate_shops(df: DataFrame) -> DataFrame:
    """Map duplicate shop ids to their canonical id."""
    return df.withColumn(SHOP, remap_values(F.col(SHOP), rules.SHOP_MERGE_MAP))


def prepare_sales(sales: DataFrame) -> DataFrame:
    """Drop outliers, merge duplicate shops and parse the sale date. Prices are not yet imputed."""
    sale_day = parse_day_first(F.col("sale_date")).alias("sale_day")
    valid_sales = merge_duplicate_shops(sales.filter(is_within_limits()))
    return valid_sales.select(sale_day, MONTH, SHOP, ITEM, "item_price", "item_cnt_day")


def compute_replacement_price(sales: DataFrame) -> float | None:
    """Return the median positive price of the imputation donor rows, or None if there are none."""
    donors = sales.filter(f"{IS_PRICE_DONOR} AND item_price > 0").filter(
        is_within_limits()
    )
    return column_median(donors, "item_price")


def impute_negative_prices(sales: DataFrame, replacement: float | None) -> DataFrame:
    """Replace negative prices with `replacement`. Zero prices are left unchanged."""
    price = F.col("item_price")
    return sales.withColumn(
        "item_price", F.when(price < 0, replacement).otherwise(price)
    )


def clean_sales(sales: DataFrame) -> DataFrame:
    """Return the valid rows of a complete sales table, with negative prices imputed."""
    return impute_negative_prices(
        prepare_sales(sales), compute_replacement_price(sales)
    )


def find_undated_sales(sales: DataFrame) -> DataFrame:
    """Return the raw rows that pass the outlier filter but have a missing or unparseable date."""
    is_undated = is_within_limits() & parse_day_first(F.col("sale_date")).isNull()
    return sales.filter(is_undated).withColumn("reason", F.lit("bad_date"))


def read_scoring_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the shop-item pairs to forecast, with duplicate shops merged.

    Ids that map to the same pair after the merge are not deduplicated.
    """
    return merge_duplicate_shops(read_table(spark, data_dir, "scoring_keys"))


def clean_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily sales, drop outliers, impute negative prices and merge duplicate shops."""
    return clean_sales(read_table(spark, data_dir, "daily_sales"))


def slice_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median positive price per month, shop and item, before imputation."""
    sales = read_table(spark, data_dir, "daily_sales").filter(is_within_limits())
    price = F.col("item_price")
    count_conditions = {"donor_rows": price > 0, "negative_rows": price < 0}
    medians = grouped_median(
        sales, [MONTH, SHOP, ITEM], F.when(price > 0, price), count_conditions
    )
    return medians.withColumnRenamed("median", "median_price")
