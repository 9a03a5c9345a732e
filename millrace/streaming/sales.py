"""Monthly counts, shop revenue and sale recency, updated incrementally from daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.period_sets import BITS
from millrace.plans.retail.calendar_months import with_sale_month
from millrace.plans.retail.cleaning import (
    clip_target,
    in_history,
    compute_replacement_price,
    find_undated_sales,
    prepare_sales,
    is_within_limits,
)
from millrace.plans.retail.dimensions import read_shop_cities
from millrace.plans.retail.rules import FORECAST_MONTH, MONTH, PAIR_KEY, SHOP, TARGET
from millrace.sources.tables import read_table
from millrace.sources.workspace import JobOutput
from millrace.streaming.runner import refresh_aggregate, read_table_stream


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain units sold per month, shop and item; outliers go to ``quarantine``.

    The state holds the unclipped sum, so that late-arriving returns are netted before clipping.
    """
    output = JobOutput(spark, "stream_monthly_totals", output_dir)
    sales = read_table_stream(spark, data_dir, "daily_sales")
    agg_exprs = F.sum("item_cnt_day").alias("units"), F.count("*").alias("sale_rows")
    totals = prepare_sales(sales).groupBy(MONTH, *PAIR_KEY).agg(*agg_exprs)
    outliers = sales.filter(~is_within_limits()).withColumn(
        "reason", F.lit("outside_limits")
    )

    def add_clipped_target(state: DataFrame) -> DataFrame:
        target = clip_target(F.col("units")).alias(TARGET)
        return state.select(MONTH, *PAIR_KEY, "units", target, "sale_rows")

    return refresh_aggregate(output, "totals", totals, add_clipped_target, outliers)


def stream_shop_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each shop's revenue per calendar month; undated rows go to ``quarantine``.

    Late-arriving sales can change the price imputed for negative prices. The state therefore tracks
    those units separately, and each ``revenue`` snapshot reprices them using all data so far.
    """
    output = JobOutput(spark, "stream_shop_revenue", output_dir)
    sales = read_table_stream(spark, data_dir, "daily_sales")
    totals = (
        with_sale_month(prepare_sales(sales))
        .groupBy("sale_month", SHOP)
        .agg(
            F.expr(
                "sum(IF(item_price < 0, 0, item_price * item_cnt_day)) AS priced_revenue"
            ),
            F.expr("sum(IF(item_price < 0, item_cnt_day, 0)) AS unpriced_units"),
            F.count("*").alias("sale_rows"),
        )
    )

    def compute_revenue(state: DataFrame) -> DataFrame:
        imputed_price = (
            compute_replacement_price(read_table(spark, data_dir, "daily_sales")) or 0.0
        )
        revenue = F.col("priced_revenue") + F.col("unpriced_units") * imputed_price
        with_city = state.join(read_shop_cities(spark, data_dir), SHOP, "left")
        return with_city.select(
            "sale_month", SHOP, "city", revenue.alias("revenue"), "sale_rows"
        )

    return refresh_aggregate(
        output, "revenue", totals, compute_revenue, find_undated_sales(sales)
    )


def _compute_sale_states(units: DataFrame) -> DataFrame:
    sold_bitmask = " | ".join(
        f"IF(units_{month} > 0, {BITS.only(month)}, 0)"
        for month in range(FORECAST_MONTH)
    )
    return units.withColumn("sold", F.expr(sold_bitmask)).selectExpr(
        *PAIR_KEY,
        "bit_count(sold) AS sold_months",
        f"{BITS.earliest('sold')} AS first_sold",
        f"{BITS.latest('sold')} AS last_sold",
        f"coalesce({FORECAST_MONTH} - {BITS.latest('sold')}, -1) AS months_since_sale",
    )


def stream_pair_sale_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each shop-item pair's first and last sale month and number of months with sales.

    A late-arriving return can cancel a month's sales, so the state holds one net count per month.
    """
    output = JobOutput(spark, "stream_pair_sale_state", output_dir)
    sales = prepare_sales(read_table_stream(spark, data_dir, "daily_sales")).filter(
        in_history()
    )
    units = [
        F.expr(f"sum(item_cnt_day) FILTER (WHERE {MONTH} = {month}) AS units_{month}")
        for month in range(FORECAST_MONTH)
    ]
    return refresh_aggregate(
        output, "pairs", sales.groupBy(*PAIR_KEY).agg(*units), _compute_sale_states
    )
