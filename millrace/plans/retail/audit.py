"""Profiling of the raw sales data: data quality checks, cardinalities and value ranges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import finite_or_null
from millrace.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    quantile_sketch,
    estimate_quantiles,
)
from millrace.operators.sizing import group_by_task_bucket
from millrace.plans.retail.cleaning import in_history, prepare_sales, is_within_limits
from millrace.plans.retail.rules import (
    CATEGORY,
    FORECAST_MONTH,
    ITEM,
    SHOP_MERGE_MAP,
    MONTH,
    SHOP,
)
from millrace.sources.tables import read_table

# Quantiles to estimate, in thousandths; the exact minimum and maximum are added as 0 and 1000.
PER_MILLE_QUANTILES = (1, 10, 250, 500, 750, 990, 999)


def retail_input_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the raw rows affected by cleaning or with no match in a dimension table."""
    group_cols = ["table_name", MONTH]
    quality_checks = {
        "dropped": (F.col("table_name") == "daily_sales") & ~is_within_limits(),
        "negative_price": F.col("item_price") < 0,
        "return_rows": F.col("item_cnt_day") < 0,
    }
    sales, scoring_keys = (
        read_table(spark, data_dir, name).withColumn("table_name", F.lit(name))
        for name in ("daily_sales", "scoring_keys")
    )
    # Pre-aggregate by shop-item pair so that best-selling items do not skew the joins.
    pair_counts = (
        sales.unionByName(
            scoring_keys.withColumn(MONTH, F.lit(FORECAST_MONTH)),
            allowMissingColumns=True,
        )
        .groupBy(*group_cols, SHOP, ITEM)
        .agg(
            F.count("*").alias("n_rows"),
            *[F.count_if(check).alias(name) for name, check in quality_checks.items()],
        )
    )

    def read_dimension(table: str, flag_col: str, *columns: str) -> DataFrame:
        return read_table(spark, data_dir, table).selectExpr(
            *columns, f"TRUE AS {flag_col}"
        )

    items = read_dimension("catalog_items", "item_listed", ITEM, CATEGORY).join(
        read_dimension("item_categories", "category_listed", CATEGORY), CATEGORY, "left"
    )
    id_checks = {
        "merged_shop": f"{SHOP} IN ({', '.join(map(str, SHOP_MERGE_MAP))})",
        "unknown_shop": "shop_listed IS NULL",
        "unknown_item": "item_listed IS NULL",
        "unknown_category": "item_listed AND category_listed IS NULL",
    }
    return (
        pair_counts.join(read_dimension("shops", "shop_listed", SHOP), SHOP, "left")
        .join(items, ITEM, "left")
        .groupBy(*group_cols)
        .agg(
            *[F.sum(name).alias(name) for name in ("n_rows", *quality_checks)],
            *[
                F.expr(f"sum(IF({check}, n_rows, 0)) AS {name}")
                for name, check in id_checks.items()
            ],
        )
    )


def approx_grid_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly shop, item, sold-pair and panel row counts without shuffling the sales."""
    sales = prepare_sales(read_table(spark, data_dir, "daily_sales")).filter(
        in_history()
    )
    distinct_cols = {"n_shops": [SHOP], "n_items": [ITEM], "n_pairs": [SHOP, ITEM]}
    sketches = group_by_task_bucket(sales, MONTH).agg(
        F.count("*").alias("sale_rows"),
        *[
            distinct_sketch(*columns).alias(name)
            for name, columns in distinct_cols.items()
        ],
    )
    counts = sketches.groupBy(MONTH).agg(
        F.sum("sale_rows").alias("sale_rows"),
        *[estimate_distinct_count(name).alias(name) for name in distinct_cols],
    )
    return counts.withColumn("grid_rows", F.col("n_shops") * F.col("n_items"))


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and tails of raw prices and counts, for choosing outlier limits."""
    probabilities = [per_mille / 1000 for per_mille in PER_MILLE_QUANTILES]
    partial_aggs, summaries = [], []
    for measure in ("item_price", "item_cnt_day"):
        value, stats = finite_or_null(F.col(measure)), F.col(measure)
        agg_funcs = {
            "n": F.count,
            "least": F.min,
            "greatest": F.max,
            "sketch": quantile_sketch,
        }
        partial_aggs.append(
            F.struct(*[agg_funcs[name](value).alias(name) for name in agg_funcs]).alias(
                measure
            )
        )
        quantiles = estimate_quantiles(
            stats["sketch"], F.sum(stats["n"]), probabilities
        )
        estimates = F.concat(
            F.array(F.min(stats["least"])), quantiles, F.array(F.max(stats["greatest"]))
        )
        fields = {
            "measure": F.lit(measure),
            "n_values": F.sum(stats["n"]),
            "estimate": estimates,
        }
        summaries.append(
            F.struct(*[field.alias(name) for name, field in fields.items()])
        )
    return (
        group_by_task_bucket(read_table(spark, data_dir, "daily_sales"))
        .agg(*partial_aggs)
        .agg(F.array(*summaries).alias("summaries"))
        .select(
            F.inline("summaries"),
            F.lit([0, *PER_MILLE_QUANTILES, 1000]).alias("per_mille"),
        )
        .filter("n_values > 0")
        .select("measure", "n_values", F.inline(F.arrays_zip("per_mille", "estimate")))
        .select("measure", "per_mille", "n_values", "estimate")
    )
