"""Jobs that build the sales panel and each of its feature groups.

The panel is the cross join of each month's active shops and active items, zero-filled for pairs
with no sales. Scoring keys are appended as the forecast month; only those rows have an `id`.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.grid import (
    GridDimension,
    roll_up_block_means,
    aggregate_grid_blocks,
)
from millrace.operators.joins import HotKeys
from millrace.operators.lags import with_lags
from millrace.operators.panel import build_panel_rows
from millrace.plans.retail import features, rules
from millrace.plans.retail.cleaning import (
    CALENDAR,
    Calendar,
    clean_daily_sales,
    in_history,
    read_scoring_keys,
)
from millrace.plans.retail.dimensions import Catalog, read_catalog
from millrace.plans.retail.histories import (
    build_pair_histories,
    build_historical_pairs,
    materialise_totals,
    append_scoring_rows,
)
from millrace.plans.retail.levels import read_pair_totals, read_pair_units
from millrace.plans.retail.rules import (
    CITY,
    GROUPINGS,
    ITEM,
    MONTH,
    PAIR_KEY,
    SHOP,
    TARGET,
)

_ALL_LAGS = sorted({*rules.LAGS, *rules.PRICE_LAGS})


def build_model_panel(
    totals: DataFrame,
    scoring_keys: DataFrame,
    catalog: Catalog,
    calendar: Calendar = CALENDAR,
    extra_histories: DataFrame | None = None,
    by_category: bool = False,
) -> DataFrame:
    """Build the panel with all model features from monthly pair totals and the scoring keys.

    The earliest months are used only as lag inputs and produce no rows. `extra_histories` holds
    additional history columns keyed by pair and `id`; each row gets the value for its own month.

    With `by_category`, each task generates rows for only a few categories. This costs an extra
    shuffle of the pairs, but a panel written in that order shrinks to about a third of the size.
    """
    materialised_totals = materialise_totals(totals, catalog)
    pairs = build_pair_histories(
        materialised_totals,
        scoring_keys,
        catalog,
        calendar,
        extra_histories,
        by_category,
    )
    columns = features.get_model_columns(calendar.sets)
    if extra_histories is not None:
        columns |= {
            name: f"{name}[{MONTH}]"
            for name in extra_histories.columns
            if name not in columns
        }
    return build_panel_rows(
        pairs, MONTH, columns, _ALL_LAGS, rules.FIRST_MODEL_MONTH, calendar.sets
    )


def _build_panel(
    spark: SparkSession,
    data_dir: str,
    columns: Mapping[str, str],
    catalog: Catalog | None = None,
    prices: bool = False,
) -> DataFrame:
    totals = (
        read_pair_totals(spark, data_dir)
        if prices
        else read_pair_units(spark, data_dir)
    )
    scoring_keys = read_scoring_keys(spark, data_dir)
    pairs = build_pair_histories(
        materialise_totals(totals, catalog), scoring_keys, catalog
    )
    return build_panel_rows(
        pairs, MONTH, {**features.KEY_COLUMNS, **columns}, _ALL_LAGS
    )


def build_historical_panel(
    spark: SparkSession, data_dir: str, columns: Mapping[str, str], first_month: int = 0
) -> DataFrame:
    """Build the panel without scoring keys, for columns that depend only on the pair's counts."""
    pairs = build_historical_pairs(materialise_totals(read_pair_units(spark, data_dir)))
    return build_panel_rows(
        pairs, MONTH, {SHOP: SHOP, ITEM: ITEM, **columns}, _ALL_LAGS, first_month
    )


def monthly_sales_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross join of each month's active shops and items, with net and clipped counts."""
    return build_historical_panel(
        spark, data_dir, features.UNITS_COLUMNS | features.TARGET_COLUMNS
    )


def base_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales grid and scoring keys, enriched with city, category and calendar columns."""
    scoring_keys = read_scoring_keys(spark, data_dir)
    pairs = append_scoring_rows(
        build_historical_pairs(materialise_totals(read_pair_units(spark, data_dir))),
        scoring_keys,
    )
    columns = (
        features.KEY_COLUMNS
        | features.TARGET_COLUMNS
        | features.CODE_COLUMNS
        | features.CALENDAR_COLUMNS
    )
    catalog = read_catalog(spark, data_dir)
    hot_keys = HotKeys.of(scoring_keys, ITEM, salt_by="id")
    enriched_pairs = hot_keys.join(
        pairs.join(catalog.shops, SHOP, "left"), catalog.items, [ITEM]
    )
    return build_panel_rows(enriched_pairs, MONTH, columns)


def target_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's count, and its pair's count lagged by 1, 2, 3, 6 and 12 months."""
    return _build_panel(spark, data_dir, features.TARGET_COLUMNS | features.COUNT_LAGS)


def panel_column_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's monthly row count, mean price and last sale date, with their lags.

    Only months with sales have a row. To lag other columns, call `with_lags` in the same way.
    """
    grouped_sales = clean_daily_sales(spark, data_dir).groupBy(MONTH, *PAIR_KEY)
    monthly_stats = grouped_sales.agg(
        F.count("*").alias("sale_rows"),
        F.avg("item_price").alias("mean_price"),
        F.max("sale_day").alias("last_day"),
    )
    lags = {"sale_rows": rules.LAGS, "mean_price": rules.PRICE_LAGS, "last_day": [1]}
    return with_lags(monthly_stats, PAIR_KEY, MONTH, lags)


def group_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean count per month for eleven groupings of item, shop, city and category."""
    totals = read_pair_units(spark, data_dir).filter(in_history())
    enriched_totals = materialise_totals(totals, read_catalog(spark, data_dir))

    def compute_means(shop_columns: tuple, item_columns: tuple) -> DataFrame:
        is_item_level = ITEM in item_columns
        groupings = {
            name: keys
            for name, keys in GROUPINGS.items()
            if (ITEM in keys) == is_item_level
        }
        dimensions = GridDimension(SHOP, shop_columns), GridDimension(
            ITEM, item_columns
        )
        return roll_up_block_means(
            aggregate_grid_blocks(enriched_totals, MONTH, TARGET, *dimensions),
            MONTH,
            groupings,
        )

    category_means = compute_means((SHOP, CITY), tuple(rules.CATEGORY_LEVELS.values()))
    return category_means.union(compute_means((CITY,), (ITEM,))).withColumnRenamed(
        "mean", "avg_item_cnt"
    )


def lagged_mean_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lagged monthly means for each panel row's eleven groups, excluding its own month."""
    return _build_panel(
        spark, data_dir, features.MEAN_LAGS, read_catalog(spark, data_dir)
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's latest price delta within six months, relative to the item's mean."""
    columns = features.PRICE_TREND | features.NEAREST_PRICE_TREND
    return _build_panel(spark, data_dir, columns, prices=True)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each panel row's previous-month shop revenue, relative to the shop's mean."""
    return _build_panel(spark, data_dir, features.REVENUE_TREND, prices=True)


def sale_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months since each row's pair and item first and last appeared in the panel."""
    return _build_panel(spark, data_dir, features.RECENCY)


def true_sale_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months since the last actual sale of each row's pair and item, or -1 if none."""
    return _build_panel(spark, data_dir, features.TRUE_RECENCY)
