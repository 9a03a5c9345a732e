"""Builds one row per shop-item pair of the sales panel, with the history columns its features use.

Daily sales are scanned once into a materialised table of monthly totals, and everything else is
derived from it. Each history is a left join to an aggregate, which Spark prunes from queries that
do not use it. History length is bounded by the number of months, regardless of how often an item
sold or a pair appears in the scoring keys.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import HotKeys, with_join_hint
from millrace.operators.panel import (
    find_active_pairs,
    history_to_array,
    collect_history,
)
from millrace.operators.sizing import (
    repartition_by_weight,
    small_tasks,
    get_balanced_task_count,
)
from millrace.plans.retail.cleaning import CALENDAR, Calendar, clip_target
from millrace.plans.retail.dimensions import Catalog
from millrace.plans.retail.levels import (
    roll_up_totals,
    with_price_levels,
    with_revenue_levels,
)
from millrace.plans.retail.rules import (
    CATEGORY,
    CATEGORY_LEVELS,
    CITY,
    FIRST_MODEL_MONTH,
    GROUPINGS,
    ITEM,
    MONTH,
    PAIR_KEY,
    SHOP,
    TARGET,
)
from millrace.sources.workspace import materialize

# Broadcast threshold for shop and category histories, in rows; each row is 1-2 KB.
BROADCAST_HISTORIES = 50_000

# Bounds on the panel rows produced per task. With all features, the maximum takes under 300 MB.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 60_000, 450_000

_HAS_SALES = f"{TARGET} > 0"
_COUNT_HISTORY = collect_history(MONTH, TARGET)


def materialise_totals(totals: DataFrame, catalog: Catalog | None = None) -> DataFrame:
    """Materialise the monthly pair totals with the clipped count and, given a catalog, its codes.

    The catalog join clusters rows by item, and they are written in that order. Per-item sums can
    then be fully aggregated map-side before the shuffle, and the data compresses much better.
    """
    totals = totals.withColumn(TARGET, clip_target(F.col("units")))
    if catalog:
        hinted_catalog = catalog._replace(items=catalog.items.hint("merge"))
        totals = hinted_catalog.describe(totals).sortWithinPartitions(ITEM, MONTH, SHOP)
    with small_tasks(totals):
        return materialize(totals, {"compression": "zstd"})


def _aggregate_by(rows: DataFrame, keys: Sequence[str], **aggregates: str) -> DataFrame:
    """Group by `keys` and compute the `aggregates`, given as SQL expressions."""
    columns = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return rows.groupBy(*keys).agg(*columns)


def _group_sum(value: str, grouping: str) -> str:
    """Build a window sum by month and group, for a table with a monthly row per shop or category."""
    keys = GROUPINGS[grouping]
    total = f"double(sum({value}) OVER (PARTITION BY {', '.join((MONTH, *keys))}))"
    return f"IF({keys[0]} IS NULL, NULL, {total})" if keys else total


def _collect_series(
    monthly: DataFrame,
    key: str,
    series_exprs: dict[str, str],
    calendar: Calendar,
    **aggregates: str,
) -> DataFrame:
    """Per `key`, collect each of `series_exprs` into a monthly array and compute `aggregates`."""
    rows = monthly.selectExpr(
        "*", *[f"{expr} AS {name}" for name, expr in series_exprs.items()]
    )
    arrays = {
        name: history_to_array(collect_history(MONTH, name), calendar.last_month)
        for name in series_exprs
    }
    return _aggregate_by(rows, [key], **arrays, **aggregates)


def _build_item_histories(
    totals: DataFrame, calendar: Calendar, tasks: int
) -> DataFrame:
    """Collect each item's active months, months with sales, counts and any price deltas."""
    monthly = roll_up_totals(totals, ITEM).repartition(tasks, ITEM)
    aggregates = {
        "item_months": calendar.sets.collect(MONTH),
        "item_sold_months": calendar.sets.collect(MONTH, where=_HAS_SALES),
        "item_counts": _COUNT_HISTORY,
    }
    if "price_sum" in totals.columns:
        monthly = with_price_levels(monthly)
        aggregates["price_deltas"] = collect_history(MONTH, "price_delta")
    return _aggregate_by(monthly.filter(calendar.in_history()), [ITEM], **aggregates)


def _build_shop_histories(totals: DataFrame, calendar: Calendar) -> DataFrame:
    """Collect each shop's active months and the months in which it was the lowest active shop id.

    If `totals` has cities, also add the sales counts and shop counts of the shop's groups. If it
    has revenue, also add the shop's revenue deltas.
    """
    monthly = roll_up_totals(totals, SHOP)
    series_exprs = {}
    if CITY in totals.columns:
        monthly = roll_up_totals(totals, SHOP, CITY)
        series_exprs["shop_counts"] = TARGET
        for grouping in ("all", "city"):
            series_exprs[f"{grouping}_counts"] = _group_sum(TARGET, grouping)
            series_exprs[f"shops_in_{grouping}"] = _group_sum("1", grouping)
    if "revenue" in totals.columns:
        monthly = with_revenue_levels(monthly)
        series_exprs["revenue_deltas"] = "revenue_delta"
    is_lowest_id = f"{SHOP} = min({SHOP}) OVER (PARTITION BY {MONTH}) AS lowest"
    monthly = monthly.filter(calendar.in_history()).selectExpr("*", is_lowest_id)
    active_months, lowest_months = (
        calendar.sets.collect(MONTH, condition) for condition in ("TRUE", "lowest")
    )
    return _collect_series(
        monthly,
        SHOP,
        series_exprs,
        calendar,
        shop_months=active_months,
        lowest_shop_months=lowest_months,
    )


def _build_category_histories(
    history_totals: DataFrame, calendar: Calendar
) -> DataFrame:
    """Collect the sales and item counts of each category's groups, including the null category."""
    keys = [MONTH, *CATEGORY_LEVELS.values()]
    monthly = _aggregate_by(
        history_totals, keys, total=f"sum({TARGET})", items=f"count(DISTINCT {ITEM})"
    )
    series_exprs = {"items_in_all": _group_sum("items", "all")}
    for level in CATEGORY_LEVELS:
        series_exprs[f"{level}_counts"] = _group_sum("total", level)
        series_exprs[f"items_in_{level}"] = _group_sum("items", level)
    return _collect_series(monthly.repartition(MONTH), CATEGORY, series_exprs, calendar)


def _build_group_count_histories(
    totals: DataFrame, grouping: str, calendar: Calendar
) -> DataFrame:
    """Collect each group's monthly total count, for a grouping by shop and a category level."""
    keys = GROUPINGS[grouping]
    history_totals = totals.filter(calendar.in_history())
    counts = history_to_array(_COUNT_HISTORY, calendar.last_month)
    return _aggregate_by(
        roll_up_totals(history_totals, *keys), keys, **{f"{grouping}_counts": counts}
    )


def _with_item_subgroup_histories(
    pairs: DataFrame,
    monthly: DataFrame,
    subgroup_col: str,
    hot_keys: HotKeys,
    **aggregates: str,
) -> DataFrame:
    """Add to each pair the `aggregates` of `monthly` by item and `subgroup_col` (shop or city).

    An item's subgroups are packed into one map column, so the pairs are shuffled only once, by
    item, for all histories.
    """
    subgroups = _aggregate_by(
        monthly.filter(f"{subgroup_col} IS NOT NULL"),
        [ITEM, subgroup_col],
        **aggregates,
    )
    item_maps = _aggregate_by(
        subgroups,
        [ITEM],
        parts=collect_history(subgroup_col, f"struct({', '.join(aggregates)})"),
    )
    history_cols = {
        name: F.expr(f"parts[{subgroup_col}].{name}") for name in aggregates
    }
    return (
        hot_keys.join(pairs, item_maps, [ITEM]).withColumns(history_cols).drop("parts")
    )


def _build_pair_sales_histories(
    history_totals: DataFrame, calendar: Calendar
) -> DataFrame:
    """Collect each pair's clipped counts, net counts and months with sales."""
    units = collect_history(MONTH, "units")
    sold_months = calendar.sets.collect(MONTH, where=_HAS_SALES)
    return _aggregate_by(
        history_totals,
        PAIR_KEY,
        pair_counts=_COUNT_HISTORY,
        pair_units=units,
        pair_sold_months=sold_months,
    )


def _with_shared_histories(
    pairs: DataFrame, totals: DataFrame, calendar: Calendar
) -> DataFrame:
    """Join the shop histories and, given a catalog, the category histories; broadcast if small.

    All histories involving shops are rolled up from one materialised table of totals by month,
    shop and category.
    """
    code_cols = [
        key for key in (CITY, *CATEGORY_LEVELS.values()) if key in totals.columns
    ]
    shop_totals = (
        materialize(roll_up_totals(totals, SHOP, *code_cols))
        if code_cols
        else roll_up_totals(totals, SHOP)
    )
    keys = [SHOP, CATEGORY] if code_cols else [SHOP]
    cardinalities = shop_totals.agg(
        *[(F.count_distinct(key) + 1).alias(key) for key in keys]
    ).first()

    def add_join_hint(df: DataFrame, *key_cols: str) -> DataFrame:
        return with_join_hint(
            df, math.prod(cardinalities[key] for key in key_cols), BROADCAST_HISTORIES
        )

    pairs = pairs.join(
        add_join_hint(_build_shop_histories(shop_totals, calendar), SHOP), SHOP, "left"
    )
    if code_cols:
        categories = _build_category_histories(
            totals.filter(calendar.in_history()), calendar
        )
        categories = add_join_hint(
            categories.withColumnRenamed(CATEGORY, "category"), CATEGORY
        )
        pairs = pairs.join(categories, F.expr(f"{CATEGORY} <=> category"), "left")
        for level, key in CATEGORY_LEVELS.items():
            counts = _build_group_count_histories(
                shop_totals, f"shop_{level}", calendar
            )
            pairs = pairs.join(
                add_join_hint(counts, SHOP, CATEGORY), [SHOP, key], "left"
            )
    return pairs


def build_historical_pairs(totals: DataFrame) -> DataFrame:
    """Return the pairs that have rows in the historical months, with pair-level histories only."""
    history_totals = totals.filter(CALENDAR.in_history())
    pairs = find_active_pairs(history_totals, MONTH, SHOP, ITEM).selectExpr(
        "*", "row_periods AS pair_periods"
    )
    return pairs.join(
        _build_pair_sales_histories(history_totals, CALENDAR).hint("merge"),
        list(PAIR_KEY),
        "left",
    )


def append_scoring_rows(
    pairs: DataFrame, scoring_keys: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Append each scoring key as a pair with an `id` and a single row in the forecast month."""
    forecast_pairs = scoring_keys.selectExpr(
        "*", f"{calendar.sets.only(calendar.forecast_month)} AS row_periods"
    )
    return pairs.unionByName(forecast_pairs, allowMissingColumns=True)


def _estimate_panel_partitions(
    history_totals: DataFrame, scoring_keys: DataFrame
) -> int:
    """Choose a partition count from the estimated panel rows, which shuffle sizes do not reflect."""
    grid_size = f"approx_count_distinct({SHOP}) * approx_count_distinct({ITEM})"
    (num_rows,) = (
        _aggregate_by(history_totals, [MONTH], grid=grid_size)
        .selectExpr("coalesce(sum(grid), 0)")
        .first()
    )
    tasks = get_balanced_task_count(
        history_totals.sparkSession,
        num_rows + scoring_keys.count(),
        _MIN_TASK_ROWS,
        _MAX_TASK_ROWS,
    )
    # Spark does not treat a single partition as hash-partitioned by item and would shuffle again.
    return max(tasks, 2)


def _estimate_category_rows(
    history_totals: DataFrame, scoring_keys: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return `n_rows` counts that sum to each category's panel rows in the modelled months."""
    modelled_totals = history_totals.filter(F.col(MONTH) >= FIRST_MODEL_MONTH)
    shop_counts = _aggregate_by(
        modelled_totals, [MONTH], n_rows=f"count(DISTINCT {SHOP})"
    )
    history_counts = (
        modelled_totals.select(MONTH, ITEM, CATEGORY)
        .distinct()
        .join(F.broadcast(shop_counts), MONTH)
    )
    forecast_counts = _aggregate_by(scoring_keys, [ITEM], n_rows="count(*)").join(
        catalog.items, ITEM, "left"
    )
    return history_counts.select(CATEGORY, "n_rows").union(
        forecast_counts.select(CATEGORY, "n_rows")
    )


def build_pair_histories(
    totals: DataFrame,
    scoring_keys: DataFrame,
    catalog: Catalog | None,
    calendar: Calendar = CALENDAR,
    extra_histories: DataFrame | None = None,
    by_category: bool = False,
) -> DataFrame:
    """Build the panel's pairs with every history that can be derived from `totals`.

    Group means require the catalog. `extra_histories` holds caller-supplied histories keyed by
    pair and `id`. Tables that grow with the number of items need shuffle joins, so they are joined
    first, while the pair rows are still narrow. The partition count scales with the panel so that
    joins and aggregations fit in memory. `by_category` keeps only the pairs with rows in the
    modelled months and repartitions them by category.
    """
    history_totals = totals.filter(calendar.in_history())
    period_sets = calendar.sets
    tasks = _estimate_panel_partitions(history_totals, scoring_keys)
    hot_keys = HotKeys.of(scoring_keys, ITEM, salt_by="id", tasks=tasks)
    scoring_pairs = hot_keys.join(
        scoring_keys,
        _aggregate_by(scoring_keys, PAIR_KEY, pair_first_id="min(id)"),
        PAIR_KEY,
    )
    pairs = append_scoring_rows(
        find_active_pairs(history_totals, MONTH, SHOP, ITEM, period_sets),
        scoring_pairs,
        calendar,
    )
    if extra_histories is not None:
        join_key = F.struct(*PAIR_KEY, "id")
        extra_histories = extra_histories.withColumn("pair", join_key).drop(
            *PAIR_KEY, "id"
        )
        pairs = (
            pairs.withColumn("pair", join_key)
            .join(extra_histories.hint("merge"), "pair", "left")
            .drop("pair")
        )
    if hot_keys.pieces is None:
        pairs = pairs.repartition(tasks, ITEM)
    totals_by_item = history_totals.repartition(tasks, ITEM)
    sold_months = period_sets.collect(MONTH, where=_HAS_SALES)
    pairs = _with_item_subgroup_histories(
        pairs,
        totals_by_item,
        SHOP,
        hot_keys,
        pair_counts=_COUNT_HISTORY,
        pair_sold_months=sold_months,
    )
    if catalog:
        # Join cities after repartitioning by item, so the shop and city histories share one shuffle.
        city_totals = roll_up_totals(
            totals_by_item.drop(CITY).join(catalog.shops, SHOP), ITEM, CITY
        )
        pairs = pairs.join(catalog.shops, SHOP, "left")
        pairs = _with_item_subgroup_histories(
            pairs, city_totals, CITY, hot_keys, item_city_counts=_COUNT_HISTORY
        )
        pairs = hot_keys.join(pairs, catalog.items.repartition(tasks, ITEM), [ITEM])
    first_ids = _aggregate_by(scoring_keys, [ITEM], item_first_id="min(id)")
    pairs = hot_keys.join(pairs, first_ids.repartition(tasks, ITEM), [ITEM])
    pairs = hot_keys.join(pairs, _build_item_histories(totals, calendar, tasks), [ITEM])
    if by_category:
        pairs = pairs.filter(
            f"{period_sets.latest('row_periods')} >= {FIRST_MODEL_MONTH}"
        )
        split_by = [ITEM] if hot_keys.pieces is None else [ITEM, "id"]
        weights = _estimate_category_rows(history_totals, scoring_keys, catalog)
        pairs = repartition_by_weight(
            pairs, CATEGORY, split_by, weights, _MIN_TASK_ROWS, _MAX_TASK_ROWS
        )
    pairs = _with_shared_histories(pairs, totals, calendar)
    return pairs.selectExpr(
        "*", f"{period_sets.common('shop_months', 'item_months')} AS pair_periods"
    )
