"""Sales panel features, defined as expressions over the history columns of each shop-item pair.

Each feature group maps output column names to SQL expressions. `millrace.plans.retail.histories`
provides the input columns.
"""

from millrace.operators.panel import lagged_period
from millrace.operators.period_sets import BITS, PeriodSets
from millrace.plans.retail.rules import (
    CATEGORY_LEVELS,
    CITY,
    GROUPINGS,
    ITEM,
    LAGS,
    MONTH,
    MONTH_LENGTHS,
    PRICE_LAGS,
    SHOP,
    TARGET,
)


def mean_lag_name(grouping: str, lag: int) -> str:
    """Return the panel column name for a grouping's mean count, lagged by `lag` months."""
    prefix = "date" if grouping == "all" else f"date_{grouping}"
    return f"{prefix}_avg_item_cnt_lag_{lag}"


def _group_mean(grouping: str, month: str) -> str:
    """Build SQL for the group's total count divided by its panel row count (shops times items).

    If any group key is null, the shop or item count is null, and so is the mean.
    """
    keys, size_cols = GROUPINGS[grouping], []
    if SHOP not in keys:
        size_cols.append("shops_in_city" if CITY in keys else "shops_in_all")
    if ITEM not in keys:
        level = next(
            (name for name, key in CATEGORY_LEVELS.items() if key in keys), "all"
        )
        size_cols.append(f"items_in_{level}")
    row_count = " * ".join(f"{size_col}[{month}]" for size_col in size_cols)
    return f"coalesce({grouping}_counts[{month}], 0D) / ({row_count})"


def _months_since(month_set: str, period_sets: PeriodSets = BITS) -> str:
    """Build SQL for the months since the latest strictly earlier month in a set; null if none."""
    return f"{MONTH} - {period_sets.latest(period_sets.before(month_set, MONTH))}"


def _recency(period_sets: PeriodSets) -> dict[str, str]:
    """Build the first-sale and last-sale feature expressions.

    "First sale" means the first panel row, whether or not it had sales. Rows within a month are
    ordered by id, then by shop.
    """

    def last_sale_expr(
        active_months: str, sold_months: str, is_first_row: str, default: int
    ) -> str:
        """Build SQL for the months since the previous panel row, or -1 if no earlier month sold.

        Only the first row of a month gets the gap; the others get `default`. The previous row need
        not have had sales. The forecast models depend on this definition.
        """
        gap = f"IF({is_first_row}, {_months_since(active_months, period_sets)}, {default})"
        return f"IF({period_sets.holds_any(period_sets.before(sold_months, MONTH))}, {gap}, -1)"

    is_first_pair_row = "id IS NULL OR id = pair_first_id"
    is_first_item_row = f"IF(id IS NULL, {period_sets.holds('lowest_shop_months', MONTH)}, id = item_first_id)"
    return {
        "item_shop_last_sale": last_sale_expr(
            "pair_periods", "pair_sold_months", is_first_pair_row, 0
        ),
        "item_last_sale": last_sale_expr(
            "item_months", "item_sold_months", is_first_item_row, -1
        ),
        "item_shop_first_sale": f"coalesce({MONTH} - {period_sets.earliest('pair_periods')}, 0)",
        "item_first_sale": f"coalesce({MONTH} - {period_sets.earliest('item_months')}, 0)",
    }


KEY_COLUMNS = {SHOP: SHOP, ITEM: ITEM, "id": "id"}

TARGET_COLUMNS = {TARGET: f"coalesce(pair_counts[{MONTH}], 0D)"}
UNITS_COLUMNS = {"units": f"coalesce(pair_units[{MONTH}], 0D)"}

CODE_COLUMNS = {name: name for name in (CITY, *CATEGORY_LEVELS.values())}

CALENDAR_COLUMNS = {
    "month": f"{MONTH} % 12",
    "days": f"array{MONTH_LENGTHS}[{MONTH} % 12]",
}

COUNT_LAGS = {
    f"{TARGET}_lag_{k}": f"IF({lagged_period(k)} IS NULL, NULL, coalesce(pair_counts[{lagged_period(k)}], 0D))"
    for k in LAGS
}

MEAN_LAGS = {
    mean_lag_name(grouping, k): _group_mean(grouping, lagged_period(k))
    for grouping, keys in GROUPINGS.items()
    for k in (LAGS if keys else LAGS[:1])
}

_PRICE_DELTAS = [f"price_deltas[{lagged_period(k)}]" for k in PRICE_LAGS]
_FIRST_PRICE_CHANGE_CASES = " ".join(
    f"WHEN {delta} IS DISTINCT FROM 0 THEN {delta}" for delta in _PRICE_DELTAS
)

# The latest non-zero price delta. Zero deltas are skipped; a missing month stops the lookback.
PRICE_TREND = {"delta_price_lag": f"coalesce(CASE {_FIRST_PRICE_CHANGE_CASES} END, 0D)"}
# The latest non-null price delta, even if it is zero.
NEAREST_PRICE_TREND = {
    "nearest_delta_price": f"coalesce({', '.join(_PRICE_DELTAS)}, 0D)"
}

REVENUE_TREND = {"delta_revenue_lag_1": f"revenue_deltas[{lagged_period(1)}]"}

RECENCY = _recency(BITS)

TRUE_RECENCY = {
    "months_since_pair_sale": f"coalesce({_months_since('pair_sold_months')}, -1)",
    "months_since_item_sale": f"coalesce({_months_since('item_sold_months')}, -1)",
}

# Columns of the stored panel. Missing count lags are 0; the revenue trend and codes are nullable.
MODEL_COLUMNS = {
    **KEY_COLUMNS,
    **TARGET_COLUMNS,
    **CODE_COLUMNS,
    **{
        name: f"coalesce({lag_expr}, 0D)"
        for name, lag_expr in (COUNT_LAGS | MEAN_LAGS).items()
    },
    **PRICE_TREND,
    **REVENUE_TREND,
    **CALENDAR_COLUMNS,
    **RECENCY,
}


def get_model_columns(period_sets: PeriodSets) -> dict[str, str]:
    """Return `MODEL_COLUMNS` for histories that use the given period set representation."""
    return MODEL_COLUMNS | _recency(period_sets)
