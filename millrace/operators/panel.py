"""Dense period-by-pair panels, built without shuffling or sorting the dense rows.

A panel has one row per period and pair of entities (e.g. a shop and an item) that were both active
in that period. It is several times larger than the fact table, and each row may have dozens of lag
features, so window functions over it are very expensive. Instead, all joins run on one row per
*pair*, the periods are exploded last, and every feature is a lookup within its own row.

This relies on two kinds of column value, both bounded in size by the number of periods:

* a *history* is a map from period to value, or an array indexed by period;
* a *period set* records the periods in which an event occurred; see `millrace.operators.period_sets`.

Expressions over them are SQL strings, which are much faster to build than hundreds of Columns.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.grid import salted_join_on_period
from millrace.operators.period_sets import BITS, PeriodSets

# With more output columns than this, one generated method would be too large for the JIT compiler.
_MAX_CODEGEN_COLUMNS = 16


def collect_history(period: str, value: str) -> str:
    """Return SQL that aggregates a group with at most one row per period into a history map."""
    return f"map_from_entries(collect_list(struct({period}, {value})))"


def history_to_array(history_map: str, last_period: int) -> str:
    """Return SQL that converts a sparse history map to an array, trading space for O(1) lookups."""
    array_sql = f"transform(sequence(0, {last_period}), p -> built[p])"
    # The outer transform only binds the map to a variable, so it is built once, not per period.
    return f"transform(array({history_map}), built -> {array_sql})[0]"


def find_active_pairs(
    cells: DataFrame,
    period: str,
    small_entity: str,
    large_entity: str,
    period_sets: PeriodSets = BITS,
) -> DataFrame:
    """Return the distinct entity pairs active in a common period, with those periods as `row_periods`.

    `small_entity` is the column with fewer entities; `large_entity` grows with the data.
    """

    def get_active_periods(entity: str, set_col: str) -> DataFrame:
        active_df = cells.groupBy(entity).agg(
            F.expr(f"{period_sets.collect(period)} AS {set_col}")
        )
        return _explode_periods(active_df, set_col, period, period_sets)

    pairs_by_period = salted_join_on_period(
        get_active_periods(small_entity, "few_set"),
        get_active_periods(large_entity, "many_set"),
        period,
    )
    common_periods = period_sets.common("few_set", "many_set")
    is_first_common_period = f"{period} = {period_sets.earliest(common_periods)}"
    return pairs_by_period.filter(is_first_common_period).selectExpr(
        small_entity, large_entity, f"{common_periods} AS row_periods"
    )


def _explode_periods(
    df: DataFrame, set_col: str, period: str, period_sets: PeriodSets
) -> DataFrame:
    """Explode the period set in `set_col` into one row per period."""
    period_range = (
        f"sequence({period_sets.earliest(set_col)}, {period_sets.latest(set_col)})"
    )
    return df.selectExpr("*", f"explode({period_range}) AS {period}").filter(
        period_sets.holds(set_col, period)
    )


def lagged_period(lag: int) -> str:
    """Return the name of the column holding the row's period minus `lag`.

    The column is null if the pair had no row in that period. A history lookup with it therefore
    depends on the pair's own rows, even if the history belongs to a coarser group. Missing periods
    are not forward-filled.
    """
    return f"back_{lag}"


def build_panel_rows(
    pairs: DataFrame,
    period: str,
    columns: Mapping[str, str],
    lags: Iterable[int] = (),
    first_period: int = 0,
    period_sets: PeriodSets = BITS,
) -> DataFrame:
    """Return one row per pair and period in its `row_periods`, with the period and `columns`.

    The expressions in `columns` may use `lagged_period` for any of the `lags`. Lags are resolved
    against `pair_periods`, the set of periods in the pair's history.
    """
    lag_exprs = [
        f"IF({period_sets.holds('pair_periods', f'{period} - {lag}')}, {period} - {lag}, NULL) {lagged_period(lag)}"
        for lag in lags
    ]
    panel_df = _explode_periods(pairs, "row_periods", period, period_sets).filter(
        f"{period} >= {first_period}"
    )
    panel_df = panel_df.selectExpr("*", *lag_exprs)
    # A higher-order function, even a no-op, excludes a projection from whole-stage code
    # generation. Spark then generates many small methods, which run several times faster.
    codegen_barrier = (
        f"aggregate(array(), {period}, (kept, unused) -> kept) AS {period}"
    )
    period_expr = codegen_barrier if len(columns) > _MAX_CODEGEN_COLUMNS else period
    return panel_df.selectExpr(
        period_expr, *[f"{expr} AS {name}" for name, expr in columns.items()]
    )
