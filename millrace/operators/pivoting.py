"""Pivot from long format (one row per key and period) to wide format (one row per key)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.operators.joins import repartition_for_aggregation
from millrace.sources.tables import require_columns

_PIVOT_MAX_VALUES_CONF = "spark.sql.pivotMaxValues"


def _collect_periods(df: DataFrame, period: str) -> list:
    limit = int(df.sparkSession.conf.get(_PIVOT_MAX_VALUES_CONF))
    periods_df = df.select(column(period).alias("period")).dropna().distinct()
    periods = [
        row.period for row in periods_df.orderBy("period").limit(limit + 1).collect()
    ]
    if len(periods) > limit:
        raise ValueError(
            f"{period} has more values than {_PIVOT_MAX_VALUES_CONF}, which is {limit}"
        )
    return periods


def pivot_periods(
    df: DataFrame,
    keys: Sequence[str],
    period: str,
    value: str,
    periods: Sequence | None = None,
    fill: float | None = 0.0,
    prefix: str = "p_",
) -> DataFrame:
    """Pivot to one row per key, with a column holding the mean `value` for each of the `periods`.

    Each column is named `prefix` plus its period, and is `fill` where the key has no row. If
    `periods` is omitted, the table's distinct periods are used in ascending order, which costs an
    extra pass. Rows with a null key, a null value or an unlisted period are dropped.

    Partitions are bounded in size, and hot keys are pre-aggregated before the shuffle. This sizing
    takes two extra passes, so materialize `df` first if it is expensive to compute.
    """
    require_columns(df, [*keys, period, value], "the table to pivot")
    periods = _collect_periods(df, period) if periods is None else list(periods)
    output_cols = [*keys, *(f"{prefix}{period_value}" for period_value in periods)]
    if len(set(output_cols)) < len(output_cols):
        raise ValueError(
            "a key or period is named twice, or a key like the column of a period"
        )

    key_aliases = [f"key_{i}" for i in range(len(keys))]
    long_df = df.select(*map(column, [*keys, period]), column(value).cast("double"))
    long_df = long_df.toDF(*key_aliases, "period", "value").filter(
        F.col("period").isin(periods)
    )
    long_df = long_df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in [*key_aliases, "value"])
    )
    long_df = repartition_for_aggregation(
        long_df.withColumn("copies", F.lit(1)), key_aliases, ["value", "copies"]
    )
    mean = F.sum("value") / F.sum("copies")
    wide_df = (
        long_df.groupBy(*key_aliases)
        .pivot("period", periods)
        .agg(mean)
        .toDF(*output_cols)
    )
    fill_value = F.lit(fill).cast("double")
    period_cols = [
        F.coalesce(column(name), fill_value).alias(name)
        for name in output_cols[len(keys) :]
    ]
    return wide_df.select(*map(column, keys), *period_cols)
