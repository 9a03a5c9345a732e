"""Reports on the per-epoch metrics logged by training runs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import finite_or_null
from millrace.operators.curves import simulate_early_stopping, with_running_min
from millrace.sources.tables import read_table

CURVE_KEY = ("run_id", "metric")

# Monitored loss metrics, mapped to the decrease each must exceed to count as an improvement.
LOSS_MIN_DELTAS = {"loss": 0.001, "rmse": 0.0}
# The metrics for which higher is better.
HIGHER_IS_BETTER_METRICS = ("acc",)
# Number of consecutive epochs without improvement after which a run should stop.
PATIENCE = 10


def latest_value(split: str) -> Column:
    """Aggregate to the latest value logged for a split, since restarts log duplicate epochs.

    If that value is NaN or infinite, the result is null; it does not fall back to an earlier value.
    """
    logged_at = F.when(F.col("split") == split, F.col("logged_at"))
    return finite_or_null(F.max_by("metric_value", logged_at))


def best_point(*extra_columns: str) -> Column:
    """Aggregate to the lowest `valid_value`, its earliest `epoch` and that row's `extra_columns`."""
    point = F.struct("valid_value", "epoch", *extra_columns)
    return F.min(F.when(F.col("valid_value").isNotNull(), point))


def is_loss_metric() -> Column:
    """Return a predicate that matches the rows of monitored loss metrics."""
    return F.col("metric").isin(*LOSS_MIN_DELTAS)


def _read_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "training_history").filter(
        "split IN ('train', 'valid')"
    )
    return history.groupBy(*CURVE_KEY, "epoch").agg(
        latest_value("train").alias("train_value"),
        latest_value("valid").alias("valid_value"),
    )


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training, validation and running best validation values per run, metric and epoch."""
    sign = F.when(F.col("metric").isin(*HIGHER_IS_BETTER_METRICS), -1).otherwise(1)
    best_column = "best_valid_so_far"
    curves = with_running_min(
        _read_epoch_metrics(spark, data_dir),
        CURVE_KEY,
        sign * F.col("valid_value"),
        best_column,
    )
    return curves.withColumn(best_column, sign * F.col(best_column))


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's epoch with the lowest validation loss, and both losses at that epoch."""
    return (
        _read_epoch_metrics(spark, data_dir)
        .filter(is_loss_metric() & F.col("valid_value").isNotNull())
        .groupBy(*CURVE_KEY)
        .agg(best_point("train_value").alias("best"), F.count("*").alias("n_epochs"))
        .selectExpr(
            *CURVE_KEY,
            "best.epoch AS best_epoch",
            "best.valid_value",
            "best.train_value",
            "n_epochs"
        )
    )


def early_stop_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate early stopping on each logged run, returning the stop epoch and epochs saved."""
    min_deltas = F.create_map(
        *[F.lit(part) for entry in LOSS_MIN_DELTAS.items() for part in entry]
    )
    losses = _read_epoch_metrics(spark, data_dir).filter(is_loss_metric())
    curves = losses.withColumns(
        {"value": F.col("valid_value"), "margin": min_deltas[F.col("metric")]}
    )
    return simulate_early_stopping(curves, CURVE_KEY, PATIENCE)
