"""Monitor training runs from their streaming logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.numeric import finite_or_null
from millrace.plans.runs.curves import CURVE_KEY, PATIENCE, best_point, is_loss_metric
from millrace.sources.workspace import JobOutput
from millrace.streaming.runner import refresh_aggregate, read_table_stream


def _compute_run_states(epochs: DataFrame) -> DataFrame:
    points = epochs.withColumn(
        "valid_value", finite_or_null(F.col("latest.metric_value"))
    )
    summaries = points.groupBy(*CURVE_KEY).agg(
        F.max("epoch").alias("last_epoch"), best_point().alias("best")
    )
    return summaries.selectExpr(
        *CURVE_KEY,
        "last_epoch",
        "best.epoch AS best_epoch",
        "best.valid_value AS best_value",
        f"coalesce(bigint(last_epoch) - best.epoch >= {PATIENCE}, TRUE) AS stalled",
    )


def stream_training_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each run's best epoch, and flag runs that have stopped improving.

    A restarted run can log its best epoch again with a worse value, so the state holds the latest
    value of every epoch.
    """
    output = JobOutput(spark, "stream_training_monitor", output_dir)
    epochs = (
        read_table_stream(spark, data_dir, "training_history")
        .filter(is_loss_metric() & (F.col("split") == "valid"))
        .groupBy(*CURVE_KEY, "epoch")
        .agg(F.max(F.struct("logged_at", "metric_value")).alias("latest"))
    )
    return refresh_aggregate(output, "runs", epochs, _compute_run_states)
