"""Batch scoring of a stored table with a model file."""

from collections.abc import Sequence
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.model_files import score_with_model
from millrace.sources.workspace import JobOutput


def score_stored_table(
    spark: SparkSession,
    data_dir: str,
    column: str,
    shape: Sequence[int],
    model_file: str,
    output_dir: str | None = None,
    loader: str = "millrace.models.linear_files:load_linear",
) -> DataFrame:
    """Apply a model to an array `column` of the Parquet table at `data_dir`.

    `loader` is a ``module:function`` reference that must be importable on the executors. It takes
    a local copy of `model_file` and returns a function that maps a NumPy batch of inputs to
    predictions. The predictions are written to ``outputs`` along with the table's other columns.
    """
    output = JobOutput(spark, "score_stored_table", output_dir)
    input_df = spark.read.parquet(str(data_dir))
    scored_df = score_with_model(
        input_df, column, shape, model_file, resolve_name(loader)
    )
    return output.table("outputs", scored_df)
