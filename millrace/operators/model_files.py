"""Batch inference on tensor columns with a user-supplied model file and loader function."""

import math
import uuid
from collections.abc import Callable, Sequence

import numpy as np
from pyspark import SparkFiles
from pyspark.errors import PythonException
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from millrace.functions.names import column
from millrace.sources.files import ScratchFolder, SharedPath
from millrace.sources.tables import require_columns
from millrace.sources.workspace import get_shared_folder

# Takes a local file path and returns a function that maps a batch of inputs to their outputs.
ModelLoader = Callable[[str], Callable[[np.ndarray], np.ndarray]]


def _array_depth(data_type: DataType) -> int:
    return (
        1 + _array_depth(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else 0
    )


def _has_shape(value: Column, shape: Sequence[int]) -> Column:
    if not shape:
        return value.isNotNull()
    return (F.size(value) == shape[0]) & F.forall(
        value, lambda element: _has_shape(element, shape[1:])
    )


def _distribute_model_file(spark: SparkSession, model_file: str) -> str:
    """Distribute the model file once to every executor and return its `SparkFiles` name.

    Spark identifies added files by name alone, so a uniquely named copy is distributed. This also
    gives executors that join later the same model, even if the original is changed or deleted.
    """
    source_path = SharedPath(spark, model_file)
    if not source_path.exists():
        raise FileNotFoundError(f"there is no model file {model_file}")
    file_name = (
        f"{uuid.uuid4().hex}-{str(model_file).rpartition('/')[2].replace(' ', '_')}"
    )
    staged_path = ScratchFolder(get_shared_folder(spark)) / file_name
    source_path.copy(staged_path)
    spark.sparkContext.addFile(staged_path.uri())
    return file_name


def _make_predict_udf(
    file_name: str, loader: ModelLoader, shape: Sequence[int], batch_rows: int
) -> Callable:
    def make_predict_fn() -> Callable[[np.ndarray], np.ndarray]:
        model = loader(SparkFiles.get(file_name))

        def predict(inputs: np.ndarray) -> np.ndarray:
            outputs = np.asarray(
                model(inputs[np.arange(batch_rows) % len(inputs)]), np.float64
            )
            if outputs.shape[:1] != (batch_rows,):
                raise ValueError(
                    f"{batch_rows} inputs gave outputs of shape {outputs.shape}"
                )
            return outputs.reshape(batch_rows, -1)[: len(inputs)]

        return predict

    return_type = ArrayType(DoubleType())
    return predict_batch_udf(
        make_predict_fn,
        return_type=return_type,
        batch_size=batch_rows,
        input_tensor_shapes=[list(shape)],
    )


def score_with_model(
    df: DataFrame,
    input_col: str,
    shape: Sequence[int],
    model_file: str,
    loader: ModelLoader,
    output_col: str = "outputs",
    batch_rows: int = 512,
) -> DataFrame:
    """Replace `input_col` with `output_col`, the model's predictions as a flat array of doubles.

    Each input is a flat or nested array of the given `shape`. Inputs that are null, have another
    shape or contain a null produce null outputs. The model is loaded only on executors, once per
    Python worker. It always receives `batch_rows` inputs as doubles, with short batches padded by
    repeating rows, so floating-point rounding does not depend on which rows are batched together.

    Raises ValueError immediately if the model cannot be loaded or fails on an all-zero input.
    """
    require_columns(df, [input_col], "the table to score")
    depth = _array_depth(df.schema[input_col].dataType)
    flat_size = math.prod(shape)
    if depth not in (1, len(shape)) or min(shape, default=0) < 1:
        raise ValueError(
            f"the column {input_col} cannot hold inputs of shape {tuple(shape)}"
        )
    predict_udf = _make_predict_udf(
        _distribute_model_file(df.sparkSession, model_file), loader, shape, batch_rows
    )
    zeros = F.array_repeat(F.lit(0.0), flat_size)
    try:
        df.sparkSession.range(0, 1, 1, 1).select(predict_udf(zeros)).collect()
    except PythonException as error:
        reason = str(error).strip().splitlines()[-1]
        message = (
            f"{model_file} does not score inputs of shape {tuple(shape)}: {reason}"
        )
        raise ValueError(message) from error

    flat_input = column(input_col)
    for _ in range(depth - 1):
        flat_input = F.flatten(flat_input)
    is_valid = _has_shape(column(input_col), shape if depth > 1 else [flat_size])
    # Project the validity flag as its own column to avoid checking every value twice.
    flagged_df = df.select(
        F.struct("*"), flat_input.cast("array<double>"), is_valid
    ).toDF("row", "flat", "ok")
    scores = F.when(
        F.col("ok"), predict_udf(F.when(F.col("ok"), F.col("flat")).otherwise(zeros))
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name not in (input_col, output_col)
    ]
    return flagged_df.select(*passthrough_cols, scores.alias(output_col))
