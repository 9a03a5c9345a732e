"""Save and load linear models as ``.npz`` files, the simplest format for `score_with_model`."""

import io
from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from millrace.sources.files import SharedPath


def save_linear_model(
    spark: SparkSession, path: str, weights: np.ndarray, bias: np.ndarray
) -> None:
    """Save a linear model to `path`. `weights` has shape ``(*input_shape, num_outputs)``."""
    buffer = io.BytesIO()
    np.savez(
        buffer,
        weights=np.asarray(weights, np.float64),
        bias=np.asarray(bias, np.float64),
    )
    SharedPath(spark, path).publish(buffer.getvalue())


def load_linear(path: str) -> Callable[[np.ndarray], np.ndarray]:
    """Load a linear model from a local file and return its predict function."""
    with np.load(path) as saved:
        weights, bias = saved["weights"], saved["bias"]

    def predict(inputs: np.ndarray) -> np.ndarray:
        if inputs.shape[1:] != weights.shape[:-1]:
            raise ValueError(f"the model takes inputs of shape {weights.shape[:-1]}")
        return np.tensordot(inputs, weights, weights.ndim - 1) + bias

    return predict
