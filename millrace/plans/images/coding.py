"""Apply encoder-decoder models that map greyscale images to 2D embeddings and back."""

from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.images import MAX_PIXEL
from millrace.functions.scores import log_loss
from millrace.operators.tensors import map_tensors

# Weight of the cross-entropy term in the joint loss; the squared error term has weight 1.
CLASS_LOSS_WEIGHT = 0.8


class ImageCoder(Protocol):
    """Encoder-decoder interface. Models that also classify must implement ``probabilities``."""

    def encode(self, scaled_pixels: np.ndarray) -> np.ndarray: ...

    def decode(self, codes: np.ndarray) -> np.ndarray: ...


def cross_entropy_loss() -> Column:
    """Return the per-row cross-entropy of `probabilities` against `label`."""
    return log_loss(F.col("probabilities")[F.col("label")])


def encode_images(
    images: DataFrame, coder: ImageCoder, rebuilt: bool = False, classify: bool = False
) -> DataFrame:
    """Replace `pixels` with `code_1`, `code_2` and the reconstruction's mean `squared_error`.

    Set `rebuilt` to include the reconstructed image, and `classify` to add class `probabilities`.
    """
    output_types = {"code_1": "double", "code_2": "double"}
    if rebuilt:
        output_types["rebuilt"] = "array<float>"
    output_types["squared_error"] = "double"
    if classify:
        output_types["probabilities"] = "array<double>"

    def encode_batch(pixels: np.ndarray) -> list[np.ndarray]:
        scaled = pixels / MAX_PIXEL
        codes = coder.encode(scaled)
        decoded = coder.decode(codes)
        results = {
            "code_1": codes[:, 0],
            "code_2": codes[:, 1],
            "rebuilt": decoded,
            "squared_error": ((decoded - scaled) ** 2).mean(axis=1),
            "probabilities": coder.probabilities(codes) if classify else None,
        }
        return [results[name] for name in output_types]

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    return map_tensors(images, encode_batch, ["pixels"], schema)
