"""Flip, shift and rotate the `pixels` column of a DataFrame of same-shaped images.

Out-of-bounds coordinates take the value of the nearest edge pixel.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.images import ImageShape
from millrace.operators.tensors import map_tensors

# Resampling allocates several batch-sized arrays; this batch size keeps them in the CPU cache.
_IMAGES_PER_BATCH = 32


def _gather_pixels(
    images: np.ndarray, y: np.ndarray, x: np.ndarray, shape: ImageShape
) -> np.ndarray:
    """Gather all channels at per-image integer coordinates, clamped to the image bounds."""
    offsets = np.arange(len(images))[:, None, None] * shape.height * shape.width
    indices = (
        offsets + y.clip(0, shape.height - 1) * shape.width + x.clip(0, shape.width - 1)
    )
    return images.reshape(-1, shape.channels).take(indices, axis=0)


def flip_horizontal(images: DataFrame, shape: ImageShape) -> DataFrame:
    """Flip each image horizontally."""

    def flip_batch(pixels: np.ndarray) -> list[np.ndarray]:
        return [pixels.reshape(-1, *shape)[:, :, ::-1].reshape(pixels.shape)]

    return map_tensors(images, flip_batch, ["pixels"], "pixels array<smallint>")


def shift(images: DataFrame, shape: ImageShape) -> DataFrame:
    """Translate each image right by `dx` and down by `dy`, both integer pixel offsets."""
    y, x = np.ogrid[: shape.height, : shape.width]

    def shift_batch(pixels: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        dx, dy = offsets.T[:, :, None, None]
        return [_gather_pixels(pixels, y - dy, x - dx, shape).reshape(pixels.shape)]

    with_offsets = images.withColumn("move", F.array("dx", "dy"))
    return map_tensors(
        with_offsets, shift_batch, ["pixels", "move"], "pixels array<smallint>"
    )


def warp(images: DataFrame, shape: ImageShape) -> DataFrame:
    """Rotate by `angle` degrees about the centre, shift by `dx` and `dy`, and flip if `flipped`.

    Missing columns have no effect. The steps are composed into one affine transform, so each
    output value is bilinearly interpolated only once.
    """
    centre_y = (shape.height - 1) / 2
    centre_x = (shape.width - 1) / 2
    y, x = np.ogrid[: shape.height, : shape.width]

    def warp_batch(pixels: np.ndarray, params: np.ndarray) -> list[np.ndarray]:
        degrees, dx, dy, flipped = params.T[:, :, None, None]
        cos = np.cos(np.radians(degrees))
        sin = np.sin(np.radians(degrees))
        u = (x - centre_x) * (1 - 2 * flipped) - dx
        v = y - centre_y - dy
        frac_x, x0 = np.modf((centre_x + u * cos + v * sin).clip(0, shape.width - 1))
        frac_y, y0 = np.modf((centre_y - u * sin + v * cos).clip(0, shape.height - 1))
        x0, y0 = x0.astype(np.intp), y0.astype(np.intp)

        def interpolate_row(row: np.ndarray) -> np.ndarray:
            left, right = (
                _gather_pixels(pixels, row, column, shape) for column in (x0, x0 + 1)
            )
            return left + frac_x[..., None] * (right - left)

        upper = interpolate_row(y0)
        lower = interpolate_row(y0 + 1)
        return [(upper + frac_y[..., None] * (lower - upper)).reshape(pixels.shape)]

    operands = [
        name if name in images.columns else 0
        for name in ("angle", "dx", "dy", "flipped")
    ]
    params_col = F.expr(
        f"array({', '.join(f'double({operand})' for operand in operands)})"
    )
    inputs = ["pixels", "move"]
    with_params = images.withColumn("move", params_col)
    return map_tensors(
        with_params, warp_batch, inputs, "pixels array<float>", _IMAGES_PER_BATCH
    )
