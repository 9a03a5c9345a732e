"""Helpers for images stored as flat arrays in row-major (height, width, channel) order."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_PIXEL = 255


class ImageShape(NamedTuple):
    height: int
    width: int
    channels: int

    @property
    def size(self) -> int:
        return self.height * self.width * self.channels


def pixel_sum(pixels: Column) -> Column:
    """Sum all pixel values as a bigint."""
    return F.aggregate(pixels, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def normalise_pixel_rows(pixels: Column, shape: ImageShape) -> Column:
    """Scale pixels to [0, 1] and reshape them into one float array per image row, top row first."""
    stride = shape.width * shape.channels
    row_ranges = ", ".join(
        f"sequence({start}, {start + stride - 1})"
        for start in range(0, shape.size, stride)
    )
    return F.transform(
        F.expr(f"array({row_ranges})"),
        lambda indices: F.transform(
            indices, lambda i: (pixels[i] / MAX_PIXEL).cast("float")
        ),
    )


def normalise_pixels(pixels: Column) -> Column:
    """Scale pixels to [0, 1], returning a flat array of doubles."""
    return F.transform(pixels, lambda value: value / MAX_PIXEL)
