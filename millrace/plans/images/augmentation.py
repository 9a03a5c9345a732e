"""Data augmentation for the colour images, so that classifiers learn to ignore small transforms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.images import ImageShape
from millrace.operators.warping import flip_horizontal, shift, warp
from millrace.plans.images.datasets import (
    COLOUR,
    IS_TEST,
    IS_LABELLED,
    IS_READABLE,
    SEED,
)
from millrace.sources.workspace import JobOutput

# Maximum rotation in degrees, and maximum shift as a fraction of the image size.
MAX_ANGLE = 15
MAX_SHIFT = 0.1

COPIES = 2


def _read_valid_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        COLOUR.read(spark, data_dir)
        .filter(IS_READABLE)
        .select("image_id", "label", "pixels")
    )


def augment(images: DataFrame, shape: ImageShape, copies: int, seed: int) -> DataFrame:
    """Generate `copies` randomly rotated, shifted and flipped versions of each image.

    Random values are hashes of the seed, image id and copy number, so retries are deterministic.
    """

    def uniform(name: str, limit: float) -> Column:
        return (
            F.xxhash64(F.lit(seed), "image_id", "copy_no", F.lit(name))
            / 2.0**63
            * limit
        )

    replicated = images.selectExpr(
        "*", f"explode(sequence(0, {copies - 1})) AS copy_no"
    )
    with_params = replicated.select(
        "image_id",
        "copy_no",
        "label",
        uniform("angle", MAX_ANGLE).alias("angle"),
        uniform("dx", MAX_SHIFT * shape.width).alias("dx"),
        uniform("dy", MAX_SHIFT * shape.height).alias("dy"),
        (uniform("flipped", 1) < 0).alias("flipped"),
        "pixels",
    )
    return warp(with_params, shape)


def flip_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flip every readable colour image horizontally."""
    return flip_horizontal(_read_valid_images(spark, data_dir), COLOUR.shape)


def shift_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift every readable colour image by an integer pixel offset derived from its id."""
    max_offset = int(MAX_SHIFT * COLOUR.shape.width)
    n_offsets = 2 * max_offset + 1
    bucket = f"int(pmod(image_id, {n_offsets**2}))"
    images = _read_valid_images(spark, data_dir).selectExpr(
        "*",
        f"{bucket} % {n_offsets} - {max_offset} AS dx",
        f"int({bucket} DIV {n_offsets}) - {max_offset} AS dy",
    )
    return shift(images, COLOUR.shape)


def rotate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate every readable colour image about its centre by an angle derived from its id."""
    angle = f"int(pmod(image_id, {2 * MAX_ANGLE + 1})) - {MAX_ANGLE} AS angle"
    return warp(
        _read_valid_images(spark, data_dir).selectExpr("*", angle), COLOUR.shape
    )


def augment_images(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    copies: int = COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Write randomly augmented copies of every labelled colour training image to ``augmented``."""
    output = JobOutput(spark, "augment_images", output_dir)
    images = COLOUR.read(spark, data_dir).filter(f"{IS_LABELLED} AND NOT {IS_TEST}")
    return output.table("augmented", augment(images, COLOUR.shape, copies, seed))
