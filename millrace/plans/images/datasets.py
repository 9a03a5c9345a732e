"""Validation, profiling, encoding and splitting of the colour and greyscale image datasets."""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.arrays import one_hot
from millrace.functions.images import (
    MAX_PIXEL,
    ImageShape,
    pixel_sum,
    normalise_pixel_rows,
)
from millrace.operators.splits import random_split
from millrace.sources.tables import read_repartitioned, read_table
from millrace.sources.workspace import JobOutput, materialize

NUM_CLASSES = 10
SEED = 42

# SQL predicates on an image's validation status and source image set.
IS_LABELLED = "status = 'ok'"
IS_READABLE = "status IN ('ok', 'unlabelled')"
IS_TEST = "image_set = 'test'"


class Dataset(NamedTuple):
    """An image table and the random split configuration for its non-test images."""

    name: str
    shape: ImageShape
    shares: dict[str, Fraction]
    rest: str

    @property
    def table(self) -> str:
        return f"{self.name}_images"

    def with_status(self, images: DataFrame) -> DataFrame:
        """Add the first matching validation `status`: bad_shape, bad_pixels, unlabelled or ok."""
        height, width, channels = self.shape
        # array_contains returns null instead of false if the array contains a null.
        return images.selectExpr(
            "*",
            f"""CASE
                WHEN (height = {height} AND width = {width} AND channels = {channels}
                      AND size(pixels) = {self.shape.size}) IS NOT TRUE THEN 'bad_shape'
                WHEN (array_min(pixels) >= 0 AND array_max(pixels) <= {MAX_PIXEL}
                      AND NOT array_contains(pixels, -1S)) IS NOT TRUE THEN 'bad_pixels'
                WHEN label BETWEEN 0 AND {NUM_CLASSES - 1} THEN 'ok'
                ELSE 'unlabelled'
            END AS status""",
        )

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all images with their status, repartitioned for parallel pixel processing."""
        return self.with_status(read_repartitioned(spark, data_dir, self.table))

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all images with their status, without repartitioning."""
        return self.with_status(read_table(spark, data_dir, self.table))

    def split(self, labelled: DataFrame, seed: int) -> Column:
        """Return an expression for each image's split. `labelled` should be cheap to scan."""
        non_test = labelled.filter(f"NOT {IS_TEST}")
        non_test_split = random_split(
            non_test, "image_id", self.shares, self.rest, seed
        )
        return F.when(F.expr(IS_TEST), "test").otherwise(non_test_split)


COLOUR = Dataset(
    "colour", ImageShape(32, 32, 3), {"valid": Fraction(1, 5)}, rest="train"
)
GREY = Dataset(
    "grey",
    ImageShape(28, 28, 1),
    {"train": Fraction(1, 6), "valid": Fraction(1, 6)},
    rest="spare",
)


def get_dataset(name: str) -> Dataset:
    datasets = {dataset.name: dataset for dataset in (COLOUR, GREY)}
    if name not in datasets:
        raise ValueError(f"no such images: {name}; there are {', '.join(datasets)}")
    return datasets[name]


def _union_datasets(build_df: Callable[[Dataset], DataFrame]) -> DataFrame:
    colour, grey = (
        build_df(d).selectExpr(f"'{d.name}' AS dataset", "*") for d in (COLOUR, GREY)
    )
    return colour.union(grey)


def split_images(
    images: DataFrame, dataset: Dataset, output: JobOutput, seed: int
) -> DataFrame:
    """Return labelled images with their `split`; write the others' metadata to ``quarantine``."""
    metadata = materialize(images.drop("pixels"))
    output.table("quarantine", metadata.filter(f"NOT {IS_LABELLED}"))
    split = dataset.split(metadata.filter(IS_LABELLED), seed).alias("split")
    return images.filter(IS_LABELLED).select("image_id", split, "label", "pixels")


def image_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate both datasets, write them to ``images`` and return each image's status.

    A single pass writes readable images to the ``verdict=usable`` partition and the rest, with
    their status, to ``verdict=quarantine``. Both are subpartitioned by dataset and image set.
    """
    output = JobOutput(spark, "image_ingest", output_dir)
    images = _union_datasets(lambda dataset: dataset.read(spark, data_dir)).withColumns(
        {
            "n_values": F.array_size("pixels"),
            "pixel_sum": F.when(F.expr(IS_READABLE), pixel_sum(F.col("pixels"))),
            "verdict": F.when(F.expr(IS_READABLE), "usable").otherwise("quarantine"),
        }
    )
    stored = output.table(
        "images", images, partition_by=["verdict", "dataset", "image_set"]
    )
    # An empty image_set partition value is read back as null.
    return stored.fillna({"image_set": ""}).drop(
        "height", "width", "channels", "pixels", "verdict"
    )


def image_set_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each image set: row counts, values per image, class balance and mean pixel value."""
    is_labelled = F.expr(IS_LABELLED)
    images = _union_datasets(lambda dataset: dataset.read(spark, data_dir)).select(
        "dataset",
        "image_set",
        F.when(is_labelled, F.col("label")).alias("label"),
        F.when(is_labelled, F.size("pixels")).alias("size"),
        F.when(is_labelled, pixel_sum(F.col("pixels"))).alias("total"),
    )
    class_counts = ", ".join(
        f"count_if(label = {label})" for label in range(NUM_CLASSES)
    )
    return images.groupBy("dataset", "image_set").agg(
        F.expr("count(*) AS n_images"),
        F.expr("count(label) AS n_ok"),
        F.expr("max(size) AS n_values"),
        F.expr("max(label) - min(label) + 1 AS n_classes"),
        F.expr(f"array({class_counts}) AS class_counts"),
        F.expr("sum(total) / sum(size) AS mean_pixel"),
    )


def image_tensor_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode labelled greyscale images as matrices normalised to [0, 1], with one-hot labels."""
    images = GREY.read(spark, data_dir).filter(IS_LABELLED)
    return images.select(
        "image_id",
        "image_set",
        normalise_pixel_rows(F.col("pixels"), GREY.shape).alias("matrix"),
        one_hot(F.col("label"), NUM_CLASSES, "float").alias("label_one_hot"),
    )


def image_random_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Randomly assign the labelled images to splits of exact size and write ``splits``."""
    output = JobOutput(spark, "image_random_split", output_dir)
    labelled = _union_datasets(
        lambda dataset: dataset.scan(spark, data_dir).filter(IS_LABELLED)
    )
    metadata = materialize(labelled.select("dataset", "image_id", "image_set", "label"))

    def assign_splits(dataset: Dataset) -> DataFrame:
        images = metadata.filter(F.col("dataset") == dataset.name)
        return images.select(
            "image_id", "label", dataset.split(images, seed).alias("split")
        )

    return output.table("splits", _union_datasets(assign_splits))
