"""Image scoring with the pretrained networks stored in ``network_layers``."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.arrays import argmax
from millrace.functions.scores import accuracy
from millrace.models.stored import Autoencoder, ConvNet
from millrace.operators.tensors import map_tensors
from millrace.plans.images.coding import (
    CLASS_LOSS_WEIGHT,
    encode_images,
    cross_entropy_loss,
)
from millrace.plans.images.datasets import (
    NUM_CLASSES,
    COLOUR,
    GREY,
    IS_LABELLED,
    IS_READABLE,
)
from millrace.sources.tables import read_table
from millrace.sources.workspace import JobOutput

# Convolution (im2col) expands each image ninefold; a small batch keeps the result in the CPU cache.
_CONVOLUTION_BATCH_SIZE = 4


def load_autoencoder(spark: SparkSession, data_dir: str) -> Autoencoder:
    """Load the stored autoencoder and validate its dimensions against the grey images."""
    return Autoencoder.load(
        read_table(spark, data_dir, "network_layers"), GREY.shape.size, NUM_CLASSES
    )


def _classify_images(
    spark: SparkSession, data_dir: str, condition: str, *keep_cols: str
) -> DataFrame:
    network = ConvNet.load(
        read_table(spark, data_dir, "network_layers"), COLOUR.shape, NUM_CLASSES
    )
    shape = COLOUR.shape

    def predict_batch(pixels: np.ndarray) -> list[np.ndarray]:
        return [network.probabilities(pixels.reshape(-1, *shape).astype(np.float64))]

    images = COLOUR.read(spark, data_dir).filter(condition).select(*keep_cols, "pixels")
    output_schema = "probabilities array<double>"
    scored = map_tensors(
        images, predict_batch, ["pixels"], output_schema, _CONVOLUTION_BATCH_SIZE
    )
    return scored.withColumn("predicted", argmax(F.col("probabilities")))


def convnet_image_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the convolutional network's ``predictions``; unreadable images go to ``quarantine``."""
    output = JobOutput(spark, "convnet_image_scoring", output_dir)
    predictions = _classify_images(spark, data_dir, IS_READABLE, "image_id")
    output.table(
        "quarantine", COLOUR.scan(spark, data_dir).filter(f"NOT {IS_READABLE}")
    )
    return output.table("predictions", predictions)


def convnet_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the convolutional network's accuracy and loss per image set, by label and overall."""
    scored = _classify_images(spark, data_dir, IS_LABELLED, "image_set", "label")
    metrics = scored.withColumns(
        {"loss": cross_entropy_loss(), "correct": F.expr("predicted = label")}
    )
    return metrics.groupingSets(
        [["image_set", "label"], ["image_set"]], "image_set", "label"
    ).agg(
        F.expr("count(*) AS n_images"),
        F.expr("count_if(correct) AS n_correct"),
        F.expr("avg(double(correct)) AS accuracy"),
        F.expr("avg(loss) AS cross_entropy"),
    )


def autoencoder_image_coding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latent code and reconstruction of each readable grey image to ``codes``."""
    output = JobOutput(spark, "autoencoder_image_coding", output_dir)
    images = GREY.read(spark, data_dir).filter(IS_READABLE).select("image_id", "pixels")
    encoded = encode_images(images, load_autoencoder(spark, data_dir), rebuilt=True)
    return output.table("codes", encoded)


def autoencoder_joint_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reconstruction MSE, cross-entropy, their weighted sum and accuracy per image set."""
    images = (
        GREY.read(spark, data_dir)
        .filter(IS_LABELLED)
        .select("image_set", "label", "pixels")
    )
    encoded = encode_images(images, load_autoencoder(spark, data_dir), classify=True)
    mse = F.avg("squared_error")
    cross_entropy = F.avg(cross_entropy_loss())
    return (
        encoded.withColumn("predicted", argmax(F.col("probabilities")))
        .groupBy("image_set")
        .agg(
            F.count("*").alias("n_images"),
            mse.alias("reconstruction_mse"),
            cross_entropy.alias("cross_entropy"),
            (mse + CLASS_LOSS_WEIGHT * cross_entropy).alias("joint_loss"),
            accuracy().alias("accuracy"),
        )
    )
