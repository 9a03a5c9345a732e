"""Streaming image scoring and classification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.arrays import argmax
from millrace.plans.images.coding import encode_images
from millrace.plans.images.datasets import GREY, IS_READABLE
from millrace.plans.images.stored_networks import load_autoencoder
from millrace.plans.images.trained import ImageClassifier
from millrace.sources.workspace import JobOutput
from millrace.streaming.runner import append_streams, read_table_stream


def stream_image_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode and classify each new image once with the saved autoencoder, appending to ``scores``.

    Unreadable images go to ``quarantine`` with their status, and are returned with null scores.
    """
    output = JobOutput(spark, "stream_image_scoring", output_dir)
    images = GREY.with_status(read_table_stream(spark, data_dir, GREY.table))
    readable = images.filter(IS_READABLE).select("image_id", "status", "pixels")
    scored = encode_images(
        readable, load_autoencoder(spark, data_dir), classify=True
    ).select(
        "image_id",
        "status",
        "code_1",
        "code_2",
        argmax(F.col("probabilities")).alias("predicted"),
        F.array_max("probabilities").alias("confidence"),
    )
    streams = {"scores": scored, "quarantine": images.filter(f"NOT {IS_READABLE}")}
    scores, quarantined = append_streams(output, streams)
    return scores.unionByName(
        quarantined.select("image_id", "status"), allowMissingColumns=True
    )


def stream_image_classification(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each new image once with the model in `model_dir`, appending to ``predictions``.

    Each row records its ``model``, because a later run may resume with a newer model of the same
    type. Unreadable images go to ``quarantine`` with their status.
    """
    output = JobOutput(spark, "stream_image_classification", output_dir)
    model = ImageClassifier.load(spark, model_dir)
    images = model.dataset.with_status(
        read_table_stream(spark, data_dir, model.dataset.table)
    )
    classified = model.classify(images).withColumn("model", F.lit(str(model_dir)))
    streams = {
        "predictions": classified,
        "quarantine": images.filter(f"NOT {IS_READABLE}"),
    }
    predictions, _ = append_streams(output, streams)
    return predictions
