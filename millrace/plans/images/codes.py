"""Learn 2D embeddings (codes) of greyscale images and probe their class separability."""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.images import MAX_PIXEL, normalise_pixels
from millrace.functions.scores import accuracy
from millrace.models.class_codes import fit_supervised_autoencoder
from millrace.models.classifiers import ClassProblem, Perceptron
from millrace.models.projection import ClassMoments, compute_class_moments
from millrace.plans.images.coding import (
    CLASS_LOSS_WEIGHT,
    ImageCoder,
    encode_images,
    cross_entropy_loss,
)
from millrace.plans.images.datasets import (
    NUM_CLASSES,
    GREY,
    IS_TEST,
    IS_LABELLED,
    SEED,
    split_images,
)
from millrace.plans.images.trained import Coder, ImageClassifier
from millrace.sources.workspace import JobOutput, materialize, release

# Ridge term added to each pixel's within-class variance.
DISCRIMINANT_RIDGE = 0.01

PROBE_CLASSIFIER = Perceptron(hidden=(32,), stages=1, iterations=30)

# Supervised embeddings are flagged unless the probe's validation accuracy exceeds this threshold.
REQUIRED_ACCURACY = 0.9

log = logging.getLogger(__name__)


def _compute_pixel_moments(images: DataFrame) -> ClassMoments:
    return compute_class_moments(images, "pixels", NUM_CLASSES, scale=MAX_PIXEL)


def _predict_nearest_centroid(
    centroids: np.ndarray, class_counts: np.ndarray
) -> Column:
    """Predict the non-empty class with the nearest centroid, breaking ties by lowest label."""
    distances = [
        f"(hypot(code_1 - {x!r}D, code_2 - {y!r}D) AS distance, {label} AS label)"
        for label, (x, y) in enumerate(centroids.tolist())
        if class_counts[label]
    ]
    return F.expr(f"array_min(array({', '.join(distances)})).label")


def _write_reconstructions(
    test_images: DataFrame, coder: ImageCoder, output: JobOutput
) -> None:
    reconstructions = encode_images(
        test_images.select("image_id", "pixels"), coder, rebuilt=True
    )
    output.table("rebuilt_test_images", reconstructions)


def _run_probe_classifier(
    codes: DataFrame, coder: Coder, output: JobOutput, seed: int
) -> DataFrame:
    """Fit a new probe classifier on the training embeddings only and add its `predicted` class.

    The classifier is saved as ``model``, together with the `coder` that produced the embeddings.
    """
    codes = materialize(codes)
    problem = ClassProblem(F.array("code_1", "code_2"), F.col("label"), NUM_CLASSES)
    network = problem.fit_perceptron(
        PROBE_CLASSIFIER, codes.filter("split = 'train'"), seed
    )
    ImageClassifier(GREY, network, coder).save(codes.sparkSession, output.path("model"))
    return problem.classify(network, codes).drop("probabilities")


def _compute_metrics(predictions: DataFrame, *loss_cols: str) -> DataFrame:
    mean_losses = [F.avg(name).alias(name) for name in loss_cols]
    n_images = F.count("*").alias("n_images")
    return predictions.groupBy("split").agg(
        n_images, *mean_losses, accuracy().alias("accuracy")
    )


def principal_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each greyscale image's first two principal components and reconstruction error."""
    output = JobOutput(spark, "principal_codes", output_dir)
    images = GREY.scan(spark, data_dir).filter(IS_LABELLED)
    projection = _compute_pixel_moments(images.filter(f"NOT {IS_TEST}")).principal(2)
    _write_reconstructions(images.filter(IS_TEST), projection, output)
    return encode_images(images.select("image_id", "image_set", "pixels"), projection)


def discriminant_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each greyscale image onto the top two LDA axes and classify by nearest centroid."""
    images = GREY.scan(spark, data_dir).filter(IS_LABELLED)
    moments = _compute_pixel_moments(images.filter(f"NOT {IS_TEST}"))
    projection = moments.discriminant(2, DISCRIMINANT_RIDGE)
    predicted = _predict_nearest_centroid(
        projection.encode(moments.class_means), moments.counts
    )
    codes = encode_images(
        images.select("image_id", "image_set", "label", "pixels"), projection
    )
    return codes.drop("squared_error").withColumn("predicted", predicted)


def unsupervised_code_probe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Learn unsupervised embeddings and evaluate their reconstruction error and probe accuracy.

    Uses PCA, since no linear autoencoder achieves a lower squared error.
    Writes ``model``, ``codes``, ``rebuilt_test_images`` and per-split ``scores``.
    """
    output = JobOutput(spark, "unsupervised_code_probe", output_dir)
    images = split_images(GREY.scan(spark, data_dir), GREY, output, seed)
    projection = _compute_pixel_moments(images.filter("split = 'train'")).principal(2)
    _write_reconstructions(images.filter("split = 'test'"), projection, output)
    codes = encode_images(images, projection)
    predictions = output.table(
        "codes", _run_probe_classifier(codes, projection, output, seed)
    )
    output.table("scores", _compute_metrics(predictions, "squared_error"))
    return predictions


def supervised_code_probe(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train a supervised autoencoder and evaluate its embeddings with a separate probe classifier.

    Writes ``model``, ``codes``, ``rebuilt_test_images``, the training ``history`` and per-split
    ``scores``, where `flagged` marks a validation accuracy at or below `REQUIRED_ACCURACY`.
    """
    output = JobOutput(spark, "supervised_code_probe", output_dir)
    images = split_images(GREY.scan(spark, data_dir), GREY, output, seed)
    vector = normalise_pixels(F.col("pixels")).alias("vector")
    training = materialize(images.filter("split = 'train'").select(vector, "label"))
    coder = fit_supervised_autoencoder(training, NUM_CLASSES)
    release(training)
    history = [
        {"iteration": i, "train_loss": loss} for i, loss in enumerate(coder.losses)
    ]
    output.report("history", history)

    _write_reconstructions(images.filter("split = 'test'"), coder, output)
    codes = (
        encode_images(images, coder, classify=True)
        .withColumn("class_loss", cross_entropy_loss())
        .drop("probabilities")
    )
    joint_loss = F.col("squared_error") + CLASS_LOSS_WEIGHT * F.col("class_loss")
    columns = [
        *codes.columns[:-1],
        "predicted",
        "class_loss",
        joint_loss.alias("joint_loss"),
    ]
    predictions = output.table(
        "codes", _run_probe_classifier(codes, coder, output, seed).select(*columns)
    )
    low_accuracy = F.expr(f"split = 'valid' AND accuracy <= {REQUIRED_ACCURACY}")
    scores = _compute_metrics(predictions, "squared_error", "joint_loss").withColumn(
        "flagged", low_accuracy
    )
    for row in output.table("scores", scores).filter("flagged").collect():
        log.warning("the codes reach a validation accuracy of only %.3f", row.accuracy)
    return predictions


def code_probe_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Compare supervised and unsupervised embeddings on reconstruction error and probe accuracy.

    Both are evaluated on the same splits.
    """
    output = JobOutput(spark, "code_probe_comparison", output_dir)
    probes = {
        "unsupervised": unsupervised_code_probe,
        "supervised": supervised_code_probe,
    }
    scores = []
    for name, run_probe in probes.items():
        predictions = run_probe(spark, data_dir, output.path(name), seed)
        scores.append(
            _compute_metrics(predictions, "squared_error").selectExpr(
                f"'{name}' AS codes", "*"
            )
        )
    return output.table("scores", DataFrame.union(*scores))
