"""A trained end-to-end image classifier (pixels to classes) that can be saved and loaded."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.images import normalise_pixels
from millrace.models.class_codes import SupervisedAutoencoder
from millrace.models.classifiers import classify_rows
from millrace.models.image_features import describe
from millrace.models.projection import Projection
from millrace.models.saving import load_described, save_described
from millrace.operators.tensors import map_tensors
from millrace.plans.images.coding import encode_images
from millrace.plans.images.datasets import (
    GREY,
    IS_LABELLED,
    IS_READABLE,
    Dataset,
    get_dataset,
)

Coder = Projection | SupervisedAutoencoder

_MODEL_KIND = "image classifier"


def with_features(images: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace `pixels` with `features`: normalised grey values, or colour and edge histograms."""
    shape = dataset.shape
    if shape == GREY.shape:
        return images.withColumn("features", normalise_pixels(F.col("pixels"))).drop(
            "pixels"
        )

    def extract_features(pixels: np.ndarray) -> list[np.ndarray]:
        return [describe(pixels.reshape(-1, *shape))]

    return map_tensors(
        images, extract_features, ["pixels"], "features array<float>", rows_per_call=64
    )


def _serialise_coder(coder: Coder) -> dict:
    if isinstance(coder, Projection):
        return coder._asdict()
    return vars(coder) | {"within_classes": _serialise_coder(coder.within_classes)}


def _deserialise_coder(state: dict) -> Coder:
    arrays = {
        name: np.array(value)
        for name, value in state.items()
        if isinstance(value, list)
    }
    if "within_classes" not in state:
        return Projection(**arrays)
    other_fields = {
        "within_classes": _deserialise_coder(state["within_classes"]),
        "losses": state["losses"],
    }
    return SupervisedAutoencoder(**arrays | other_fields)


@dataclass(frozen=True)
class ImageClassifier:
    """An MLlib `model` trained on a `dataset`'s features, or on latent codes from a `coder`."""

    dataset: Dataset
    model: PipelineModel
    coder: Coder | None = None

    def classify(self, images: DataFrame) -> DataFrame:
        """Classify the readable images of a batch or streaming DataFrame in a single pass.

        The input must include the image status. Returns ``image_id``, ``image_set``, ``label``
        (null if not a valid class), ``probabilities``, the ``predicted`` class and its
        ``confidence``. With a coder, ``code_1``, ``code_2`` and the reconstruction's
        ``squared_error`` follow the label.
        """
        label_expr = f"IF({IS_LABELLED}, label, NULL) AS label"
        readable = images.filter(IS_READABLE).selectExpr(
            "image_id", "image_set", label_expr, "pixels"
        )
        if self.coder:
            features_df = encode_images(readable, self.coder)
            features_col = F.array("code_1", "code_2")
        else:
            features_df = with_features(readable, self.dataset)
            features_col = F.col("features")
        classified = classify_rows(self.model, features_df, features_col).drop(
            "features"
        )
        return classified.withColumn("confidence", F.array_max("probabilities"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier atomically to a new directory."""
        metadata = {
            "dataset": self.dataset.name,
            "coder": self.coder and _serialise_coder(self.coder),
        }
        save_described(spark, path, _MODEL_KIND, self.model, metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ImageClassifier":
        model, metadata = load_described(spark, path, _MODEL_KIND)
        coder = metadata["coder"] and _deserialise_coder(metadata["coder"])
        return cls(get_dataset(metadata["dataset"]), model, coder)
