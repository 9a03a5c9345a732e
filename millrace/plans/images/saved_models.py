"""Batch inference on labelled or unlabelled images with a ``model`` saved by an earlier run.

Both image classifiers and both code probes save a model, which records the dataset it applies to.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.confusion import class_scores, confusion_counts
from millrace.plans.images.classification import colour_image_classification
from millrace.plans.images.codes import supervised_code_probe
from millrace.plans.images.datasets import IS_READABLE, SEED
from millrace.plans.images.trained import ImageClassifier
from millrace.sources.workspace import JobOutput


def classify_new_images(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every readable image with the model saved in `model_dir`, without retraining.

    Writes the ``predictions`` table and lists unreadable images in ``quarantine``. Labelled images
    are also used to compute the ``confusion`` and ``class_scores`` tables for each image set.
    """
    output = JobOutput(spark, "classify_new_images", output_dir)
    model = ImageClassifier.load(spark, model_dir)
    predictions = output.table(
        "predictions", model.classify(model.dataset.read(spark, data_dir))
    )
    unreadable = model.dataset.scan(spark, data_dir).filter(f"NOT {IS_READABLE}")
    output.table("quarantine", unreadable.drop("pixels"))
    confusion = confusion_counts(
        predictions, F.col("label"), F.col("predicted"), ["image_set"]
    )
    output.table("class_scores", class_scores(output.table("confusion", confusion)))
    return predictions


def saved_colour_classifier_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train and save the colour classifier, then reload it and classify all images.

    Unlabelled images are included. The model and its reports are written to ``training``.
    """
    output = JobOutput(spark, "saved_colour_classifier_scoring", output_dir)
    colour_image_classification(spark, data_dir, output.path("training"), seed)
    return classify_new_images(
        spark, data_dir, output.path("training/model"), output.folder
    )


def saved_coder_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Train and save a supervised encoder, then reload it to encode and classify all grey images.

    Unlabelled images are included. The model and its reports are written to ``training``.
    """
    output = JobOutput(spark, "saved_coder_scoring", output_dir)
    supervised_code_probe(spark, data_dir, output.path("training"), seed)
    return classify_new_images(
        spark, data_dir, output.path("training/model"), output.folder
    )
