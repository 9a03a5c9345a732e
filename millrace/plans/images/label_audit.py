"""Flag greyscale images that are likely mislabelled, for manual review."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scores import PROBABILITY_EPSILON
from millrace.models.classifiers import ClassProblem
from millrace.models.folds import classify_out_of_fold
from millrace.operators.confusion import confusion_counts
from millrace.plans.images.datasets import NUM_CLASSES, GREY, IS_LABELLED, SEED
from millrace.plans.images.trained import with_features
from millrace.sources.workspace import JobOutput, materialize, release

# Regularise enough that the model does not overfit to a few mislabelled images.
_PENALTY, _ITERATIONS = 0.01, 20


def suspect_image_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folds: int = 4,
    min_odds: float = 10.0,
    seed: int = SEED,
) -> DataFrame:
    """Compare each greyscale image's label with its out-of-fold prediction.

    Each image is scored by a model trained on neither that image nor its duplicates. ``odds`` is
    the probability of the predicted class divided by that of the label; images above `min_odds` are
    marked ``suspect``. Test images are included in the folds, so no model is saved. Writes
    ``audit`` for all labelled images and ``mix_ups``, the suspect counts by label and prediction.
    """
    output = JobOutput(spark, "suspect_image_labels", output_dir)
    images = GREY.read(spark, data_dir).filter(IS_LABELLED)
    features = with_features(
        images.select("image_id", "image_set", "label", "pixels"), GREY
    )
    rows = materialize(features)
    problem = ClassProblem(F.col("features"), F.col("label"), NUM_CLASSES)
    regression = LogisticRegression(
        regParam=_PENALTY, standardization=False, maxIter=_ITERATIONS
    )
    predictions = classify_out_of_fold(
        problem, regression, rows, folds, seed
    ).selectExpr(
        *("image_id", "image_set", "label", "fold", "predicted"),
        "probabilities[label] AS label_probability",
        f"array_max(probabilities) / greatest(probabilities[label], {PROBABILITY_EPSILON}) AS odds",
    )
    is_suspect = (F.col("predicted") != F.col("label")) & (F.col("odds") > min_odds)
    audit = output.table("audit", predictions.withColumn("suspect", is_suspect))
    release(rows)
    suspects = audit.filter("suspect")
    output.table(
        "mix_ups", confusion_counts(suspects, F.col("label"), F.col("predicted"))
    )
    return audit
