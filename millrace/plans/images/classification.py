"""Image classifier training: validate on a hold-out set, refit on all non-test data, then test."""

from fractions import Fraction

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.images import normalise_pixels
from millrace.functions.scores import accuracy
from millrace.models.classifiers import ClassProblem, Perceptron
from millrace.plans.images.augmentation import COPIES, augment
from millrace.plans.images.coding import cross_entropy_loss
from millrace.plans.images.datasets import NUM_CLASSES, COLOUR, GREY, SEED, split_images
from millrace.plans.images.trained import ImageClassifier, with_features
from millrace.sources.workspace import JobOutput, materialize, release

# Hidden layer size of the colour classifier, and L-BFGS iterations between evaluations.
HIDDEN_UNITS = 64
STAGE_ITERATIONS = 8

# Hyperparameter grid for the greyscale classifier.
PENALTIES = ({"regParam": 0.001}, {"regParam": 0.01}, {"regParam": 0.1})
GREY_TUNING_DATASET = GREY._replace(shares={"valid": Fraction(1, 5)}, rest="train")


def _compute_metrics(predictions: DataFrame) -> DataFrame:
    metrics = F.avg(cross_entropy_loss()).alias("loss"), accuracy().alias("accuracy")
    return predictions.groupBy("split").agg(*metrics)


def colour_image_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = SEED,
    stages: int = 3,
) -> DataFrame:
    """Train an MLlib multilayer perceptron on colour and edge features of the colour images.

    An initial model is fit on augmented training images, appending metrics to ``history`` after
    each of its `stages`, and scores the validation split. The final model is fit from scratch on
    the unaugmented training and validation images and scores the other splits. Writes the final
    ``model``, the ``predictions`` and per-split ``scores``.
    """
    output = JobOutput(spark, "colour_image_classification", output_dir)
    images = split_images(COLOUR.read(spark, data_dir), COLOUR, output, seed)
    original = materialize(with_features(images, COLOUR))
    copies = augment(images.filter("split = 'train'"), COLOUR.shape, COPIES, seed)
    copies = copies.selectExpr("'train' AS split", "label", "pixels")
    augmented = materialize(with_features(copies, COLOUR))
    validation = original.filter("split = 'valid'")
    train_valid = original.filter("split != 'test'")
    problem = ClassProblem(F.col("features"), F.col("label"), NUM_CLASSES)

    def log_metrics(stage: int, model: Transformer) -> None:
        metrics = {"iterations": (stage + 1) * STAGE_ITERATIONS}
        scored = problem.classify(
            model, augmented.union(validation.select(augmented.columns))
        )
        for split, loss, split_accuracy in _compute_metrics(scored).collect():
            metrics |= {f"{split}_loss": loss, f"{split}_acc": split_accuracy}
        output.append("history", metrics)

    network = Perceptron([HIDDEN_UNITS], stages, STAGE_ITERATIONS)
    initial_model = problem.fit_perceptron(
        network, augmented, seed, after_stage=log_metrics
    )
    final_model = problem.fit_perceptron(network, train_valid, seed)
    ImageClassifier(COLOUR, final_model).save(spark, output.path("model"))
    train_test = original.filter("split != 'valid'")
    rows = problem.classify(initial_model, validation).union(
        problem.classify(final_model, train_test)
    )
    rows = rows.drop("features").withColumn("loss", cross_entropy_loss())
    predictions = output.table("predictions", rows)
    output.table("scores", _compute_metrics(predictions))
    release(original, augmented)
    return predictions


def pixel_classifier_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Tune a softmax regression on raw greyscale pixels and return its test set predictions.

    The best configuration is refit on all training images and saved as ``model``. The hold-out
    accuracy of each configuration is written to ``settings``.
    """
    output = JobOutput(spark, "pixel_classifier_tuning", output_dir)
    images = split_images(GREY.scan(spark, data_dir), GREY_TUNING_DATASET, output, seed)
    problem = ClassProblem(
        normalise_pixels(F.col("pixels")), F.col("label"), NUM_CLASSES
    )
    regression = LogisticRegression(standardization=False, maxIter=20)
    training = images.filter("split = 'train'")
    validation = images.filter("split = 'valid'")
    tuned = problem.tune(regression, PENALTIES, training, validation)
    output.report(
        "settings", [trial.record("valid_accuracy") for trial in tuned.trials]
    )
    ImageClassifier(GREY, PipelineModel([tuned.model])).save(
        spark, output.path("model")
    )
    return problem.classify(tuned.model, images.filter("split = 'test'")).select(
        "image_id",
        "label",
        "predicted",
        F.array_max("probabilities").alias("confidence"),
        *[
            F.lit(value).alias(name)
            for name, value in tuned.best.record("valid_accuracy").items()
        ],
    )
