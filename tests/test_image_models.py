"""Tests for saved image models, cross-fitting and label auditing."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Estimator
from pyspark.sql import functions as F

from millrace.cli import main
from millrace.plans.images import classification, codes, saved_models, sql
from millrace.plans.images.label_audit import suspect_image_labels
from millrace.plans.images.saved_models import classify_new_images
from millrace.plans.images.trained import ImageClassifier
from millrace.streaming.images import stream_image_classification
from tests.comparing import assert_same_rows, plan_of
from tests.test_images import accuracy, to_pandas_by_id, query_images
from tests.test_streaming import run_with_crash_and_restart

READABLE_STATUSES = "'ok', 'unlabelled'"


@pytest.fixture(scope="module")
def grey_model(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tuned")
    classification.pixel_classifier_tuning(spark, small_dir, str(output_dir))
    return f"{output_dir}/model"


def assert_predictions_match_training(scored_df, training_df, *columns):
    rescored_df = scored_df.join(training_df, "image_id", "left_semi")
    assert_same_rows(
        *[
            df.select("image_id", "predicted", *columns)
            for df in (rescored_df, training_df)
        ]
    )


def test_loaded_colour_classifier_matches_refitted_model(spark, medium_dir, tmp_path):
    scored_df = saved_models.saved_colour_classifier_scoring(
        spark, medium_dir, str(tmp_path)
    )
    training_df = spark.read.parquet(f"{tmp_path}/training/predictions").where(
        "split != 'valid'"
    )
    assert_predictions_match_training(scored_df, training_df, "probabilities")
    predictions = to_pandas_by_id(scored_df)
    images = query_images(sql.COLOUR_IMAGES, medium_dir, READABLE_STATUSES)
    assert list(predictions.image_id) == list(images.image_id)
    assert list(predictions.label.isna()) == list(images.status == "unlabelled")
    assert accuracy(predictions[predictions.image_set == "test"].dropna()) > 0.75


def test_loaded_encoders_reproduce_training_codes_and_predictions(
    spark, small_dir, tmp_path
):
    supervised_df = saved_models.saved_coder_scoring(spark, small_dir, str(tmp_path))
    codes.unsupervised_code_probe(spark, small_dir, f"{tmp_path}/principal")
    pca_df = classify_new_images(spark, small_dir, f"{tmp_path}/principal/model")
    for run_name, scored_df in {"training": supervised_df, "principal": pca_df}.items():
        training_df = spark.read.parquet(f"{tmp_path}/{run_name}/codes")
        assert_predictions_match_training(
            scored_df, training_df, "code_1", "code_2", "squared_error"
        )


def test_classifies_new_images_without_refitting(
    spark, awkward_dir, grey_model, tmp_path, monkeypatch
):
    monkeypatch.delattr(Estimator, "fit")
    options = f"--input {awkward_dir} --output {tmp_path} --model-dir {grey_model}"
    main(["classify_new_images", *options.split()])
    predictions = to_pandas_by_id(spark.read.parquet(f"{tmp_path}/predictions"))
    classifier = ImageClassifier.load(spark, grey_model)
    x = (
        np.stack(query_images(sql.GREY_IMAGES, awkward_dir, READABLE_STATUSES).pixels)
        / 255
    )
    (regression,) = classifier.model.stages
    exp_logits = np.exp(
        x @ regression.coefficientMatrix.toArray().T + list(regression.interceptVector)
    )
    expected = exp_logits / exp_logits.sum(axis=1)[:, None]
    np.testing.assert_allclose(np.stack(predictions.probabilities), expected, rtol=1e-5)
    np.testing.assert_allclose(predictions.confidence, expected.max(axis=1), rtol=1e-5)

    unreadable = query_images(sql.GREY_IMAGES, awkward_dir, "'bad_shape', 'bad_pixels'")
    quarantined = to_pandas_by_id(spark.read.parquet(f"{tmp_path}/quarantine"))
    assert list(quarantined.image_id) == list(unreadable.image_id) != []
    scores = pq.read_table(tmp_path / "class_scores").to_pandas()
    assert scores.n_actual.sum() == predictions.label.count() < len(predictions)
    assert "Exchange" not in plan_of(
        classifier.classify(classifier.dataset.scan(spark, awkward_dir))
    )


def test_restarted_stream_classifies_each_image_exactly_once(
    spark, awkward_dir, grey_model, tmp_path
):
    def job(spark, data_dir, output_dir):
        return stream_image_classification(spark, data_dir, grey_model, output_dir)

    actual = run_with_crash_and_restart(
        spark, job, "grey_images", awkward_dir, tmp_path
    )
    expected = classify_new_images(spark, awkward_dir, grey_model)
    assert_same_rows(actual, expected.withColumn("model", F.lit(grey_model)))


def test_label_audit_flags_mislabelled_images_with_few_false_positives(
    spark, medium_dir, tmp_path
):
    # Inject label noise by corrupting every twentieth label.
    images = spark.read.parquet(f"{medium_dir}/grey_images.parquet")
    noisy_label = F.expr(
        "IF(image_id % 20 = 0, pmod(label + 1 + image_id % 9, 10), label)"
    ).cast("int")
    images.withColumn("label", noisy_label).write.parquet(
        f"{tmp_path}/grey_images.parquet"
    )
    audit = to_pandas_by_id(
        suspect_image_labels(spark, str(tmp_path), f"{tmp_path}/out")
    )
    is_mislabelled = audit.image_id % 20 == 0
    assert list(audit.image_id) == list(
        query_images(sql.GREY_IMAGES, tmp_path).image_id
    )
    assert (
        audit.suspect[is_mislabelled].mean() > 0.8
        and audit.suspect[~is_mislabelled].mean() < 0.02
    )
    confusion_counts = pq.read_table(tmp_path / "out/mix_ups").to_pandas()
    assert confusion_counts.n_rows.sum() == audit.suspect.sum()
