import math
from collections import Counter

import numpy as np
import pytest

from millrace.plans.images import (
    augmentation,
    classification,
    codes,
    datasets,
    sql,
    stored_networks,
)
from tests.comparing import assert_same_rows, run_sql
from tests.plain_networks import ReferenceNetwork

SQL_BY_JOB = {
    datasets.image_ingest: sql.IMAGE_LISTING,
    datasets.image_set_profile: sql.IMAGE_SET_PROFILE,
    datasets.image_tensor_encoding: sql.IMAGE_TENSORS,
    augmentation.flip_images: sql.FLIPPED_IMAGES,
    augmentation.shift_images: sql.SHIFTED_IMAGES,
    augmentation.rotate_images: sql.ROTATED_IMAGES,
}


def query_images(statement, data_dir, statuses="'ok'"):
    query = f"FROM ({statement}) WHERE status IN ({statuses}) ORDER BY image_id"
    return run_sql(query, data_dir).to_pandas()


def to_pandas_by_id(df):
    return df.toArrow().sort_by("image_id").to_pandas()


def accuracy(predictions):
    return (predictions.predicted == predictions.label).mean()


def cross_entropy_losses(probabilities, labels):
    return -np.log(
        np.stack(probabilities)[np.arange(len(labels)), labels].clip(1e-7, 1 - 1e-7)
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(SQL_BY_JOB[job], data_dir))


def test_random_split_has_exact_sizes_and_preserves_test_set(spark, awkward_dir):
    rows = datasets.image_random_split(spark, awkward_dir).collect()
    for name, statement in {
        "colour": sql.COLOUR_IMAGES,
        "grey": sql.GREY_IMAGES,
    }.items():
        images = query_images(statement, awkward_dir)
        splits = {row.image_id: row.split for row in rows if row.dataset == name}
        test_splits = [
            splits.pop(image) for image in images.image_id[images.image_set == "test"]
        ]
        n = len(images) - len(test_splits)
        colour_sizes = {"valid": n // 5, "train": n - n // 5}
        grey_sizes = {"train": n // 6, "valid": n // 6, "spare": n - 2 * (n // 6)}
        assert set(test_splits) == {"test"}
        assert Counter(splits.values()) == (
            colour_sizes if name == "colour" else grey_sizes
        )


def test_augmented_pixels_match_sampled_transform_parameters(spark, awkward_dir):
    images = query_images(sql.COLOUR_IMAGES, awkward_dir).query("image_set != 'test'")
    originals = dict(zip(images.image_id, images.pixels))
    augmented_df = augmentation.augment_images(spark, awkward_dir)
    rows = augmented_df.collect()
    assert sorted(row[:2] for row in rows) == [
        (i, copy) for i in originals for copy in (0, 1)
    ]
    assert {row.flipped for row in rows} == {True, False}
    assert len({row.angle for row in rows}) == len(rows)
    for row in rows:
        assert abs(row.angle) <= 15 and max(abs(row.dx), abs(row.dy)) <= 3.2
        cos = math.cos(math.radians(row.angle))
        sin = math.sin(math.radians(row.angle))
        for y, x in [(0, 0), (31, 31), (3, 29), (16, 9)]:
            u = (31 - x if row.flipped else x) - row.dx - 15.5
            v = y - row.dy - 15.5
            source = np.clip(
                [15.5 - u * sin + v * cos, 15.5 + u * cos + v * sin], 0, 31
            )
            weights = np.maximum(1 - abs(np.arange(32) - source[:, None]), 0)
            expected = np.einsum(
                "y,x,yxc", *weights, originals[row.image_id].reshape(32, 32, 3)
            )
            assert np.reshape(row.pixels, (32, 32, 3))[y, x] == pytest.approx(
                expected, abs=1e-4
            )
    assert_same_rows(augmentation.augment_images(spark, awkward_dir), augmented_df)


def test_convnet_matches_reference_implementation(spark, awkward_dir):
    images = query_images(sql.COLOUR_IMAGES, awkward_dir, "'ok', 'unlabelled'")
    expected = np.stack(
        images.pixels.map(ReferenceNetwork(awkward_dir, "convnet").classify_colour)
    )
    actual = to_pandas_by_id(stored_networks.convnet_image_scoring(spark, awkward_dir))
    np.testing.assert_allclose(np.stack(actual.probabilities), expected, rtol=1e-9)
    assert list(actual.predicted) == list(expected.argmax(axis=1))

    scored = images.merge(actual).query("status == 'ok'").astype({"label": int})
    report = stored_networks.convnet_evaluation(spark, awkward_dir).collect()
    assert sum(row.n_images for row in report) == 2 * len(scored)
    for image_set, label, *metrics in report:
        rows = scored[
            (scored.image_set == image_set)
            & ((scored.label == label) | (label is None))
        ]
        loss = cross_entropy_losses(rows.probabilities, rows.label).mean()
        acc = accuracy(rows)
        assert metrics == pytest.approx([len(rows), acc * len(rows), acc, loss])


def test_autoencoder_matches_reference_implementation(spark, awkward_dir):
    images = query_images(sql.GREY_IMAGES, awkward_dir, "'ok', 'unlabelled'")
    outputs = map(
        ReferenceNetwork(awkward_dir, "autoencoder").autoencode, images.pixels
    )
    latent, reconstructed, probabilities = map(np.stack, zip(*outputs))
    errors = ((reconstructed - np.stack(images.pixels) / 255) ** 2).mean(axis=1)
    actual = to_pandas_by_id(
        stored_networks.autoencoder_image_coding(spark, awkward_dir)
    )
    np.testing.assert_allclose(actual[["code_1", "code_2"]], latent, rtol=1e-9)
    np.testing.assert_allclose(np.stack(actual.rebuilt), reconstructed, rtol=1e-6)
    np.testing.assert_allclose(actual.squared_error, errors, rtol=1e-9)

    report = stored_networks.autoencoder_joint_loss(spark, awkward_dir).collect()
    assert len(report) == 2
    for image_set, *metrics in report:
        mask = (images.image_set == image_set) & (images.status == "ok")
        labels = images.label[mask].astype(int)
        mse = errors[mask].mean()
        loss = cross_entropy_losses(probabilities[mask], labels).mean()
        acc = (probabilities[mask].argmax(axis=1) == labels).mean()
        assert metrics == pytest.approx([mask.sum(), mse, loss, mse + 0.8 * loss, acc])


def normalize_signs(axes):
    return axes * np.sign([column[abs(column).argmax()] for column in axes.T])


def test_pca_codes_match_svd(spark, data_dir):
    images = query_images(sql.GREY_IMAGES, data_dir)
    x = np.stack(images.pixels) / 255
    is_train = images.image_set != "test"
    x -= x[is_train].mean(axis=0)
    axes = normalize_signs(np.linalg.svd(x[is_train], full_matrices=False)[2][:2].T)
    actual = to_pandas_by_id(codes.principal_codes(spark, data_dir))
    np.testing.assert_allclose(actual[["code_1", "code_2"]], x @ axes, atol=1e-8)
    np.testing.assert_allclose(
        actual.squared_error, ((x @ axes @ axes.T - x) ** 2).mean(axis=1)
    )


def test_lda_codes_solve_generalised_eigenproblem(spark, data_dir):
    images = query_images(sql.GREY_IMAGES, data_dir)
    x, is_train = np.stack(images.pixels) / 255, images.image_set != "test"
    x -= x[is_train].mean(axis=0)
    classes, class_idx = np.unique(images.label[is_train], return_inverse=True)
    means = np.stack(
        [x[is_train & (images.label == label)].mean(axis=0) for label in classes]
    )
    within_cov = np.cov((x[is_train] - means[class_idx]).T, bias=True) + 0.01 * np.eye(
        784
    )
    eigvals, eigvecs = np.linalg.eig(
        np.linalg.solve(within_cov, np.cov(means[class_idx].T, bias=True))
    )
    axes = eigvecs[:, np.argsort(-eigvals.real)[:2]].real
    axes = normalize_signs(axes / np.sqrt(np.diag(axes.T @ within_cov @ axes)))
    distances = np.linalg.norm((x @ axes)[:, None] - means @ axes, axis=2)
    actual = to_pandas_by_id(codes.discriminant_codes(spark, data_dir))
    np.testing.assert_allclose(actual[["code_1", "code_2"]], x @ axes, atol=1e-7)
    assert list(actual.predicted) == list(classes[distances.argmin(axis=1)])


def test_codes_beat_mean_baseline_and_supervision_improves_accuracy(
    spark, medium_dir, tmp_path
):
    rows = codes.code_probe_comparison(spark, medium_dir, str(tmp_path)).collect()
    held_out = {row.codes: row for row in rows if row.split == "test"}
    assert (
        held_out["supervised"].accuracy > 0.8 > held_out["unsupervised"].accuracy > 0.5
    )

    pixels = np.stack(query_images(sql.GREY_IMAGES, medium_dir).pixels) / 255
    split = to_pandas_by_id(spark.read.parquet(f"{tmp_path}/supervised/codes")).split
    baseline_mse = (
        (pixels[split == "test"] - pixels[split == "train"].mean(axis=0)) ** 2
    ).mean()
    assert all(row.squared_error < baseline_mse for row in held_out.values())
    for row in spark.read.parquet(f"{tmp_path}/supervised/scores").collect():
        assert row.flagged == (row.split == "valid" and row.accuracy <= 0.9)


def test_supervised_codes_separate_classes_on_large_dataset(spark, large_dir):
    actual = to_pandas_by_id(codes.supervised_code_probe(spark, large_dir))
    pixels = np.stack(query_images(sql.GREY_IMAGES, large_dir).pixels) / 255
    is_train = actual.split == "train"
    is_valid = actual.split == "valid"
    assert is_train.sum() >= 900 and accuracy(actual[is_valid]) > 0.9
    baseline_mse = np.mean((pixels[is_valid] - pixels[is_train].mean(axis=0)) ** 2)
    assert actual.squared_error[is_valid].mean() < baseline_mse


def test_tuned_grey_classifier_is_accurate_on_test_set(spark, medium_dir, tmp_path):
    actual = to_pandas_by_id(
        classification.pixel_classifier_tuning(spark, medium_dir, str(tmp_path))
    )
    test_images = query_images(sql.GREY_IMAGES, medium_dir).query("image_set == 'test'")
    assert list(actual.image_id) == list(test_images.image_id)
    assert accuracy(actual) >= 0.9 and actual.confidence.between(0.1, 1).all()
    scores = dict(spark.read.parquet(f"{tmp_path}/settings").collect())
    assert scores[actual.setting[0]] == actual.valid_accuracy[0] == max(scores.values())


def test_colour_classifier_is_accurate_on_held_out_images(spark, medium_dir, tmp_path):
    actual = to_pandas_by_id(
        classification.colour_image_classification(spark, medium_dir, str(tmp_path))
    )
    assert list(actual.image_id) == list(
        query_images(sql.COLOUR_IMAGES, medium_dir).image_id
    )
    assert all(
        accuracy(actual[actual.split == split]) > 0.75 for split in ("valid", "test")
    )
    np.testing.assert_allclose(np.stack(actual.probabilities).sum(axis=1), 1)
    np.testing.assert_allclose(
        actual.loss, cross_entropy_losses(actual.probabilities, actual.label)
    )
    history = spark.read.parquet(f"{tmp_path}/history").orderBy("iterations").collect()
    assert history[-1].valid_acc == pytest.approx(
        accuracy(actual[actual.split == "valid"])
    )
