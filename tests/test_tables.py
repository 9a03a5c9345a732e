"""Tests for classifying, scoring and pivoting tables with arbitrary schemas."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.cli import main
from millrace.models.linear_files import load_linear, save_linear_model
from millrace.operators.model_files import score_with_model
from millrace.operators.pivoting import pivot_periods
from millrace.plans.tables import pivots, sql
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def signs():
    """Return a binary classification table, labelled 1 where the two features have a positive sum.

    Some column names deliberately collide with MLlib's defaults.
    """
    x = np.random.default_rng(0).normal(size=(300, 2))
    return pa.table(
        {
            "prediction": range(300),
            "a.b": x[:, 0],
            "features": [[value, None, np.nan] for value in x[:, 1]],
            "kind": (x.sum(axis=1) > 0).astype(int),
            "set": ["train", "train", "valid", "test", None] * 60,
        }
    )


def test_cli_classifies_stored_table(spark, signs, tmp_path):
    pq.write_table(signs, tmp_path / "signs.parquet")
    options = f"--input {tmp_path}/signs.parquet --output {tmp_path}/out --features a.b,features"
    options += " --label kind --split set --classes 2 --classifier tree"
    main(
        [
            "classify_stored_table",
            *options.split(),
            "--settings",
            '[{}, {"maxDepth": 0}]',
        ]
    )
    scores_by_setting = dict(spark.read.parquet(f"{tmp_path}/out/settings").collect())
    test_scores = spark.read.parquet(f"{tmp_path}/out/test_scores").first()
    assert scores_by_setting["defaults"] > scores_by_setting["maxDepth=0"]
    assert test_scores.n_rows == 120 and test_scores.accuracy > 0.8

    options = f"--input {tmp_path}/signs.parquet --output {tmp_path}/later --label kind"
    main(
        [
            "classify_with_saved_model",
            *options.split(),
            "--model-dir",
            f"{tmp_path}/out/model",
        ]
    )
    original, rescored = (
        pq.read_table(tmp_path / run / "predictions") for run in ("out", "later")
    )
    holdout = rescored.filter(
        [split in ("test", None) for split in rescored["set"].to_pylist()]
    )
    assert_same_rows(holdout, original)
    assert (
        sum(pq.read_table(tmp_path / "later/class_scores")["n_actual"].to_pylist())
        == 300
    )


def test_linear_model_matches_matrix_product_and_returns_null_for_malformed_rows(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(700, 3, 2))
    weights = rng.normal(size=(3, 2, 4))
    save_linear_model(spark, f"{tmp_path}/a model.npz", weights, np.arange(4))
    malformed = [
        None,
        [],
        [[1.0] * 3] * 2,
        [[1.0, None]] * 3,
        [[1.0, 2.0], None, [1.0, 2.0]],
    ]
    table = pa.table({"flat": range(705), "x": inputs.tolist() + malformed})
    pq.write_table(table, tmp_path / "rows.parquet")
    options = f"--input {tmp_path}/rows.parquet --output {tmp_path}/out --column x --shape 3,2"
    main(
        [
            "score_stored_table",
            *options.split(),
            "--model-file",
            f"{tmp_path}/a model.npz",
        ]
    )
    actual = (
        pq.read_table(tmp_path / "out/outputs").sort_by("flat")["outputs"].to_pylist()
    )
    product = inputs.reshape(700, 6) @ weights.reshape(6, 4)
    np.testing.assert_allclose(actual[:700], product + np.arange(4))
    assert actual[700:] == [None] * 5

    single_row_df = (
        spark.createDataFrame(table)
        .filter("flat = 600")
        .select(F.flatten("x").alias("x"))
    )
    scored_df = score_with_model(
        single_row_df, "x", [3, 2], f"{tmp_path}/a model.npz", load_linear
    )
    assert scored_df.collect() == [(actual[600],)]


def test_each_worker_loads_the_model_once(spark, tmp_path):
    (tmp_path / "factor.txt").write_text("3")

    def load_model(path):
        with open(path) as model_file, open(tmp_path / "loads", "a") as log_file:
            factor = float(model_file.read())
            print(os.getpid(), file=log_file)
        return lambda inputs: factor * inputs[:, 0]

    df = spark.range(0, 40, 1, 8).selectExpr("id", "array(id) AS x")
    scored_df = score_with_model(
        df, "x", [1], f"{tmp_path}/factor.txt", load_model, batch_rows=2
    )
    assert scored_df.collect() == [(i, [3 * i]) for i in range(40)]
    loader_pids = (tmp_path / "loads").read_text().split()
    assert (
        len(loader_pids) == len(set(loader_pids))
        and str(os.getpid()) not in loader_pids
    )


def test_scoring_rejects_missing_model_shape_mismatch_and_missing_column(
    spark, tmp_path
):
    df = spark.sql("SELECT array(1, 2, 3) AS x")
    model_path = f"{tmp_path}/model.npz"
    with pytest.raises(FileNotFoundError, match="no model file"):
        score_with_model(df, "x", [3], model_path, load_linear)
    save_linear_model(spark, model_path, np.ones((2, 1)), [0])
    with pytest.raises(ValueError, match=r"shape \(3,\).*takes inputs of shape \(2,\)"):
        score_with_model(df, "x", [3], model_path, load_linear)
    with pytest.raises(ValueError, match="lacks the columns: y"):
        score_with_model(df, "y", [3], model_path, load_linear)


def test_pivot_matches_reference_sql(spark, data_dir):
    expected = run_sql(sql.MEAN_PRICES_BY_MONTH, data_dir)
    assert_same_rows(pivots.table_period_pivot(spark, data_dir), expected)


def test_pivot_accepts_arbitrary_keys_and_periods_and_averages_duplicates(spark):
    values_sql = "('a', 'v1.2', 1), ('a', 'v1.2', 1), ('a', 'v1.2', 4), ('b', 'V', 5), (NULL, 'V', 7)"
    values_sql += ", ('c', 'w', NULL), ('d', NULL, 1)"
    df = spark.sql(f"VALUES {values_sql}").toDF("period", "the.version", "key_0")
    pivot_args = ["period"], "the.version", "key_0"
    pivoted_df = pivot_periods(df, *pivot_args)
    assert pivoted_df.columns == ["period", "p_V", "p_v1.2", "p_w"]
    assert sorted(pivoted_df.collect()) == [("a", 0, 2, 0), ("b", 5, 0, 0)]
    explicit_df = pivot_periods(
        df.union(df), *pivot_args, ["x", "v1.2"], fill=-1, prefix=""
    )
    assert (explicit_df.columns, explicit_df.collect()) == (
        ["period", "x", "v1.2"],
        [("a", -1, 2)],
    )
    assert pivot_periods(df.limit(0), *pivot_args).collect() == []
    with pytest.raises(ValueError, match="lacks the columns: price"):
        pivot_periods(df, ["period"], "the.version", "price")
    with pytest.raises(ValueError, match="named twice"):
        pivot_periods(df, *pivot_args, ["w", "w"])
