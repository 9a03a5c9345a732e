from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from millrace.plans.forecast import (
    replay,
    sql,
)
from millrace.plans.retail.sql import FEATURE_PANEL, MONTHLY_TOTALS
from tests import awkward
from tests.comparing import run_sql

KEY = ["date_block_num", "shop_id", "item_id", "id"]


def to_sorted_pandas(df, *sort_columns):
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def rmse(actual, predicted):
    return np.sqrt(np.mean((actual - predicted) ** 2))


def assert_forecast_written(output_dir, expected, value_column):
    """Assert that the CSV files contain the forecast for every id, sorted by id."""
    written = pd.concat(map(pd.read_csv, sorted(Path(output_dir).glob("*.csv"))))
    assert list(written.columns) == ["ID", "item_cnt_month"]
    np.testing.assert_allclose(
        written, expected.dropna(subset="id").sort_values("id")[["id", value_column]]
    )


@pytest.fixture(scope="module")
def panel(small_dir):
    return (
        run_sql(FEATURE_PANEL, small_dir)
        .to_pandas()
        .sort_values(KEY, ignore_index=True)
    )


def reference_least_squares(panel, cutoff_month):
    """Fit NumPy least squares on months before the cutoff and return clipped predictions for all rows."""
    design = (
        panel.drop(columns=["id", "item_cnt_month"])
        .fillna(0)
        .assign(intercept=1)
        .to_numpy()
    )
    train_mask = panel.date_block_num < cutoff_month
    return (
        design
        @ np.linalg.lstsq(design[train_mask], panel.item_cnt_month[train_mask])[0]
    ).clip(0, 20)


@pytest.mark.parametrize(("month", "shift"), [(33, 0), (81, 48)])
def test_replay_uses_only_sales_before_target_month(
    spark, small_dir, tmp_path, month, shift
):
    for name in ("shops", "catalog_items", "item_categories", "scoring_keys"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_dir}/{name}.parquet")
    shifted_sales_sql = f"SELECT * REPLACE (date_block_num + {shift} AS date_block_num) FROM daily_sales"
    pq.write_table(
        run_sql(shifted_sales_sql, small_dir), tmp_path / "daily_sales.parquet"
    )
    result = to_sorted_pandas(
        replay.forecast_month_replay(spark, tmp_path, f"{tmp_path}/out", month), "id"
    )

    prior_sales_cte = (
        f"WITH daily_sales AS (FROM main.daily_sales WHERE date_block_num < {month})"
    )
    panel_sql = FEATURE_PANEL.replace("AND 33", f"AND {month - 1}").replace(
        "T 34", f"T {month}"
    )
    panel = run_sql(f"{prior_sales_cte} FROM ({panel_sql})", tmp_path).to_pandas()
    saved_panel_df = spark.read.parquet(f"{tmp_path}/out/panel").select(*panel.columns)
    np.testing.assert_allclose(
        to_sorted_pandas(saved_panel_df, *KEY), panel.sort_values(KEY), atol=1e-9
    )
    monthly_totals = run_sql(f"FROM ({MONTHLY_TOTALS})", tmp_path).to_pandas()
    expected = (
        panel.assign(prediction=reference_least_squares(panel, month))
        .dropna(subset="id")
        .merge(monthly_totals.rename(columns={"item_cnt_month": "actual"}), "left")
        .fillna({"actual": 0})
        .assign(rmse=lambda df: rmse(df.actual, df.prediction))
    )
    np.testing.assert_allclose(
        result, expected.sort_values("id")[result.columns], atol=1e-7
    )
    assert_forecast_written(tmp_path / "out/forecast", result, "prediction")


def test_replay_without_training_rows_predicts_zero_and_scoring_rejects_duplicate_ids(
    spark, tmp_path
):
    sales = [(None, 3, 5, 7, 1.0, 9.0), (None, 13, 5, 7, 1.0, 30.0)]
    empty_tables = dict.fromkeys(("shops", "catalog_items", "item_categories"), [])
    data_dir = awkward.write_tables(
        tmp_path, daily_sales=sales, scoring_keys=[(1, 5, 7)], **empty_tables
    )
    result = replay.forecast_month_replay(spark, data_dir, month=13)
    assert result.collect() == [(1, 0, 0, None, 0, 20, 20)]
    (tmp_path / "twice.csv").write_text("ID,item_cnt_month\n1,2\n1,3\n")
    with pytest.raises(ValueError, match="2 forecast"):
        replay.score_forecast_file(spark, data_dir, f"{tmp_path}/twice.csv", 13)
