"""Point-in-time backtesting of monthly forecasts, and scoring of delivered forecast files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.scores import squared_error
from millrace.models.least_squares import LinearModel
from millrace.operators.joins import HotKeys
from millrace.plans.forecast.delivery import check_forecast, deliver_forecast
from millrace.plans.forecast.linear import fit_linear
from millrace.plans.retail.cleaning import (
    Calendar,
    clean_sales,
    clip_target,
    read_scoring_keys,
    prepare_sales,
)
from millrace.plans.retail.dimensions import read_catalog
from millrace.plans.retail.features import PRICE_TREND, REVENUE_TREND
from millrace.plans.retail.levels import aggregate_monthly_totals
from millrace.plans.retail.panel import build_model_panel
from millrace.plans.retail.rules import (
    LAST_MONTH,
    MONTH,
    PAIR_KEY,
    TARGET,
    TARGET_RANGE,
)
from millrace.plans.retail.store import write_panel
from millrace.sources.csv_files import read_csv
from millrace.sources.tables import read_table
from millrace.sources.workspace import JobOutput


def score_forecast_file(
    spark: SparkSession,
    data_dir: str,
    forecast_path: str,
    month: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Compare the CSV forecast at `forecast_path` with actuals for `month` and write ``scores``.

    Rejects files with missing or duplicate scoring ids. Each returned row has the overall `rmse`.
    """
    output = JobOutput(spark, "score_forecast_file", output_dir)
    keys = read_scoring_keys(spark, data_dir)
    forecast = read_csv(
        spark, forecast_path, f"ID bigint, {TARGET} double", multi_line=False
    )
    check_forecast(forecast.toDF("id", TARGET), keys)

    sales = prepare_sales(read_table(spark, data_dir, "daily_sales")).filter(
        F.col(MONTH) == month
    )
    totals = sales.groupBy(*PAIR_KEY).agg(
        clip_target(F.sum("item_cnt_day")).alias("actual")
    )
    actuals = (
        HotKeys.of(keys, *PAIR_KEY, salt_by="id")
        .join(keys, totals, PAIR_KEY)
        .fillna(0, "actual")
    )
    joined = forecast.toDF("id", "prediction").join(actuals.drop(*PAIR_KEY), "id")
    scores = output.table("scores", joined)
    (rmse,) = scores.agg(
        F.sqrt(F.avg(squared_error(F.col("actual"), F.col("prediction"))))
    ).first()
    return scores.withColumn("rmse", F.lit(rmse).cast("double"))


def forecast_month_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: int = LAST_MONTH,
) -> DataFrame:
    """Backtest a linear model: write a ``forecast`` for `month` from earlier sales and score it.

    Price imputation and baselines also exclude later sales, so there is no leakage and the error
    matches what a forecast made at the time would have had. Predicts 0 without training rows.
    """
    calendar = Calendar(month)
    output = JobOutput(spark, "forecast_month_replay", output_dir)
    history = clean_sales(
        read_table(spark, data_dir, "daily_sales").filter(F.col(MONTH) < month)
    )
    keys = read_scoring_keys(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    rows = build_model_panel(
        aggregate_monthly_totals(history, PAIR_KEY),
        keys,
        catalog,
        calendar,
        by_category=True,
    )
    panel = write_panel(output, rows)

    no_history = panel.filter(calendar.in_history()).isEmpty()
    model = (
        LinearModel({}, 0.0, TARGET_RANGE) if no_history else fit_linear(panel, month)
    )
    scoring = panel.filter(F.col(MONTH) == month)
    predictions = output.table(
        "predictions", model.predict(scoring).select("id", "prediction")
    )
    deliver_forecast(predictions, "prediction", data_dir, output)

    scores = score_forecast_file(
        spark, data_dir, output.path("forecast"), month, output.folder
    )
    return scoring.select("id", f"{TARGET}_lag_1", *PRICE_TREND, *REVENUE_TREND).join(
        scores, "id"
    )
