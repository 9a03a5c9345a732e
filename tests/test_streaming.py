import random

import pyarrow.parquet as pq
import pytest

from millrace.plans.images.sql import GREY_IMAGES
from millrace.plans.retail import sql as retail_sql
from millrace.plans.runs.sql import RUN_STATE
from millrace.plans.translation.sql import FIRST_TRANSLATIONS
from millrace.streaming import corpora, images, runner, runs, sales
from tests import awkward
from tests.comparing import assert_same_rows, run_sql
from tests.plain_networks import ReferenceNetwork

STREAMING_CASES = {
    sales.stream_monthly_totals: ("daily_sales", retail_sql.MONTHLY_TOTALS),
    sales.stream_shop_revenue: ("daily_sales", retail_sql.CALENDAR_SHOP_REVENUE),
    sales.stream_pair_sale_state: ("daily_sales", retail_sql.PAIR_SALE_STATE),
    corpora.stream_corpus_alignment: ("corpus_lines", FIRST_TRANSLATIONS),
    runs.stream_training_monitor: ("training_history", RUN_STATE),
}


def run_with_crash_and_restart(spark, job, table_name, source_dir, work_dir):
    """Stream a table as two shuffled files, restarting the job after a simulated crash.

    The first run writes a batch, then fails without a commit in the checkpoint log.
    """
    for name in ("shops", "network_layers"):
        (work_dir / f"{name}.parquet").symlink_to(f"{source_dir}/{name}.parquet")
    landing_dir = work_dir / f"{table_name}.parquet"
    rows = awkward.make_tables()[table_name]
    landing_dir.mkdir()
    random.Random(0).shuffle(rows)
    original_run = runner._run

    def run_and_crash(*args):
        original_run(*args)
        for commit_file in list(work_dir.glob("out/_progress/*/commits/*")):
            commit_file.unlink()
        raise RuntimeError("stopped")

    pq.write_table(
        awkward.make_arrow_table(table_name, rows[::2]), landing_dir / "first.parquet"
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(runner, "_run", run_and_crash)
        job(spark, str(work_dir), f"{work_dir}/out")
    pq.write_table(
        awkward.make_arrow_table(table_name, rows[1::2]), landing_dir / "second.parquet"
    )
    job(spark, str(work_dir), f"{work_dir}/out")
    return job(spark, str(work_dir), f"{work_dir}/out")


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_stream_matches_reference_sql(spark, small_dir, job):
    assert_same_rows(job(spark, small_dir), run_sql(STREAMING_CASES[job][1], small_dir))


@pytest.mark.parametrize("job", STREAMING_CASES)
def test_result_is_independent_of_row_order_batching_and_restarts(
    spark, awkward_dir, tmp_path, job
):
    table_name, query = STREAMING_CASES[job]
    actual_df = run_with_crash_and_restart(
        spark, job, table_name, awkward_dir, tmp_path
    )
    assert_same_rows(actual_df, run_sql(query, awkward_dir))


def test_late_data_updates_imputed_prices_of_earlier_sales(spark, tmp_path):
    landing_dir = tmp_path / "daily_sales.parquet"
    landing_dir.mkdir()
    awkward.write_tables(tmp_path, shops=[])
    revenues = []
    for name, donor_price in {"first": 10.0, "second": 30.0}.items():
        rows = [
            ("02.05.2013", 4, 32, 2973, donor_price, 1.0),
            ("02.01.2014", 12, 5, 7, -1.0, 2.0),
        ]
        pq.write_table(
            awkward.make_arrow_table("daily_sales", rows),
            landing_dir / f"{name}.parquet",
        )
        revenue_df = sales.stream_shop_revenue(spark, str(tmp_path), f"{tmp_path}/out")
        revenues.append(revenue_df.filter("shop_id = 5").first().revenue)
    assert revenues == [2 * 10, 4 * 20]


def test_run_publishes_once_regardless_of_batch_count(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "training_history.parquet"
    landing_dir.mkdir()
    monkeypatch.setattr(runner, "FILES_PER_BATCH", 1)

    def run_monitor():
        state_df = runs.stream_training_monitor(spark, str(tmp_path), f"{tmp_path}/out")
        return dict(state_df.select("run_id", "last_epoch").collect())

    assert run_monitor() == {}
    for epoch, run_ids in enumerate([("busy", "idle"), ("busy",)]):
        rows = [
            (run_id, epoch, "valid", "loss", 1.0, awkward.START_TIME)
            for run_id in run_ids
        ]
        pq.write_table(
            awkward.make_arrow_table("training_history", rows),
            landing_dir / f"{epoch}.parquet",
        )
    assert run_monitor() == run_monitor() == {"busy": 1, "idle": 0}
    assert len(list((tmp_path / "out/runs").iterdir())) == 2


def test_every_sale_is_either_counted_or_quarantined(spark, awkward_dir, tmp_path):
    totals = sales.stream_monthly_totals(spark, awkward_dir, str(tmp_path)).collect()
    quarantined_count = spark.read.parquet(f"{tmp_path}/quarantine").count()
    valid_count = sum(row.sale_rows for row in totals)
    assert valid_count + quarantined_count == len(awkward.make_tables()["daily_sales"])


def test_each_image_is_scored_exactly_once(spark, awkward_dir, tmp_path):
    job = images.stream_image_scoring
    actual = sorted(
        run_with_crash_and_restart(
            spark, job, "grey_images", awkward_dir, tmp_path
        ).collect()
    )
    expected = run_sql(
        f"FROM ({GREY_IMAGES}) ORDER BY image_id", awkward_dir
    ).to_pylist()
    network = ReferenceNetwork(awkward_dir, "autoencoder")
    for row, image in zip(actual, expected, strict=True):
        assert row[:2] == (image["image_id"], image["status"])
        if row.status.startswith("bad"):
            assert row[2:] == (None,) * 4
        else:
            latent, _, probabilities = network.autoencode(image["pixels"])
            assert row[2:] == pytest.approx(
                [*latent, probabilities.argmax(), probabilities.max()]
            )
