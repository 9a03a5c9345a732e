"""Small-scale tests of the optimisations that bound disk and memory usage on large tables."""

import re
import statistics

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from millrace.operators import joins
from millrace.operators.medians import grouped_median
from millrace.operators.pivoting import pivot_periods
from millrace.plans.retail.panel import lagged_mean_encodings
from millrace.sources.editions import SnapshotStore
from millrace.sources.workspace import JobOutput
from millrace.streaming.runner import append_streams
from tests.comparing import plan_of


@pytest.fixture
def alternating(spark, configure):
    """Single-task DataFrame whose rows alternate between two output partitions of three files each."""
    configure("spark.sql.files.maxRecordsPerFile", "2")
    return spark.range(0, 12, 1, 1).selectExpr("id", "id % 2 AS part")


def assert_partitions_written_concurrently(output_dir):
    """Assert that writes overlap; a sorted write would finish one partition before the next."""
    files = [list(output_dir.rglob(f"part={part}/*.parquet")) for part in (0, 1)]
    first_mtimes, second_mtimes = (
        [file.stat().st_mtime_ns for file in paths] for paths in files
    )
    assert min(second_mtimes) < max(first_mtimes)
    assert pq.read_metadata(files[0][0]).row_group(0).column(0).compression == "ZSTD"


def test_snapshot_write_avoids_sort(spark, alternating, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    with store.publishing("first") as snapshot:
        snapshot.write("rows", alternating, ["part"])
    assert sorted(store.latest().read("rows").collect()) == alternating.collect()
    assert_partitions_written_concurrently(tmp_path)


def probabilities(model, df):
    return [row.probabilities for row in model.classify(df).collect()]


def test_partitioned_output_write_avoids_sort(spark, alternating, tmp_path):
    written_df = JobOutput(spark, "test", tmp_path).table("rows", alternating, ["part"])
    assert sorted(written_df.collect()) == alternating.collect()
    assert_partitions_written_concurrently(tmp_path)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def assert_grouped_only_after_one_shuffle(df, tasks):
    _, shuffle_plan = plan_of(df).split("Exchange")
    assert (
        f", {tasks}), REPARTITION_BY_NUM" in shuffle_plan
        and "Aggregate" not in shuffle_plan
    )


def test_grouped_median_partition_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "_GROUPED_VALUES", 300)
    df = spark.range(1000).selectExpr("id % 50 AS k", "id * id AS v")
    actual = grouped_median(df, ["k"], F.col("v"), {})
    assert_grouped_only_after_one_shuffle(actual, tasks=10)
    expected = [
        (k, statistics.median(v * v for v in range(k, 1000, 50))) for k in range(50)
    ]
    assert sorted(actual.collect()) == expected


@pytest.mark.parametrize("hot", [-1, None])
def test_only_large_groups_are_preaggregated_before_repartition(spark, hot):
    key = F.when(F.col("id") < 20, F.col("id") % 10).otherwise(hot).alias("k")
    df = spark.range(1000).select(key, F.expr("id % 2 AS cell"), F.lit(1).alias("n"))
    rows = joins.repartition_for_aggregation(df, ["k"], ["n"], large_rows=100).collect()
    assert sorted(row.n for row in rows) == [1] * 20 + [490] * 2


def test_pivot_partition_count_scales_with_table_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "_GROUPED_VALUES", 400)
    df = spark.range(1000).selectExpr("id DIV 4 AS k", "id % 2 AS period", "id")
    actual = pivot_periods(df, ["k"], "period", "id", [0, 1])
    assert_grouped_only_after_one_shuffle(actual, tasks=10)
    assert sorted(actual.collect()) == [(k, 4 * k + 1, 4 * k + 2) for k in range(250)]


def test_stream_append_avoids_sort(spark, alternating, tmp_path):
    alternating.write.option("maxRecordsPerFile", 0).parquet(f"{tmp_path}/landing")
    stream = spark.readStream.schema(alternating.schema).parquet(f"{tmp_path}/landing")
    (written_df,) = append_streams(
        JobOutput(spark, "test", tmp_path), {"rows": stream}, ["part"]
    )
    assert sorted(written_df.collect()) == alternating.collect()
    assert_partitions_written_concurrently(tmp_path)


def test_pairs_are_not_shuffled_after_joining_histories(spark, awkward_dir):
    plan = plan_of(lagged_mean_encodings(spark, awkward_dir), "formatted")
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchanges and not any(
        re.search("item_city_counts|parts", node) for node in exchanges
    )
