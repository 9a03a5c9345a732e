import pytest
from pyspark.sql import functions as F

from millrace.functions.sketches import estimate_distinct_count, distinct_sketch
from millrace.operators import sizing


def test_merged_sketches_deduplicate_values_across_buckets(spark, monkeypatch):
    monkeypatch.setattr(sizing, "SKETCH_LANES", 3)
    df = spark.range(70_000, numPartitions=7).selectExpr(
        "id % 2 AS kind", "id % 1000 AS value"
    )
    sketches_df = sizing.group_by_task_bucket(df, "kind").agg(
        distinct_sketch("value").alias("sketch")
    )
    merged_df = sketches_df.groupBy("kind").agg(
        F.count("*"), estimate_distinct_count("sketch")
    )
    expected = [(kind, 3, pytest.approx(500, rel=0.02)) for kind in (0, 1)]
    assert sorted(map(tuple, merged_df.collect())) == expected


def test_distinct_count_is_zero_for_empty_input(spark):
    sketches_df = sizing.group_by_task_bucket(spark.range(0)).agg(
        distinct_sketch("id").alias("sketch")
    )
    assert sketches_df.agg(estimate_distinct_count("sketch")).first()[0] == 0
