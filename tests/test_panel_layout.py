"""Tests for clustering the stored panel by category, which reduces its file sizes."""

from collections import Counter

import pyarrow.parquet as pq

from millrace.operators import sizing
from millrace.plans.forecast import sql
from millrace.plans.retail import cleaning, dimensions, histories, levels, rules


def test_repartition_by_weight_balances_partitions_with_skewed_key(spark):
    df = spark.range(8000).selectExpr(
        "id", "IF(id < 4000, NULL, id % 40) AS k", "1L AS n_rows"
    )
    repartitioned_df = sizing.repartition_by_weight(df, "k", ["id"], df, 1000, 1000)
    rows = repartitioned_df.selectExpr(
        "id", "k", "spark_partition_id() AS task"
    ).collect()
    assert sorted(row.id for row in rows) == list(range(8000))
    partition_sizes = Counter(row.task for row in rows)
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 1150
    assert len({(row.k, row.task) for row in rows}) < 41 + 8


def test_repartition_by_weight_handles_empty_input(spark):
    df = spark.range(0).selectExpr("id", "1L AS n_rows")
    assert sizing.repartition_by_weight(df, "id", ["id"], df, 10, 10).isEmpty()


def test_partitioning_by_category_keeps_only_pairs_with_model_rows(spark, small_dir):
    catalog = dimensions.read_catalog(spark, small_dir)
    totals = histories.materialise_totals(
        levels.read_pair_totals(spark, small_dir), catalog
    )
    keys = cleaning.read_scoring_keys(spark, small_dir)

    def collect_pairs(by_category):
        df = histories.build_pair_histories(
            totals, keys, catalog, by_category=by_category
        )
        return df.select(*rules.PAIR_KEY, "id", "row_periods").collect()

    all_pairs = collect_pairs(False)
    model_pairs = [
        row for row in all_pairs if row.row_periods >> rules.FIRST_MODEL_MONTH
    ]
    assert len(model_pairs) < len(all_pairs) and Counter(
        collect_pairs(True)
    ) == Counter(model_pairs)
