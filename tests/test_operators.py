import random
import statistics
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from millrace.operators import (
    curves,
    lags,
    medians,
    narrowing,
    period_sets,
    ranking,
    splits,
    tensors,
)
from millrace.operators.joins import HotKeys, look_up
from millrace.operators.spelling import find_spelling_corrections
from tests.comparing import assert_same_rows, plan_of

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def table(spark):
    return lambda **columns: spark.createDataFrame(pa.table(columns)).repartition(3)


def test_row_numbers_are_global_across_partitions(table):
    keys = random.Random(0).sample(range(-(2**61), 2**61), 500)
    df, count = ranking.add_row_numbers(table(key=keys), ["key"], "place")
    assert count == 500
    assert sorted(df.select("place", "key").collect()) == list(enumerate(sorted(keys)))


def test_add_row_numbers_handles_empty_input(spark):
    df, count = ranking.add_row_numbers(spark.range(0), ["id"], "place")
    assert (df.collect(), count) == ([], 0)


@pytest.mark.parametrize("small_rows", [0, 100])
def test_label_encode_uses_code_point_order(table, small_rows):
    labels_df = table(label=["b", "B", None, "😀", "Ａ", "", "b"])
    encoded = ranking.label_encode(labels_df, {"code": "label"}, small_rows).collect()
    assert len(encoded) == 7
    assert dict(encoded) == {"": 0, "B": 1, "b": 2, "Ａ": 3, "😀": 4, None: None}


@pytest.mark.parametrize(("count", "held_out"), [(1, 1), (20, 3), (21, 4)])
def test_ordered_split_rounds_validation_size_up(spark, count, held_out):
    df = splits.split_ordered(spark.range(count), ["id"], Fraction(15, 100), "place")
    valid_ids = sorted(row.id for row in df.collect() if row.split == "valid")
    assert valid_ids == list(range(count - held_out, count))


def test_random_split_has_exact_sizes_and_is_deterministic_per_seed(spark):
    def assign_splits(df, seed):
        ratios = {"train": Fraction(1, 6), "valid": Fraction(1, 6)}
        return dict(
            df.select(
                "id", splits.random_split(df, "id", ratios, "spare", seed)
            ).collect()
        )

    first = assign_splits(spark.range(100), 1)
    second = assign_splits(spark.range(100), 2)
    assert first == assign_splits(spark.range(100).repartition(7), 1)
    assert first != second
    expected = ["spare"] * 68 + ["train"] * 16 + ["valid"] * 16
    assert sorted(first.values()) == sorted(second.values()) == expected


@pytest.mark.parametrize(
    "count", [1, 2, 3, 4, 16_382, 16_383, 16_384, 300_000, 300_001]
)
def test_column_median_is_exact(table, count):
    values = np.random.default_rng(count).lognormal(size=count)
    assert medians.column_median(table(v=values), "v") == pytest.approx(
        np.median(values), rel=1e-14
    )


@pytest.mark.parametrize("large_rows", [2, 1000, 10**9])
def test_grouped_median_is_exact_with_skewed_group(table, large_rows):
    rng = random.Random(0)
    groups = {
        key: [float(rng.randint(1, 4)) for _ in range(key)] for key in range(1, 12)
    }
    groups[99] = [rng.random() for _ in range(60_000)]
    keys, values = zip(
        *[(key, v) for key in groups for v in groups[key]], (0, None), (99, None)
    )
    counts = {"missing": F.col("v").isNull()}
    actual = medians.grouped_median(
        table(k=keys, v=values), ["k"], F.col("v"), counts, large_rows
    )
    expected = [(key, int(key == 99), statistics.median(groups[key])) for key in groups]
    assert sorted(actual.collect()) == [(0, 1, None), *expected]


def test_median_bounds_are_reestimated_when_count_check_fails(table, monkeypatch):
    values = np.random.default_rng(0).normal(size=30_000)
    attempts = []
    propose = medians._proposed

    def propose_too_high_once(*args):
        attempts.append(propose(*args))
        bad_bounds = {"new_low": F.lit(1.0), "new_high": F.lit(2.0)}
        return attempts[-1].withColumns(bad_bounds if len(attempts) == 1 else {})

    monkeypatch.setattr(medians, "_proposed", propose_too_high_once)
    clipped_df = medians._clip_large_groups(
        table(k=[1] * len(values), value=values), ["k"], 1_000
    )
    actual = clipped_df.toArrow()["value"].to_numpy()
    assert (
        np.median(actual) == np.median(values)
        and len(set(actual)) < 100
        and len(attempts) == 2
    )
    assert "Coalesce" not in plan_of(attempts[0])


@pytest.mark.parametrize("last", [62, 63, 500])
def test_period_sets_support_any_number_of_periods(table, last):
    sets = period_sets.choose_period_sets(last)
    df = table(p=[0, 29, last]).agg(F.expr(sets.collect("int(p)")).alias("s"))
    exprs = [sets.earliest("s"), sets.latest("s"), sets.latest(sets.before("s", last))]
    exprs += [
        sets.latest(sets.before("s", "0")),
        sets.holds("s", "-2"),
        sets.holds("s", "29"),
    ]
    exprs += [
        sets.holds_any(sets.common("s", sets.only(period))) for period in (28, 29)
    ]
    assert df.selectExpr(*exprs).first() == (
        0,
        last,
        29,
        None,
        False,
        True,
        False,
        True,
    )


def test_bitmask_rejects_out_of_range_period(table):
    with pytest.raises(SparkRuntimeException, match="periods must lie"):
        table(p=[63]).agg(F.expr(period_sets.BITS.collect("p"))).collect()


def test_lag_is_null_for_missing_period(table):
    df = table(
        k=[1, 1, 1, 1, None, None], t=[1, 2, 4, None, 3, 4], v=[*"abcdef"], n=range(6)
    )
    all_lags_df = lags.with_lags(df, ["k"], "t", {"v": [1, 2], "n": [3]})
    assert [row[2:3] + row[4:] for row in all_lags_df.orderBy("v").collect()] == [
        ("a", None, None, None),
        ("b", "a", None, None),
        ("c", None, "b", 0),
        ("d", None, None, None),
        ("e", None, None, None),
        ("f", "e", None, None),
    ]
    v_lags_df = lags.with_lags(df, ["k"], "t", {"v": [1, 2]})
    assert_same_rows(lags.with_lags(v_lags_df, ["k"], "t", {"n": [3]}), all_lags_df)


def test_with_lags_rejects_missing_column_and_duplicate_period(table):
    df = table(k=[1, 1], t=[5, 5], v=[1, 2])
    with pytest.raises(ValueError, match="lacks the columns: w"):
        lags.with_lags(df, ["k"], "t", {"w": [1]})
    with pytest.raises(SparkRuntimeException, match="two rows for t 5"):
        lags.with_lags(df, ["k"], "t", {"v": [1]}).collect()


def test_curve_results_are_independent_of_block_size(table):
    rng = random.Random(3)
    points = [
        (
            run,
            epoch,
            None if rng.random() < 0.2 else max(90 - epoch, 30 * run) + rng.random(),
        )
        for run in range(4)
        for epoch in rng.sample(range(-5, 90), 70)
    ]
    df = table(**dict(zip(("run", "epoch", "value"), zip(*points))))
    df = df.withColumn("margin", F.lit(0.5))
    stops_df = curves.simulate_early_stopping(df, ["run"], 10)
    assert {row.stop_epoch is None for row in stops_df.collect()} == {True, False}
    assert_same_rows(
        curves.simulate_early_stopping(df, ["run"], 10, block_epochs=16), stops_df
    )
    min_dfs = [
        curves.with_running_min(df, ["run"], F.col("value"), "low", size)
        for size in (4, 1000)
    ]
    assert_same_rows(*min_dfs)


def test_spelling_corrections_match_words_at_edit_distance_one(table):
    def single_edits(word):
        cuts = [
            (word[:i], word[i + gap :]) for i in range(len(word) + 1) for gap in (0, 1)
        ]
        return {head + char + tail for head, tail in cuts for char in ("", *"aé😀")} - {
            word
        }

    words = [
        "".join(letters) for n in range(1, 6) for letters in product("aé😀", repeat=n)
    ]
    random.Random(0).shuffle(words)
    known, unknown = words[:25], words[25:]
    actual = find_spelling_corrections(
        table(token=unknown), table(token=known, token_id=range(25))
    )
    candidates = {
        word: [k for k in known if k in single_edits(word)] for word in unknown
    }
    expected = [
        (word, len(matches), matches[0])
        for word, matches in candidates.items()
        if matches
    ]
    assert sorted(actual.collect()) == sorted(expected)


def test_integers_are_downcast_to_smallest_type_that_fits(table):
    df = table(
        a=[-128, 127], b=[0, 128], c=[-(2**31), None], d=[0, 2**31], e=[0.5, 1.5]
    )
    downcast_df = narrowing.downcast_integers(
        df.withColumn("f", F.lit(None).cast("bigint"))
    )
    types = [dtype for _, dtype in downcast_df.dtypes]
    assert types == ["tinyint", "smallint", "int", "bigint", "double", "tinyint"]
    assert sorted(downcast_df.drop("f").collect()) == sorted(df.collect())
    with pytest.raises(ValueError, match="b runs from 0 to 128"):
        narrowing.downcast_integers(df, {"b": "tinyint"})


@pytest.mark.parametrize(
    ("max_rows", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_lookup_uses_broadcast_or_salted_join_by_size(spark, max_rows, join):
    df = spark.range(200).selectExpr("IF(id < 20, id, 3) AS key", "id")
    lookup_df = spark.range(10).selectExpr("id AS key", "id * id AS square")
    actual = look_up(df, lookup_df, ["key"], ["id"], max_rows)
    assert join in plan_of(actual)
    expected = [
        (key, row_id, key**2 if key < 10 else None) for key, row_id in df.collect()
    ]
    assert sorted(actual.collect()) == sorted(expected)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(60_000).selectExpr("IF(id % 3 = 0, 7, id % 1000) AS key", "id")
    lookup_df = spark.range(900).selectExpr("id AS key", "id * id AS square")
    joined_df = HotKeys.of(df, "key", salt_by="id").join(df, lookup_df, ["key"])
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter("key = 7")
    assert hot_key_df.select("task").distinct().count() > 1


def test_map_tensors_preserves_shape_and_row_alignment(table):
    df = table(id=range(5), matrix=[[[n, 1], [2, 3], [4, 5]] for n in range(5)])
    transposed_df = tensors.map_tensors(
        df,
        lambda m: [m.swapaxes(1, 2)],
        ["matrix"],
        "t array<array<int>>",
        rows_per_call=2,
    )
    assert dict(transposed_df.collect()) == {
        n: [[n, 2, 4], [1, 3, 5]] for n in range(5)
    }


def test_map_tensors_is_bitwise_identical_for_equal_rows(table):
    vector, *weights = np.random.default_rng(0).normal(size=(65, 784))
    df = table(id=range(1540), x=[vector] * 1540)
    actual = tensors.map_tensors(
        df, lambda x: [x @ np.array(weights).T], ["x"], "y array<double>"
    )
    assert actual.select("y").distinct().count() == 1


def test_to_tensor_rejects_ragged_arrays():
    with pytest.raises(ValueError, match="one length"):
        tensors.to_tensor(pa.array([[1, 2], [3]]))


@pytest.mark.parametrize("partitions", [3, tensors.FAN_IN + 3])
def test_sum_tensors_is_independent_of_partition_count(spark, partitions):
    df = spark.range(30, numPartitions=partitions)
    assert tensors.sum_tensors(df, lambda ids: {"total": ids.sum()}) == {"total": 435}
