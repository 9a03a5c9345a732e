"""Tests for file I/O and table storage. All sample text, including garbled text, is synthetic."""

from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import AnalysisException, PySparkException

from millrace.sources.csv_files import read_csv, write_csv
from millrace.sources.editions import SnapshotStore
from millrace.sources.files import SharedPath
from millrace.sources.text_files import read_lines, write_lines
from millrace.sources.workspace import (
    JobOutput,
    materialize,
    materialize_step,
    release,
    get_shared_folder,
)
from tests.awkward import EDGE_CASE_NAMES

SPARK_ERRORS = (PySparkException, Py4JJavaError)


def make_failing_df(spark):
    return spark.range(9).selectExpr(
        "id AS k", "IF(id < 8, id, raise_error('stopped')) AS v"
    )


@pytest.mark.parametrize("gzip", [False, True])
def test_csv_round_trip_preserves_edge_case_names(spark, tmp_path, gzip):
    schema = "id bigint, name string"
    write_csv(
        spark.createDataFrame(enumerate(EDGE_CASE_NAMES), schema),
        f"{tmp_path}/names",
        gzip,
    )
    for read_schema in (schema, None):
        actual = dict(read_csv(spark, f"{tmp_path}/names", read_schema).collect())
        assert actual == {i: name or None for i, name in enumerate(EDGE_CASE_NAMES)}


@pytest.mark.parametrize("content", ["name,id\n1,2\n", "id,name\nx,y\n"])
def test_read_csv_fails_on_header_or_type_mismatch(spark, tmp_path, content):
    (tmp_path / "rows.csv").write_text(content)
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path), "id bigint, name string").collect()


def test_read_lines_preserves_order_across_files_and_splits(spark, tmp_path, configure):
    lines = [f"line {i}" for i in range(900)]
    for name, start in {"part-2": 0, "part-10": 300, "rest": 600}.items():
        (tmp_path / name).write_text("\n".join(lines[start : start + 300]))
    configure("spark.sql.files.maxPartitionBytes", "700")
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == list(enumerate(lines))


def test_text_file_round_trip(spark, tmp_path, many_partitions):
    texts = ["\ufeffmarked"] * 8 + [None, "", ' "x" ', "a\r\nb", "\u2028"]
    df = spark.createDataFrame(enumerate(texts), "no int, text string")
    write_lines(df, "no", "text", f"{tmp_path}/lines")
    expected = [*texts[:8], "", "", ' "x" ', "a  b", "\u2028"]
    assert sorted(read_lines(spark, f"{tmp_path}/lines").collect()) == list(
        enumerate(expected)
    )


def test_snapshots_preserve_order_names_and_types(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    schema = "month string, k int"
    assert store.latest() is None
    for name, rows in {"z/..": [("01", 1)], "z ..": [("02", None)], "a": []}.items():
        assert not store.has(name)
        with store.publishing(name) as snapshot:
            snapshot.write("by_month", spark.createDataFrame(rows, schema), ["month"])
            snapshot.write("plain", spark.createDataFrame(rows, schema))
        assert store.has(name) and store.latest().read("by_month").collect() == rows
    assert sorted(store.read_all("plain").collect()) == [("01", 1), ("02", None)]


def test_failed_snapshot_leaves_tables_unchanged(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)

    def publish(name, df):
        with store.publishing(name) as snapshot:
            snapshot.write("names", spark.sql(f"SELECT '{name}' AS name"))
            snapshot.write("rows", df)

    publish("first", spark.sql("SELECT 1L AS k, 10L AS v"))
    with pytest.raises(SPARK_ERRORS, match="stopped"):
        publish("second", make_failing_df(spark))
    previous_df = store.latest().read("rows")
    assert not store.has("second") and store.read_all("names").collect() == [("first",)]
    publish("second", spark.sql("SELECT 1L AS k, 20L AS v"))
    assert (previous_df.collect(), store.latest().read("rows").collect()) == (
        [(1, 10)],
        [(1, 20)],
    )


def test_existing_outputs_are_not_overwritten(spark, tmp_path):
    output = JobOutput(spark, "job", str(tmp_path))
    output.table("rows", spark.range(1))
    with pytest.raises(AnalysisException, match="already exists"):
        output.table("rows", spark.range(2))
    note_path = SharedPath(spark, output.path("note"))
    note_path.publish(b"first")
    with pytest.raises(FileExistsError):
        note_path.publish(b"second")
    assert note_path.read_bytes() == b"first"


def test_resumable_job_recomputes_only_incomplete_outputs(spark, tmp_path):
    output = JobOutput(spark, "job", str(tmp_path), resumable=True)
    output.table("finished", spark.range(1))
    with pytest.raises(SPARK_ERRORS, match="stopped"):
        output.table("unfinished", make_failing_df(spark))
    assert output.table("finished", spark.range(5)).count() == 1
    assert output.table("unfinished", spark.range(5)).count() == 5


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_release_deletes_only_scratch_tables_passed_directly(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    result_df = JobOutput(spark, "job", str(tmp_path)).table("rows", scratch_df)
    release(result_df, scratch_df.select("id"))
    assert (result_df.count(), scratch_df.count()) == (3, 3)
    release(scratch_df)
    assert not any(SharedPath(spark, path).exists() for path in scratch_df.inputFiles())


def test_materialize_step_cleans_up_intermediate_tables(spark):
    input_df = materialize(spark.range(3))
    initial_count = len(get_shared_folder(spark).names())
    result_df = materialize_step(
        lambda df: materialize(df.union(df)).distinct(), input_df
    )
    assert len(get_shared_folder(spark).names()) == initial_count + 1
    assert sorted(result_df.collect()) == sorted(input_df.collect())


def test_release_is_picklable_while_scratch_tables_exist(spark):
    scratch_df = materialize(spark.range(1))
    cloudpickle.loads(cloudpickle.dumps(release))(scratch_df)
    assert scratch_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
