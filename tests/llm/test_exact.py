import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from millrace.llm import jobs, sql, survivors
from millrace.llm.exact import drop_exact_duplicates, find_exact_duplicates
from millrace.llm.survivors import mark_survivors, identity
from tests.comparing import assert_same_rows, plan_of, run_sql
from tests.llm.samples import as_multiset, make_documents_df, read_documents


def reference_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id or 0))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from [
            (doc_id, ids[0], len(ids), not i, digest) for i, doc_id in enumerate(ids)
        ]


def test_job_matches_sql_and_python_references(spark, docs_dir):
    actual = jobs.exact_duplicate_groups(spark, docs_dir).toArrow()
    assert_same_rows(actual, run_sql(sql.EXACT_DUPLICATE_GROUPS, docs_dir))
    assert as_multiset(map(dict.values, actual.to_pylist())) == as_multiset(
        reference_duplicate_groups(read_documents(docs_dir))
    )


def test_tie_break_on_equal_id_and_text_is_order_independent(spark):
    rows = [(1, "same", "en", source) for source in ("a", "b", None)]
    results = [
        drop_exact_duplicates(make_documents_df(spark, input_rows)).collect()
        for input_rows in (rows, rows[::-1])
    ]
    assert results[0] == results[1] and len(results[0]) == 1


def test_hash_collisions_do_not_merge_distinct_texts(spark, odd_dir):
    docs_df = jobs.read_input(spark, odd_dir)
    actual_df = find_exact_duplicates(
        docs_df, content_hash=lambda text: F.length(text) % 16
    )
    assert_same_rows(actual_df, run_sql(sql.EXACT_DUPLICATE_GROUPS, odd_dir))


def test_keeps_one_complete_row_per_duplicate_group(spark, odd_dir):
    docs_df = jobs.read_input(spark, odd_dir)
    deduped_df = drop_exact_duplicates(docs_df)
    assert plan_of(deduped_df).count("Exchange") == 2
    expected = run_sql(
        f"SELECT doc_id FROM ({sql.EXACT_DUPLICATE_GROUPS}) WHERE kept", odd_dir
    )
    assert_same_rows(deduped_df.select("doc_id"), expected)
    assert deduped_df.columns == docs_df.columns and as_multiset(
        deduped_df.collect()
    ) < as_multiset(docs_df.collect())
    assert not re.search("Python|Arrow", plan_of(deduped_df))


def test_skewed_group_is_spread_across_partitions(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(survivors, "BROADCAST_ROWS", 0)
    docs_df = spark.range(45_000).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 1, -1, id)) AS text"
    )
    marked_df = mark_survivors(docs_df.select(identity(), "text"), "text")
    rows = (
        marked_df.withColumn("task", F.spark_partition_id())
        .filter("text = '-1'")
        .collect()
    )
    assert {(row.keep_id, row.group_size) for row in rows} == {(1, 15_000)}
    assert sum(row.kept for row in rows) == 1 and len({row.task for row in rows}) > 1
