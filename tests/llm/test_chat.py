"""Tests for chat log rendering. All conversations are synthetic."""

import random
import re
from itertools import batched

import pytest
from pyspark.sql import functions as F

from millrace.llm import chat, jobs
from millrace.llm.chat import ChatTemplate, render_conversations
from millrace.sources.workspace import materialize
from tests.comparing import plan_of

CHAT_LOG_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("turns_per_part", [4, 4_096])
def test_drops_duplicate_and_prefix_conversations(spark, turns_per_part):
    rng = random.Random(0)
    messages = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("assistant", "😀\n"),
        ("use", "rhi"),
    ]
    conversations = [
        rng.choices(messages, [5, 3, 1, 1], k=rng.randint(1, 6)) for _ in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, conv in enumerate(conversations)
        for turn, message in zip(
            sorted(rng.sample(range(-9_000, 20_000), len(conv))), conv
        )
    ]
    expected = {
        (conv_id, part): turns
        for conv_id, conv in enumerate(conversations)
        if conversations.index(conv) == conv_id
        and all(other == conv or other[: len(conv)] != conv for other in conversations)
        for part, turns in enumerate(batched(conv, turns_per_part))
    }
    log_df = spark.createDataFrame(rows + rows[::3], CHAT_LOG_SCHEMA)
    actual = sorted(
        render_conversations(log_df, turns_per_part=turns_per_part).collect()
    )
    assert [row[:2] for row in actual] == list(expected)
    for row, turns in zip(actual, expected.values()):
        conv = conversations[row.conv_id]
        assert (row.n_turns, row.copies) == (len(conv), conversations.count(conv))
        assert row.text == "".join(
            f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns
        )
        spans = [row.text[start:][:length] for start, length in row.trained_spans]
        assert spans == [
            f"{text}<|im_end|>\n" for role, text in turns if role == "assistant"
        ]


def test_short_conversation_is_one_row_regardless_of_turn_numbers(spark):
    turn_numbers = [
        (4_095, 4_096),
        (1_700_000_000_000, 1_700_000_060_000),
        (None, 2**62),
    ]
    rows = [
        (conv_id, turn, "u", f"{conv_id}{i}")
        for conv_id in range(3)
        for i, turn in enumerate(turn_numbers[conv_id])
    ]
    rendered_df = render_conversations(
        spark.createDataFrame(rows, CHAT_LOG_SCHEMA), ChatTemplate("[", ":", "]")
    )
    expected = [(conv_id, 0, f"[u:{conv_id}0][u:{conv_id}1]") for conv_id in range(3)]
    assert sorted(rendered_df.select("conv_id", "part", "text").collect()) == expected


def test_handles_nulls_tied_turns_and_long_texts(spark):
    long_text = "x" * 500_000
    rows = [
        (1, 0, None, "a"),
        (1, None, "u", None),
        (1, 1, "u", long_text),
        (None, 0, "u", "n"),
    ]
    rows += [(2, 0, "u", "tie"), (2, 0, "u", "other"), (3, 5, "u", "")]
    extra_columns = {
        name: F.lit(7)
        for name in ("part", "digest", "conversation", "n_turns", "turns")
    }
    log_df = spark.createDataFrame(rows, CHAT_LOG_SCHEMA).withColumns(extra_columns)
    rendered_df = render_conversations(log_df, ChatTemplate("[", ":", "]"))
    texts = {row.conv_id: row.text for row in rendered_df.collect()}
    assert texts.pop(2) in ("[u:tie][u:other]", "[u:other][u:tie]")
    assert texts == {1: f"[u:][unknown:a][u:{long_text}]", None: "[u:n]"}


def test_empty_log_returns_no_rows(spark):
    assert (
        render_conversations(spark.createDataFrame([], CHAT_LOG_SCHEMA)).collect() == []
    )


def test_job_preserves_all_turns_and_uses_no_python_udfs(spark, small_dir, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(df)
        return materialize(df)

    monkeypatch.setattr(chat, "materialize", materialize_spy)
    rendered_df = jobs.chat_training_texts(spark, small_dir)
    all_text = "".join(row.text for row in rendered_df.collect())
    for turn in jobs.read_input(spark, small_dir, "conversations").collect():
        assert f"{turn.role}\n{turn.text}<|im_end|>" in all_text
    plans = "".join(map(plan_of, [*materialized_dfs, rendered_df]))
    assert "LeftAnti" in plans and not re.search("Python|Arrow", plans)


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_texts_and_dedup_results_are_each_shuffled_once(spark, id_type):
    log_df = spark.createDataFrame(
        [(1, 0, "user", "hi"), (2, 0, "user", "hello")], CHAT_LOG_SCHEMA
    )
    rendered_df = render_conversations(
        log_df.withColumn("conv_id", F.col("conv_id").cast(id_type))
    )
    assert (
        rendered_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert dict(rendered_df.dtypes)["conv_id"] == id_type and rendered_df.count() == 2
