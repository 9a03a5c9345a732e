"""Check that every document operator processes a multi-megabyte synthetic text without truncation."""

import random

import pytest

import corpus_pipeline
from millrace.llm import jobs
from tests.llm.samples import make_text, write_documents

WORD_COUNT = 450_000


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory):
    """Write two long documents that differ only in their last word and return the directory."""
    text = make_text(random.Random(0), WORD_COUNT - 1)
    rows = [
        (doc_id, f"{text} {last_word}", "en", "web")
        for doc_id, last_word in ((1, "one"), (3, "two"))
    ]
    return write_documents(tmp_path_factory.mktemp("long"), rows)


@pytest.mark.parametrize(
    ("job", "figure", "expected"),
    [
        (jobs.language_model_scores, "n_tokens", [WORD_COUNT + 1] * 2),
        (jobs.source_mix, "size", [WORD_COUNT] * 2),
        (jobs.language_predictions, "lang_pred", ["en"] * 2),
        (jobs.repeated_passage_removal, "n_removed", [0, WORD_COUNT - 1]),
        (jobs.quality_verdicts, "IF(kept, n_words, 0)", [WORD_COUNT] * 2),
        (jobs.near_duplicate_groups, "component_id", [1, 1]),
        (jobs.exact_duplicate_groups, "keep_id", [1, 3]),
    ],
)
def test_job_does_not_truncate_long_text(spark, long_dir, job, figure, expected):
    actual = job(spark, long_dir).selectExpr("doc_id", figure).collect()
    assert [value for _, value in sorted(actual)] == expected


def test_pipeline_does_not_truncate_long_text(spark, long_dir):
    chunks = (
        corpus_pipeline.run(spark, long_dir)
        .select("doc_id", "length", "doc_tokens")
        .collect()
    )
    assert {row.doc_id for row in chunks} == {1}
    assert (
        sum(row.length for row in chunks)
        == sum({row.doc_tokens for row in chunks})
        > 3 * WORD_COUNT
    )
