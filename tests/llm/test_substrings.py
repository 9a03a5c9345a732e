import random

import pytest

from millrace.llm import blocks, jobs, sql
from millrace.llm.substrings import remove_repeated_passages
from tests.comparing import assert_same_rows, run_sql
from tests.llm.samples import make_documents_df


def test_job_matches_reference_sql(spark, docs_dir):
    expected = run_sql(sql.REPEATED_PASSAGE_REMOVAL, docs_dir)
    assert_same_rows(jobs.repeated_passage_removal(spark, docs_dir), expected)


@pytest.mark.parametrize(("length", "fan_out"), [(1, 512), (8, 5), (13, 512)])
def test_finds_all_repeats_when_every_anchor_is_frequent(
    spark, monkeypatch, length, fan_out
):
    monkeypatch.setattr(blocks, "FAN_OUT", fan_out)
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1_000)
    rng = random.Random(length)
    texts = [rng.choices("ab", k=rng.randrange(60)) for _ in range(150)]
    docs = make_documents_df(spark, enumerate(map(" ".join, texts))).repartition(3)
    seen = set()
    for row, words in zip(
        sorted(remove_repeated_passages(docs, length).collect()), texts, strict=True
    ):
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        removed_positions = {
            i + k
            for i, window in enumerate(windows)
            if window in seen
            for k in range(length)
        }
        seen.update(windows)
        assert row.text.split() == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert {
            repeat.start + k for repeat in row.repeats for k in range(repeat.length)
        } == removed_positions
        for start, size, source_id, source_start in row.repeats:
            assert source_id < row.doc_id
            assert words[start:][:size] == texts[source_id][source_start:][:size]


def test_removes_long_passage_as_one_maximal_repeat_and_preserves_line_breaks(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(9, f"My title\n\n{passage}\nmy  end"), (4, f"a b c {passage} d")]
    rows.append((1, " ".join(passage.split()[20:40])))
    first, second, third = sorted(
        remove_repeated_passages(make_documents_df(spark, rows)).collect()
    )
    assert (first.n_removed, first.repeats, second.repeats) == (0, [], [(23, 20, 1, 0)])
    assert (third.text, third.repeats) == ("My title\n\nmy  end", [(2, 60, 4, 3)])
