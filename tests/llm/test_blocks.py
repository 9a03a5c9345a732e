from collections import Counter

import numpy as np
import pytest

from millrace.llm import blocks
from millrace.llm.blocks import Corpus, KeyedAggregation, nonzero_keys
from millrace.llm.words import Words
from tests.llm.samples import make_documents_df


def test_multilevel_aggregation_bounds_row_count_and_hot_key_skew(spark, monkeypatch):
    texts = [
        "all " + " ".join(f"w{(doc_id * 7 + i) % 400}" for i in range(90))
        for doc_id in range(64)
    ]
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 1)
    monkeypatch.setattr(blocks, "RANGE_WORDS", 100)
    monkeypatch.setattr(blocks, "FAN_OUT", 4)
    original_grouped = blocks._grouped
    group_sizes = []

    def grouped_spy(df, group_col):
        group_sizes.append(Counter(df.select(group_col).collect()))
        return original_grouped(df, group_col)

    def extract_entries(block):
        keys = Words.of(block.texts).hashes()
        return keys, np.ones(len(keys))

    def look_up_counts(block):
        return [block.doc_ids, [aggregation.look_up(block, extract_entries(block)[0])]]

    monkeypatch.setattr(blocks, "_grouped", grouped_spy)
    aggregation = KeyedAggregation(
        "words", np.dtype("<u8"), np.dtype("<i8"), lambda v, g, n: np.bincount(g, v, n)
    )
    corpus = Corpus.of(
        make_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .selectExpr("*", "0 AS part")
    )
    aggregates = corpus.tally(aggregation, extract_entries)
    assert all(
        sizes.total() <= 4 * 64 and max(sizes.values()) <= 4 for sizes in group_sizes
    )

    expected = Counter(" ".join(texts).split())
    actual = dict(
        corpus.map(
            look_up_counts, "doc_id bigint, counts array<bigint>", [aggregates]
        ).collect()
    )
    assert actual == {
        doc_id: [*map(expected.get, text.split())] for doc_id, text in enumerate(texts)
    }
    assert nonzero_keys(aggregates) == len(expected)


@pytest.mark.parametrize(
    ("senders", "levels"), [(0, 1), (512, 1), (513, 2), (25_000_000, 3)]
)
def test_level_count_is_logarithmic_in_block_count(senders, levels):
    range_counts = blocks._range_counts_by_level(senders, senders // 2 + 1)
    assert len(range_counts) == levels and range_counts[-1] > senders // 2
    assert max(np.divide(range_counts, [1, *range_counts[:-1]])) <= blocks.FAN_OUT
