import random
from collections import Counter

import numpy as np

import corpus_pipeline
from millrace.sources.workspace import materialize, get_shared_folder
from tests.llm.samples import (
    CONFLICTING_COLUMN_NAMES,
    as_multiset,
    make_documents_df,
    make_edge_case_rows,
    make_text,
    words_of,
)
from tests.llm.test_packing import assert_contiguous, reference_token_ids


def test_each_stage_transforms_previous_stage_output(spark):
    rng = random.Random(1)
    original = make_text(rng, 9_000)
    injected_texts = [
        original,
        original.replace(" ", "  "),
        f"{original} postscript",
        "$$$ ### " * 60,
    ]
    rows = make_edge_case_rows() + [
        (doc_id, text, "en", "web") for doc_id, text in enumerate(injected_texts, 1_000)
    ]
    docs_df = make_documents_df(spark, rows, CONFLICTING_COLUMN_NAMES)
    results = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        results[name] = docs_df.collect()
    filtered, exact_deduped, near_deduped, mixed, chunks = results.values()

    remaining_ids = [
        {row.doc_id for row in stage_rows} & {*range(1_000, 1_004)}
        for stage_rows in results.values()
    ]
    assert remaining_ids[:3] == [{1_000, 1_001, 1_002}, {1_000, 1_002}, {1_000}]
    assert (
        as_multiset(near_deduped) < as_multiset(exact_deduped) < as_multiset(filtered)
    )
    assert len({row.text for row in exact_deduped}) == len(exact_deduped)

    words_before, words_after = (
        sum(len(words_of(row.text)) for row in stage_rows)
        for stage_rows in (near_deduped, mixed)
    )
    assert abs(words_after - 1.5 * words_before) < 5 and all(
        row.n_chars == len(row.text) for row in mixed
    )

    expected = Counter(
        token_id
        for token_ids in reference_token_ids(row.text for row in mixed)
        for token_id in (*token_ids, 1)
    )
    assert (
        Counter(np.frombuffer(b"".join(row.ids for row in chunks), "<u4").tolist())
        == expected
    )
    assert_contiguous(chunks, 2_048)


def test_packs_sample_documents_densely_and_cleans_up_intermediates(spark, small_dir):
    initial_entry_count = len(get_shared_folder(spark).names())
    chunks = corpus_pipeline.run(spark, small_dir).drop("ids").collect()
    assert len(get_shared_folder(spark).names()) == initial_entry_count + 1
    assert_contiguous(chunks, 2_048)
    total_capacity = 2_048 * len({row.sequence_id for row in chunks})
    assert sum(row.length for row in chunks) > 0.97 * total_capacity > 0


def test_empty_input_produces_empty_output(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
