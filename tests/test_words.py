"""Tests for the word-level jobs. All sample text, including malformed text, is synthetic."""

import random

import numpy as np
import pytest

from millrace.plans.words import sequences, sql, tokens, vectors
from tests.awkward import write_tables
from tests.comparing import assert_same_rows, run_sql

SQL_BY_JOB = {
    tokens.document_word_tokens: sql.DOCUMENT_WORD_TOKENS,
    tokens.stop_word_removal: sql.STOP_WORD_REMOVAL,
    tokens.singular_word_forms: sql.SINGULAR_WORD_FORMS,
    tokens.word_vocabulary: sql.WORD_VOCABULARY,
    tokens.spelling_corrections: sql.SPELLING_CORRECTIONS,
    sequences.word_sequence_dataset: sql.WORD_SEQUENCES,
    vectors.embed_sentences: sql.EMBEDDED_SENTENCES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_same_rows(job(spark, data_dir), run_sql(SQL_BY_JOB[job], data_dir))


def test_spelling_corrections_can_reorder_vocabulary(spark, tmp_path):
    documents = [
        (1, "Dogs, dog dog the cats cat", None),
        (2, "cot cut cut of zebra dog", None),
    ]
    input_dir = write_tables(tmp_path, documents=documents)
    encoded_df = sequences.word_sequence_dataset(
        spark, input_dir, f"{tmp_path}/out", size=2, length=4
    )
    assert sorted(encoded_df.collect()) == [
        (1, 5, 0, [2, 2, 1, 1]),
        (2, 4, 1, [1, 1, 1, 2]),
    ]
    corrections_df = spark.read.parquet(f"{tmp_path}/out/corrections").select(
        "token", "correction"
    )
    assert dict(corrections_df.collect()) == {"cot": "cat", "cut": "cat"}


def test_approx_top_words_includes_frequent_and_excludes_rare_words(spark, data_dir):
    counts_sql = f"""
        SELECT lang, word, count(*) AS n, (sum(n) OVER (PARTITION BY lang))::BIGINT AS total
        FROM ({sql.WORD_OCCURRENCES}) JOIN documents USING (doc_id) GROUP BY lang, word"""
    top_words = {
        row[:2]: row for row in tokens.approx_top_words(spark, data_dir).collect()
    }
    for lang, word, count, total in map(
        dict.values, run_sql(counts_sql, data_dir).to_pylist()
    ):
        row = top_words.pop((lang, word), None)
        if row:
            assert row.total_tokens == total and count >= 0.001 * total
            assert abs(row.freq - count) <= 0.0005 * total
        else:
            assert count < 0.002 * total
    assert not top_words


def test_same_topic_words_have_similar_embeddings(spark, tmp_path):
    rng = random.Random(0)
    topics = [[f"{topic}{letter}" for letter in "abcdefgh"] for topic in "wxyz"]
    lines = [" ".join(["the", *rng.sample(rng.choice(topics), 3)]) for _ in range(400)]
    lines += ["alone"] * 5 + ["rare"] * 4 + [""]
    corpus = [(line_no, "a", f"{line}\tx") for line_no, line in enumerate(lines)]
    rows = vectors.learn_word_vectors(
        spark, write_tables(tmp_path, corpus_lines=corpus)
    ).collect()
    assert {"the": 400, "alone": 5}.items() <= {
        row.word: row.freq for row in rows
    }.items()
    unit_vectors = {
        row.word: row.embedding / np.linalg.norm(row.embedding) for row in rows
    }
    assert "rare" not in unit_vectors
    assert all(
        vector.shape == (16,) and np.isfinite(vector).all()
        for vector in unit_vectors.values()
    )
    for word in sum(topics, []):
        nearest = max(
            unit_vectors.keys() - {word},
            key=lambda other: unit_vectors[word] @ unit_vectors[other],
        )
        assert nearest[0] == word[0]


def test_cooccurring_words_have_higher_cosine_similarity(spark, large_dir):
    rows = vectors.learn_word_vectors(spark, large_dir).collect()
    assert sum(row.freq for row in rows) > 100_000
    top_words = sorted(rows, key=lambda row: (-row.freq, row.word))[:200]
    sentences = [
        set(row.tokens)
        for row in vectors.read_source_sentences(spark, large_dir).collect()
    ]
    presence = np.array(
        [[row.word in sentence for row in top_words] for sentence in sentences], float
    )
    cooccurs = presence.T @ presence / len(presence) >= 2 * np.outer(
        presence.mean(axis=0), presence.mean(axis=0)
    )
    unit_vectors = np.array(
        [row.embedding / np.linalg.norm(row.embedding) for row in top_words]
    )
    similarities = unit_vectors @ unit_vectors.T
    off_diagonal = ~np.eye(200, dtype=bool)
    assert (
        similarities[off_diagonal & cooccurs].mean()
        > similarities[off_diagonal & ~cooccurs].mean() + 0.02
    )
