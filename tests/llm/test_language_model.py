import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from millrace.llm import blocks, jobs
from millrace.llm.language_model import fit_interpolation_weights, score_documents
from tests.llm.samples import make_documents_df, lower_ascii, read_documents, words_of


def extract_trigrams(text):
    """Return the token trigrams of a text, using a space as the BOS marker and a newline as EOS."""
    tokens = [" ", " ", *words_of(lower_ascii(text)), "\n"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceNgramModel:
    def __init__(self, texts):
        ngrams = [
            trigram[start:]
            for text in texts
            for trigram in extract_trigrams(text)
            for start in range(3)
        ]
        self.grams = Counter(ngrams)
        self.contexts = Counter(ngram[:-1] for ngram in ngrams)
        self.vocabulary = sum(len(ngram) == 1 for ngram in self.grams)

    def estimate(self, trigram, order):
        context_count = self.contexts[trigram[-order:-1]]
        return context_count.bit_length(), self.grams[trigram[-order:]] / max(
            context_count, 1
        )

    def probability(self, trigram, weights, vocab_size):
        interpolated_prob = 1 / (vocab_size + 1)
        for order, bucket_weights in enumerate(weights, 1):
            bucket, mle_prob = self.estimate(trigram, order)
            interpolated_prob += bucket_weights[bucket] * (mle_prob - interpolated_prob)
        return interpolated_prob


def reference_interpolation_weights(train_texts, vocab_size):
    """Fit deleted interpolation weights by per-token EM on the validation split, without rounding."""

    def is_validation(text):
        text_hash = 42 if text is None else xxhash.xxh64_intdigest(text.encode(), 42)
        return (text_hash - (text_hash >> 63 << 64)) % 10 == 0

    model = ReferenceNgramModel(text for text in train_texts if not is_validation(text))
    weights = []
    for order in (1, 2, 3):
        probs_by_bucket = defaultdict(list)
        bucket_weights = [0]
        weight = 0.5
        for trigram in (
            trigram
            for text in filter(is_validation, train_texts)
            for trigram in extract_trigrams(text)
        ):
            bucket, mle_prob = model.estimate(trigram, order)
            probs_by_bucket[bucket].append(
                (mle_prob, model.probability(trigram, weights, vocab_size))
            )
        for bucket in range(1, 65):
            mle_prob, lower_order_prob = np.reshape(probs_by_bucket[bucket], (-1, 2)).T
            for _ in range(1_000 * bool(len(mle_prob))):
                posteriors = (
                    weight
                    * mle_prob
                    / (weight * mle_prob + (1 - weight) * lower_order_prob)
                )
                weight = (posteriors.sum() + 1) / (len(posteriors) + 2)
            bucket_weights.append(weight)
        weights.append(bucket_weights)
    return weights


def test_scores_match_reference_model(spark, docs_dir):
    rows = [
        (doc_id, doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2, text)
        for doc_id, text, *_ in read_documents(docs_dir)
    ]
    train_texts = [text for _, held_out, text in rows if not held_out]
    model = ReferenceNgramModel(train_texts)
    total_tokens = model.contexts[()]
    vocab_size = model.vocabulary
    weights = reference_interpolation_weights(train_texts, vocab_size)
    expected = []
    for doc_id, held_out, text in rows:
        unigram_counts = [
            model.grams[trigram[2:]] for trigram in extract_trigrams(text)
        ]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + vocab_size + 1))
            for count in unigram_counts
        )
        score = sum(
            math.log10(model.probability(trigram, weights, vocab_size))
            for trigram in extract_trigrams(text)
        )
        expected.append(
            (
                doc_id,
                held_out,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                total_tokens,
                base_score,
                score,
            )
        )

    actual = jobs.language_model_scores(spark, docs_dir).collect()
    sorted_results = [
        sorted(result, key=lambda row: str(row[:3])) for result in (actual, expected)
    ]
    for row, expected_row in zip(*sorted_results, strict=True):
        assert row[:5] == expected_row[:5]
        assert row.base_score == pytest.approx(expected_row[5], rel=1e-10)
        assert row.score == pytest.approx(expected_row[6], rel=1e-3)


def test_learns_word_order_regardless_of_partitioning(spark, monkeypatch):
    rng = random.Random(0)

    def generate_random_walk():
        word_ids = np.cumsum([rng.randrange(40), *rng.choices([1, 2], k=50)]) % 40
        return [f"w{word_id}" for word_id in word_ids]

    texts = [generate_random_walk() for _ in range(300)]
    texts[1] = rng.sample(texts[0], len(texts[0]))
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    baseline = sorted(score_documents(docs_df, F.col("doc_id") < 2).collect())
    assert baseline[0].perplexity < 3 and baseline[1].perplexity > 40
    assert baseline[0].base_score == pytest.approx(baseline[1].base_score)

    monkeypatch.setattr(blocks, "BLOCK_BYTES", 3_000)
    monkeypatch.setattr(blocks, "RANGE_WORDS", 500)
    assert (
        sorted(score_documents(docs_df.repartition(3), F.col("doc_id") < 2).collect())
        == baseline
    )


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "a b")]), F.lit(True), order=2
    ).collect()
    assert row[1:] == (True, 3, 0, 0, 0, 0, 1)


def test_recovers_known_interpolation_weight():
    mle_prob = np.array([0.7, 0.3, 0])
    lower_order_prob = np.array([0.2, 0.3, 0.5])
    weights = fit_interpolation_weights(
        np.array([3, 3, 3]),
        mle_prob / lower_order_prob,
        1e6 * (0.8 * mle_prob + 0.2 * lower_order_prob),
    )
    assert weights[:6] == pytest.approx([0, 0.5, 0.5, 0.8, 0.8, 0.8], abs=1e-4)
