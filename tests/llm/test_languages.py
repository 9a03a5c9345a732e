import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from millrace.llm import jobs, languages
from millrace.llm.languages import fit_language_classifier
from tests.llm.samples import as_multiset, make_documents_df, read_documents


def make_synthetic_text(rng, alphabet):
    """Generate text in a synthetic language that is distinguished by its alphabet."""
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(30))


def test_predicts_known_language_or_undetermined_for_every_row(spark, docs_dir):
    docs = read_documents(docs_dir)
    actual = jobs.language_predictions(spark, docs_dir).collect()
    expected = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2,
            any(map(str.isalpha, text or "")),
        )
        for doc_id, text, *_ in docs
    ]
    assert as_multiset(
        (*row[:2], row.lang_pred != "und") for row in actual
    ) == as_multiset(expected)
    assert {row.lang_pred for row in actual} <= {row[2] for row in docs} | {"und"}
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in actual)


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels = {doc_id: lang for doc_id, _, lang, _ in read_documents(medium_dir)}
    predictions = (
        jobs.language_predictions(spark, medium_dir).filter("held_out").collect()
    )
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.98
    assert np.mean([row.rejected for row in predictions]) < 0.03


def test_clusters_multi_script_language_and_rejects_unknown_language(spark):
    rng = random.Random(0)
    scripts = [("abcde", "two"), ("абвгд", "two"), ("vwxyz", "one")] * 60 + [
        ("vwxyz", "two")
    ] * 12
    rows = [
        (doc_id, make_synthetic_text(rng, alphabet), lang)
        for doc_id, (alphabet, lang) in enumerate(scripts)
    ]
    model = fit_language_classifier(
        make_documents_df(spark, rows), sample_per_language=100
    )
    texts = [
        make_synthetic_text(rng, alphabet)
        for alphabet in ("ABCDE", "абвгд", "vwxyz", "aαβγδεζηθ")
    ]
    predictions = sorted(
        model.classify(
            make_documents_df(spark, enumerate([*texts, "12 \u0301 ?"]))
        ).collect()
    )
    assert [row.lang for row in predictions] == ["two", "two", "one", "und", "und"]
    assert [row.nearest for row in predictions[3:]] == ["two", "und"]
    assert min(row.score for row in predictions[:3]) > 0.75

    refitted_model = fit_language_classifier(
        make_documents_df(spark, rows[::-1]).repartition(3), sample_per_language=100
    )
    np.testing.assert_array_equal(refitted_model.centroids, model.centroids)


def reference_ngrams(text):
    """Count the character 1- to 3-grams of each word, padded with a space on both sides."""
    words = [f" {word} " for word in text.lower().split()]
    ngrams = (
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def l2_normalize(vector):
    return Counter(
        {ngram: value / math.hypot(*vector.values()) for ngram, value in vector.items()}
    )


def cosine(left, right):
    return sum(value * right[ngram] for ngram, value in left.items())


def test_scores_rejections_and_ties_match_reference_tf_idf(spark):
    rng = random.Random(0)
    texts_by_lang = {
        lang: [make_synthetic_text(rng, lang) for _ in range(5)]
        for lang in ("ab", "bcd")
    }
    texts_by_lang["tie"] = texts_by_lang["ab"]
    train_rows = [
        (0, text, lang) for lang, texts in texts_by_lang.items() for text in texts
    ]
    doc_freq = Counter(
        ngram for _, text, _ in train_rows for ngram in reference_ngrams(text)
    )

    def vectorize(text):
        idf = {
            ngram: math.log(16 / (1 + doc_freq[ngram]))
            for ngram in reference_ngrams(text)
        }
        return l2_normalize(
            {
                ngram: (1 + math.log(tf)) * (1 + idf[ngram])
                for ngram, tf in reference_ngrams(text).items()
            }
        )

    centroids = {
        lang: l2_normalize(sum(map(vectorize, texts), Counter()))
        for lang, texts in texts_by_lang.items()
    }
    texts = [
        make_synthetic_text(rng, alphabet) for alphabet in ("ab", "BCD", "abc", "ae")
    ]
    model = fit_language_classifier(
        make_documents_df(spark, train_rows), centroids_per_language=1
    )
    predictions = sorted(
        model.classify(make_documents_df(spark, enumerate(texts))).collect()
    )
    for row, text in zip(predictions, texts, strict=True):
        scores = {
            lang: cosine(vectorize(text), centroid)
            for lang, centroid in centroids.items()
        }
        best_lang = max(scores, key=scores.get)
        p01_score = np.quantile(
            [
                cosine(vectorize(train_text), centroids[best_lang])
                for train_text in texts_by_lang[best_lang]
            ],
            0.01,
        )
        assert row[1:4] == (
            best_lang,
            pytest.approx(scores[best_lang]),
            scores[best_lang] <= p01_score / 2,
        )
    assert (
        predictions[0].nearest,
        predictions[0].rejected,
        predictions[-1].rejected,
    ) == ("ab", False, True)


def test_predicts_undetermined_without_training_labels(spark):
    docs_df = make_documents_df(spark, [(1, "some words")])
    assert fit_language_classifier(docs_df).classify(docs_df).collect() == [
        (1, "und", 0, True, "und")
    ]


def test_raises_when_model_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_CENTROIDS", 7)
    with pytest.raises(ValueError, match="2 languages"):
        fit_language_classifier(
            make_documents_df(spark, [(1, "a", "x"), (2, "b", "y")])
        )
