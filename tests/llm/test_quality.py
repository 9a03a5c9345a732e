"""Tests for the quality rules. All low-quality examples are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from millrace.llm import jobs
from millrace.llm.quality import QualityRule, drop_low_quality, evaluate_quality
from tests.comparing import plan_of
from tests.llm.samples import (
    as_multiset,
    make_documents_df,
    make_text,
    read_documents,
    words_of,
)


def reference_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len({*lines}),
        n_repeated,
        failed,
    )


def reference_passes_filters(text, lang, stop_words):
    n_words, n_word_chars, n_symbols, n_duplicate_lines, _, failed = reference_counts(
        text
    )
    if failed:
        return False
    lines = [line.strip(" ") for line in text.split("\n") if words_of(line)]
    normalized_words = [
        word.lower().strip(".,;:!?¿¡()[]\"'“”‘’„«»…") for word in words_of(text)
    ]
    has_stop_word_list = lang in (None, "en", "fr", "de", "es")
    return (
        3 <= n_word_chars / n_words <= 10
        and n_symbols / n_words <= 0.1
        and text.count("!") / n_words <= 0.25
        and (
            not has_stop_word_list
            or sum(word in stop_words for word in normalized_words) / n_words >= 0.05
        )
        and n_duplicate_lines / len(lines) <= 0.5
        and sum(line[0] in "-*•" for line in lines) / len(lines) <= 0.9
        and sum(line.endswith(("...", "…")) for line in lines) / len(lines) <= 0.3
    )


def test_counts_and_filter_results_match_reference(spark, docs_dir):
    actual = jobs.quality_verdicts(spark, docs_dir).collect()
    stop_word_lists = map(
        StopWordsRemover.loadDefaultStopWords,
        ("english", "french", "german", "spanish"),
    )
    stop_words = set().union(*stop_word_lists)
    assert as_multiset(row[:8] for row in actual) == as_multiset(
        (
            doc_id,
            *reference_counts(text),
            reference_passes_filters(text, lang, stop_words),
        )
        for doc_id, text, lang, _ in read_documents(docs_dir)
    )


def test_stop_word_count_ignores_case_and_surrounding_punctuation(spark):
    docs_df = make_documents_df(spark, [(1, 'The THE the, "the" ÜBER thee t.he')])
    assert evaluate_quality(docs_df).first().n_stop_words == 5


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = make_text(random.Random(0), 150)
    violations = {
        "length": " ".join(clean_text.split()[:49]),
        "word_length": clean_text.replace("d", "d" * 12),
        "symbol_ratio": clean_text.replace("d ", "d# "),
        "exclamation_ratio": clean_text.replace("d ", "d! "),
        "stop_word_ratio": clean_text.replace("the", "thx"),
        "repeat_ratio": f"{clean_text}\n{' '.join(clean_text.split())}",
        "duplicate_line_ratio": clean_text + "\nmenu" * 15,
        "bullet_line_ratio": "- " + clean_text.replace("\n", "\n• "),
        "ellipsis_line_ratio": clean_text.replace("\n", "...\n"),
    }
    rows = [
        *enumerate(violations.values()),
        (98, clean_text, "en"),
        (99, violations["stop_word_ratio"], "fi"),
    ]
    actual = sorted(evaluate_quality(make_documents_df(spark, rows)).collect())
    assert [row.failed_rules for row in actual] == [
        *([rule_name] for rule_name in violations),
        [],
        [],
    ]
    assert [row.doc_id for row in actual if row.kept] == [98, 99]


def test_supports_custom_rules_with_inclusive_bounds(spark):
    docs_df = make_documents_df(
        spark, enumerate(["a", "a b", "a b c", "a b c d"])
    ).drop("lang")
    filtered_df = drop_low_quality(docs_df, [QualityRule("length", 2, 3)])
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, 2]
    assert drop_low_quality(docs_df, []).count() == 4
    with pytest.raises(ValueError, match="no such measure"):
        evaluate_quality(docs_df, [QualityRule("beauty", low=1)])


def test_filter_results_agree_with_labels(spark, medium_dir):
    labels_df = jobs.read_input(spark, medium_dir, "labels")
    evaluated_df = (
        jobs.quality_verdicts(spark, medium_dir)
        .join(labels_df, "doc_id")
        .filter("n_words >= 50")
    )
    pass_rates = dict(
        evaluated_df.groupBy("quality").agg(F.expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.01


def test_filter_plan_avoids_shuffles_and_python_udfs_and_tokenizes_once(
    spark, small_dir
):
    plan = plan_of(drop_low_quality(jobs.read_input(spark, small_dir)))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert plan.count("regexp_extract_all") == plan.count("sort_array") == 1
