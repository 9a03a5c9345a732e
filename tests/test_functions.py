"""Tests for column functions. All texts, including the garbled ones, are synthetic."""

import math
import random
import re
import unicodedata
from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from millrace.functions import arrays, dates, numeric, scores, text
from millrace.functions.alphabet import Alphabet
from millrace.operators.bleu import char_bleu, word_bleu


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function to lists of values."""

    def run(function, *columns):
        df = spark.createDataFrame(pa.table(list(columns), list("abc")[: len(columns)]))
        return [
            row[0] for row in df.select(function(*map(F.col, df.columns))).collect()
        ]

    return run


def test_clip_and_remap_preserve_nulls(evaluate):
    assert evaluate(lambda v: numeric.clip(v, 0, 20), [-1, 5, 21, None]) == [
        0,
        5,
        20,
        None,
    ]
    assert evaluate(
        lambda v: numeric.remap_values(v, {1: 2, 2: 3}), [1, 2, 3, None]
    ) == [2, 3, 3, None]


def test_is_finite_is_false_for_null_nan_and_infinity(evaluate):
    values = [1.0, None, math.nan, math.inf, -math.inf]
    assert evaluate(numeric.is_finite, values) == [True, False, False, False, False]


def test_relative_delta_ignores_float_noise_and_is_null_for_zero_base(evaluate):
    deltas = evaluate(
        numeric.relative_delta, [3.0, 1 + 1e-12, 1.0, None], [2.0, 1.0, 0.0, 1.0]
    )
    assert deltas == [0.5, 0.0, None, None]


def test_minmax_scale_maps_constant_column_to_zero(evaluate):
    assert evaluate(lambda v: numeric.minmax_scale(v, 4.0, 4.0), [4.0, None]) == [
        0.0,
        None,
    ]


def test_parse_day_first_returns_null_for_invalid_dates(evaluate):
    invalid_dates = [
        "29.02.2015",
        "1.1.2014",
        "01.01.2014 ",
        "01.01.2014\n",
        "2014-01-01",
        "",
        None,
    ]
    parsed = evaluate(
        dates.parse_day_first, ["29.02.2012", "03.04.2014", *invalid_dates]
    )
    assert parsed == [date(2012, 2, 29), date(2014, 4, 3)] + [None] * len(invalid_dates)


def plainly_cleaned(sentence):
    ascii_only = (
        unicodedata.normalize("NFD", sentence).encode("ascii", "ignore").decode()
    )
    tokens = [re.sub("[^a-z0-9]", "", token) for token in ascii_only.lower().split()]
    return " ".join(filter(str.isalpha, tokens))


def test_clean_sentence_normalizes_to_ascii_words(evaluate):
    cases = {
        "¿Dónde está Tom?": "donde esta tom",
        "I'm 18, R2D2's pal.": "im pal",
        "cœur Straße": "cur strae",
        "a\xa0b": "ab",
        "a\x1fb": "a b",
        "123 !": "",
    }
    assert evaluate(text.clean_sentence, list(cases)) == list(cases.values())


def test_clean_sentence_matches_unicode_decomposition_for_every_code_point(evaluate):
    words = [
        f"x{chr(code_point)}y"
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    ]
    sentences = [
        " ".join(words[start : start + 2000]) for start in range(0, len(words), 2000)
    ]
    assert evaluate(text.clean_sentence, sentences) == list(
        map(plainly_cleaned, sentences)
    )


def test_words_strips_punctuation_and_symbols_and_applies_unicode_lowercasing(evaluate):
    texts = ["It's 5$ + ÉTÉ\u2003x\u0085y", "ΟΔΟΣ İz", "a😀b 🫠", "a\x1fb", None]
    expected = [
        ["its", "5", "été", "x", "y"],
        "ΟΔΟΣ İz".lower().split(),
        ["ab"],
        ["a\x1fb"],
        [],
    ]
    assert evaluate(text.words, texts) == expected


def test_characters_splits_into_code_points(evaluate):
    assert evaluate(text.characters, ["a😀\n ", "", None]) == [
        ["a", "😀", "\n", " "],
        [],
        [],
    ]


def test_singular_applies_first_matching_rule(evaluate):
    plurals = "men mice its glass bonus basis cities glasses dishes boxes cats ties fish".split()
    singulars = (
        "man mouse its glass bonus basis city glass dish box cat ty fish".split()
    )
    assert evaluate(text.singular, plurals) == singulars


def test_sequences_are_right_padded_and_left_truncated(evaluate):
    padded = evaluate(
        lambda ids: arrays.pad_sequence(ids, 3), [[], [1, 2], [1, 2, 3, 4]]
    )
    assert padded == [[0, 0, 0], [1, 2, 0], [2, 3, 4]]
    assert evaluate(arrays.next_ids, [[5, 1, 6, 0]]) == [[1, 6, 0, 0]]


def test_one_hot_and_argmax(evaluate):
    assert evaluate(lambda i: arrays.one_hot(i, 3, "int"), [1, 3, None]) == [
        [0, 1, 0],
        None,
        None,
    ]
    assert evaluate(lambda i: arrays.one_hot_bytes(i, 3), [0, 2]) == [
        b"\1\0\0",
        b"\0\0\1",
    ]
    assert evaluate(arrays.argmax, [[0.1, 0.7, 0.7]]) == [1]


def test_alphabet_round_trips_known_characters(evaluate):
    alphabet = Alphabet("a]^\n😀", length=4)
    texts = ["a]", "x^y\n", "aa]^\n😀", ""]
    assert evaluate(alphabet.encode, texts) == [
        [1, 2, 0, 0],
        [3, 4, 0, 0],
        [2, 3, 4, 5],
        [0] * 4,
    ]
    decoded = evaluate(lambda value: alphabet.decode(alphabet.encode(value)), texts)
    assert decoded == ["a]", "^\n", "]^\n😀", ""]
    assert evaluate(Alphabet("", 0).encode, ["abc"]) == [[]]


def reference_bleu(reference, hypothesis):
    if len(hypothesis) < 4:
        return 0.0
    precision_product = 1.0
    for n in range(1, 5):
        ref_ngrams, hyp_ngrams = (
            Counter(zip(*[t[k:] for k in range(n)])) for t in (reference, hypothesis)
        )
        precision_product *= (ref_ngrams & hyp_ngrams).total() / hyp_ngrams.total()
    return precision_product**0.25 * min(
        1, math.exp(1 - len(reference) / len(hypothesis))
    )


def test_bleu_matches_known_values_and_reference_implementation(evaluate):
    rng = random.Random(1)
    known_pairs = [
        ("abcde", "abcde"),
        ("abcde", "abcde\n"),
        ("abcdef", "abcd"),
        ("abcd", "abdc"),
    ]
    lengths = [(rng.randint(0, 30), rng.randint(0, 30)) for _ in range(200)] + [
        (20_000, 19_000)
    ]
    pairs = known_pairs + [
        ["".join(rng.choices("aa 😀", k=k)) for k in pair] for pair in lengths
    ]
    char_scores = evaluate(lambda *_: char_bleu("a", "b"), *zip(*pairs))
    assert char_scores[:4] == pytest.approx([1, 0.759836, 0.606531, 0], abs=1e-6)
    assert char_scores == pytest.approx([reference_bleu(*pair) for pair in pairs])
    word_scores = evaluate(lambda *_: word_bleu("a", "b"), *zip(*pairs))
    assert word_scores == pytest.approx(
        [reference_bleu(*map(str.split, pair)) for pair in pairs]
    )


def test_log_loss_is_always_finite(evaluate):
    losses = evaluate(scores.log_loss, [0.0, 0.5, 1.0])
    assert losses == pytest.approx([-math.log(1e-7), math.log(2), 1e-7], rel=1e-6)
