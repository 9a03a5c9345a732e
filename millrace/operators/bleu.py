"""Score translations with unsmoothed BLEU (Papineni et al., 2002).

Spark has no multiset intersection, and exploding the n-grams would turn each sentence into hundreds
of rows. Instead, the n-grams of a whole Arrow batch are integer-encoded and counted as flat arrays.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# N-grams of length 1 up to this order are compared.
MAX_NGRAM_ORDER = 4

_WHITESPACE_CHARS = r" \t\n"
WORD_PATTERN = f"[^{_WHITESPACE_CHARS}]+"

# Parallel arrays with one entry per token, in order: the index of its text, and its token id.
Tokens = tuple[np.ndarray, np.ndarray]


def _tokenise_chars(texts: pa.Array) -> Tokens:
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "")[
        0
    ].as_py()
    text_ids = np.repeat(np.arange(len(texts)), pc.utf8_length(texts))
    return text_ids, np.frombuffer(joined.encode("utf-32-le"), "<u4")


def _tokenise_words(texts: pa.Array) -> Tokens:
    word_lists = pc.split_pattern_regex(texts, f"[{_WHITESPACE_CHARS}]+")
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    token_ids = words.dictionary_encode().indices.to_numpy()
    return (
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
        token_ids[non_empty],
    )


def _compute_bleu_scores(
    text_ids: np.ndarray, token_ids: np.ndarray, num_pairs: int
) -> np.ndarray:
    """Score each hypothesis (text ``num_pairs + i``) against its reference (text ``i``).

    BLEU is the geometric mean of the clipped n-gram precisions, times a brevity penalty.
    """
    ref_lengths, hyp_lengths = np.bincount(text_ids, minlength=2 * num_pairs).reshape(
        2, num_pairs
    )
    starts = np.arange(len(token_ids))
    ngram_ids = text_ids % num_pairs
    product = np.ones(num_pairs)
    base = int(token_ids.max(initial=0)) + 1
    padded_text_ids = np.append(text_ids, -1)
    for offset in range(MAX_NGRAM_ORDER):
        in_bounds = padded_text_ids[starts + offset] == text_ids[starts]
        starts = starts[in_bounds]
        ngram_keys = ngram_ids[in_bounds] * base + token_ids[starts + offset]
        unique_keys, ngram_ids = np.unique(ngram_keys, return_inverse=True)
        is_hypothesis, pair_ids = np.divmod(text_ids[starts], num_pairs)
        counts = np.bincount(
            2 * ngram_ids + is_hypothesis, minlength=2 * len(unique_keys)
        )
        ngram_to_pair = np.zeros(len(unique_keys), np.intp)
        ngram_to_pair[ngram_ids] = pair_ids
        matches = np.bincount(
            ngram_to_pair, np.minimum(counts[::2], counts[1::2]), num_pairs
        )
        product *= matches / np.maximum(hyp_lengths - offset, 1)
    return product ** (1 / MAX_NGRAM_ORDER) * np.exp(
        np.minimum(1 - ref_lengths / np.maximum(hyp_lengths, 1), 0)
    )


def _bleu_column(
    reference_col: str, hypothesis_col: str, tokenise: Callable[[pa.Array], Tokens]
) -> Column:
    @F.arrow_udf("double")
    def bleu(references: pa.Array, hypotheses: pa.Array) -> pa.Array:
        """Score a batch, deduplicating pairs so that each is scored only once."""
        encoded = (
            pa.concat_arrays([references, hypotheses]).fill_null("").dictionary_encode()
        )
        texts = encoded.dictionary
        indices = encoded.indices.to_numpy().astype(np.int64).reshape(2, -1)
        unique_pairs, inverse = np.unique(
            indices[0] * len(texts) + indices[1], return_inverse=True
        )
        pair_texts = texts.take(
            np.concatenate(np.divmod(unique_pairs, len(texts)))
        ).cast(pa.string())
        return pa.array(
            _compute_bleu_scores(*tokenise(pair_texts), len(unique_pairs))[inverse]
        )

    return bleu(
        F.col(reference_col).cast("string"), F.col(hypothesis_col).cast("string")
    )


def char_bleu(reference_col: str, hypothesis_col: str) -> Column:
    """Compute character-level BLEU over Unicode code points. Null text counts as empty."""
    return _bleu_column(reference_col, hypothesis_col, _tokenise_chars)


def word_bleu(reference_col: str, hypothesis_col: str) -> Column:
    """Compute word-level BLEU, split on spaces, tabs and newlines. Null text counts as empty."""
    return _bleu_column(reference_col, hypothesis_col, _tokenise_words)
