"""Score texts with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

Each order interpolates its maximum-likelihood estimate with the next lower order,

    p_n(word | context) = w * count(context, word) / count(context) + (1 - w) * p_(n-1),

down to a uniform distribution over the vocabulary plus one unknown token. The weight ``w`` depends
on the order and on the context count, bucketed by powers of two. It is fitted by
expectation-maximization (EM) on a subset of the training texts, whose own counts are excluded
during fitting.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.blocks import Block, Corpus, SplitSize, KeyedAggregation, nonzero_keys
from millrace.llm.words import HASH_MULTIPLIER, Words, mix64
from millrace.operators.tensors import ArraySums, sum_tensors
from millrace.sources.workspace import materialize

# Corpus splits: training texts that are kept or deleted while fitting weights, and held-out texts.
_KEPT, _DELETED, _HELD_OUT = range(3)

_EOS_HASH = HASH_MULTIPLIER
_NUM_BUCKETS = 65

# Deleted-split tokens are counted in a fine-grained histogram of log likelihood ratios, with a mean
# per cell. A token outside its range is explained almost entirely by one mixture component, so it
# can be clipped. Logarithms are rounded to binary fixed point to make sums order-independent.
_MAX_OCTAVES = 32
_CELLS_PER_OCTAVE = 32
_FRACTIONS = 2**20
_NUM_CELLS = 2 * _MAX_OCTAVES * _CELLS_PER_OCTAVE + 1
_EM_STEPS, _EM_TOLERANCE = 2_000, 1e-9

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def _lag_tokens(
    values: np.ndarray, doc_starts: np.ndarray, fill_value: int
) -> np.ndarray:
    """Return the previous token's value for each token, or `fill_value` at a document start."""
    shifted = np.roll(values, 1)
    shifted[doc_starts] = fill_value
    return shifted


def _hash_ngrams(block: Block, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return hashes of the n-grams ending at each token, up to `order`, and document offsets."""
    words = Words.of(block.texts, lower=True)
    doc_starts = words.bounds[:-1] + np.arange(len(block.texts))
    ngrams = [np.insert(words.hashes(), words.bounds[1:], _EOS_HASH)]
    for num_bos_tokens in range(1, order):
        ngrams.append(
            mix64(_lag_tokens(ngrams[-1], doc_starts, num_bos_tokens)) + ngrams[0]
        )
    return ngrams, doc_starts


def _ngram_occurrences(orders: range, block: Block) -> tuple[np.ndarray, np.ndarray]:
    ngrams = np.concatenate(_hash_ngrams(block, orders[-1])[0][orders[0] - 1 :])
    return ngrams, np.full(len(ngrams), float(block.part != _HELD_OUT))


def _sum_by_group(counts: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    return np.bincount(groups, counts, n_groups)


def _with_context_counts(
    counts: list[np.ndarray], doc_starts: np.ndarray, split_size: SplitSize
) -> list:
    """Interleave each order's per-token n-gram counts with the matching context counts.

    Every word is followed by a token, so a context's count equals its count as an (n-1)-gram.
    """
    context_counts = [np.full(len(counts[0]), split_size.docs + split_size.words)]
    context_counts += [
        _lag_tokens(lower_order, doc_starts, split_size.docs)
        for lower_order in counts[:-1]
    ]
    return [column for pair in zip(counts, context_counts) for column in pair]


def _context_count_bucket(context_counts: np.ndarray) -> np.ndarray:
    return np.frexp(context_counts)[1]


def fit_interpolation_weights(
    buckets: np.ndarray, ratios: np.ndarray, token_counts: np.ndarray
) -> np.ndarray:
    """Fit one order's interpolation weight for each bucket by expectation-maximization.

    Each entry describes `token_counts` held-out tokens that are `ratios` times as likely under this
    order's estimate as under the lower orders. Both components get a pseudocount of one, so fitted
    weights never reach 0 or 1. An empty bucket inherits the weight of the bucket below it; bucket 0
    (unseen contexts) has weight 0.
    """
    token_counts = token_counts * (buckets > 0)
    totals = np.bincount(buckets, token_counts, _NUM_BUCKETS)
    weights = np.full(_NUM_BUCKETS, 0.5)
    for _ in range(_EM_STEPS):
        weighted = weights[buckets] * ratios
        expected = np.bincount(
            buckets,
            token_counts * weighted / (weighted + 1 - weights[buckets]),
            _NUM_BUCKETS,
        )
        weights, prev_weights = (expected + 1) / (totals + 2), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    weights = weights[
        np.maximum.accumulate(np.where(totals > 0, np.arange(_NUM_BUCKETS), 0))
    ]
    weights[0] = 0
    return weights


@dataclass(frozen=True)
class _Model:
    """Model parameters, excluding the n-gram counts, which are supplied with each block."""

    counts: Sequence[KeyedAggregation]
    training: SplitSize
    vocabulary: int
    weights: Sequence[np.ndarray] = ()

    def _interpolate(self, count_columns: Sequence[np.ndarray]) -> np.ndarray | float:
        """Return each token's probability, interpolated over the orders fitted so far."""
        probability = 1 / (self.vocabulary + 1)
        for weights, ngram_count, context_count in zip(
            self.weights, count_columns[::2], count_columns[1::2]
        ):
            estimate = ngram_count / np.maximum(context_count, 1)
            probability += weights.take(_context_count_bucket(context_count)) * (
                estimate - probability
            )
        return probability

    def _count_ratios(self, *count_columns: np.ndarray) -> ArraySums:
        """Build a token histogram by bucket and likelihood ratio for the lowest unfitted order."""
        ngram_count, context_count = count_columns[-2:]
        ratio = (
            ngram_count
            / np.maximum(context_count, 1)
            / self._interpolate(count_columns)
        )
        log_ratios = np.log2(ratio.clip(2**-_MAX_OCTAVES, 2**_MAX_OCTAVES))
        cells = ((log_ratios + _MAX_OCTAVES) * _CELLS_PER_OCTAVE).astype(int)
        cells += _context_count_bucket(context_count) * _NUM_CELLS
        summands = {
            "tokens": None,
            "octaves": np.rint(log_ratios * _FRACTIONS) / _FRACTIONS,
        }
        return {
            name: np.bincount(cells, values, _NUM_BUCKETS * _NUM_CELLS)
            for name, values in summands.items()
        }

    def fitted(
        self, deleted_corpus: Corpus, kept_size: SplitSize, lookup_dfs: list[DataFrame]
    ) -> "_Model":
        """Fit the weights on the deleted split using the kept split's counts, lowest order first."""
        deleted_agg = replace(self.counts[0], name="deleted")
        orders = range(1, len(self.counts) + 1)

        def get_kept_counts(block: Block) -> list:
            ngrams, doc_starts = _hash_ngrams(block, orders[-1])
            deleted_counts = deleted_agg.look_up(block, np.concatenate(ngrams)).reshape(
                len(ngrams), -1
            )
            counts = [
                agg.look_up(block, keys) for agg, keys in zip(self.counts, ngrams)
            ]
            return _with_context_counts(
                list(counts - deleted_counts), doc_starts, kept_size
            )

        lookup_dfs = [
            *lookup_dfs,
            deleted_corpus.tally(deleted_agg, partial(_ngram_occurrences, orders)),
        ]
        schema = ", ".join(
            f"count_{order} bigint, context_{order} bigint" for order in orders
        )
        counts_df = materialize(deleted_corpus.map(get_kept_counts, schema, lookup_dfs))
        model = self
        for order in orders:
            sums = sum_tensors(
                counts_df.select(counts_df.columns[: 2 * order]), model._count_ratios
            )
            n_tokens, log_sums = (
                sums.get(name, np.zeros(0)) for name in ("tokens", "octaves")
            )
            cells = np.flatnonzero(n_tokens)
            weights = fit_interpolation_weights(
                cells // _NUM_CELLS,
                2 ** (log_sums[cells] / n_tokens[cells]),
                n_tokens[cells],
            )
            model = replace(model, weights=[*model.weights, weights])
        return model

    def scores(self, block: Block) -> list:
        ngrams, doc_starts = _hash_ngrams(block, len(self.counts))
        counts = [agg.look_up(block, keys) for agg, keys in zip(self.counts, ngrams)]
        train_tokens = self.training.docs + self.training.words
        add_one_probs = (counts[0] + 1.0) / (train_tokens + self.vocabulary + 1)
        interpolated_probs = self._interpolate(
            _with_context_counts(counts, doc_starts, self.training)
        )
        return [
            block.doc_ids,
            np.full(len(doc_starts), block.part == _HELD_OUT),
            np.diff(doc_starts, append=len(add_one_probs)),
            np.add.reduceat(counts[0] > 0, doc_starts, dtype=np.int64),
            np.full(len(doc_starts), train_tokens),
            np.add.reduceat(np.log10(add_one_probs), doc_starts),
            np.add.reduceat(np.log10(interpolated_probs), doc_starts),
        ]


def score_documents(
    docs: DataFrame, held_out: Column, order: int = 3, deleted_one_in: int = 10
) -> DataFrame:
    """Score every ``text`` with a model trained on the rows where `held_out` is not true.

    Tokens are the ASCII-lowercased words followed by one end-of-sequence (EOS) token. There is no
    pruning: every n-gram is counted, keyed by a 64-bit hash. One in `deleted_one_in` training texts
    is used to fit the weights; these are sampled by text hash, so none of their duplicates remain
    in the counts during fitting. The final scores use the counts of all training texts.

    Returns, for each input row, ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under add-one unigrams), ``score``
    (under the model) and ``perplexity``. Other input columns are ignored. A null or empty text is a
    single EOS token. Duplicate rows are each counted and scored, and null ids are passed through.
    Without training data, every token is the unknown token and scores are 0. A very long text is
    counted and scored by a single task, using memory linear in its length. No tie-breaking is
    needed. Empty input produces empty output.
    """
    if order < 1 or deleted_one_in < 2:
        raise ValueError("order must be at least 1, and deleted_one_in at least 2")
    in_deleted_split = F.pmod(F.xxhash64("text"), F.lit(deleted_one_in)) == 0
    split = (
        F.when(held_out, _HELD_OUT).when(in_deleted_split, _DELETED).otherwise(_KEPT)
    )
    corpus = Corpus.of(docs.select("doc_id", "text", split.alias("part")))

    kept_size, deleted_size = (
        corpus.sizes.get(split, SplitSize()) for split in (_KEPT, _DELETED)
    )
    train_size = SplitSize(
        kept_size.docs + deleted_size.docs, kept_size.words + deleted_size.words
    )
    count_dtype = np.promote_types(np.uint32, np.min_scalar_type(sum(train_size)))
    count_aggs = [
        KeyedAggregation(f"{n}-grams", np.dtype("<u8"), count_dtype, _sum_by_group)
        for n in range(1, order + 1)
    ]
    # The highest order has the largest shuffle, so run it first, while storage use is lowest.
    lookup_dfs = [
        corpus.tally(count_aggs[n - 1], partial(_ngram_occurrences, range(n, n + 1)))
        for n in range(order, 0, -1)
    ]
    model = _Model(count_aggs, train_size, vocabulary=nonzero_keys(lookup_dfs[-1]))
    scores = corpus.map(
        model.fitted(corpus.only(_DELETED), kept_size, lookup_dfs).scores,
        _SCORES_SCHEMA,
        lookup_dfs,
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
