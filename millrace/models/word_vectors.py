"""Word vectors from a factorised co-occurrence matrix.

Skip-gram training implicitly factorises a pointwise mutual information (PMI) matrix of words and
contexts (Levy and Goldberg, 2014). Here the sparse co-occurrence counts come from one aggregation,
and the matrix is factorised by MLlib's ALS, so no task ever holds the full vocabulary.
"""

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import look_up
from millrace.operators.ranking import add_row_numbers
from millrace.sources.workspace import enable_checkpoints, materialize

_CELLS_PER_BLOCK = 1_000_000
_ITERATIONS = 8

# Implicit-feedback ALS alpha: the extra weight per unit of PMI, relative to an unassociated pair.
_CONFIDENCE = 5.0


def _count_cooccurrences(sentences_df: DataFrame, window_size: int) -> DataFrame:
    """Count co-occurrences `n` per `word` and `context`. Self-pairs carry the word's `freq`."""
    window_sql = f"sequence(greatest(position - {window_size}, 0), least(position + {window_size}, last))"
    return (
        sentences_df.selectExpr("tokens", "size(tokens) - 1 AS last")
        .selectExpr("*", "posexplode_outer(tokens) AS (position, word)")
        .filter("word IS NOT NULL")
        .selectExpr("*", f"explode({window_sql}) AS other")
        .groupBy("word", F.expr("tokens[other] AS context"))
        .agg(F.count("*").alias("n"), F.expr("count_if(other = position) AS freq"))
    )


def _compute_ppmi(
    pairs_df: DataFrame, vocab_df: DataFrame, min_count: int
) -> DataFrame:
    """Compute positive PMI by word id and context id, always keeping the diagonal entries."""
    total = vocab_df.agg(F.sum("total")).first()[0] or 0
    for key, terms_df in {
        "word": vocab_df.filter(F.col("freq") >= min_count),
        "context": vocab_df,
    }.items():
        lookup_df = terms_df.selectExpr(
            f"word AS {key}", f"id AS {key}_id", f"total AS {key}_total"
        )
        pairs_df = look_up(pairs_df, lookup_df, [key], salt_by=["word", "context"])
    pmi_sql = f"ln(n / word_total * {total} / context_total)"
    filtered_df = pairs_df.filter(
        f"word_id IS NOT NULL AND ({pmi_sql} > 0 OR word = context)"
    )
    return filtered_df.selectExpr(
        "word_id", "context_id", f"greatest({pmi_sql}, 0.001) AS rating"
    )


def fit_word_vectors(
    sentences_df: DataFrame,
    vector_size: int = 16,
    window_size: int = 5,
    min_count: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Return `word`, `freq` and `embedding` for words seen at least `min_count` times in `tokens`.

    A word's context is every token at most `window_size` positions away in the same sentence.
    """
    pairs_df = materialize(_count_cooccurrences(sentences_df, window_size))
    totals_df = pairs_df.groupBy("word").agg(
        F.sum("freq").alias("freq"), F.sum("n").alias("total")
    )
    vocab_df = add_row_numbers(totals_df, ["word"], "id").rows
    ratings_df = materialize(_compute_ppmi(pairs_df, vocab_df, min_count))
    num_blocks = math.ceil(ratings_df.count() / _CELLS_PER_BLOCK)
    if not num_blocks:
        return vocab_df.limit(0).selectExpr("word", "freq", "array(0F) AS embedding")

    enable_checkpoints(sentences_df.sparkSession)
    als = ALS(
        rank=vector_size,
        maxIter=_ITERATIONS,
        implicitPrefs=True,
        alpha=_CONFIDENCE,
        userCol="word_id",
        itemCol="context_id",
        seed=seed,
    )
    factors_df = als.setNumBlocks(num_blocks).fit(ratings_df).userFactors
    return vocab_df.join(factors_df, "id").selectExpr(
        "word", "freq", "features AS embedding"
    )
