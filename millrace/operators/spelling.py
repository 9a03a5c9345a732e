"""Spelling correction at edit distance 1, using deletion variants to avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import with_join_hint


def _hash_deletion_variants(tokens: DataFrame, keep: str) -> DataFrame:
    """Hash each `token` and all of its single-character deletions, retaining the `keep` column."""
    exploded_df = tokens.selectExpr(
        "*", "explode(sequence(1, length(token) + 1)) AS cut"
    )
    return exploded_df.selectExpr(
        keep, "xxhash64(overlay(token, '', cut, 1)) AS variant"
    )


def find_spelling_corrections(
    unknown_tokens: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return `n_candidates` and a `correction` for each unknown `token` one edit from a known one.

    An edit inserts, deletes or replaces one character. The correction is the candidate with the
    lowest `token_id`. Tokens one edit apart share a variant with at most one character deleted, so
    an equi-join on variants finds every match, and a Levenshtein filter removes false positives.
    """
    variants_per_token = F.length("token") + 1
    n_variants, max_length = (
        value or 0
        for value in vocabulary.agg(
            F.sum(variants_per_token), F.max(variants_per_token)
        ).first()
    )
    candidates = with_join_hint(
        vocabulary.selectExpr("token_id", "token AS correction"), n_variants
    )
    best_matches = (
        _hash_deletion_variants(
            unknown_tokens.filter(F.length("token") <= max_length), keep="token"
        )
        .join(
            with_join_hint(
                _hash_deletion_variants(vocabulary, keep="token_id"), n_variants
            ),
            "variant",
        )
        .join(candidates, "token_id")
        .filter("levenshtein(token, correction) = 1")
        .groupBy("token")
        .agg(
            F.expr("int(count(DISTINCT token_id)) AS n_candidates"),
            F.expr("min(token_id) AS token_id"),
        )
    )
    return best_matches.join(candidates, "token_id").drop("token_id")
