"""A count-based, character-level translation model.

Words are aligned by position: the n-th target word is conditioned on the n-th source word, its
`cue`. The model counts next characters for each cue and target word prefix. A word ends in a space,
or in the stop token if its cue is the last source word. An out-of-vocabulary cue, such as a name,
is predicted to be copied unchanged.

Fitting is one aggregation, and scoring and decoding are joins, so the model need not fit in memory.
Sentence DataFrames have a `row_no`, a target `corpus`, and cleaned `source` and `reference` text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.arrays import collect_in_order
from millrace.functions.scores import log_loss
from millrace.operators.joins import look_up
from millrace.sources.workspace import materialize

# Additive smoothing: the pseudocount for every possible next character.
SMOOTHING = 0.01

_CUE_KEYS = ["corpus", "cue"]
_CONTEXT_KEYS = [*_CUE_KEYS, "prefix"]


def _count_words_by_cue(sentences_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count each aligned `cue` and target `word`; `ends_as_cued` flags a predicted terminator."""
    words_df = sentences_df.selectExpr(
        *group_cols,
        "corpus",
        "split(source, ' ') AS cues",
        "split(reference, ' ') AS words",
    ).selectExpr("*", "posexplode(words) AS (place, word)")
    return words_df.groupBy(
        *group_cols,
        "corpus",
        F.expr("coalesce(get(cues, place), '') AS cue"),
        "word",
        F.expr("(place = size(words) - 1) = (place >= size(cues) - 1) AS ends_as_cued"),
    ).agg(F.count("*").alias("copies"))


def _explode_prefixes(words_df: DataFrame) -> DataFrame:
    """Explode each `word` into one row per `prefix` and `next` character (empty at the end)."""
    lengths_df = words_df.selectExpr(
        "*", "explode(sequence(0, length(word))) AS spelled"
    )
    return lengths_df.selectExpr(
        "*", "left(word, spelled) AS prefix", "substr(word, spelled + 1, 1) AS next"
    )


def fit_counts(sentences_df: DataFrame) -> DataFrame:
    """Fit the model: a map of next-character counts for each corpus, cue and prefix."""
    return (
        _explode_prefixes(_count_words_by_cue(sentences_df))
        .groupBy(*_CONTEXT_KEYS, "next")
        .agg(F.sum("copies").alias("n"))
        .groupBy(*_CONTEXT_KEYS)
        .agg(
            F.expr("map_from_entries(collect_list(struct(next, n))) AS counts"),
            F.expr("sum(n) AS total"),
            F.expr("min(struct(-n, next)).next AS likeliest"),
        )
    )


def cross_entropy(
    model_df: DataFrame, sentences_df: DataFrame, vocab_size: Column, by: str
) -> DataFrame:
    """Compute the mean per-character `loss` on the references, grouped by `by` and corpus.

    `vocab_size` is the number of symbols that can follow a prefix: the letters plus end-of-word.
    """
    seen_cues_df = model_df.filter("prefix = ''").selectExpr(*_CUE_KEYS, "TRUE AS seen")
    words_df = _count_words_by_cue(sentences_df, by).join(
        seen_cues_df, _CUE_KEYS, "left"
    )
    steps_df = _explode_prefixes(words_df).join(model_df, _CONTEXT_KEYS, "left")
    is_copy = "seen IS NULL AND startswith(cue, prefix)"
    count = F.expr(
        f"coalesce(counts[next], int({is_copy} AND next = substr(cue, spelled + 1, 1)))"
    )
    total = F.expr(f"coalesce(total, int({is_copy}))")
    smoothed_prob = (count + SMOOTHING) / (total + SMOOTHING * vocab_size)
    loss = log_loss(
        F.when(F.expr("next != '' OR ends_as_cued"), smoothed_prob).otherwise(0.0)
    )
    mean_loss = F.sum(loss * F.col("copies")) / F.sum("copies")
    return steps_df.groupBy(by, "corpus").agg(mean_loss.alias("loss"))


def _greedy_decode(model_df: DataFrame) -> DataFrame:
    """Return the greedily decoded `word` for each cue.

    No iteration is needed: among the prefixes whose most likely continuation is end-of-word,
    exactly one has the most likely character at every step.
    """
    candidates_df = model_df.filter("likeliest = ''").selectExpr(
        *_CUE_KEYS, "prefix AS word"
    )
    grouped = (
        _explode_prefixes(candidates_df)
        .join(model_df, _CONTEXT_KEYS)
        .groupBy(*_CUE_KEYS, "word")
    )
    return (
        grouped.agg(F.expr("every(next = likeliest) AS greedy"))
        .filter("greedy")
        .drop("greedy")
    )


def translate(model_df: DataFrame, sentences_df: DataFrame) -> DataFrame:
    """Return the greedy `translation` per `row_no` and `corpus`, decoding each cue only once."""
    cues_df = sentences_df.selectExpr(
        "*", "posexplode(split(source, ' ')) AS (place, cue)"
    )
    return (
        look_up(
            cues_df,
            materialize(_greedy_decode(model_df)),
            _CUE_KEYS,
            salt_by=["row_no"],
        )
        .withColumn("word", F.coalesce("word", "cue"))
        .groupBy("row_no", "corpus")
        .agg(F.array_join(collect_in_order("word", "place"), " ").alias("translation"))
    )
