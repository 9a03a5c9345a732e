"""Tokenize documents into words and report word frequencies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import singular, remove_stop_words, words
from millrace.operators.joins import with_join_hint
from millrace.operators.sizing import group_by_task_bucket
from millrace.operators.spelling import find_spelling_corrections
from millrace.operators.vocabulary import count_tokens, top_tokens
from millrace.sources.tables import read_repartitioned
from millrace.sources.workspace import materialize

VOCABULARY_SIZE = 10_000

# Minimum estimated fraction of a language's tokens for a word to count as common.
COMMON_WORD_FRACTION = 0.0015
# With this many counters, the sketch overestimates a word's fraction by at most 0.00022.
SKETCH_COUNTERS = 10_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents and add their lowercase words as `tokens`."""
    return read_repartitioned(spark, data_dir, "documents").withColumn(
        "tokens", words(F.col("text"))
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Return the frequency and first occurrence of each word in the documents' `tokens`."""
    return count_tokens(documents, F.col("tokens"), order="doc_id")


def split_by_vocabulary(counts: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """Split word counts into the top `size` words, with ids, and the out-of-vocabulary words."""
    counts = materialize(counts)
    in_vocab = materialize(top_tokens(counts, size))
    return in_vocab, counts.join(with_join_hint(in_vocab, size), "token", "left_anti")


def document_word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into lowercase and original-case words, without punctuation."""
    return read_documents(spark, data_dir).select(
        "doc_id",
        "tokens",
        words(F.col("text"), lower=False).alias("cased_tokens"),
        F.size("tokens").alias("n_tokens"),
    )


def stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each document's tokens and count how many were removed."""
    documents = read_documents(spark, data_dir)
    return documents.withColumn("kept", remove_stop_words(F.col("tokens"))).selectExpr(
        "doc_id", "kept AS tokens", "size(tokens) - size(kept) AS n_removed"
    )


def singular_word_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's singular, its frequency and the total over all forms of that singular."""
    occurrences = read_repartitioned(spark, data_dir, "documents").select(
        F.explode(words(F.col("text"))).alias("word")
    )
    word_forms = occurrences.groupBy("word").agg(
        singular(F.col("word")).alias("singular"), F.count("*").alias("freq")
    )
    return word_forms.withColumn(
        "singular_freq", F.sum("freq").over(Window.partitionBy("singular"))
    )


def word_vocabulary(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the most frequent words with 1-based ids and their cumulative token coverage."""
    counts = materialize(count_words(read_documents(spark, data_dir)))
    cumulative_freq = F.sum("freq").over(Window.orderBy("token_id"))
    return top_tokens(counts, size).select(
        F.col("token").alias("word"),
        F.col("token_id").alias("word_id"),
        "freq",
        (cumulative_freq / counts.agg(F.sum("freq")).scalar()).alias("coverage"),
    )


def spelling_corrections(
    spark: SparkSession, data_dir: str, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Map each out-of-vocabulary word to the most frequent known word one edit away, if any."""
    in_vocab, out_of_vocab = split_by_vocabulary(
        count_words(read_documents(spark, data_dir)), size
    )
    return out_of_vocab.join(
        find_spelling_corrections(out_of_vocab, in_vocab), "token", "left"
    ).selectExpr(
        "token AS word",
        "freq",
        "coalesce(n_candidates, 0) AS n_candidates",
        "correction",
    )


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each language's most frequent words, shuffling top-k sketches instead of words."""
    occurrences = read_repartitioned(spark, data_dir, "documents").select(
        "lang", F.explode(words(F.col("text"))).alias("word")
    )
    max_candidates = round(2 / COMMON_WORD_FRACTION)
    sketches = group_by_task_bucket(occurrences, "lang").agg(
        F.expr(f"approx_top_k_accumulate(word, {SKETCH_COUNTERS}) AS sketch"),
        F.count("*").alias("tokens"),
    )
    return (
        sketches.groupBy("lang")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {SKETCH_COUNTERS}) AS sketch"),
            F.sum("tokens").alias("total_tokens"),
        )
        .withColumn("top", F.expr(f"approx_top_k_estimate(sketch, {max_candidates})"))
        .selectExpr("lang", "inline(top) AS (word, freq)", "total_tokens")
        .filter(F.col("freq") >= COMMON_WORD_FRACTION * F.col("total_tokens"))
    )
