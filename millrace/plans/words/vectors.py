"""Train and look up word vectors for the source sentences of the parallel corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.arrays import collect_in_order
from millrace.functions.text import words
from millrace.models.word_vectors import fit_word_vectors
from millrace.operators.joins import look_up
from millrace.plans.translation.corpora import parse_sentence_pairs
from millrace.sources.tables import read_repartitioned, read_table
from millrace.sources.workspace import JobOutput


def read_source_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = parse_sentence_pairs(read_repartitioned(spark, data_dir, "corpus_lines"))
    return pairs.select("line_no", words(F.col("source")).alias("tokens"))


def embed_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored word vectors for each source sentence, counting words that have none."""
    sentences = read_source_sentences(spark, data_dir)
    tokens = sentences.selectExpr(
        "line_no", "posexplode_outer(tokens) AS (position, word)"
    )
    return (
        look_up(
            tokens,
            read_table(spark, data_dir, "word_vectors"),
            ["word"],
            salt_by=["line_no"],
        )
        .groupBy("line_no")
        .agg(
            F.expr("int(count(word)) AS n_tokens"),
            F.expr("int(count(word) - count(embedding)) AS n_missing"),
            collect_in_order("embedding", "position").alias("vectors"),
        )
    )


def learn_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a vector for each source-language word from its context words.

    The result is written under the name of the input table that `embed_sentences` reads.
    """
    output = JobOutput(spark, "learn_word_vectors", output_dir)
    vectors = fit_word_vectors(read_source_sentences(spark, data_dir))
    return output.table("word_vectors.parquet", vectors)
