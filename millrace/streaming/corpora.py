"""Incremental alignment of two growing corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.translation.corpora import (
    CORPORA,
    get_malformed_lines,
    parse_sentence_pairs,
)
from millrace.sources.workspace import JobOutput
from millrace.streaming.runner import refresh_aggregate, read_table_stream

_LINE_FIELDS = ("line_no", "target")


def _get_aligned_pairs(firsts: DataFrame) -> DataFrame:
    columns = [
        f"{corpus}.{field} AS {field}_{corpus}"
        for corpus in CORPORA
        for field in _LINE_FIELDS
    ]
    return firsts.dropna(subset=list(CORPORA)).selectExpr("source", *columns)


def stream_corpus_alignment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the source sentences found in both corpora, with the first translation from each.

    A late-arriving line with a lower line number replaces the stored translation. Lines that do not
    parse as a sentence pair go to ``quarantine``.
    """
    output = JobOutput(spark, "stream_corpus_alignment", output_dir)
    lines = read_table_stream(spark, data_dir, "corpus_lines")
    line_by_corpus = {
        name: F.when(F.col("corpus") == name, F.struct(*_LINE_FIELDS))
        for name in CORPORA
    }
    first_line_aggs = [
        F.min(line).alias(corpus) for corpus, line in line_by_corpus.items()
    ]
    firsts = parse_sentence_pairs(lines).groupBy("source").agg(*first_line_aggs)
    return refresh_aggregate(
        output, "aligned", firsts, _get_aligned_pairs, get_malformed_lines(lines)
    )
