"""Load, clean and align two parallel corpora that share a source language.

Each line holds a source sentence and its translation, separated by a tab. Extra fields are ignored.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.sketches import estimate_distinct_count, distinct_sketch
from millrace.functions.text import clean_sentence
from millrace.operators.ranking import top_n_rows
from millrace.operators.sizing import group_by_task_bucket
from millrace.sources.files import SharedPath
from millrace.sources.tables import read_repartitioned, read_table
from millrace.sources.text_files import read_lines
from millrace.sources.workspace import JobOutput

CORPORA = ("a", "b")
TARGET_COLUMNS = tuple(f"target_{corpus}" for corpus in CORPORA)

FIXED_SET_SIZE = 40_000


def _has_sentence_pair() -> Column:
    return F.col("line_text").contains("\t")


def parse_sentence_pairs(lines: DataFrame) -> DataFrame:
    """Split `line_text` into raw `source` and `target` columns, dropping lines without a tab."""
    fields = F.split("line_text", "\t", 3)
    text_columns = {"source": F.get(fields, 0), "target": F.get(fields, 1)}
    return (
        lines.filter(_has_sentence_pair()).withColumns(text_columns).drop("line_text")
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines without a sentence pair, with `status` set to ``blank`` or ``no_tab``."""
    status = F.when(F.length("line_text") > 0, "no_tab").otherwise("blank")
    return lines.filter(~_has_sentence_pair().eqNullSafe(True)).withColumn(
        "status", status
    )


def align(pairs: DataFrame) -> DataFrame:
    """Return one row per raw source found in all corpora, with its first line and count in each.

    Uses a single aggregation rather than a join, so heavily skewed sources are partially aggregated
    before the shuffle. Also works on streaming DataFrames.
    """
    agg_exprs = []
    for corpus in CORPORA:
        line_no = F.when(F.col("corpus") == corpus, F.col("line_no"))
        agg_exprs += [
            F.min(line_no).alias(f"line_no_{corpus}"),
            F.min_by("target", line_no).alias(f"target_{corpus}"),
            F.count(line_no).alias(f"lines_{corpus}"),
        ]
    in_all_corpora = " AND ".join(f"lines_{corpus} > 0" for corpus in CORPORA)
    return pairs.groupBy("source").agg(*agg_exprs).filter(in_all_corpora)


def clean_texts(df: DataFrame, *columns: str) -> DataFrame:
    """Normalize the given columns to lowercase ASCII words."""
    return df.withColumns({name: clean_sentence(F.col(name)) for name in columns})


def load_corpus_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each ``<corpus>.txt`` file or directory in `data_dir` and return its lines.

    Lines are numbered per corpus. Sentence pairs are written to ``pairs`` and malformed lines to
    ``quarantine``.
    """
    output = JobOutput(spark, "load_corpus_files", output_dir)
    corpus_dfs = []
    for name in SharedPath(spark, data_dir).names(".txt"):
        corpus = F.lit(name.removesuffix(".txt")).alias("corpus")
        corpus_dfs.append(read_lines(spark, f"{data_dir}/{name}").select(corpus, "*"))
    if not corpus_dfs:
        raise FileNotFoundError(f"{data_dir} holds no <corpus>.txt")
    lines = reduce(DataFrame.union, corpus_dfs)
    pairs = output.table(
        "pairs", parse_sentence_pairs(lines.withColumn("status", F.lit("ok")))
    )
    malformed_lines = output.table("quarantine", get_malformed_lines(lines))
    return pairs.unionByName(
        malformed_lines.drop("line_text"), allowMissingColumns=True
    )


def clean_sentence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sentence pairs, with source and target normalized to lowercase ASCII words."""
    pairs = parse_sentence_pairs(read_repartitioned(spark, data_dir, "corpus_lines"))
    return clean_texts(pairs, "source", "target")


def aligned_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source sentences common to both corpora, with the first translation from each."""
    return align(parse_sentence_pairs(read_table(spark, data_dir, "corpus_lines")))


def first_aligned_pairs(
    spark: SparkSession, data_dir: str, size: int = FIXED_SET_SIZE, offset: int = 0
) -> DataFrame:
    """Return a cleaned training set of `size` aligned sentences from `offset` in sorted order."""
    top_rows = top_n_rows(
        aligned_corpora(spark, data_dir), ["source"], offset + size, "row_no"
    )
    selected_rows = top_rows.filter(F.col("row_no") >= offset).selectExpr(
        "bigint(row_no) AS row_no", "source AS raw_source", "source", *TARGET_COLUMNS
    )
    return clean_texts(selected_rows, "source", *TARGET_COLUMNS)


def approx_corpus_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct sources the corpora share, without shuffling their sentences."""
    corpus = F.col("corpus")
    pairs = parse_sentence_pairs(read_table(spark, data_dir, "corpus_lines")).filter(
        corpus.isin(*CORPORA)
    )
    counts = {f"pairs_{name}": F.count_if(corpus == name) for name in CORPORA}
    sketches = {
        f"sources_{name}": distinct_sketch("source", where=corpus == name)
        for name in CORPORA
    } | {"sources_either": distinct_sketch("source")}
    partial_aggs = group_by_task_bucket(pairs).agg(
        *[expr.alias(name) for name, expr in (counts | sketches).items()]
    )
    totals = partial_aggs.agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts],
        *[estimate_distinct_count(name).alias(name) for name in sketches],
    )
    overlap = "greatest(sources_a + sources_b - sources_either, 0)"
    return totals.selectExpr(
        "*", f"least({overlap}, sources_a, sources_b) AS sources_both"
    )
