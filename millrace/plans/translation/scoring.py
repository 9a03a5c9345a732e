"""Score the logged replies of translation systems against the aligned corpora."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.bleu import WORD_PATTERN, char_bleu, word_bleu
from millrace.operators.joins import HotKeys
from millrace.operators.sizing import get_shuffle_partitions
from millrace.plans.translation.corpora import (
    CORPORA,
    TARGET_COLUMNS,
    aligned_corpora,
    clean_texts,
)
from millrace.sources.tables import read_table

_JOIN_KEYS = ["corpus", "source_text"]
_TEXT_COLUMNS = ("reference", "hypothesis")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "translation_log").filter(
        F.col("corpus").isin(*CORPORA)
    )
    return log.drop("requested_at").distinct()


def read_reference_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned reference per aligned sentence and corpus, with its cleaned source."""
    sentences = clean_texts(aligned_corpora(spark, data_dir), "source", *TARGET_COLUMNS)
    stack_args = ", ".join(
        f"'{corpus}', line_no_{corpus}, target_{corpus}" for corpus in CORPORA
    )
    return sentences.selectExpr(
        "source AS source_text",
        f"stack({len(CORPORA)}, {stack_args}) AS (corpus, line_no, reference)",
    )


def _find_hot_sentence_keys(
    spark: SparkSession, data_dir: str, salt_by: str
) -> HotKeys:
    return HotKeys.of(
        read_table(spark, data_dir, "translation_log"), *_JOIN_KEYS, salt_by=salt_by
    )


def join_replies_to_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reply to its references, salting hot keys to spread them across tasks."""
    replies = _requests(spark, data_dir).filter("hypothesis IS NOT NULL")
    hot_keys = _find_hot_sentence_keys(spark, data_dir, salt_by="request_id")
    return hot_keys.join(
        replies, read_reference_translations(spark, data_dir), _JOIN_KEYS, "inner"
    )


def sentence_bleu_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the character BLEU of every reply against each reference for its source text."""
    matched = join_replies_to_references(spark, data_dir)
    repartitioned = matched.repartition(
        get_shuffle_partitions(matched), "request_id", "line_no"
    )
    return repartitioned.select(
        "request_id", "line_no", "reference", char_bleu(*_TEXT_COLUMNS).alias("bleu")
    )


def translation_system_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute character BLEU, word BLEU and exact matches per system and target language.

    Duplicate replies and references are pre-aggregated, scored once and weighted by their counts.
    """
    reply_keys = ["system_name", *_JOIN_KEYS, "hypothesis"]
    replies = (
        _requests(spark, data_dir)
        .groupBy(*reply_keys)
        .agg(F.count("*").alias("requests"))
    )
    references = (
        read_reference_translations(spark, data_dir)
        .groupBy(*_JOIN_KEYS, "reference")
        .count()
    )
    hot_keys = _find_hot_sentence_keys(
        spark, data_dir, salt_by="system_name, hypothesis"
    )
    matched = hot_keys.join(replies, references, _JOIN_KEYS)
    reference_words, hypothesis_words = (
        F.regexp_extract_all(text_col, F.lit(WORD_PATTERN), 0)
        for text_col in _TEXT_COLUMNS
    )
    scores = {
        "pairs": F.lit(1),
        "exact": (reference_words == hypothesis_words).cast("int"),
        "by_chars": char_bleu(*_TEXT_COLUMNS),
        "by_words": word_bleu(*_TEXT_COLUMNS),
    }
    weight = F.expr("IF(hypothesis IS NULL, NULL, requests * count)")
    reply_scores = (
        matched.repartition(
            get_shuffle_partitions(matched), *_JOIN_KEYS, *_TEXT_COLUMNS
        )
        .withColumns({name: score * weight for name, score in scores.items()})
        .groupBy(*reply_keys, "requests")
        .agg(*[F.sum(name).alias(name) for name in scores])
    )
    return reply_scores.groupBy("system_name", "corpus").agg(
        F.expr("sum(requests) AS requests"),
        F.expr("sum(IF(pairs > 0, requests, 0)) AS scored_requests"),
        F.expr("coalesce(sum(pairs), 0) AS scored_pairs"),
        F.expr("coalesce(sum(exact), 0) AS exact_pairs"),
        F.expr("sum(by_chars) / sum(pairs) AS char_bleu"),
        F.expr("sum(by_words) / sum(pairs) AS word_bleu"),
    )
