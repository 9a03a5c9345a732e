"""Train a translation model on the aligned corpora and evaluate it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import clean_sentence
from millrace.models.char_translator import cross_entropy, fit_counts, translate
from millrace.operators.bleu import char_bleu
from millrace.operators.joins import HotKeys
from millrace.plans.translation.corpora import CORPORA
from millrace.plans.translation.dataset import (
    SOURCE,
    fit_alphabets,
    load_alphabets,
    read_numbered_sentences,
)
from millrace.plans.translation.scoring import read_reference_translations
from millrace.sources.tables import read_table
from millrace.sources.workspace import JobOutput, materialize


def _select_by_corpus(values: Mapping[str, Column | int]) -> Column:
    return F.coalesce(
        *[F.when(F.col("corpus") == corpus, values[corpus]) for corpus in CORPORA]
    )


def _read_model_counts(spark: SparkSession, model_dir: str) -> DataFrame:
    return spark.read.parquet(f"{model_dir}/model")


def translate_with_saved_model(sentences: DataFrame, model_dir: str) -> DataFrame:
    """Add the `translation` of each cleaned `source` into the language of its `corpus`.

    Rows are keyed by `row_no` and `corpus`. Translations contain only characters from the training
    vocabulary, and are truncated to one character more than the longest training text.
    """
    spark = sentences.sparkSession
    alphabets = load_alphabets(spark, model_dir)
    truncated_by_side = {
        side: F.left(
            alphabet.known_text(F.col("translation")), F.lit(alphabet.length + 1)
        )
        for side, alphabet in alphabets.items()
    }
    translations = translate(_read_model_counts(spark, model_dir), sentences)
    joined = sentences.join(translations, ["row_no", "corpus"])
    return joined.withColumn("translation", _select_by_corpus(truncated_by_side))


def _fit_and_save(spark: SparkSession, data_dir: str, output: JobOutput) -> DataFrame:
    """Fit and write ``model``, ``vocabularies`` and ``lengths``; return both splits' sentences."""
    numbered = read_numbered_sentences(spark, data_dir)
    fit_alphabets(numbered, output)
    target_cols = [F.col(f"target_{corpus}").alias(corpus) for corpus in CORPORA]
    sentences = numbered.unpivot(
        ["row_no", "split", "source"], target_cols, "corpus", "reference"
    )
    output.table("model", fit_counts(sentences.filter("split = 'train'")))
    return sentences


def translator_train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit both languages on the training split, then translate and score the validation split.

    Writes the ``model`` with its ``vocabularies`` and ``lengths``, the cross-entropy ``losses`` per
    split and language, and the scored ``translations``.
    """
    output = JobOutput(spark, "translator_train_and_score", output_dir)
    sentences = _fit_and_save(spark, data_dir, output)
    model = _read_model_counts(spark, output.folder)
    alphabets = load_alphabets(spark, output.folder)

    n_classes = {
        corpus: sum(map(str.isalpha, alphabets[corpus].symbols)) + 1
        for corpus in CORPORA
    }
    losses = cross_entropy(model, sentences, _select_by_corpus(n_classes), by="split")
    loss_aggs = [
        F.expr(f"sum(IF(corpus = '{corpus}', loss, 0)) AS loss_{corpus}")
        for corpus in CORPORA
    ]
    output.table(
        "losses",
        losses.groupBy("split").agg(*loss_aggs, F.sum("loss").alias("total_loss")),
    )

    validation_df = sentences.filter("split = 'valid'").drop("split")
    translated = translate_with_saved_model(validation_df, output.folder)
    scored = translated.withColumn("bleu", char_bleu("reference", "translation"))
    return output.table("translations", scored)


def translate_sources(sources: DataFrame, model_dir: str) -> DataFrame:
    """Return the `model_input` and `translation` of each distinct cleaned `source` per `corpus`.

    The model input is the source with out-of-vocabulary characters removed, left-truncated to the
    max length. Only the saved model files are needed. A model trained on no data returns no rows.
    """
    spark = sources.sparkSession
    alphabet = load_alphabets(spark, model_dir)[SOURCE]
    model_input = F.right(alphabet.known_text(F.col("source")), F.lit(alphabet.length))
    sentences = sources.select(
        F.col("source").alias("row_no"),
        model_input.alias("source"),
        F.explode(F.lit(list(CORPORA))).alias("corpus"),
    )
    translated = translate_with_saved_model(sentences, model_dir).selectExpr(
        "corpus", "row_no AS source", "source AS model_input", "translation"
    )
    return (
        translated.limit(0)
        if _read_model_counts(spark, model_dir).isEmpty()
        else translated
    )


def _with_mean_bleu(translated: DataFrame, references: DataFrame) -> DataFrame:
    """Add `n_references` and the mean `bleu` across them. Duplicate references are scored once."""
    reference_counts = references.groupBy(
        "corpus", F.expr("source_text AS source"), "reference"
    ).count()
    matched = translated.join(reference_counts, ["corpus", "source"], "left")
    weighted = matched.withColumn(
        "bleu", char_bleu("reference", "translation") * F.col("count")
    )
    return weighted.groupBy(translated.columns).agg(
        F.expr("coalesce(sum(count), 0) AS n_references"),
        F.expr("sum(bleu) / sum(count) AS bleu"),
    )


def saved_translator_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Translate every logged request into both languages and write the scored ``translations``.

    `model_dir` is the output of a previous `translator_train_and_score` run. If omitted, a model is
    first trained and saved. Each distinct text is translated once, and scored if the corpora
    contain reference translations for it.
    """
    output = JobOutput(spark, "saved_translator_requests", output_dir)
    if not model_dir:
        _fit_and_save(spark, data_dir, output)
    log = read_table(spark, data_dir, "translation_log").filter(
        "source_text IS NOT NULL"
    )
    source = clean_sentence(F.col("source_text")).alias("source")
    requests = materialize(log.select("request_id", source).distinct())
    translated = translate_sources(
        requests.select("source").distinct(), model_dir or output.folder
    )
    scored = _with_mean_bleu(translated, read_reference_translations(spark, data_dir))
    hot_keys = HotKeys.of(requests, "source", salt_by="request_id")
    scored_requests = hot_keys.join(requests, scored, ["source"], "inner")
    return output.table(
        "translations", scored_requests.select("request_id", *scored.columns)
    )
