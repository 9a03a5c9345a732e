"""Run batch inference with the pretrained translator stored in ``network_layers``."""

import string

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.alphabet import Alphabet
from millrace.functions.arrays import PADDING_ID
from millrace.functions.scores import PROBABILITY_EPSILON
from millrace.functions.text import START_TOKEN, STOP_TOKEN, clean_sentence
from millrace.models.stored import Translator
from millrace.operators.joins import HotKeys
from millrace.operators.sizing import get_shuffle_partitions
from millrace.operators.tensors import map_tensors
from millrace.plans.translation.corpora import CORPORA
from millrace.plans.translation.dataset import (
    SIDES,
    encode_sentences,
    read_numbered_sentences,
)
from millrace.sources.tables import read_table
from millrace.sources.workspace import materialize

# Vocabulary and sequence length the stored translator was built with, shared by all sides.
ALPHABET = Alphabet(f"{START_TOKEN}{STOP_TOKEN} {string.ascii_lowercase}", length=64)
START_ID = 1

# Token ids that stop decoding, mapped to the reported stop reason.
STOP_REASONS = {PADDING_ID: "padding", 2: "newline"}


def _load_translator(spark: SparkSession, data_dir: str) -> Translator:
    return Translator.load(
        read_table(spark, data_dir, "network_layers"), ALPHABET.size, CORPORA
    )


def greedy_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate every requested sentence into both languages with character-level greedy decoding.

    `stop_a` and `stop_b` give each translation's stop reason: newline, padding or the length limit.
    Each distinct cleaned text is translated once.
    """
    translator = _load_translator(spark, data_dir)
    max_steps = ALPHABET.length + 1

    def translate_batch(source_ids: np.ndarray) -> list[np.ndarray]:
        state, results = translator.encode(source_ids), []
        for corpus in CORPORA:
            predicted_ids = translator.greedy_ids(
                corpus, state, START_ID, list(STOP_REASONS), max_steps
            )
            stop_mask = np.isin(predicted_ids, list(STOP_REASONS)).cumsum(axis=1) > 0
            stop_id = predicted_ids[
                np.arange(len(predicted_ids)), stop_mask.argmax(axis=1)
            ]
            stop_reason = np.select(
                [stop_id == id_ for id_ in STOP_REASONS],
                list(STOP_REASONS.values()),
                "length",
            )
            results += [np.where(stop_mask, PADDING_ID, predicted_ids), stop_reason]
        return results

    log = read_table(spark, data_dir, "translation_log").filter(
        "source_text IS NOT NULL"
    )
    source = F.right(
        clean_sentence(F.col("source_text")), F.lit(ALPHABET.length)
    ).alias("source")
    requests = materialize(log.select("request_id", source).distinct())
    # Repartition before distinct(), or Spark would drop it and coalesce decoding into a few tasks.
    sources = (
        requests.select("source")
        .repartition(get_shuffle_partitions(log), "source")
        .distinct()
    )
    encoded = sources.withColumn("ids", ALPHABET.encode(F.col("source")))
    output_schema = ", ".join(
        f"translation_{corpus} array<int>, stop_{corpus} string" for corpus in CORPORA
    )
    translation_cols = [f"translation_{corpus}" for corpus in CORPORA]
    translated = map_tensors(
        encoded, translate_batch, ["ids"], output_schema, rows_per_call=128
    )
    decoded = translated.withColumns(
        {name: ALPHABET.decode(F.col(name)) for name in translation_cols}
    )
    hot_keys = HotKeys.of(requests, "source", salt_by="request_id")
    return hot_keys.join(requests, decoded, ["source"]).drop("source")


def translator_sequence_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-character cross-entropy per split and language, including padding."""
    translator = _load_translator(spark, data_dir)

    def compute_losses(
        source_ids: np.ndarray, *targets: np.ndarray
    ) -> list[np.ndarray]:
        state, results = translator.encode(source_ids), []
        for corpus, input_ids, labels in zip(CORPORA, targets[::2], targets[1::2]):
            label_probs = translator.label_probabilities(
                corpus, state, input_ids, labels
            )
            clipped = label_probs.clip(PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
            results.append(-np.log(clipped).mean(axis=1))
        return results

    sentences = read_numbered_sentences(spark, data_dir).drop("row_no")
    encoded = encode_sentences(sentences, dict.fromkeys(SIDES, ALPHABET))
    input_cols = [name for name in encoded.columns if name != "split"]
    loss_cols = [f"loss_{corpus}" for corpus in CORPORA]
    output_schema = ", ".join(f"{name} double" for name in loss_cols)
    return (
        map_tensors(
            encoded, compute_losses, input_cols, output_schema, rows_per_call=128
        )
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.avg(name).alias(name) for name in loss_cols],
        )
        .withColumn("total_loss", F.expr(" + ".join(loss_cols)))
    )
