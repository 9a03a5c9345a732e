"""Encode aligned sentences as character ids for a model with one encoder and two decoders.

Each sentence has three *sides*: the source text and its translation in each corpus.
"""

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.alphabet import Alphabet
from millrace.functions.arrays import next_ids, one_hot, one_hot_bytes
from millrace.functions.text import add_start_stop_tokens, characters
from millrace.operators.sizing import ensure_parallelism
from millrace.operators.splits import split_ordered
from millrace.operators.vocabulary import vocabulary_order, count_tokens
from millrace.plans.translation.corpora import (
    CORPORA,
    TARGET_COLUMNS,
    aligned_corpora,
    get_malformed_lines,
    clean_texts,
)
from millrace.sources.tables import read_table
from millrace.sources.workspace import JobOutput, materialize

SOURCE = "source"
SIDES = (SOURCE, *CORPORA)

# Fraction of sentences held out for validation, taken from the end of the sort order.
VALIDATION_FRACTION = Fraction(1, 5)


def model_text_for_side(side: str) -> Column:
    """Return a side's model input: the source as is, or a target with start and stop tokens."""
    return (
        F.col("source")
        if side == SOURCE
        else add_start_stop_tokens(F.col(f"target_{side}"))
    )


def _unpivot_sides(sentences: DataFrame, *id_cols: str) -> DataFrame:
    text_cols = [model_text_for_side(side).alias(side) for side in SIDES]
    return sentences.select(*id_cols, *text_cols).unpivot(
        list(id_cols), list(SIDES), "side", "text"
    )


def read_numbered_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the aligned sentences, assigning `row_no` and `split` in raw source order."""
    aligned = aligned_corpora(spark, data_dir).select("source", *TARGET_COLUMNS)
    numbered = split_ordered(
        aligned, ["source"], VALIDATION_FRACTION, position="row_no"
    )
    return clean_texts(
        ensure_parallelism(numbered, "row_no"), "source", *TARGET_COLUMNS
    )


def _write_vocabularies(sentences: DataFrame, output: JobOutput) -> DataFrame:
    """Write each side's max text length to ``lengths`` and character ids to ``vocabularies``."""
    texts = _unpivot_sides(sentences, "row_no")
    counts = materialize(
        count_tokens(texts, characters(F.col("text")), "row_no", by=["side"])
    )
    max_length = F.max("last_position") + 1
    output.table("lengths", counts.groupBy("side").agg(max_length.alias("max_length")))
    token_id = F.row_number().over(
        Window.partitionBy("side").orderBy(*vocabulary_order())
    )
    vocabularies = counts.select("side", "token", token_id.alias("token_id"), "freq")
    return output.table("vocabularies", vocabularies)


def load_alphabets(spark: SparkSession, folder: str) -> dict[str, Alphabet]:
    """Load the alphabets saved by `fit_alphabets`.

    Collecting is safe because cleaned text has fewer than 30 distinct characters per side.
    """
    tokens = spark.read.parquet(f"{folder}/vocabularies").collect()
    tokens.sort(key=lambda row: row.token_id)
    lengths = dict(spark.read.parquet(f"{folder}/lengths").collect())
    symbols = {
        side: "".join(row.token for row in tokens if row.side == side) for side in SIDES
    }
    return {side: Alphabet(symbols[side], lengths.get(side, 0)) for side in SIDES}


def encode_sentences(
    sentences: DataFrame, alphabets: Mapping[str, Alphabet]
) -> DataFrame:
    """Build the encoder input, and the input and next-character labels for each decoder."""
    encoded = sentences.withColumn(
        "enc_in", alphabets[SOURCE].encode(model_text_for_side(SOURCE))
    )
    for corpus in CORPORA:
        input_col = f"dec_in_{corpus}"
        label_col = f"dec_out_{corpus}"
        encoded = encoded.withColumn(
            input_col, alphabets[corpus].encode(model_text_for_side(corpus))
        )
        encoded = encoded.withColumn(label_col, next_ids(F.col(input_col)))
    return encoded.drop("source", *TARGET_COLUMNS)


def fit_alphabets(sentences: DataFrame, output: JobOutput) -> dict[str, Alphabet]:
    """Write the vocabularies and max lengths of `sentences`, then load them back as alphabets."""
    _write_vocabularies(sentences, output)
    return load_alphabets(sentences.sparkSession, output.folder)


def corpus_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile tensor sizes per side: text count, max length, vocabulary size and padding."""
    texts = _unpivot_sides(
        clean_texts(aligned_corpora(spark, data_dir), "source", *TARGET_COLUMNS)
    )
    occurrences = texts.select("side", F.posexplode_outer(characters(F.col("text"))))
    sizes = occurrences.groupBy("side").agg(
        F.expr("count_if(coalesce(pos, 0) = 0) AS n_texts"),
        F.expr("coalesce(max(pos) + 1, 0) AS max_length"),
        F.expr("count(pos) AS total_chars"),
        F.expr("int(count(DISTINCT col)) + 1 AS vocab_size"),
    )
    return sizes.selectExpr(
        "*",
        "n_texts * max_length - total_chars AS padding_cells",
        "n_texts * max_length * vocab_size AS one_hot_cells",
    )


def char_vocabularies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each side's character vocabulary, with 1-based ids in descending frequency order."""
    output = JobOutput(spark, "char_vocabularies", output_dir)
    return _write_vocabularies(read_numbered_sentences(spark, data_dir), output)


def translation_dataset_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Align, clean and encode the corpora, and write ``dataset`` with its vocabularies and lengths.

    Malformed lines, which contain no sentence pair, are written to ``quarantine``.
    """
    output = JobOutput(spark, "translation_dataset_build", output_dir)
    output.table(
        "quarantine", get_malformed_lines(read_table(spark, data_dir, "corpus_lines"))
    )
    sentences = read_numbered_sentences(spark, data_dir)
    return output.table(
        "dataset", encode_sentences(sentences, fit_alphabets(sentences, output))
    )


def one_hot_sequences(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all five id sequences as dense one-hot ``tensors`` and return the encoder input.

    Each timestep is stored as a binary value of 0/1 bytes, which a trainer can view as a uint8 row
    without copying. Parquet handles this many times faster than numeric arrays.
    """
    output = JobOutput(spark, "one_hot_sequences", output_dir)
    sentences = read_numbered_sentences(spark, data_dir)
    alphabets = fit_alphabets(sentences, output)
    encoded = encode_sentences(sentences, alphabets)

    def to_one_hot_bytes(ids_col: str, side: str) -> Column:
        vectors = F.transform(
            ids_col, lambda id_: one_hot_bytes(id_, alphabets[side].size)
        )
        return vectors.alias(f"{ids_col}_one_hot")

    decoder_cols = [
        to_one_hot_bytes(f"dec_{direction}_{side}", side)
        for side in CORPORA
        for direction in ("in", "out")
    ]
    tensors = encoded.select(
        "row_no", "split", to_one_hot_bytes("enc_in", SOURCE), *decoder_cols
    )
    output.table("tensors", tensors)
    encoder_vectors = F.transform(
        "enc_in", lambda id_: one_hot(id_, alphabets[SOURCE].size, "tinyint")
    )
    return encoded.select("row_no", encoder_vectors.alias("enc_one_hot"))


def encode_new_sentences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Encode the logged requests as model input, and decode the ids back to text.

    `vocabulary_dir` is the output of a previous `translation_dataset_build` run. If omitted, the
    vocabularies are first built from the corpora and saved. Requests never update them.
    """
    if vocabulary_dir:
        alphabets = load_alphabets(spark, vocabulary_dir)
    else:
        output = JobOutput(spark, "encode_new_sentences", output_dir)
        alphabets = fit_alphabets(read_numbered_sentences(spark, data_dir), output)
    alphabet = alphabets[SOURCE]
    log = read_table(spark, data_dir, "translation_log")
    requests = log.selectExpr(
        "request_id", "lower(coalesce(source_text, '')) AS text"
    ).distinct()
    n_known = F.length(alphabet.known_text(F.col("text")))
    return requests.select(
        "request_id",
        alphabet.encode(F.col("text")).alias("ids"),
        (F.length("text") - n_known).alias("n_unknown"),
        F.greatest(n_known - alphabet.length, F.lit(0)).alias("n_cut"),
    ).withColumn("decoded", alphabet.decode(F.col("ids")))
