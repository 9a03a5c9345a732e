"""Encode free text as padded sequences of word ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.arrays import pad_sequence
from millrace.functions.text import STOP_WORDS, singular
from millrace.operators.joins import look_up, with_join_hint
from millrace.operators.spelling import find_spelling_corrections
from millrace.operators.vocabulary import merge_token_counts, top_tokens
from millrace.plans.words.tokens import (
    VOCABULARY_SIZE,
    read_documents,
    split_by_vocabulary,
    count_words,
)
from millrace.sources.workspace import JobOutput, materialize

SEQUENCE_LENGTH = 200

# Sentinel id for stop words in the token lookup. It is never assigned to a vocabulary word.
_DROPPED_TOKEN_ID = 0


def encode_documents(
    documents: DataFrame, token_lookup: DataFrame, length: int
) -> DataFrame:
    """Encode `tokens` with a `token` to `token_id` lookup, keeping the last `length` ids.

    If the lookup can be broadcast, a document's tokens stay in one task and only one row per
    document is shuffled. Position and id are packed into a bigint, which sorts faster than a struct.
    """
    tokens = documents.selectExpr(
        "doc_id", "posexplode_outer(tokens) AS (position, token)"
    )
    packed_sql = f"IF(token_id != {_DROPPED_TOKEN_ID}, shiftleft(bigint(position), 32) + token_id, NULL)"
    encoded = (
        look_up(tokens, token_lookup, ["token"], salt_by=["doc_id"])
        .groupBy("doc_id")
        .agg(
            F.expr(f"sort_array(collect_list({packed_sql})) AS placed"),
            F.expr("int(count(token) - count(token_id)) AS n_unknown"),
        )
    )
    ids = F.transform(
        pad_sequence(F.col("placed"), length),
        lambda packed: (packed % 2**32).cast("int"),
    )
    return encoded.select(
        "doc_id", F.size("placed").alias("n_ids"), "n_unknown", ids.alias("ids")
    )


def word_sequence_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = VOCABULARY_SIZE,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Singularize words, remove stop words, correct spelling and encode documents as word ids.

    Writes the applied ``corrections``, the ``vocabulary`` and the ``sequences``. The text is
    scanned twice; all intermediate steps operate on distinct words.
    """
    output = JobOutput(spark, "word_sequence_dataset", output_dir)
    documents = read_documents(spark, data_dir)
    word_forms = materialize(
        count_words(documents).withColumn("word", singular(F.col("token")))
    )
    is_stop_word = F.col("word").isin(*STOP_WORDS)
    in_vocab, out_of_vocab = split_by_vocabulary(
        merge_token_counts(word_forms.filter(~is_stop_word), F.col("word")), size
    )
    corrections = output.table(
        "corrections",
        out_of_vocab.join(find_spelling_corrections(out_of_vocab, in_vocab), "token"),
    )

    # Corrections only increase in-vocabulary counts, so the top words are the same but may reorder.
    resolved_words = in_vocab.withColumn("correction", F.col("token")).unionByName(
        corrections, True
    )
    final_counts = merge_token_counts(resolved_words, F.col("correction"))
    vocabulary = output.table(
        "vocabulary", top_tokens(final_counts, size).drop("first_seen")
    )

    word_ids = resolved_words.selectExpr("token AS word", "correction AS token").join(
        with_join_hint(vocabulary, size), "token"
    )
    token_ids = word_forms.join(word_ids.select("word", "token_id"), "word").select(
        "token", "token_id"
    )
    stop_word_ids = word_forms.filter(is_stop_word).select(
        "token", F.lit(_DROPPED_TOKEN_ID)
    )
    token_lookup = materialize(token_ids.union(stop_word_ids))
    return output.table("sequences", encode_documents(documents, token_lookup, length))
