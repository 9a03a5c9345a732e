"""Jobs that run each operator on a full input table with production settings.

The jobs return compact reports. For texts, spans and token ids, call the operators directly.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.alignment.counts import count_links
from millrace.llm.alignment.groups import align_tokens, group_digests
from millrace.llm.chat import render_conversations
from millrace.llm.clustering import cluster_vectors, select_initial_centroids, quantise
from millrace.llm.exact import find_exact_duplicates, squeeze_blanks
from millrace.llm.html.extraction import extract_main_text
from millrace.llm.language_model import score_documents
from millrace.llm.languages import fit_language_classifier
from millrace.llm.mixing import SourceMix, mix_sources
from millrace.llm.packing import PackingResult, pack_documents
from millrace.llm.quality import evaluate_quality
from millrace.llm.simhash import find_near_duplicates
from millrace.llm.substrings import remove_repeated_passages
from millrace.llm.warc.pages import archive_pages, list_archived_pages
from millrace.llm.warc.restoring import restore_pages
from millrace.sources.workspace import JobOutput

TOKENIZER_FILE = "byte_bpe_50k.json"
SECOND_TOKENIZER_FILE = "piece_bpe_32k.model"
EOS_ID = 1
SOURCE_WEIGHTS = (3, 1, 2)


def read_input(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the file or directory ``<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Mix sources to 1.5x the word count, cycling weights 3, 1, 2, with at most two epochs each."""
    return mix_sources(docs, SOURCE_WEIGHTS, scale=1.5, max_epochs=2)


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(directory, filename)


def pack_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> PackingResult:
    """Pack documents into 2,048-token sequences. `tokenizer_dir` defaults to ``$TOKENIZER_DIR``."""
    path = _tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    return pack_documents(docs, path, EOS_ID, window=2_048)


def _in_test_fold(num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with an interpolated trigram model trained on six of seven folds."""
    return score_documents(read_input(spark, data_dir), _in_test_fold(7), order=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words each document contributes to the training mix, with its source's target."""
    return build_training_mix(read_input(spark, data_dir)).usage()


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier trained on three of four folds.

    ``lang_pred`` is always the nearest language, even for texts ``rejected`` as too distant from it.
    """
    docs = read_input(spark, data_dir)
    predictions = fit_language_classifier(docs.filter(~_in_test_fold(4))).classify(docs)
    held_out = _in_test_fold(4).alias("held_out")
    lang_pred = F.col("nearest").alias("lang_pred")
    return predictions.select("doc_id", held_out, lang_pred, "score", "rejected")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicate passages of 13+ words, and hash the remaining text."""
    kept_sha256 = F.sha2(F.trim(squeeze_blanks(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    deduplicated = remove_repeated_passages(read_input(spark, data_dir), min_words=13)
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_sha256)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    return evaluate_quality(read_input(spark, data_dir)).selectExpr(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "arrays_overlap(failed_rules, array('length', 'repeat_ratio')) AS base_failed",
        *("kept", "failed_rules"),
    )


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML, dropping any that are a prefix of a longer conversation."""
    return render_conversations(read_input(spark, data_dir, "conversations"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints (3-word shingles) are within Hamming distance 2."""
    return find_near_duplicates(
        read_input(spark, data_dir), shingle_words=3, max_distance=2
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the training sequences, with its checksum."""
    packing = pack_training_sequences(read_input(spark, data_dir), tokenizer_dir)
    return packing.pieces(F.crc32("ids").alias("ids_crc32"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization."""
    return find_exact_duplicates(read_input(spark, data_dir))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page, using a wrapper learned per host."""
    extracted = extract_main_text(read_input(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("bigint"))


def token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the alignment links."""
    filenames = TOKENIZER_FILE, SECOND_TOKENIZER_FILE
    paths = [_tokenizer_path(filename, tokenizer_dir) for filename in filenames]
    alignment = align_tokens(read_input(spark, data_dir), *paths)
    return count_links(alignment, {"groups_sha256 string": group_digests}).documents()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 64-dimensional embeddings to eight clusters with ten iterations of integer k-means."""
    vectors = quantise(
        read_input(spark, data_dir, "embeddings"), dimensions=64, scale=1_024
    )
    assignments, clusters = cluster_vectors(
        vectors, select_initial_centroids(vectors, 8, seed=3), rounds=10
    )
    inertia_expr = (
        "IF(every(inertia IS NOT NULL) OVER (), try_sum(inertia) OVER (), NULL) inertia"
    )
    digest_expr = (
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) centroid_sha256"
    )
    cluster_stats = clusters.selectExpr(
        "cluster", "inertia cluster_inertia", inertia_expr, digest_expr
    )
    joined = assignments.join(F.broadcast(cluster_stats), "cluster")
    return joined.select(*assignments.columns, *cluster_stats.columns[1:])


def web_archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC ``archives``, with revisit records for duplicates, and read them back."""
    archive_dir = JobOutput(spark, "web_archive_round_trip", output_dir).path(
        "archives"
    )
    archive_pages(
        read_input(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    return list_archived_pages(spark, archive_dir)


def restored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the WARC archives under `data_dir` as a table of pages, resolving all revisit records."""
    return restore_pages(spark, data_dir)


JOBS = (
    web_archive_round_trip,
    restored_pages,
    page_main_texts,
    language_predictions,
    quality_verdicts,
    language_model_scores,
    exact_duplicate_groups,
    near_duplicate_groups,
    repeated_passage_removal,
    chat_training_texts,
    source_mix,
    packed_pieces,
    token_alignments,
    embedding_clusters,
)
