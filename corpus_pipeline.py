"""Turn raw documents into training sequences: filter, exact and near deduplication, mix and pack.

Every stage takes a session, the previous stage's output, and the input directory. All but the last
preserve the document schema. Each processes full texts of any length, passes extra columns through
regardless of their names, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.exact import drop_exact_duplicates
from millrace.llm.jobs import read_input, build_training_mix, pack_training_sequences
from millrace.llm.quality import drop_low_quality
from millrace.llm.simhash import drop_near_duplicates
from millrace.sources.workspace import materialize_step, release


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    There is no maximum length and thresholds are inclusive. Duplicate rows are either all kept or
    all dropped.
    """
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ at most in whitespace, keeping the row with the smallest id.

    Null text is treated as empty and null ids sort last. Ties are broken by hash, so exactly one
    row is kept.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of SimHash near-duplicates.

    Texts without words form a single cluster and null ids sort last. Ties are broken by hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents so that each source gets its target share of words.

    A document sampled twice yields two rows with the same id. Documents without words are dropped,
    a null source counts as its own source, and duplicate rows are treated as separate documents.
    """
    mixed_df = build_training_mix(docs).documents()
    if "n_chars" not in docs.columns:
        return mixed_df
    return mixed_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its sequence position, token ids and their checksum.

    Null or empty text yields only the EOS id, long texts fill whole sequences first, and duplicate
    rows are each packed. Chunks of equal length are ordered by hash. Extra columns are dropped.
    """
    return (
        pack_training_sequences(docs).pieces().withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet.

    A stage's tables are released as soon as the next stage has written its output. The result is
    empty if every document is filtered out.
    """
    docs = read_input(spark, sf_dir)
    for _, stage in STAGES:
        docs, previous_docs = materialize_step(stage, spark, docs, sf_dir), docs
        release(previous_docs)
    return docs
