"""Near-duplicate detection using SimHash fingerprints and Hamming distance."""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import map_text_batches
from millrace.llm.components import connected_components
from millrace.llm.hamming import CODE_BITS, find_neighbour_edges
from millrace.llm.survivors import (
    skew_safe_left_join,
    mark_survivors,
    identity,
    filter_survivors,
    materialise_with_row_no,
)
from millrace.llm.words import Words, segment_positions, lengths_to_offsets
from millrace.sources.workspace import materialize

# Matches the seed of Spark's xxhash64, so shingle hashes can be verified in SQL.
SEED = 42


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return each text's int64 SimHash: the bits set in more than half of its shingle hashes."""
    words = Words.of(texts, lower=True)
    shingle_widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(shingle_widths > 0, words.counts - shingle_widths + 1, 0)
    starts = np.repeat(words.bounds[:-1], shingle_counts) + segment_positions(
        shingle_counts
    )
    shingles = words.passages(
        starts, starts + np.repeat(shingle_widths, shingle_counts)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(starts)
    )

    hash_bytes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    has_words = shingle_counts > 0
    offsets = lengths_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(len(texts), np.int64)
    for bit in range(CODE_BITS):
        bit_counts = np.add.reduceat(
            hash_bytes[bit // 8] >> bit % 8 & 1, offsets[has_words], dtype=np.uint32
        )
        fingerprints[has_words] |= (bit_counts > shingle_counts[has_words] // 2).astype(
            np.int64
        ) << bit
    return fingerprints


def _mark_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    texts_df = docs.select(identity(), F.col("text").cast("string"))
    schema = (
        f"identity {texts_df.schema['identity'].dataType.simpleString()}, code bigint"
    )
    fingerprints_df = materialise_with_row_no(
        map_text_batches(
            texts_df,
            lambda ids, texts: [ids, compute_fingerprints(texts, shingle_words)],
            schema,
        )
    )
    # Exact duplicates share a fingerprint, so they collapse into a single graph node.
    nodes_df = materialize(fingerprints_df.select("code").distinct())
    components_df = connected_components(
        find_neighbour_edges(nodes_df, max_distance), n_nodes=nodes_df.count()
    )
    joined_df = skew_safe_left_join(
        fingerprints_df, components_df.withColumnRenamed("node", "code"), "code"
    )
    return mark_survivors(
        joined_df.withColumn("root", F.coalesce("root", "code")), "root"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group rows into connected components, linking fingerprints within `max_distance` bits.

    Shingles are n-grams of `shingle_words` words, with A-Z lowercased and repeats included. A
    shorter text forms a single shingle. Returns one row per input row with ``doc_id``,
    ``fingerprint`` (hexadecimal), ``component_id`` (the group's smallest id), ``group_size`` and
    ``kept``.

    A text that is null or has no words gets fingerprint zero and is linked like any other. Exactly
    one row per group is kept, even if the smallest id is duplicated. Null ids sort last. Each text,
    however long, is fingerprinted by a single task in time and memory linear in its length. Other
    columns are ignored, and empty input produces empty output.
    """
    return _mark_duplicates(docs, shingle_words, max_distance).selectExpr(
        "identity.doc_id",
        "lpad(lower(hex(code)), 16, '0') AS fingerprint",
        "keep_id AS component_id",
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as kept, with all their columns."""
    return filter_survivors(docs, _mark_duplicates(docs, shingle_words, max_distance))
