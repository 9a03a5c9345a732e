"""Transfer per-token values, such as a teacher model's loss, to another tokenizer's tokens."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import column
from millrace.llm.alignment.groups import BATCH_BYTES, AlignedBatch, Aligner
from millrace.llm.arrow import broadcast_object, map_text_batches
from millrace.llm.words import lengths_to_offsets

_TRANSFER_SCHEMA = "doc_id bigint, b_ids array<int>, b_values array<double>"


def _transfer_batch_values(
    aligner: Aligner, aligned: AlignedBatch, a_values: np.ndarray, additive: bool
) -> np.ndarray:
    """Map a batch's flattened A token values onto its B tokens, weighted by byte overlap."""
    link_counts = aligned.links.value_lengths().to_numpy()
    a_idx, b_idx = (
        np.repeat(ids.offsets.to_numpy()[:-1], link_counts) + positions.to_numpy()
        for ids, positions in zip(aligned[:2], aligned.links.values.flatten())
    )
    a_ends, b_ends = (
        lengths_to_offsets(
            pc.binary_length(vocab.spellings).to_numpy().take(ids.values)
        )
        for vocab, ids in zip((aligner.a, aligner.b), aligned[:2])
    )
    overlaps = np.minimum(a_ends[a_idx + 1], b_ends[b_idx + 1]) - np.maximum(
        a_ends[a_idx], b_ends[b_idx]
    )
    weights = overlaps / (
        np.diff(a_ends)[a_idx] if additive else np.diff(b_ends)[b_idx]
    )
    return np.bincount(b_idx, a_values[a_idx] * weights, len(b_ends) - 1).astype(
        np.float64
    )


def transfer_values(
    docs: DataFrame, values_col: str, a_path: str, b_path: str, additive: bool = True
) -> DataFrame:
    """Convert the array `values_col` from one value per A token of ``text`` to one per B token.

    Returns ``doc_id``, ``b_ids`` and ``b_values``, in one pass without a shuffle. An `additive`
    value, such as a log probability, is split among the linked tokens in proportion to their byte
    overlap, which preserves each group's sum. Otherwise, as for a weight or a mask, each B token
    gets the mean value over its bytes.

    Texts of any length are tokenized as in `align_tokens`. An array that is null or whose length
    differs from the number of A tokens yields null, and a null or NaN element makes the linked
    values null. Rows are processed independently, so ids may be null or duplicated. Other columns
    are ignored, and empty input yields empty output.
    """
    aligner_bc = broadcast_object(docs.sparkSession, Aligner.from_files(a_path, b_path))

    def process_batch(
        doc_ids: pa.Array, texts: pa.Array, a_lists: pa.ListArray
    ) -> Sequence:
        aligned = aligner_bc.value.align(texts)
        token_counts = aligned.a_ids.value_lengths().to_numpy()
        length_matches = (
            a_lists.value_lengths().fill_null(-1).to_numpy() == token_counts
        )
        a_values = np.zeros(token_counts.sum())
        a_values[np.repeat(length_matches, token_counts)] = (
            a_lists.filter(length_matches).flatten().to_numpy(zero_copy_only=False)
        )
        b_values = pa.array(
            _transfer_batch_values(aligner_bc.value, aligned, a_values, additive),
            from_pandas=True,
        )
        b_lists = pa.ListArray.from_arrays(
            aligned.b_ids.offsets, b_values, mask=pa.array(~length_matches)
        )
        return doc_ids, aligned.b_ids, b_lists

    doc_cols = F.expr("bigint(doc_id) doc_id"), F.expr(
        "try_validate_utf8(string(text)) text"
    )
    input_df = docs.select(
        *doc_cols, column(values_col).cast("array<double>").alias("given")
    )
    return map_text_batches(input_df, process_batch, _TRANSFER_SCHEMA, BATCH_BYTES)
