"""Best-fit decreasing bin packing of tokenised documents into training sequences.

A document is split only if it exceeds the sequence length (Ding et al., 2024).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import map_text_batches
from millrace.llm.tokenizing import Encoder
from millrace.llm.words import (
    segment_positions,
    from_bytes,
    lengths_to_offsets,
    to_bytes,
)
from millrace.operators.ranking import add_row_numbers
from millrace.sources.workspace import materialize

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

# Larger batches have a lower proportion of distinct words to tokenise.
_BATCH_BYTES = 16 * 2**20


class OpenWindows:
    """A segment tree of partially filled windows, indexed by free space.

    Each node stores the maximum free space in its subtree, so one descent finds the best fit.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._largest[node] = self._largest[2 * node + 1] or self._largest[2 * node]

    def add(self, window: int, free_space: int) -> None:
        if free_space:
            self._with_room.setdefault(free_space, []).append(window)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit window for `length` with its free space, or return None if none fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._leaves
        window = self._with_room[free_space].pop()
        self._update(free_space)
        return window, free_space


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's window and offset. Lengths must be between 1 and `capacity`."""
    placements = np.empty((len(lengths), 2), np.int64)
    open_windows, n_windows = OpenWindows(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        window, free_space = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        placements[piece] = window, capacity - free_space
        open_windows.add(window, free_space - length)
    return placements


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = to_bytes(packed)
    return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))


@dataclass(frozen=True)
class PackingResult:
    """Materialised document pieces (`stored`) and their placements in sequences (`places`)."""

    stored: DataFrame
    places: DataFrame
    window: int

    def pieces(self, content: Column | str = "ids") -> DataFrame:
        """Return each piece with its placement.

        The columns are ``doc_id``, ``start``, ``length``, `content`, ``doc_tokens``,
        ``sequence_id`` and ``offset``. ``ids`` holds little-endian 32-bit token ids. A `content`
        expression derived from it, such as a checksum, is evaluated before the shuffle.
        """
        projected = self.stored.select(
            "piece", "doc_id", "start", "length", content, "doc_tokens"
        )
        return projected.join(self.places.hint("merge"), "piece").drop("piece")

    def sequences(self, pad_id: int = 0) -> DataFrame:
        """Return ``sequence_id``, ``ids``, and the pieces' ``doc_ids`` and ``lengths`` in order.

        Sequences are padded to the window size, unless their length is a power of two.
        """
        sorted_parts = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
        )
        grouped = self.pieces().groupBy("sequence_id").agg(sorted_parts.alias("parts"))
        packed_ids = F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        unpacked = grouped.withColumn(
            "ids", F.arrow_udf(_unpack_token_ids, "array<int>")(packed_ids)
        )
        pad_length = f"IF(bit_count(size(ids)) = 1, 0, {self.window} - size(ids))"
        return unpacked.selectExpr(
            "sequence_id",
            f"concat(ids, array_repeat({pad_id}, {pad_length})) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )


def _chunk_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, window: int
) -> DataFrame:
    """Tokenise each document and split it into window-sized pieces plus any remainder."""

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> list:
        encoded = encoder.encode(texts)
        token_ids = np.insert(
            np.asarray(encoded.values, "<u4"), encoded.offsets[1:], end_id
        )
        doc_lengths = np.diff(encoded.offsets).astype(np.int64) + 1
        n_pieces = -(-doc_lengths // window)
        doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
        starts = segment_positions(n_pieces) * window
        lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
        packed_ids = from_bytes(token_ids, lengths_to_offsets(lengths))
        return [
            doc_ids.take(doc_indices),
            starts,
            lengths,
            doc_lengths[doc_indices],
            packed_ids,
        ]

    texts = docs.selectExpr("bigint(doc_id) doc_id", "string(text) text")
    return map_text_batches(texts, chunk_batch, _PIECE_SCHEMA, _BATCH_BYTES)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2_048,
    pieces_per_group: int = 20_000,
) -> PackingResult:
    """Tokenise each full ``text``, append `end_id`, and pack the pieces into windows.

    Pieces are assigned round-robin in hash order to groups of at most `pieces_per_group`, which are
    packed in parallel using only the lengths. The result is independent of input partitioning.

    A null or empty text yields only `end_id`. Duplicate rows are packed separately, and null ids
    are preserved. Pieces of equal length are placed in hash order. Each text is tokenised by a
    single task, in time and memory linear in its length, and is split before leaving that task.
    Other columns are ignored. Empty input gives empty output.
    """
    if min(window, pieces_per_group) < 1:
        raise ValueError("window and pieces_per_group must be at least 1")
    pieces = _chunk_documents(docs, Encoder.from_file(tokenizer_file), end_id, window)
    hashed = pieces.withColumn("rank", F.xxhash64("doc_id", "start", "ids"))
    stored = materialize(hashed.withColumn("piece", F.monotonically_increasing_id()))
    numbered = add_row_numbers(
        stored.select("rank", "piece", "length"), ["rank", "piece"], "turn"
    )
    n_groups = math.ceil(numbered.count / pieces_per_group) or 1

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("turn")
        windows, offsets = best_fit_decreasing(group["length"].to_numpy(), window).T
        sequence_ids = windows * n_groups + group["group"][0].as_py()
        return pa.table(
            {"piece": group["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    grouped = numbered.rows.selectExpr(
        f"turn % {n_groups} AS group", "turn", "piece", "length"
    )
    schema = "piece bigint, sequence_id bigint, offset bigint"
    return PackingResult(
        stored, grouped.groupBy("group").applyInArrow(pack_group, schema), window
    )
