"""Vectorised word tokenisation with NumPy. Words are delimited by ASCII whitespace."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_CHAR = r"[^\x20\x09-\x0D]"
WHITESPACE_CHAR = r"[\x20\x09-\x0D]"

# Sized so that the working arrays for one slice fit in the CPU cache.
SLICE_BYTES = 2**20

# An odd hash multiplier, followed by the two multipliers of the SplitMix64 finaliser.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SPACE = 0x20
_PASSAGE_BATCH_SIZE = 2**16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a uint64 bijection with full avalanche."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(length)`` for each segment length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a batch into slices of whole texts of about `target_bytes`, to bound memory use."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    total = ends[-1] if len(ends) else 0
    bounds = np.searchsorted(
        ends, np.linspace(0, total, math.ceil(total / target_bytes) + 1), "right"
    )
    return [slice(*pair) for pair in pairwise(np.unique(bounds).tolist())]


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of the items between consecutive offsets."""
    item_bytes = items.itemsize * math.prod(items.shape[1:])
    buffers = [offsets.astype(np.int64) * item_bytes, items.reshape(-1).view(np.uint8)]
    dtype, count = pa.large_binary(), len(offsets) - 1
    return pa.Array.from_buffers(
        dtype, count, [None, *map(pa.py_buffer, buffers)]
    ).cast(pa.binary())


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))


def filter_words(texts: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Remove the words where `keep_mask` is false, along with their trailing whitespace."""
    data, offsets = to_bytes(texts)
    is_space = _is_whitespace(data)
    text_starts = offsets[offsets < len(data)]
    is_start = ~is_space & np.roll(is_space, 1)
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    segment_mask = is_space[starts]
    segment_mask[~segment_mask] = keep_mask
    lengths = np.diff(starts, append=len(data))
    new_offsets = lengths_to_offsets(lengths * segment_mask)[
        np.searchsorted(starts, offsets)
    ]
    return from_bytes(data[np.repeat(segment_mask, lengths)], new_offsets).cast(
        pa.string()
    )


@dataclass(frozen=True)
class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    In `data`, each word is followed by one space. Word ``i`` starts at byte ``starts[i]``, and text
    ``j`` at word ``bounds[j]``. Both arrays include a final end offset.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Tokenise texts, treating nulls as empty. `lower` lowercases ASCII letters only."""
        data, offsets = to_bytes(pc.ascii_lower(texts) if lower else texts)
        data = np.insert(data, offsets[1:], _SPACE)
        is_space = _is_whitespace(data)
        is_word_end = is_space & ~np.roll(is_space, 1)
        bounds = np.searchsorted(
            np.flatnonzero(is_word_end), offsets + np.arange(len(offsets))
        )
        keep_mask = is_word_end | ~is_space
        data = data[keep_mask]
        ends = np.flatnonzero(is_word_end[keep_mask])
        data[ends] = _SPACE
        return cls(data.tobytes(), np.concatenate([[0], ends + 1]), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def passages(self, start: np.ndarray, stop: np.ndarray) -> Iterator[bytes]:
        """Yield the words in each ``[start, stop)`` range, joined by single spaces."""
        for offset in range(0, len(start), _PASSAGE_BATCH_SIZE):
            batch = slice(offset, offset + _PASSAGE_BATCH_SIZE)
            byte_starts, byte_ends = (
                self.starts[start[batch]],
                self.starts[stop[batch]] - 1,
            )
            yield from [
                self.data[b:e] for b, e in zip(byte_starts.tolist(), byte_ends.tolist())
            ]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Short words use a vectorised path of two uint64 reads."""
        uint64_view = np.ndarray(
            len(self.data) + 8, "<u8", self.data + bytes(16), strides=(1,)
        )
        masks = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
        starts = self.starts[:-1]
        lengths = np.diff(self.starts)
        hashes = mix64(uint64_view[starts] & masks[np.minimum(lengths, 8)])
        over_8_idx = np.flatnonzero(lengths > 8)
        tails = (
            uint64_view[starts[over_8_idx] + 8]
            & masks[np.minimum(lengths[over_8_idx] - 8, 8)]
        )
        hashes[over_8_idx] = mix64(hashes[over_8_idx] ^ tails)
        over_16_idx = np.flatnonzero(lengths > 16)
        digests = map(
            xxhash.xxh3_64_intdigest, self.passages(over_16_idx, over_16_idx + 1)
        )
        hashes[over_16_idx] = np.fromiter(digests, np.uint64, len(over_16_idx))
        return hashes
