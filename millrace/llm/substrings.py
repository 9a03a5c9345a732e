"""Substring deduplication: remove passages found in earlier documents, using fixed-block anchors.

When a document is split into consecutive blocks of ``b`` words (the anchors), any passage of
``2b - 1`` words contains a complete anchor. It is therefore enough to index the anchors and probe
the index with every sliding window of ``b`` words. Each hit is then extended left and right, in
every combination that reaches the minimum repeat length. A single anchor can match a third of the
corpus, so hits are never joined to anchors pairwise. Instead, both are extended and the extensions
are grouped by a 128-bit digest of their words. Extensions that are consecutive in both documents
are chained into maximal repeats.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.blocks import Block, Corpus, KeyedAggregation
from millrace.llm.words import (
    HASH_MULTIPLIER,
    Words,
    segment_positions,
    filter_words,
    lengths_to_offsets,
)

_NO_DOC_ID = np.iinfo(np.int64).max

_REPEAT_FIELDS = ("start", "length", "source_id", "source_start")
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    f"repeats array<struct<{', '.join(f'{name} bigint' for name in _REPEAT_FIELDS)}>>"
)


def _min_by_group(values: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    minimums = np.full(n_groups, _NO_DOC_ID)
    np.minimum.at(minimums, groups, np.array(values, np.int64))
    return minimums


def _build_block_index(
    pairs: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return each key's smallest anchor doc id and number of probing documents, capped at 2."""
    anchor_ids, probe_ids = (_min_by_group(ids, groups, n_groups) for ids in pairs.T)
    has_multiple_docs = (
        np.bincount(groups[pairs[:, 1] != probe_ids.take(groups)], minlength=n_groups)
        > 0
    )
    return np.column_stack([anchor_ids, 1 + has_multiple_docs])


def _merge_indexes(pairs: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    probe_counts = np.minimum(np.bincount(groups, pairs[:, 1], n_groups), 2).astype(
        np.int64
    )
    return np.column_stack([_min_by_group(pairs[:, 0], groups, n_groups), probe_counts])


def _first_occurrence(
    pairs: np.ndarray, groups: np.ndarray, n_groups: int
) -> np.ndarray:
    """Return each passage's smallest doc id and its first position in that document."""
    first_doc_ids = _min_by_group(pairs[:, 0], groups, n_groups)
    in_first_doc = pairs[:, 0] == first_doc_ids[groups]
    return np.column_stack(
        [
            first_doc_ids,
            _min_by_group(pairs[in_first_doc, 1], groups[in_first_doc], n_groups),
        ]
    )


def _merge_maximal_chains(
    row_indices: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    sources: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping chains of one copied passage, and drop nested chains.

    A chain is split wherever an even earlier document contains part of the copied passage.
    """
    alignments = np.column_stack([row_indices, sources[:, 0], starts - sources[:, 1]])
    order = np.lexsort([starts, *alignments.T[::-1]])
    alignments = alignments[order]
    starts = starts[order]
    sources = sources[order]
    ends = starts + lengths[order]
    is_chain_start = np.ones(len(starts), bool)
    is_chain_start[1:] = np.diff(alignments, axis=0).any(axis=1) | (
        starts[1:] > ends[:-1]
    )
    starts = starts[is_chain_start]
    ends = ends[np.roll(is_chain_start, -1)]
    sources = sources[is_chain_start]

    order = np.argsort(starts)
    order = order[np.diff(np.maximum.accumulate(ends[order]), prepend=0) > 0]
    return starts[order], (ends - starts)[order], sources[order]


_ANCHOR_AGGREGATION = KeyedAggregation(
    "anchors", np.dtype("<u8"), np.dtype(("<i8", 2)), _merge_indexes, _build_block_index
)
_EXTENSION_AGGREGATION = KeyedAggregation(
    "extensions", np.dtype("S16"), np.dtype(("<i8", 2)), _first_occurrence
)


@dataclass(frozen=True)
class _Text:
    """A block's words, each with its doc id, position and remaining word count in the document."""

    block: Block
    min_words: int
    words: Words
    doc_id: np.ndarray
    position: np.ndarray
    left: np.ndarray

    @classmethod
    def of(cls, block: Block, min_words: int) -> "_Text":
        words = Words.of(block.texts)
        doc_id = np.repeat(block.doc_ids.fill_null(_NO_DOC_ID).to_numpy(), words.counts)
        position = segment_positions(words.counts)
        remaining_words = np.repeat(words.counts, words.counts) - position
        return cls(block, min_words, words, doc_id, position, remaining_words)

    @property
    def anchor_words(self) -> int:
        return (self.min_words + 1) // 2

    def _windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, hash and anchor flag of every anchor-length sliding window."""
        word_hashes = np.pad(self.words.hashes(), (0, self.anchor_words))
        rolling_hashes = np.zeros(len(self.left), np.uint64)
        for offset in range(self.anchor_words):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += word_hashes[offset : offset + len(rolling_hashes)]
        starts = np.flatnonzero(self.left >= self.anchor_words)
        return (
            starts,
            rolling_hashes[starts],
            self.position[starts] % self.anchor_words == 0,
        )

    def probes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a probe for every window. Windows that are anchors are also indexed."""
        starts, keys, is_anchor = self._windows()
        probe_ids = self.doc_id[starts]
        return keys, np.column_stack(
            [np.where(is_anchor, probe_ids, _NO_DOC_ID), probe_ids]
        )

    def _around(self, window_starts: np.ndarray) -> np.ndarray:
        """Mark the start of every `min_words`-word passage that contains one of the windows."""
        is_passage_start = np.zeros(len(self.left), bool)
        for offset in range(self.min_words - self.anchor_words + 1):
            is_passage_start[
                window_starts[self.position[window_starts] >= offset] - offset
            ] = True
        return is_passage_start & (self.left >= self.min_words)

    def _extend(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extend matched probes and anchors, returning start indices, digests and anchor flags."""
        window_starts, keys, is_anchor = self._windows()
        anchor_ids, probe_counts = _ANCHOR_AGGREGATION.look_up(self.block, keys).T
        extends_probe = self._around(
            window_starts[anchor_ids < self.doc_id[window_starts]]
        )
        extends_anchor = self._around(window_starts[is_anchor & (probe_counts > 1)])
        starts = np.flatnonzero(extends_probe | extends_anchor)
        passages = self.words.passages(starts, starts + self.min_words)
        digests = np.fromiter(map(xxhash.xxh3_128_digest, passages), "S16", len(starts))
        return starts, digests, extends_anchor[starts]

    def extensions(self) -> tuple[np.ndarray, np.ndarray]:
        starts, digests, extends_anchor = self._extend()
        locations = np.column_stack([self.doc_id[starts], self.position[starts]])
        return digests, np.where(extends_anchor[:, None], locations, _NO_DOC_ID)

    def _repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chain matched extensions and return each repeat's start index, length and source."""
        starts, digests, _ = self._extend()
        sources = _EXTENSION_AGGREGATION.look_up(self.block, digests)
        is_matched = sources[:, 0] < self.doc_id[starts]
        starts = starts[is_matched]
        sources = sources[is_matched]
        deltas = np.diff(np.column_stack([starts, sources]), axis=0, prepend=-2)
        chain_heads = np.flatnonzero(
            (deltas != (1, 0, 1)).any(axis=1) | (self.position[starts] == 0)
        )
        lengths = np.diff(chain_heads, append=len(starts)) + self.min_words - 1
        row_indices = np.searchsorted(self.words.bounds, starts[chain_heads], "right")
        return _merge_maximal_chains(
            row_indices, starts[chain_heads], lengths, sources[chain_heads]
        )

    def without_repeats(self) -> list:
        starts, lengths, sources = self._repeats()
        size = len(self.left) + 1
        bounds = self.words.bounds
        coverage_deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + lengths, minlength=size
        )
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0
        fields = [self.position[starts], lengths, *sources.T]
        repeats = pa.StructArray.from_arrays(fields, _REPEAT_FIELDS)
        return [
            self.block.doc_ids,
            filter_words(self.block.texts, ~is_removed),
            self.words.counts,
            np.diff(lengths_to_offsets(is_removed)[bounds]),
            pa.ListArray.from_arrays(np.searchsorted(starts, bounds), repeats),
        ]


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove passages of at least `min_words` words that occur in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the remaining ``text`` (whitespace preserved),
    ``n_words``, ``n_removed`` and ``repeats``. Each repeat has a ``start`` and ``length`` in words,
    and the ``source_id`` and ``source_start`` of its first occurrence. Repeats may overlap but are
    never nested. A copied passage is reported as one repeat, unless an even earlier document
    contains ``2 * min_words - 1`` or more words of its middle, or one of its ends. That span is
    then attributed to the earlier document.

    Passages are matched against the original input, not the deduplicated output. Repeats within a
    text or between rows with the same id are not removed. Null ids sort last, and null text is
    treated as empty. Each text, however long, is processed by a single task, using about twenty
    times its size in memory. Other columns are ignored, and empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    corpus = Corpus.of(docs.select("doc_id", "text", F.lit(0).alias("part")))
    parse_block = partial(_Text.of, min_words=min_words)
    hits = corpus.tally(_ANCHOR_AGGREGATION, lambda block: parse_block(block).probes())
    matches = corpus.tally(
        _EXTENSION_AGGREGATION, lambda block: parse_block(block).extensions(), [hits]
    )
    return corpus.map(
        lambda block: parse_block(block).without_repeats(),
        _RESULT_SCHEMA,
        [hits, matches],
    )
