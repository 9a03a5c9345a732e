"""Split two tokenizations of a text into groups covering the same bytes, and link their tokens.

For each tokenization, a dictionary maps each token's end byte offset to its index. The sorted
offsets common to both split the two id lists into groups, and each group is expanded into links.

Both tokenizers have a token boundary after every word, so a text's alignment is the concatenation
of its words' alignments. Each distinct word is therefore aligned only once per batch.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millrace.llm.alignment.vocabularies import (
    Vocabulary,
    load_vocabulary,
    decodes_to_texts,
)
from millrace.llm.arrow import broadcast_object, map_text_batches
from millrace.llm.words import from_bytes, lengths_to_offsets, to_bytes

# Larger batches deduplicate more words, but use about 40 times their text size in memory.
BATCH_BYTES = 4 * 2**20

_ALIGNMENT_SCHEMA = (
    "doc_id bigint, a_ids array<int>, b_ids array<int>, "
    "groups array<struct<a_ids array<int>, b_ids array<int>>>, links array<struct<a int, b int>>"
)

# Step codes indicating which sides advance to their next token between consecutive links.
_BOTH, _ONLY_A, _ONLY_B = np.arange(3, dtype=np.int8)


class AlignedBatch(NamedTuple):
    """Both token id lists, their groups, and the token positions of each link, per text."""

    a_ids: pa.ListArray
    b_ids: pa.ListArray
    groups: pa.ListArray
    links: pa.ListArray


def find_common_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices, in each of the two arrays, of the byte offsets common to both."""
    a_index, b_index = (dict(zip(ends.tolist(), count())) for ends in (a_ends, b_ends))
    common = sorted(a_index.keys() & b_index.keys())
    return tuple(
        np.fromiter(map(index.get, common), np.int32) for index in (a_index, b_index)
    )


def _compute_link_steps(
    ends: Sequence[np.ndarray], boundaries: Sequence[np.ndarray]
) -> np.ndarray:
    """Expand each group into link steps.

    The first step links the group's first tokens, and each token boundary inside the group advances
    one side. A group of m and n tokens thus takes m + n - 1 steps instead of m * n comparisons.
    """
    starts = [ends[0][boundaries[0][:-1]], *map(np.delete, ends, boundaries)]
    steps = np.repeat([_BOTH, _ONLY_A, _ONLY_B], list(map(len, starts)))
    return steps[np.argsort(np.concatenate(starts), kind="stable")]


def _find_word_starts(
    data: np.ndarray, offsets: np.ndarray, delimiters: list[int]
) -> np.ndarray:
    """Return the byte offset of each word start, followed by the end offset of the data.

    A word starts at the beginning of a text, or at a delimiter that follows a visible character.
    In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    """
    is_visible = data > 0x20
    is_visible[1:] &= data[:-1] != 0xC2
    is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = np.isin(np.arange(256), delimiters)[data[1:]] & is_visible[:-1]
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _link_token_positions(
    steps: pa.ListArray, other_side_step: int, ids: pa.ListArray
) -> np.ndarray:
    """Return each link's token position within its text, for the side given by `ids`."""
    tokens_consumed = np.cumsum(
        steps.values.to_numpy() != other_side_step, dtype=np.int32
    )
    return tokens_consumed - np.repeat(
        ids.offsets.to_numpy()[:-1] + 1, steps.value_lengths()
    )


@dataclass(frozen=True)
class Aligner:
    """A pair of tokenizers, serialized with the job so that executors do not need their files."""

    a: Vocabulary
    b: Vocabulary

    @classmethod
    def from_files(cls, a_path: str, b_path: str) -> "Aligner":
        return cls(load_vocabulary(a_path), load_vocabulary(b_path))

    def _of_words(self, words: pa.Array) -> tuple[np.ndarray, list[pa.ListArray]]:
        """Align individual words.

        Returns a mask of the words that round-trip through both tokenizers, and the token ids,
        group sizes and link steps of those words.
        """
        vocabs = self.a, self.b
        ids = [vocab.encode(words) for vocab in vocabs]
        is_valid = decodes_to_texts(self.a, ids[0], words) & decodes_to_texts(
            self.b, ids[1], words
        )
        ids = [side_ids.filter(is_valid) for side_ids in ids]
        token_lengths = [
            pc.binary_length(vocab.spellings).to_numpy() for vocab in vocabs
        ]
        ends = [
            lengths_to_offsets(lengths.take(side_ids.values))
            for lengths, side_ids in zip(token_lengths, ids)
        ]
        boundaries = find_common_boundaries(*ends)
        group_offsets = np.searchsorted(boundaries[0], ids[0].offsets)
        sizes = [
            pa.ListArray.from_arrays(group_offsets, np.diff(indices))
            for indices in boundaries
        ]
        link_offsets = np.add(ids[0].offsets, ids[1].offsets) - group_offsets
        return is_valid, [
            *ids,
            *sizes,
            pa.ListArray.from_arrays(
                link_offsets, _compute_link_steps(ends, boundaries)
            ),
        ]

    def align(self, texts: pa.Array) -> AlignedBatch:
        """Align each text after prepending a space.

        Texts that are null, empty or do not round-trip through both tokenizers get no tokens.
        """
        data, offsets = to_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], 0x20)
        offsets = offsets + lengths_to_offsets(non_empty)
        word_starts = _find_word_starts(
            data, offsets, list(set(self.a.breaks) & set(self.b.breaks))
        )
        words = from_bytes(data, word_starts).dictionary_encode()
        is_valid_word, word_alignments = self._of_words(
            words.dictionary.cast(pa.string())
        )

        word_ids, text_bounds = words.indices.to_numpy(), np.searchsorted(
            word_starts, offsets
        )
        is_valid_text = (
            np.diff(lengths_to_offsets(~is_valid_word[word_ids])[text_bounds]) == 0
        )
        take_indices = lengths_to_offsets(is_valid_word)[
            word_ids[np.repeat(is_valid_text, np.diff(text_bounds))]
        ]
        text_bounds = lengths_to_offsets(np.diff(text_bounds) * is_valid_text)
        a_ids, b_ids, a_sizes, b_sizes, steps = (
            pa.ListArray.from_arrays(
                per_word.offsets.take(text_bounds), per_word.values
            )
            for per_word in (array.take(take_indices) for array in word_alignments)
        )

        grouped_ids = [
            pa.ListArray.from_arrays(
                lengths_to_offsets(sizes.values.to_numpy()), ids.values
            )
            for sizes, ids in ((a_sizes, a_ids), (b_sizes, b_ids))
        ]
        groups = pa.StructArray.from_arrays(grouped_ids, ["a_ids", "b_ids"])
        positions = _link_token_positions(steps, _ONLY_B, a_ids), _link_token_positions(
            steps, _ONLY_A, b_ids
        )
        links = pa.StructArray.from_arrays(positions, ["a", "b"])
        nested = map(
            pa.ListArray.from_arrays, (a_sizes.offsets, steps.offsets), (groups, links)
        )
        return AlignedBatch(a_ids, b_ids, *nested)


@dataclass(frozen=True)
class Alignment:
    """A lazy token alignment of a DataFrame, recomputed on each use in one shuffle-free pass."""

    texts: DataFrame
    aligner: Aligner

    def map(
        self, func: Callable[[pa.Array, AlignedBatch], Sequence], output_ddl: str
    ) -> DataFrame:
        """Apply `func` to each batch's document ids and alignments, in the task that aligns them.

        Alignments are ten times the size of their texts, so summarizing here saves a lot of copying.
        """
        aligner_bc = broadcast_object(self.texts.sparkSession, self.aligner)

        def process_batch(doc_ids: pa.Array, texts: pa.Array) -> Sequence:
            return func(doc_ids, aligner_bc.value.align(texts))

        return map_text_batches(self.texts, process_batch, output_ddl, BATCH_BYTES)

    def rows(self) -> DataFrame:
        """Return ``doc_id``, ``a_ids``, ``b_ids``, ``groups`` and ``links`` for each input row.

        A link holds the 0-based positions ``a`` and ``b`` of two tokens whose byte ranges overlap.
        """
        return self.map(lambda doc_ids, aligned: [doc_ids, *aligned], _ALIGNMENT_SCHEMA)


def align_tokens(docs: DataFrame, a_path: str, b_path: str) -> Alignment:
    """Tokenize each full ``text``, prefixed with a space, with two tokenizers and align the tokens.

    Special token strings are treated as plain text. A text gets no tokens if it is null, empty or
    invalid UTF-8, or if either tokenization does not decode back to its bytes. Even a very long
    text is aligned by a single task, in linear time and about 40 times its size in memory. Rows are
    aligned independently, so ids may be null or duplicated and no tie-breaking is needed. Other
    columns are ignored, and empty input yields empty output.
    """
    texts_df = docs.selectExpr(
        "bigint(doc_id) doc_id", "try_validate_utf8(string(text)) text"
    )
    return Alignment(texts_df, Aligner.from_files(a_path, b_path))


def group_digests(aligned: AlignedBatch) -> list[str]:
    """Return the SHA-256 of each text's groups, serialized as ``a1,a2|b1;a3|b2,b3``.

    Texts without tokens get an empty string.
    """
    a_groups, b_groups = aligned.groups.values.flatten()
    a_offsets = a_groups.offsets.to_numpy()
    b_offsets = b_groups.offsets.to_numpy()
    sizes = np.column_stack([np.diff(a_offsets), np.diff(b_offsets)]).ravel()
    is_a = np.repeat(np.tile([True, False], len(a_groups)), sizes)
    ids = np.empty(len(is_a), np.int32)
    ids[is_a], ids[~is_a] = a_groups.values, b_groups.values

    id_strings = pa.array(np.arange(ids.max(initial=0) + 1)).cast(pa.string())
    delimited_ids = pa.concat_arrays(
        [pc.binary_join_element_wise(id_strings, "", sep) for sep in ",|;"]
    )
    ids[a_offsets[1:] + b_offsets[:-1] - 1] += len(id_strings)
    ids[a_offsets[1:] + b_offsets[1:] - 1] += 2 * len(id_strings)
    data, offsets = to_bytes(delimited_ids.cast(pa.large_binary()).take(ids))
    text_bounds = offsets[(a_offsets + b_offsets)[aligned.groups.offsets]]
    return [
        hashlib.sha256(data[start : stop - 1]).hexdigest() if start < stop else ""
        for start, stop in pairwise(text_bounds.tolist())
    ]
