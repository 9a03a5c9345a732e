"""Encode text into the same token ids that ``tokenizers`` produces for a given tokenizer file."""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from millrace.llm.words import from_bytes, lengths_to_offsets, to_bytes

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# tiktoken and tokenizers may classify recently assigned Unicode code points differently, and
# tiktoken is slow on very long runs of whitespace or non-whitespace.
_UNUSUAL_TEXT_PATTERNS = (
    r"[^\pL\pM\pN\pP\pS\pZ\p{Cc}\p{Cf}]",
    r"[^ ]{500}",
    r"[\s\pZ\x0B\x85]{500}",
)

# Maximum number of distinct words concatenated into one tokenizer call.
_WORDS_PER_RUN = 512

# Leading bytes of characters that cannot be whitespace. In UTF-8, all non-ASCII whitespace
# starts with one of four bytes.
_IS_VISIBLE_BYTE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def _find_word_breaks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark each space before a visible character. A byte-level token always starts there."""
    is_break = (data == 0x20) & _IS_VISIBLE_BYTE[np.roll(data, -1)]
    is_break[offsets[offsets > 0] - 1] = False
    return is_break


def _symbol_to_byte_map() -> dict[int, int]:
    """Map vocabulary symbols from U+0100 up back to bytes. Visible bytes represent themselves."""
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {0x100 + index: byte for index, byte in enumerate(escaped_bytes)}


def _extract_merge_ranks(definition: dict) -> dict[bytes, int] | None:
    """Return the token ranks of a plain byte-level BPE with ids in merge order, otherwise None."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    tokenizer_type = (
        model["type"],
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    )
    unsupported_options = [
        definition["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
    ]
    unsupported_options += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    for token in definition["added_tokens"]:
        unsupported_options += [
            " " in token["content"],
            *map(token.get, ("lstrip", "rstrip", "single_word")),
        ]
    if tokenizer_type != ("BPE", "ByteLevel", True) or any(unsupported_options):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merge_ids != list(range(256, 256 + len(merge_ids))):
        return None
    symbol_to_byte = _symbol_to_byte_map()
    token_ranks = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    )
    return {
        token.translate(symbol_to_byte).encode("latin-1"): rank
        for token, rank in token_ranks
    }


@dataclass(frozen=True)
class Encoder:
    """A tokenizer that is serialized with the job, so executors do not need the tokenizer file.

    A plain byte-level BPE encodes each word independently, so the distinct words in a batch are
    tokenized once with ``tiktoken``, which produces the same ids several times faster. Unusual
    words and all other tokenizer types fall back to ``tokenizers``.
    """

    definition: str
    added_tokens: dict[str, int]
    ranks: dict[bytes, int] | None

    @classmethod
    def from_file(cls, path: str) -> "Encoder":
        raw_json = Path(path).read_text(encoding="utf-8")
        definition = json.loads(raw_json)
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        return cls(raw_json, added_tokens, _extract_merge_ranks(definition))

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )

    def _ids(self, text: str, needs_fallback: bool) -> np.ndarray:
        if (
            needs_fallback
            or not self.ranks
            or any(token in text for token in self.added_tokens)
        ):
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.uint32
            )
        return self._fast.encode_to_numpy(text, disallowed_special=())

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self.ranks | {
            token.encode(): token_id for token, token_id in self.added_tokens.items()
        }
        return np.bincount(list(vocab.values()), list(map(len, vocab))).astype(np.int64)

    def _each(self, texts: pa.Array) -> list[np.ndarray]:
        needs_fallback = np.any(
            [
                pc.match_substring_regex(texts, pattern)
                for pattern in _UNUSUAL_TEXT_PATTERNS
            ],
            axis=0,
        )
        return list(map(self._ids, texts.to_pylist(), needs_fallback))

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize concatenated runs of words, then split the ids per word by token byte length."""
        data, offsets = to_bytes(words)
        is_run_start = ~_find_word_breaks(data, offsets)[offsets[:-1]]
        is_run_start[::_WORDS_PER_RUN] = True
        runs = from_bytes(data, offsets[np.append(is_run_start, True)]).cast(
            pa.string()
        )
        token_ids = np.concatenate(self._each(runs))
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes.take(token_ids)), offsets
        )
        return pa.ListArray.from_arrays(token_offsets, token_ids)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's uint32 token ids, without truncation or adding special tokens.

        Null text is treated as empty.
        """
        data, offsets = to_bytes(texts)
        if not self.ranks or not len(data):
            return pa.array(self._each(texts.fill_null("")), pa.list_(pa.uint32()))
        is_word_start = _find_word_breaks(data, offsets)
        is_word_start[offsets[offsets < len(data)]] = True
        word_offsets = np.append(np.flatnonzero(is_word_start), len(data))
        words = from_bytes(data, word_offsets).dictionary_encode()
        ids_by_word = self._of_words(words.dictionary).take(words.indices)
        token_offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(token_offsets, ids_by_word.values)
