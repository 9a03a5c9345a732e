"""Tokenizers whose tokens map to byte sequences, and the token boundaries they guarantee."""

import json
import re
from dataclasses import dataclass, replace
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from millrace.llm.tokenizing import Encoder
from millrace.llm.words import from_bytes, to_bytes

_WHITESPACE_BYTES = b" \t\n\r"
_SPACE_MARKER = "▁"

# SentencePiece prepends a space to its input. This prefix absorbs it and is stripped afterwards.
_DUMMY_PREFIX = "a"


class Vocabulary(Protocol):
    """Common tokenizer interface.

    `spellings` maps each token id to its bytes. Any byte in `breaks` starts a new token when it
    follows a word.
    """

    spellings: pa.BinaryArray
    breaks: bytes

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts that start with one of the `breaks`, without adding any extra tokens."""


@dataclass(frozen=True)
class ByteLevelVocabulary:
    """A byte-level BPE from the ``tokenizers`` library that treats special tokens as plain text."""

    encoder: Encoder
    spellings: pa.BinaryArray
    breaks: bytes = _WHITESPACE_BYTES

    @classmethod
    def from_file(cls, path: str) -> "ByteLevelVocabulary":
        encoder = Encoder.from_file(path)
        if not encoder.ranks:
            raise ValueError(f"{path} is no plain byte-level BPE")
        definition = json.dumps(json.loads(encoder.definition) | {"added_tokens": []})
        token_bytes = pa.array(
            sorted(encoder.ranks, key=encoder.ranks.get), pa.binary()
        )
        return cls(
            replace(encoder, definition=definition, added_tokens={}), token_bytes
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self.encoder.encode(texts).cast(pa.list_(pa.int32()))


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model. U+2581 decodes to a space, and ``<0xHH>`` to the byte HH."""

    model: bytes
    spellings: pa.BinaryArray
    breaks: bytes

    @classmethod
    def from_file(cls, path: str) -> "PieceVocabulary":
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)

        def decode_token(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            if processor.is_byte(token_id):
                return bytes.fromhex(piece[3:5])
            return piece.replace(_SPACE_MARKER, " ").encode()

        token_bytes = list(map(decode_token, range(processor.vocab_size())))
        inner_whitespace = b"".join(
            char for token in token_bytes for char in re.findall(rb"\S(\s)", token)
        )
        breaks = bytes(
            char for char in _WHITESPACE_BYTES if char not in inner_whitespace
        )
        if b" " not in breaks:
            raise ValueError(
                f"{path} has pieces that reach from one word into the next"
            )
        return cls(model, pa.array(token_bytes, pa.binary()), breaks)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = self._processor.encode(
            [_DUMMY_PREFIX + text for text in texts.to_pylist()], num_threads=1
        )
        prefix_ids = self._processor.encode(_DUMMY_PREFIX)
        return pc.list_slice(pa.array(ids, pa.list_(pa.int32())), len(prefix_ids))


def load_vocabulary(path: str) -> Vocabulary:
    """Load a ``.json`` file as a byte-level BPE, and any other file as a SentencePiece model."""
    return (
        ByteLevelVocabulary if str(path).endswith(".json") else PieceVocabulary
    ).from_file(path)


def decodes_to_texts(
    vocabulary: Vocabulary, ids: pa.ListArray, texts: pa.Array
) -> np.ndarray:
    """Return a mask of the token id lists that decode to exactly the bytes of their text."""
    data, offsets = to_bytes(vocabulary.spellings.take(ids.values))
    decoded = from_bytes(data, offsets[ids.offsets])
    return pc.equal(decoded, texts.cast(pa.binary())).to_numpy(zero_copy_only=False)
