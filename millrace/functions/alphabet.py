"""Character-level encoding and decoding of text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.arrays import PADDING_ID
from millrace.functions.text import characters


class Alphabet(NamedTuple):
    """A character vocabulary, ordered by 1-based id, and a fixed sequence length."""

    symbols: str
    length: int

    @property
    def size(self) -> int:
        """The vocabulary size, including the padding id."""
        return len(self.symbols) + 1

    def known_text(self, text: Column) -> Column:
        """Remove out-of-vocabulary characters from the text."""
        char_class = "".join(rf"\x{{{ord(symbol):x}}}" for symbol in self.symbols)
        return F.regexp_replace(
            text, f"[^{char_class}]+" if char_class else "(?s).+", ""
        )

    def encode(self, text: Column) -> Column:
        """Encode the last `length` in-vocabulary characters as ids, right-padded to `length`."""
        tail = F.right(self.known_text(text), F.lit(self.length))
        ids = F.transform(
            characters(tail), lambda symbol: F.instr(F.lit(self.symbols), symbol)
        )
        return F.slice(
            F.concat(ids, F.array_repeat(F.lit(PADDING_ID), self.length)),
            1,
            self.length,
        )

    def decode(self, ids: Column) -> Column:
        """Decode ids back to text, ignoring padding."""
        symbols = F.lit(self.symbols)
        unpadded = F.array_remove(ids, PADDING_ID)
        return F.array_join(
            F.transform(unpadded, lambda id_: F.substring(symbols, id_, 1)), ""
        )
