"""Text cleaning and tokenization."""

import string
import unicodedata
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.numeric import remap_values

# Tokens that delimit a target sentence, telling the decoder where to start and stop.
START_TOKEN = "\t"
STOP_TOKEN = "\n"

# English function words with no topical meaning.
STOP_WORDS = tuple(
    "a an and are as at be by for in is it of on that the this to was with".split()
)

# English plurals that no suffix rule covers.
IRREGULAR_PLURALS = {
    "men": "man",
    "women": "woman",
    "children": "child",
    "feet": "foot",
    "mice": "mouse",
}

# Plural suffixes and their replacements. Order matters: the first match is applied.
PLURAL_SUFFIXES = {
    "ss": "ss",
    "us": "us",
    "is": "is",
    "ies": "y",
    "sses": "ss",
    "shes": "sh",
    "ches": "ch",
    "xes": "x",
    "s": "",
}
MIN_PLURAL_LENGTH = 4

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
# Matches anything but lowercase ASCII letters, digits and separators. The characters are listed
# explicitly because Java matches a list ten times faster than ranges.
_NON_ALPHANUMERIC_PATTERN = (
    rf"[^{string.ascii_lowercase}{string.digits} \t\n\x0B\f\r\x1C\x1D\x1E\x1F]+"
)


def strip_whitespace(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` would leave tabs and no-break spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


@cache
def _ascii_folding_table() -> tuple[str, str]:
    """Return the source and replacement characters for folding text to lowercase ASCII.

    A canonical decomposition contains at most one ASCII character, and only for code points in the
    Basic Multilingual Plane.
    """
    originals, bases = [], []
    for character in map(chr, range(0x10000)):
        base = (
            unicodedata.normalize("NFD", character)
            .encode("ascii", "ignore")
            .decode()
            .lower()
        )
        if base and base != character:
            originals.append(character)
            bases.append(base)
    return "".join(originals), "".join(bases)


def clean_sentence(text: Column) -> Column:
    """Normalize text to lowercase ASCII words separated by single spaces.

    Accents are stripped. Punctuation and characters without an ASCII base are removed without
    inserting a space. Words containing a digit are dropped entirely.
    """
    folded = F.translate(text, *_ascii_folding_table())
    alphanumeric = F.regexp_replace(folded, _NON_ALPHANUMERIC_PATTERN, "")
    return F.array_join(
        F.regexp_extract_all(alphanumeric, F.lit(r"\b[a-z]++\b"), 0), " "
    )


def add_start_stop_tokens(text: Column) -> Column:
    """Wrap a target sentence in the start and stop tokens."""
    return F.concat(F.lit(START_TOKEN), text, F.lit(STOP_TOKEN))


def _split_non_empty(text: Column, pattern: str) -> Column:
    """Split on a regex and drop empty strings. Null text yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), pattern), "")


def characters(text: Column) -> Column:
    """Split text into an array with one string per code point."""
    return _split_non_empty(text, "")


@cache
def _punctuation_pattern() -> str:
    """Build a regex that matches punctuation and symbols.

    Python's Unicode database supplies the code points that are too new for the JVM.
    """

    def is_punct_or_symbol(code_point: int) -> bool:
        return unicodedata.category(chr(code_point))[0] in "PS"

    runs = [
        list(code_points)
        for is_match, code_points in groupby(range(0x20000), is_punct_or_symbol)
        if is_match
    ]
    char_ranges = "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
    return rf"[\p{{P}}\p{{S}}[\p{{Cn}}&&[{char_ranges}]]]"


def words(text: Column, lower: bool = True) -> Column:
    """Tokenize text into words. Punctuation and symbols are removed, so "it's" becomes "its"."""
    cleaned = F.regexp_replace(text, _punctuation_pattern(), "")
    return _split_non_empty(F.lower(cleaned) if lower else cleaned, _WHITESPACE_PATTERN)


def singular(
    word: Column,
    irregular: Mapping[str, str] = IRREGULAR_PLURALS,
    endings: Mapping[str, str] = PLURAL_SUFFIXES,
) -> Column:
    """Singularize a lowercase word, checking irregular plurals first and then suffix rules."""
    length = F.length(word)
    singular_form = F.when(word.isin(*irregular), remap_values(word, irregular))
    singular_form = singular_form.when(length < MIN_PLURAL_LENGTH, word)
    for suffix, replacement in endings.items():
        stem = F.left(word, length - len(suffix))
        singular_form = singular_form.when(
            word.endswith(suffix), F.concat(stem, F.lit(replacement))
        )
    return singular_form.otherwise(word)


def remove_stop_words(tokens: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Remove stop words from a token array, preserving order and duplicates."""
    return F.filter(tokens, lambda token: ~token.isin(*stop_words))
