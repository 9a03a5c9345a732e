import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.words import Words, filter_words, slice_by_bytes
from tests.llm.samples import words_of

TEXTS = st.lists(st.none() | st.text("ab\0é😀\x1c\xa0 \t\n\r", max_size=40), min_size=1)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = Words.of(pa.array(["cut off", *texts])[1:])
    expected = sum(map(words_of, texts), [])
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    indices = np.arange(len(expected))
    assert [word.decode() for word in words.passages(indices, indices + 1)] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_filter_words_preserves_remaining_words(texts):
    column = pa.array(texts, pa.string())
    all_words = sum(map(words_of, texts), [])
    assert filter_words(column, np.ones(len(all_words), bool)).to_pylist() == [
        t or "" for t in texts
    ]
    filtered = filter_words(
        column, np.array(["a" not in word for word in all_words], bool)
    ).to_pylist()
    assert list(map(words_of, filtered)) == [
        [w for w in words_of(t) if "a" not in w] for t in texts
    ]


@given(TEXTS, st.integers(1, 60))
@settings(deadline=None, database=None)
def test_slice_by_bytes_covers_each_text_exactly_once(texts, batch_bytes):
    batches = [
        texts[batch_slice]
        for batch_slice in slice_by_bytes(pa.array(texts, pa.string()), batch_bytes)
    ]
    assert all(batches) and sum(batches, []) == texts
