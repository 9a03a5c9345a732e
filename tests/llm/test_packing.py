import os
import random
import zlib
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from millrace.llm import jobs
from millrace.llm.packing import best_fit_decreasing, pack_documents
from millrace.llm.tokenizing import Encoder
from tests.llm.samples import as_multiset, make_documents_df, make_text, read_documents


def tokenizer_file(filename=jobs.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, filename=jobs.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous(chunks, max_seq_len):
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    for _, sequence_chunks in groupby(
        sorted_chunks, key=lambda chunk: chunk.sequence_id
    ):
        offsets, lengths = zip(
            *[(chunk.offset, chunk.length) for chunk in sequence_chunks]
        )
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= max_seq_len


def test_every_token_belongs_to_exactly_one_chunk(spark, docs_dir):
    docs, expected = read_documents(docs_dir), []
    for (doc_id, *_), token_ids in zip(
        docs, reference_token_ids(row[1] for row in docs)
    ):
        token_ids = np.array([*token_ids, 1], "<u4")
        for start in range(0, len(token_ids), 2_048):
            chunk = token_ids[start : start + 2_048]
            expected.append(
                (doc_id, start, len(chunk), zlib.crc32(chunk), len(token_ids))
            )
    actual = jobs.packed_pieces(spark, docs_dir).collect()
    assert as_multiset(row[:5] for row in actual) == as_multiset(expected)
    assert_contiguous(actual, 2_048)
    min_sequences = sum(row.length for row in actual) / 2_048
    assert len({row.sequence_id for row in actual}) <= 1.02 * min_sequences + 1


def test_sequences_decode_to_original_documents_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, make_text(rng, rng.randrange(16))) for doc_id in range(300)]

    def pack(docs_df):
        return pack_documents(
            docs_df, tokenizer_file(), 1, window=100, pieces_per_group=70
        )

    packing = pack(make_documents_df(spark, rows))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    sequences = sorted(packing.sequences(pad_id=-1).collect())
    decoded = []
    for _, token_ids, doc_ids, lengths in sequences:
        token_count = sum(lengths)
        assert token_ids[token_count:] == (
            [] if token_count.bit_count() == 1 else [-1] * (100 - token_count)
        )
        for doc_id, length, end in zip(doc_ids, lengths, accumulate(lengths)):
            assert token_ids[end - 1] == 1
            decoded.append(
                (doc_id, tokenizer.decode(token_ids[end - length : end - 1]))
            )
    assert sorted(decoded) == rows
    repartitioned_packing = pack(make_documents_df(spark, rows[::-1]).repartition(3))
    assert as_multiset(repartitioned_packing.pieces().collect()) == as_multiset(
        packing.pieces().collect()
    )


@given(st.lists(st.integers(1, 16), max_size=60), st.sampled_from([16, 17, 31]))
@settings(deadline=None, database=None)
def test_best_fit_decreasing_matches_brute_force(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        free_space += [capacity] * (max(free_space, default=0) < length)
        free_space[
            free_space.index(min(space for space in free_space if space >= length))
        ] -= length
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity).T
    assert sorted(capacity - np.bincount(bin_ids, lengths)) == sorted(free_space)


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    rng = random.Random(0)
    # Use synthetic fragments that stress pre-tokenization boundaries, plus random code points across Unicode planes.
    fragments = [
        *" \n\t\x0b\x1c\x85\xa0\u2003\u3000\0.a7é漢😀٣",
        "'s",
        "'LL",
        "  ",
        "the",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    code_points = [
        *rng.sample(range(0xD800), 3_000),
        *rng.sample(range(0xE000, 0x33000), 3_000),
    ]
    texts += [f"a{chr(code_point)}'s {chr(code_point)}1" for code_point in code_points]
    texts += [None, "", "a <|endoftext|> b", " " * 100_000, "ab" * 50_000]
    encoder = Encoder.from_file(tokenizer_file(name))
    assert bool(encoder.ranks) == (name == jobs.TOKENIZER_FILE)
    assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        texts, name
    )
