import math
import random
from collections import Counter

import numpy as np
import pytest

from millrace.llm import jobs, mixing
from millrace.llm.mixing import _BlockSchedule, mix_sources, permute_indices
from millrace.operators import joins
from tests.comparing import plan_of
from tests.llm.samples import as_multiset, make_documents_df, read_documents, words_of


def reference_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, capped_targets = {
        name: (3, 1, 2)[i % 3] for i, name in enumerate(names)
    }, {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        budget = 1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        total_weight = sum(uncapped_weights.values())
        targets = {
            name: budget * weight / total_weight
            for name, weight in uncapped_weights.items()
        }
        newly_capped = {
            name: 2 * source_sizes[name]
            for name in uncapped_weights
            if targets[name] > 2 * source_sizes[name]
        }
        if not newly_capped:
            return targets | capped_targets
        capped_targets |= newly_capped


def assert_targets_are_met(usage_rows):
    source_sizes, sampled_words = Counter(), Counter()
    for row in usage_rows:
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(source_sizes)
    for row in usage_rows:
        assert row.source_size == source_sizes[row.source]
        assert math.isclose(row.target, targets[row.source])
        assert (
            0 <= row.taken <= 2 * row.size
            and abs(sampled_words[row.source] - row.target) <= 0.5
        )


def test_every_source_meets_its_target(spark, docs_dir):
    expected = [
        (row[0], len(words_of(row[1])), row[3]) for row in read_documents(docs_dir)
    ]
    usage_rows = jobs.source_mix(spark, docs_dir).collect()
    assert as_multiset(
        (row.doc_id, row.size, row.source) for row in usage_rows
    ) == as_multiset(expected)
    assert_targets_are_met(usage_rows)


def test_handles_high_cardinality_sources(spark):
    docs_df = spark.range(102_000).selectExpr(
        "id doc_id",
        "repeat('word ', int(id % 7)) text",
        "string(greatest(id, 1000)) source",
    )
    usage_rows = jobs.build_training_mix(docs_df).usage().collect()
    assert (
        len(usage_rows) == 102_000
        and len({row.source for row in usage_rows}) == 101_000
    )
    assert_targets_are_met(usage_rows)


def test_interleaves_source_groups_without_gaps(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAMILY_SIZE", 4)
    rng = random.Random(0)
    names = [None, "", *(f"site {i:02d}" for i in range(27))]
    sources = ["hot" if i % 3 == 0 else rng.choice(names) for i in range(600)]
    rows = [
        (doc_id, "word " * rng.randrange(60), None, name)
        for doc_id, name in enumerate(sources)
    ]

    def build_mix(docs_df):
        return mix_sources(
            docs_df, jobs.SOURCE_WEIGHTS, 1.5, block_words=8, shard_blocks=200
        )

    mix = build_mix(make_documents_df(spark, rows))
    assert_targets_are_met(mix.usage().collect())
    blocks = sorted(mix.blocks().collect())
    assert [block[:2] for block in blocks] == [
        divmod(i, 200) for i in range(len(blocks))
    ]
    total_counts, first_half_counts = (
        Counter(b.source for b in blocks[: len(blocks) // divisor])
        for divisor in (1, 2)
    )
    assert len(total_counts) == 30 and all(
        0.25 < first_half_counts[name] / total_counts[name] < 0.75
        for name in total_counts
    )

    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    assert (
        sorted(
            build_mix(make_documents_df(spark, rows[::-1]).repartition(3))
            .blocks()
            .collect()
        )
        == blocks
    )


def test_blocks_and_documents_contain_sampled_words(spark, configure):
    rng = random.Random(0)
    rows = [
        (
            doc_id,
            "\n".join(f"{source}:{doc_id}:{pos}" for pos in range(rng.randrange(90))),
            None,
            source,
        )
        for doc_id, source in enumerate(
            rng.choices(["big", "small", "unused"], [6, 1, 1], k=200)
        )
    ]

    def build_mix(docs_df):
        return mix_sources(
            docs_df, {"big": 3, "small": 1}, 0.8, block_words=16, shard_blocks=20
        )

    mix = build_mix(make_documents_df(spark, rows))
    blocks = sorted(mix.blocks().collect())
    assert [block[:2] for block in blocks] == [
        divmod(i, 20) for i in range(len(blocks))
    ]
    block_contents = [" ".join(block.texts).split() for block in blocks]
    assert sum(len(words) != 16 for words in block_contents) <= 3
    assert all(
        w.startswith(b.source)
        for b, words in zip(blocks, block_contents)
        for w in words
    )

    word_counts = Counter(sum(block_contents, []))
    counts_by_prefix = {
        prefix: {n for word, n in word_counts.items() if word[0] == prefix}
        for prefix in "bsu"
    }
    assert counts_by_prefix == {"b": {1}, "s": {1, 2}, "u": set()}
    assert all(
        word in word_counts
        for row in rows
        if row[3] == "small"
        for word in row[1].split()
    )
    small_blocks_per_shard = Counter(
        block.shard for block in blocks if block.source == "small"
    )
    assert (
        len(set(small_blocks_per_shard.values())) > 2
        and max(small_blocks_per_shard.values()) < 14
    )

    assert (
        Counter(w for row in mix.documents().collect() for w in row.text.split())
        == word_counts
    )
    words_per_doc = Counter(int(word.split(":")[1]) for word in word_counts.elements())
    assert {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    } == words_per_doc

    configure("spark.sql.shuffle.partitions", "9")
    assert (
        sorted(
            build_mix(make_documents_df(spark, rows[::-1]).repartition(3))
            .blocks()
            .collect()
        )
        == blocks
    )


def test_fully_sampled_documents_are_unchanged(spark, odd_dir):
    docs_df = jobs.read_input(spark, odd_dir)
    mixed_df = mix_sources(docs_df, [1], scale=9, block_words=64).documents()
    assert "hashpartitioning(cast(" not in plan_of(mixed_df)
    non_empty_rows = [row for row in docs_df.collect() if words_of(row.text)]
    assert mixed_df.columns == docs_df.columns and as_multiset(
        mixed_df.collect()
    ) == as_multiset(2 * non_empty_rows)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_each_key_produces_valid_permutation(size):
    permutations = [
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or permutations[0] != permutations[1] != list(range(size))


@pytest.mark.parametrize("weights", [[], {"web": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(make_documents_df(spark, []), weights)


def test_schedule_reads_each_source_in_epoch_order():
    sizes = [100, 37, 0, 5, 64]
    targets = [150, 74, 0, 3, 20]
    block_size = 8
    schedule = _BlockSchedule(
        np.array(sizes), np.array(targets), block_size, shard_blocks=5, seed=1
    )
    slots = np.hstack(
        [schedule.slots(shard) for shard in range(schedule.shards)]
    ).T.tolist()
    assert sorted(row[0] * 5 + row[1] for row in slots) == list(range(len(slots)))
    for source, (size, remaining) in enumerate(zip(sizes, targets)):
        source_slots = iter(row[3:] for row in slots if row[2] == source)
        epoch = 0
        while remaining:
            unread_blocks = {
                offset // block_size: min(block_size, size - offset)
                for offset in range(0, size, block_size)
            }
            while unread_blocks and remaining:
                actual_epoch, block, word_count = next(source_slots)
                assert unread_blocks[block] == max(unread_blocks.values())
                assert (actual_epoch, word_count) == (
                    epoch,
                    min(unread_blocks.pop(block), remaining),
                )
                remaining -= word_count
            epoch += 1
        assert next(source_slots, None) is None
