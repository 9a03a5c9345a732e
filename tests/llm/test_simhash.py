import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from millrace.llm import hamming, jobs
from millrace.llm.components import connected_components
from millrace.llm.simhash import drop_near_duplicates
from tests.llm.samples import as_multiset, lower_ascii, read_documents, words_of


def reference_fingerprint(text):
    words = words_of(lower_ascii(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_pairs_within_distance(codes, distance):
    pairs = itertools.combinations(sorted(set(codes)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance}


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(data_dir):
    rows = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text, *_ in read_documents(data_dir)
    ]
    codes = [code for _, code in rows]
    roots = reference_connected_components(codes, find_pairs_within_distance(codes, 2))
    min_doc_ids = {}
    for doc_id, code in sorted(row for row in rows if row[0] is not None):
        min_doc_ids.setdefault(roots[code], doc_id)
    return [
        (doc_id, f"{code:016x}", min_doc_ids.get(roots[code]), roots[code])
        for doc_id, code in rows
    ]


def test_duplicate_groups_match_brute_force_reference(spark, docs_dir):
    actual = jobs.near_duplicate_groups(spark, docs_dir).collect()
    expected = reference_duplicate_groups(docs_dir)
    assert as_multiset(row[:3] for row in actual) == as_multiset(
        row[:3] for row in expected
    )
    assert sum(row.kept for row in actual) == len({root for *_, root in expected})


def test_deduplication_keeps_one_unmodified_row_per_group(spark, odd_dir):
    docs = jobs.read_input(spark, odd_dir)
    deduplicated = drop_near_duplicates(docs).collect()
    groups = {row[2:] for row in reference_duplicate_groups(odd_dir)}
    assert as_multiset(row[:1] for row in deduplicated) == as_multiset(
        group[:1] for group in groups
    )
    assert as_multiset(deduplicated) < as_multiset(docs.collect())


@pytest.mark.parametrize(
    ("distance", "partitions", "limit"),
    [
        (0, None, 999),
        (2, None, 999),
        (2, 2, 999),
        (4, 3, 999),
        (1, None, 2),
        (2, 3, 4),
        (3, 2, 4),
    ],
)
def test_neighbour_edges_give_exact_components_for_skewed_codes(
    spark, distance, partitions, limit
):
    rng = random.Random(distance)
    codes = [rng.getrandbits(64) - 2**63 for _ in range(100)]
    codes += [rng.getrandbits(30) for _ in range(300)]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        code = rng.choice(codes[:3] + codes[-3:]) ^ sum(
            1 << bit for bit in flipped_bits
        )
        codes.append((code + 2**63) % 2**64 - 2**63)
    codes_df = spark.createDataFrame(pa.table({"code": sorted(set(codes))}))
    edges = {
        (b, a)
        for a, b in hamming.find_neighbour_edges(
            codes_df, distance, partitions, limit
        ).collect()
    }
    expected = find_pairs_within_distance(codes, distance)
    assert edges == expected if limit > len(codes) else edges <= expected
    assert reference_connected_components(
        codes, edges
    ) == reference_connected_components(codes, expected)


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).exponential(size=(3, 5, 40)).cumsum(axis=1)
    feasible = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    for code_index, thresholds in enumerate(hamming.allocate_thresholds(costs).T):
        best = min(
            feasible,
            key=lambda allocation: costs[range(3), allocation, code_index].sum(),
        )
        assert tuple(thresholds + 1) == best


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = rng.integers(2, size=(2_000, 64))
    bits[:, ::4] = bits[:, :1] ^ (rng.random((2_000, 16)) < 0.1)
    partitions = hamming.group_correlated_bits(bits.T @ bits / len(bits), 4)
    assert sorted(partitions[0]) == list(range(0, 64, 4))
    assert sorted(sum(partitions, [])) == list(range(64))


def test_partition_count_decreases_for_billions_of_codes():
    assert [
        hamming.choose_partition_count(count, 2) for count in (10**5, 10**10)
    ] == [3, 2]


def test_connected_components_merges_chains_and_hubs_across_partitions(spark):
    nodes = random.Random(0).sample(range(-500, 500), 90)
    edges = [
        *itertools.pairwise(nodes[:30]),
        *((nodes[30], leaf) for leaf in nodes[31:80]),
    ]
    edges += [*zip(nodes[80::2], nodes[81::2]), edges[0], (nodes[0], nodes[0])]
    edges_df = spark.createDataFrame(edges, "a bigint, b bigint").repartition(4)
    expected = [
        pair
        for pair in reference_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    assert as_multiset(
        connected_components(edges_df, len(nodes), links_at_once=30).collect()
    ) == as_multiset(expected)
