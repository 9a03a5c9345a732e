"""Hamming-distance similarity join for 64-bit codes, using the general pigeonhole principle.

The bits are split into partitions, each with a threshold of at least -1, such that
``sum(threshold + 1) == distance + 1``. Two codes within the distance are then within the threshold
in at least one partition (Qin et al., 2018). Thresholds are chosen per code to minimise its cost,
so a code can skip a partition in which it collides with many others.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.operators.joins import broadcast_if_small
from millrace.operators.tensors import ArraySums, sum_tensors
from millrace.sources.workspace import materialize

CODE_BITS = 64

# Maximum comparisons per code and bucket. Larger buckets fall back to midpoint linking.
MAX_BUCKET_SIZE = 128

_HISTOGRAM_BITS = 16
_VARIANTS_PER_BATCH = 2**18
_BUCKET_KEY = ["slot", "key"]


def _extract_bits(codes: np.ndarray, places: Sequence[int]) -> np.ndarray:
    return codes[:, None] >> np.asarray(places) & 1


def _bit_mask(places: Sequence[int]) -> np.int64:
    return np.uint64(sum(1 << int(position) for position in places)).astype(np.int64)


def _flip_masks(places: Sequence[int], flip_counts: Sequence[int]) -> np.ndarray:
    """Return every mask with k of the bit positions in `places` set, for k in `flip_counts`."""
    subsets = (
        subset for count in flip_counts for subset in combinations(places, count)
    )
    return np.fromiter(map(_bit_mask, subsets), np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def choose_partition_count(n_codes: int, distance: int) -> int:
    """Return the number of bit partitions with the lowest estimated cost.

    More partitions need fewer probes, while fewer partitions give smaller buckets.
    """

    def estimate_cost(n_partitions: int) -> float:
        budgets = map(len, np.array_split(range(distance + 1), n_partitions))
        n_probes = sum(
            _hamming_ball_size(CODE_BITS // n_partitions, budget - 1)
            for budget in budgets
        )
        return n_probes * (1 + n_codes / 2 ** (CODE_BITS // n_partitions))

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    mean_products: np.ndarray, n_partitions: int
) -> list[list[int]]:
    """Group correlated bits into the same partition, given the mean product of each bit pair.

    This concentrates the skew in a few partitions, which threshold allocation can then avoid.
    """
    means = np.diag(mean_products)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(mean_products - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    unassigned = list(range(CODE_BITS))
    partitions = []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        partitions.append([])
        for _ in range(size):
            scores = correlation[np.ix_(unassigned, partitions[-1] or unassigned)].sum(
                axis=1
            )
            partitions[-1].append(unassigned.pop(scores.argmax()))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds by partition and code, using dynamic programming.

    ``costs[partition, budget, code]`` is the cost of the threshold ``budget - 1``. Each code's
    budgets must sum to the maximum budget, ``costs.shape[1] - 1``.
    """
    n_partitions, n_budgets, n_codes = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        split_costs = [
            cost[: total + 1] + min_costs[total::-1] for total in range(n_budgets)
        ]
        min_costs = np.stack([options.min(axis=0) for options in split_costs])
        choices.append(np.stack([options.argmin(axis=0) for options in split_costs]))
    budgets = np.zeros((n_partitions, n_codes), int)
    budgets[0] = n_budgets - 1
    for partition in range(n_partitions - 1, 0, -1):
        budgets[partition] = choices[partition - 1][budgets[0], np.arange(n_codes)]
        budgets[0] -= budgets[partition]
    return budgets - 1


def _fields(partition: Sequence[int]) -> list[tuple]:
    """Split a partition into bit fields narrow enough for a full histogram of their values."""
    chunks = np.array_split(partition, math.ceil(len(partition) / _HISTOGRAM_BITS))
    return [tuple(chunk.tolist()) for chunk in chunks]


def _extract_field_values(codes: np.ndarray, field: tuple) -> np.ndarray:
    return _extract_bits(codes, field) @ (1 << np.arange(len(field)))


def _sum_bit_products(codes: np.ndarray) -> ArraySums:
    bits = _extract_bits(codes, range(CODE_BITS)).astype(float)
    return {"products": bits.T @ bits}


def _field_histograms(fields: Sequence[tuple], codes: np.ndarray) -> ArraySums:
    return {
        f: np.bincount(_extract_field_values(codes, f), minlength=2 ** len(f))
        for f in fields
    }


def _distance_distribution(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of codes whose field differs from each value by 0 to `distance` bits."""
    fractions = np.zeros((distance + 1, len(histogram)))
    values = np.arange(len(histogram))
    fractions[0] = histogram / histogram.sum()
    for position in range(len(histogram).bit_length() - 1):
        fractions[1:] += fractions[:-1, values ^ 1 << position]
    return fractions


@dataclass(frozen=True)
class _Partitioning:
    """Bit partitions, with fixed-size lookup tables for estimating candidate counts."""

    partitions: list[list[int]]
    shares: dict[tuple, np.ndarray]
    n_codes: int
    distance: int

    @classmethod
    def fit(
        cls, codes: DataFrame, n_codes: int, distance: int, n_partitions: int
    ) -> "_Partitioning":
        partitions = group_correlated_bits(
            sum_tensors(codes, _sum_bit_products)["products"] / n_codes, n_partitions
        )
        fields = [field for partition in partitions for field in _fields(partition)]
        histograms = sum_tensors(codes, partial(_field_histograms, fields))
        distributions = {
            field: _distance_distribution(histograms[field], distance)
            for field in fields
        }
        return cls(partitions, distributions, n_codes, distance)

    def _costs(self, codes: np.ndarray, partition: list[int]) -> np.ndarray:
        """Estimate probes plus candidates for each threshold, assuming independent fields."""
        radii = range(self.distance + 1)
        pmf, *other_pmfs = [
            self.shares[f][:, _extract_field_values(codes, f)]
            for f in _fields(partition)
        ]
        for other_pmf in other_pmfs:
            pmf = np.stack(
                [(pmf[: r + 1] * other_pmf[r::-1]).sum(axis=0) for r in radii]
            )
        n_probes = np.array(
            [[float(_hamming_ball_size(len(partition), radius))] for radius in radii]
        )
        return np.vstack(
            [np.zeros(len(codes)), n_probes + self.n_codes * pmf.cumsum(axis=0)]
        )

    def probes(self, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        costs = np.stack(
            [self._costs(codes, partition) for partition in self.partitions]
        )
        for slot, thresholds in enumerate(allocate_thresholds(costs)):
            positions = self.partitions[slot]
            for threshold in np.unique(thresholds):
                flip_masks = _flip_masks(positions, range(threshold + 1))
                yield from _generate_variants(
                    codes[thresholds == threshold],
                    slot,
                    _bit_mask(positions),
                    flip_masks,
                )


def _generate_variants(
    codes: np.ndarray, slot: int, mask: np.int64, flip_masks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in np.array_split(
        codes, 1 + len(codes) * len(flip_masks) // _VARIANTS_PER_BATCH
    ):
        keys = ((chunk & mask)[:, None] ^ flip_masks).ravel()
        columns = [
            np.repeat(chunk, len(flip_masks)),
            np.full(len(keys), slot, np.int32),
            keys,
        ]
        yield pa.record_batch(columns, ["code", *_BUCKET_KEY])


def _explode_variants(
    codes: DataFrame, variants_fn: Callable[[np.ndarray], Iterator]
) -> DataFrame:
    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from variants_fn(batch["code"].to_numpy())

    return codes.mapInArrow(explode_batches, "code bigint, slot int, key bigint")


def _link_by_midpoints(codes: DataFrame, distance: int) -> DataFrame:
    """Connect codes within `distance` without pairwise comparison, however skewed they are.

    Two codes are within the distance if and only if they share a midpoint. Each code emits every
    value within half the distance, rounded up, and is linked to one representative code per value.
    The number of codes per value is bounded by the size of that value's Hamming ball.
    """

    def generate_midpoints(batch_codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        for radius in range(math.ceil(distance / 2) + 1):
            yield from _generate_variants(
                batch_codes,
                radius,
                _bit_mask(range(CODE_BITS)),
                _flip_masks(range(CODE_BITS), [radius]),
            )

    eligible_code = F.when(F.col("slot") <= distance // 2, F.col("code"))
    representative = F.min(eligible_code).over(Window.partitionBy("key")).alias("other")
    edges = (
        _explode_variants(codes, generate_midpoints)
        .select("code", representative)
        .filter("code != other")
    )
    return edges.selectExpr(
        "greatest(code, other) AS code", "least(code, other) AS other"
    )


def find_neighbour_edges(
    codes: DataFrame,
    distance: int,
    partitions: int | None = None,
    bucket_limit: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges from ``code`` to a smaller ``other`` connecting codes within `distance` bits.

    `codes` must be a materialized DataFrame of distinct bigints in a ``code`` column. Every edge
    joins two codes within the distance, and every such pair is connected directly or transitively.
    The result may contain duplicate edges. `partitions` and `bucket_limit` affect performance
    only, never the connected components.
    """
    if not 0 <= distance < CODE_BITS:
        raise ValueError(f"the distance must be from 0 to {CODE_BITS - 1}")
    n_codes = codes.count()
    if not n_codes:
        return codes.selectExpr("code", "code AS other")
    n_partitions = partitions or choose_partition_count(n_codes, distance)
    partitioning = _Partitioning.fit(codes, n_codes, distance, n_partitions)
    keys = [
        F.col("code").bitwiseAND(int(_bit_mask(positions)))
        for positions in partitioning.partitions
    ]
    index = codes.select("code", F.posexplode(F.array(*keys)).alias(*_BUCKET_KEY))
    probes = _explode_variants(codes, partitioning.probes)

    def join_and_verify(probes: DataFrame, index: DataFrame) -> DataFrame:
        candidates = probes.join(
            index.withColumnRenamed("code", "other").hint("merge"), _BUCKET_KEY
        )
        matches = candidates.filter(
            f"other < code AND bit_count(code ^ other) <= {distance}"
        )
        return matches.select("code", "other")

    bucket_sizes = index.groupBy(_BUCKET_KEY).count()
    hot_buckets = materialize(
        bucket_sizes.filter(F.col("count") > bucket_limit).drop("count")
    )
    if hot_buckets.isEmpty():
        return join_and_verify(probes, index)
    hot_buckets = broadcast_if_small(hot_buckets)
    regular_edges = join_and_verify(
        *[df.join(hot_buckets, _BUCKET_KEY, "left_anti") for df in (probes, index)]
    )
    hot_codes = (
        probes.union(index)
        .join(hot_buckets, _BUCKET_KEY, "left_semi")
        .select("code")
        .distinct()
    )
    return regular_edges.union(_link_by_midpoints(hot_codes, distance))
