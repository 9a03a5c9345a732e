"""Exact k-means on integer vectors, with results that do not depend on partitioning.

Vectors are stored in materialized blocks along with their Shallot bounds. Each iteration reads the
blocks, rewrites them with updated bounds and releases the old ones. Losing an executor therefore
costs one task, and only the sums of the reassigned vectors are shuffled.
"""

import io
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrow import ddl_to_arrow_schema, broadcast_object
from millrace.llm.shallot import BOUNDS_DTYPE, Centroids, to_exact_ints, init_bounds
from millrace.operators.tensors import to_tensor
from millrace.sources.workspace import materialize, release

# Every task holds the centroids and their pairwise distances, about 500 MB at these limits.
MAX_CLUSTERS, MAX_CENTROID_VALUES = 4_096, 2**24

# Maximum number of vector components per block, unless a single vector exceeds it.
BLOCK_VALUES = 2**20

_INT64_MAX = 2**63 - 1

_BLOCK_SCHEMA = "ids array<bigint>, vectors binary, bounds binary"
_CLUSTER_DELTAS_TYPE = "array<struct<cluster int, sums array<decimal(38, 0)>>>"
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"

# Blocks are so large that the writer must check its buffer after every row.
_BLOCK_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(16 * 2**20),
}


class ClusteringResult(NamedTuple):
    """Cluster assignments and per-cluster statistics.

    `members` has each vector's ``vec_id``, ``cluster`` and squared ``distance``. `clusters` has
    each ``cluster`` id with its ``centroid``, ``size`` and ``inertia`` (the sum of those distances).
    """

    members: DataFrame
    clusters: DataFrame


def quantise(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(`scale` * x) for each valid ``embedding``.

    Embeddings that are null, have the wrong length or contain a null, NaN or infinity are dropped.
    Components outside the bigint range are clamped to it.
    """
    typed_df = embeddings.selectExpr(
        "vec_id", "CAST(embedding AS array<double>) AS values"
    )
    is_finite = F.forall("values", lambda value: F.abs(value) < float("inf"))
    vector = F.transform("values", lambda value: F.floor(value * float(scale)))
    valid_df = typed_df.filter((F.size("values") == dimensions) & is_finite)
    return valid_df.select("vec_id", vector.alias("vector"))


def select_initial_centroids(
    vectors: DataFrame, n_clusters: int, seed: int
) -> np.ndarray:
    """Return the first `n_clusters` vectors, ordered by the SHA-256 of ``<seed>:<vec_id>``.

    Returns all vectors if there are fewer. Null ids sort last, and ties are broken by vector.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    hashed_df = vectors.select(digest.alias("digest"), "vector")
    sample_df = hashed_df.orderBy(F.col("digest").asc_nulls_last(), "vector").limit(
        n_clusters
    )
    return np.array([row.vector for row in sample_df.collect()], np.int64)


def _pack_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Pack vectors into blocks using the smallest integer dtype that fits. Bounds start out null."""
    schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)
    rows_per_block = max(BLOCK_VALUES // dimensions, 1)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                [*range(0, len(batch), rows_per_block), len(batch)]
            ):
                values = to_tensor(batch["vector"][start:stop])
                buffer = io.BytesIO()
                if values.shape[1] != dimensions or values.dtype != np.int64:
                    raise ValueError(f"every vector must hold {dimensions} integers")
                min_dtype = np.min_scalar_type(min(values.min(), ~values.max(), -1))
                np.save(buffer, values.astype(min_dtype))
                ids = pa.ListArray.from_arrays(
                    [0, stop - start], batch["vec_id"][start:stop]
                )
                yield pa.record_batch([ids, [buffer.getvalue()], [None]], schema=schema)

    typed_df = vectors.selectExpr(
        "bigint(vec_id) vec_id", "CAST(vector AS array<bigint>) vector"
    )
    return typed_df.mapInArrow(pack_partition, _BLOCK_SCHEMA)


def _map_assigned_blocks(
    blocks: DataFrame, centroids: Centroids, func: Callable[..., list], columns: str
) -> DataFrame:
    """Assign each block's vectors, then call ``func(centroids, block, vectors, new_bounds)``."""
    schema = ddl_to_arrow_schema(columns)
    centroids_bc = broadcast_object(blocks.sparkSession, centroids)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            vectors = to_exact_ints(np.load(io.BytesIO(block["vectors"][0].as_py())))
            prev_bounds = _unpack_bounds(block)
            bounds = centroids_bc.value.assign(
                vectors,
                init_bounds(len(vectors)) if prev_bounds is None else prev_bounds,
            )
            yield pa.record_batch(
                func(centroids_bc.value, block, vectors, bounds), schema=schema
            )

    return blocks.drop("changes").mapInArrow(map_partition, columns)


def _unpack_bounds(block: pa.RecordBatch) -> np.ndarray | None:
    packed = block["bounds"][0].as_py()
    return None if packed is None else np.frombuffer(packed, BOUNDS_DTYPE)


def _update_block(
    centroids: Centroids, block: pa.RecordBatch, vectors: np.ndarray, bounds: np.ndarray
) -> list:
    """Return the block with its new bounds and the deltas to each cluster's sums and size."""
    prev_bounds = _unpack_bounds(block)
    nearest = bounds["nearest"]
    reassigned = np.flatnonzero(
        nearest != (-1 if prev_bounds is None else prev_bounds["nearest"])
    )
    vectors_with_count = np.hstack(
        [vectors[reassigned], np.ones((len(reassigned), 1), vectors.dtype)]
    )
    sums = np.zeros((len(centroids.points), vectors_with_count.shape[1]), vectors.dtype)
    np.add.at(sums, nearest[reassigned], vectors_with_count)
    if prev_bounds is not None:
        np.subtract.at(sums, prev_bounds["nearest"][reassigned], vectors_with_count)
    deltas = [
        (cluster, sums[cluster].tolist())
        for cluster in np.flatnonzero((sums != 0).any(axis=1)).tolist()
    ]
    return [block["ids"], block["vectors"], [bounds.tobytes()], [deltas]]


def _block_assignments(
    centroids: Centroids, block: pa.RecordBatch, vectors: np.ndarray, bounds: np.ndarray
) -> list:
    sq_distances = centroids.distances(vectors, bounds["nearest"])
    distances = pa.array(
        np.minimum(sq_distances, _INT64_MAX).astype(np.int64),
        mask=sq_distances > _INT64_MAX,
    )
    return [block["ids"].flatten(), np.ascontiguousarray(bounds["nearest"]), distances]


def _sum_cluster_deltas(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    exploded_df = blocks.select(F.inline("changes")).select(
        "cluster", F.posexplode("sums")
    )
    clusters, positions, sums = (
        exploded_df.groupBy("cluster", "pos").sum("col").toArrow().columns
    )
    deltas = np.zeros(shape, object)
    deltas[clusters.to_numpy(), positions.to_numpy()] = list(map(int, sums.to_pylist()))
    return deltas


def _summarise_clusters(assignments: DataFrame, points: np.ndarray) -> DataFrame:
    """Build the cluster summary. With one row per centroid, it is small enough to broadcast."""
    sum_sql = "try_cast(sum(CAST(distance AS decimal(38, 0))) AS bigint)"
    inertia = F.expr(f"IF(count(distance) = count(*), {sum_sql}, NULL)")
    stats_rows = assignments.groupBy("cluster").agg(F.count("*"), inertia).collect()
    stats_by_cluster = {cluster: stats for cluster, *stats in stats_rows}
    schema = ddl_to_arrow_schema(
        "cluster int, centroid array<bigint>, size bigint, inertia bigint"
    )
    rows = [
        (cluster, point, *stats_by_cluster.get(cluster, (0, 0)))
        for cluster, point in enumerate(points.tolist())
    ]
    records = [dict(zip(schema.names, row)) for row in rows]
    return assignments.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, schema)
    )


def cluster_vectors(
    vectors: DataFrame, seeds: np.ndarray, rounds: int = 10
) -> ClusteringResult:
    """Run k-means on the integer ``vector`` column, using `seeds` as the initial centroids.

    Each iteration assigns every vector to its nearest centroid (the lowest cluster id on ties) and
    moves each centroid to the floor of its vectors' mean. Empty clusters keep their centroid.
    Iteration stops after `rounds` or on convergence, and is followed by a final assignment pass.

    Vectors must have the same length as the seeds and contain no nulls, which `quantise` ensures.
    Arithmetic is exact for any components, and a distance or inertia that overflows a bigint is
    null. Duplicate rows are each counted, null ids are passed through, and other columns are
    ignored. Empty `seeds` give an empty result.
    """
    if len(seeds) > MAX_CLUSTERS or seeds.size > MAX_CENTROID_VALUES:
        raise ValueError(
            f"the limits are {MAX_CLUSTERS} seeds and {MAX_CENTROID_VALUES} values"
        )
    if not len(seeds):
        assignments = vectors.sparkSession.createDataFrame(
            ddl_to_arrow_schema(_ASSIGNMENT_SCHEMA).empty_table()
        )
        return ClusteringResult(assignments, _summarise_clusters(assignments, seeds))

    blocks = _pack_blocks(vectors, seeds.shape[1])
    centroids = Centroids(to_exact_ints(seeds), to_exact_ints(seeds))
    totals = np.zeros((len(seeds), seeds.shape[1] + 1), object)
    for _ in range(rounds):
        updated_blocks = _map_assigned_blocks(
            blocks,
            centroids,
            _update_block,
            f"{_BLOCK_SCHEMA}, changes {_CLUSTER_DELTAS_TYPE}",
        )
        blocks, prev_blocks = materialize(updated_blocks, _BLOCK_WRITE_OPTIONS), blocks
        release(prev_blocks)
        totals += _sum_cluster_deltas(blocks, totals.shape)
        sums, sizes = totals[:, :-1], totals[:, -1:]
        means = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids.points)
        centroids = Centroids(to_exact_ints(means), centroids.points)
        if np.array_equal(centroids.points, centroids.before):
            break
    assignments = materialize(
        _map_assigned_blocks(blocks, centroids, _block_assignments, _ASSIGNMENT_SCHEMA)
    )
    release(blocks)
    return ClusteringResult(
        assignments, _summarise_clusters(assignments, centroids.points)
    )


def load_centroids(clusters: DataFrame) -> np.ndarray:
    """Collect the centroids from a `ClusteringResult.clusters` table, e.g. to seed another run.

    Missing or duplicate cluster ids raise a ValueError, since they would shift the numbering.
    """
    rows = (
        clusters.select("cluster", "centroid").orderBy("cluster").take(MAX_CLUSTERS + 1)
    )
    if [cluster for cluster, _ in rows] != list(range(min(len(rows), MAX_CLUSTERS))):
        raise ValueError(
            f"clusters must be numbered from 0 without gaps, {MAX_CLUSTERS} at most"
        )
    return np.array([centroid for _, centroid in rows], np.int64)


def assign_vectors(vectors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``vec_id``, nearest ``cluster`` and squared ``distance`` for new or streaming vectors.

    The `clusters` from an earlier run are not updated, and nothing is materialized or shuffled.
    Ties, nulls, duplicate rows and other columns are handled as in `cluster_vectors`. Raises a
    ValueError if `clusters` is empty.
    """
    points = load_centroids(clusters)
    if not len(points):
        raise ValueError("there are no clusters to assign the vectors to")
    centroids = Centroids(to_exact_ints(points), to_exact_ints(points))
    return _map_assigned_blocks(
        _pack_blocks(vectors, points.shape[1]),
        centroids,
        _block_assignments,
        _ASSIGNMENT_SCHEMA,
    )
