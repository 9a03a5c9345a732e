"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import HotKeys
from millrace.sources.workspace import materialize, materialize_step, release

# Each task contracts this many edges at a time locally, which saves most of the iterations.
MAX_EDGES_PER_BATCH = 500_000


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Rewrite edges so that each node points directly to the smallest node in its component."""
    nodes, endpoints = np.unique(np.stack(edges.columns), return_inverse=True)
    parent = np.arange(len(nodes))
    while ((edge_roots := parent[endpoints.reshape(2, -1)])[0] != edge_roots[1]).any():
        np.minimum.at(parent, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[parent[is_leaf]]], ["node", "root"])


def _contract_edges(edges: DataFrame, n_partitions: int, batch_size: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    return edges.repartition(n_partitions).mapInArrow(
        contract_partition, "node bigint, root bigint"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has at most one outgoing edge and that roots have none."""
    endpoints = edges.selectExpr(
        "stack(2, node, TRUE, root, FALSE) AS (node, leads_on)"
    )
    not_converged = F.expr("any(leads_on) AND count(*) > 1").alias("unsettled")
    return not endpoints.groupBy("node").agg(not_converged).filter("unsettled").count()


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the node in `endpoint_col` and its neighbours."""
    min_neighbours = (
        edges.groupBy("node").agg(F.min("root")).toDF(endpoint_col, "least")
    )
    joined = HotKeys.of(edges, endpoint_col, salt_by="node, root").join(
        edges, min_neighbours, [endpoint_col]
    )
    return joined.withColumn("least", F.coalesce("least", endpoint_col))


def _large_star_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours, then its smaller ones, to its minimum neighbour."""
    large_star = materialize(
        _with_min_neighbour(edges, "root")
        .selectExpr("node", "least AS root")
        .distinct()
    )
    small_star = _with_min_neighbour(large_star, "node").selectExpr(
        "explode(array(node, root)) node", "least root"
    )
    return small_star.filter("node != root").distinct()


def connected_components(
    edges: DataFrame, n_nodes: int, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    `edges` must have two bigint columns. Roots have no row of their own, and `n_nodes` only sets
    the number of partitions. Each iteration stays materialized until the next one is written, and
    high-degree nodes are salted.
    """
    n_partitions = math.ceil(n_nodes / links_at_once) or 1

    def run_iteration(edges: DataFrame) -> DataFrame:
        return _contract_edges(
            _large_star_small_star(edges), n_partitions, links_at_once
        )

    star_edges = materialize(_contract_edges(edges, n_partitions, links_at_once))
    while not _is_star_forest(star_edges):
        star_edges, prev_edges = materialize_step(run_iteration, star_edges), star_edges
        release(prev_edges)
    return star_edges
