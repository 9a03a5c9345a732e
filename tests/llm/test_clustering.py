import hashlib
import math
import pickle
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm import clustering, jobs
from millrace.llm.arrow import broadcast_object
from millrace.llm.clustering import assign_vectors, cluster_vectors, load_centroids
from millrace.llm.shallot import Centroids, to_exact_ints, init_bounds
from tests.comparing import plan_of
from tests.llm.samples import as_multiset


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def as_bigint(number):
    return number if number < 2**63 else None


def reference_nearest_centroid(vector, centroids):
    sq_distances = [
        sum((x - y) ** 2 for x, y in zip(vector, centroid)) for centroid in centroids
    ]
    return sq_distances.index(min(sq_distances)), min(sq_distances)


def reference_kmeans_step(vectors, centroids):
    labels = [reference_nearest_centroid(vector, centroids)[0] for vector in vectors]
    clusters = [
        [v for v, label in zip(vectors, labels) if label == i]
        for i in range(len(centroids))
    ]
    means = [
        [sum(column) // len(members) for column in zip(*members)]
        for members in clusters
    ]
    return [mean or centroid for mean, centroid in zip(means, centroids)]


def reference_report(data_dir):
    """Compute the job's expected rows with brute-force k-means on Python integers."""
    rows = [
        (row["vec_id"], [math.floor(1024 * x) for x in row["embedding"]])
        for row in pq.read_table(Path(data_dir, "embeddings.parquet")).to_pylist()
        if len(row["embedding"] or []) == 64
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    ranked = sorted(
        ("z" if vec_id is None else sha256(f"3:{vec_id}"), vector)
        for vec_id, vector in rows
    )
    centroids = [vector for _, vector in ranked[:8]]
    for _ in range(10):
        centroids = reference_kmeans_step([vector for _, vector in rows], centroids)
    assignments = [
        (vec_id, *reference_nearest_centroid(vector, centroids))
        for vec_id, vector in rows
    ]
    inertias = [
        sum(d for _, label, d in assignments if label == i)
        for i in range(len(centroids))
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    return as_multiset(
        (
            vec_id,
            label,
            *map(as_bigint, (d, inertias[label], sum(inertias))),
            digests[label],
        )
        for vec_id, label, d in assignments
    )


def make_edge_case_embeddings():
    rng = np.random.default_rng(0)
    rows = [
        (vec_id, (rng.integers(-1, 2, 2) / 1024).tolist() * 32) for vec_id in range(40)
    ]
    invalid_embeddings = [None, [], [0.5] * 63, [0.5] * 65]
    invalid_embeddings += [
        [value, *[0.5] * 63] for value in (None, math.nan, math.inf, -math.inf)
    ]
    return [
        *rows,
        *enumerate(invalid_embeddings, 100),
        rows[3],
        (4, [-1e-9] * 64),
        (None, [0.25] * 64),
    ]


CASES = {
    "odd": make_edge_case_embeddings(),
    "empty": [],
    "nothing usable": [(1, None)],
    "one vector": [(1, [0.5] * 64)],
    "fewer vectors than clusters": [
        (None, [0.5] * 64),
        (2, [0.5] * 64),
        (2, [-0.5] * 64),
    ],
    "huge": [(i, [(-1) ** i * 2.0 ** (20 + i), *[i] * 63]) for i in range(24)],
}


def test_job_matches_reference(spark, medium_dir):
    assert as_multiset(
        jobs.embedding_clusters(spark, medium_dir).collect()
    ) == reference_report(medium_dir)


@pytest.mark.parametrize("case", CASES)
def test_edge_case_embeddings_match_reference(spark, tmp_path, case):
    ids, values = ([row[i] for row in CASES[case]] for i in range(2))
    columns = {"embedding": pa.array(values, pa.list_(pa.float32()))}
    columns |= dict.fromkeys(
        ("vec_id", "vector", "cluster", "values"), pa.array(ids, pa.int64())
    )
    pq.write_table(pa.table(columns), tmp_path / "embeddings.parquet")
    assert as_multiset(
        jobs.embedding_clusters(spark, tmp_path).collect()
    ) == reference_report(tmp_path)


def test_clustering_is_independent_of_partitioning_and_cleans_up_intermediates(
    spark, monkeypatch
):
    values = np.random.default_rng(0).integers(-200, 40_000, (300, 3))
    values[::3] = 128
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(300), "vector": values.tolist()})
    )
    centroids = values[:5].tolist()
    for _ in range(3):
        centroids = reference_kmeans_step(values.tolist(), centroids)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    monkeypatch.setattr(clustering, "BLOCK_VALUES", 50)
    members_df, clusters_df = cluster_vectors(
        vectors_df.repartition(5), values[:5], rounds=3
    )
    assert [row.centroid for row in sorted(clusters_df.collect())] == centroids
    expected = [
        (vec_id, *reference_nearest_centroid(vector, centroids))
        for vec_id, vector in enumerate(values.tolist())
    ]
    assert sorted(members_df.collect()) == expected
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1


def test_saved_clusters_support_assignment_and_warm_start(spark, tmp_path):
    values = np.random.default_rng(0).integers(-4, 5, (200, 2))
    table = pa.table({"vec_id": [None, *range(199)], "vector": values.tolist()})
    pq.write_to_dataset(
        table.append_column("cluster", table["vec_id"]), tmp_path / "new"
    )
    train_df = spark.createDataFrame(table[:80])
    new_df = spark.read.parquet(f"{tmp_path}/new")
    cluster_vectors(train_df, values[:5], rounds=1).clusters.write.parquet(
        f"{tmp_path}/clusters"
    )
    clusters_df = spark.read.parquet(f"{tmp_path}/clusters")
    centroids = reference_kmeans_step(values[:80].tolist(), values[:5].tolist())
    expected = as_multiset(
        (vec_id, *reference_nearest_centroid(vector, centroids))
        for vec_id, vector, _ in new_df.collect()
    )
    assigned_df = assign_vectors(new_df, clusters_df)
    assert as_multiset(assigned_df.collect()) == expected and "Exchange" not in plan_of(
        assigned_df
    )
    assert assign_vectors(new_df.limit(0), clusters_df).collect() == []

    stream_df = spark.readStream.schema(new_df.schema).parquet(f"{tmp_path}/new")
    writer = assign_vectors(stream_df, clusters_df).writeStream.trigger(
        availableNow=True
    )
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/progress"
    ).awaitTermination()
    assert as_multiset(spark.read.parquet(f"{tmp_path}/out").collect()) == expected

    updated_clusters_df = cluster_vectors(
        new_df, load_centroids(clusters_df), rounds=1
    ).clusters
    assert load_centroids(updated_clusters_df).tolist() == reference_kmeans_step(
        values.tolist(), centroids
    )
    for invalid_df in (
        clusters_df.filter("cluster != 2"),
        clusters_df.union(clusters_df),
        clusters_df.limit(0),
    ):
        with pytest.raises(ValueError, match="clusters"):
            assign_vectors(new_df, invalid_df)


@given(st.integers(0, 2**32), st.integers(1, 12), st.sampled_from([2, 5, 1_000, 2**62]))
@settings(deadline=None, database=None)
def test_assignment_matches_brute_force_in_every_iteration(seed, num_clusters, max_abs):
    vectors = to_exact_ints(
        np.random.default_rng(seed).integers(-max_abs, max_abs, (60, 2))
    )
    centroids = Centroids(vectors[:num_clusters], vectors[:num_clusters])
    bounds = init_bounds(len(vectors))
    for _ in range(5):
        bounds, points = centroids.assign(vectors, bounds), centroids.points.tolist()
        assert bounds["nearest"].tolist() == [
            reference_nearest_centroid(v, points)[0] for v in vectors.tolist()
        ]
        means = np.array(reference_kmeans_step(vectors.tolist(), points))
        centroids = Centroids(to_exact_ints(means), centroids.points)


def test_bounds_and_radius_pruning_skip_most_distance_computations(monkeypatch):
    rng = np.random.default_rng(0)
    distance_counts = []
    original_distances = Centroids.distances
    points = rng.integers(0, 100_000, (100, 2))
    vectors = points.repeat(20, axis=0) + rng.integers(-900, 900, (2_000, 2))

    def distances_spy(self, batch, centroid_ids):
        distance_counts[-1] += len(batch)
        return original_distances(self, batch, centroid_ids)

    monkeypatch.setattr(Centroids, "distances", distances_spy)
    bounds = init_bounds(len(vectors))
    for centroids in (Centroids(points, points), Centroids(points + 5, points)):
        distance_counts.append(0)
        bounds = centroids.assign(vectors, bounds)
    assert distance_counts[0] < 0.6 * len(vectors) * len(points) and distance_counts[
        1
    ] < 0.1 * len(vectors)
    sq_distances = ((vectors[:, None] - points) ** 2).sum(axis=2)
    reassigned_mask = bounds["nearest"] != init_bounds(1)["nearest"]
    assert (bounds["second"] == np.argsort(sq_distances, axis=1)[:, 1])[
        reassigned_mask
    ].all()


def test_broadcast_centroids_unpickle_without_package_installed():
    session = SimpleNamespace(sparkContext=SimpleNamespace(broadcast=pickle.dumps))
    payload = broadcast_object(
        session, Centroids(np.eye(2, dtype=int), np.eye(2, dtype=int))
    )
    script = "import pickle, sys; sys.modules['millrace'] = None; "
    script += "print(pickle.load(sys.stdin.buffer).distances([[3, 4]], [1]))"
    assert (
        subprocess.check_output([sys.executable, "-c", script], input=payload).strip()
        == b"[18]"
    )
