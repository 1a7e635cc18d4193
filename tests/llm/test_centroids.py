"""Column-block clustering against plain NumPy on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from riskbeam.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, block int"


def plain_clusters(ids: list[int], x: np.ndarray, k: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centres = x[order[:k]].copy()
    for last in [False] * rounds + [True]:
        distances = ((x[:, None] - centres) ** 2).sum(2)
        nearest = distances.argmin(1)
        if not last:
            for j in set(nearest.tolist()):
                centres[j] = x[nearest == j].sum(0) // (nearest == j).sum()
    return nearest, distances.min(1), centres


@pytest.mark.parametrize("n, dimensions, k", [(700, 40, 7), (5, 3, 16), (3000, 16, 2)])
def test_clusters_equal_plain_ones(spark, n, dimensions, k):
    rng = np.random.default_rng(n)
    vectors = rng.standard_normal((n, dimensions)).astype(np.float32)
    vectors[n // 2 :] = vectors[n // 2]  # many equal vectors, so some centroids lose all members
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors)]
    odd = [(9001, None, "x", 1), (9002, [1.0] * (dimensions + 1), "x", 1), (9003, [float("nan")] * dimensions, "x", 1)]
    odd += [(9004, [None] + [1.0] * (dimensions - 1), "x", 1), (9005, [float("-inf")] * dimensions, "x", 1)]
    found = centroids.cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), dimensions, k, rounds=3)
    nearest, distances, centres = plain_clusters(list(range(n)), np.floor(vectors.astype(float) * 64).astype(int), k, 3)
    members = centroids.with_inertia(found).toPandas().sort_values("vec_id")
    assert members.vec_id.tolist() == list(range(n))
    assert members.cluster.tolist() == nearest.tolist() and members.distance.tolist() == distances.tolist()
    assert set(members.inertia) == {distances.sum()}
    assert all(members.groupby("cluster").distance.sum() == members.groupby("cluster").cluster_inertia.first())
    assert [r.components for r in found.centroids.orderBy("cluster").collect()] == centres.tolist()


def test_repeated_rows_missing_ids_and_huge_components(spark):
    rows = [(1, [1.0, 2.0], "x", 1)] * 3 + [(None, [1.0, 2.5], "x", 1), (2, [3e38, -3e38], "x", 1)]
    found = centroids.with_inertia(centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), 2, 2, rounds=2))
    assert sorted((r.vec_id or 0) for r in found.collect()) == [0, 1, 1, 1, 2]


def test_no_vectors_no_clusters(spark):
    found = centroids.cluster_vectors(spark.createDataFrame([(1, None, "x", 1)], SCHEMA), 4, 3, rounds=1)
    assert centroids.with_inertia(found).count() == 0 and found.centroids.count() == 0
