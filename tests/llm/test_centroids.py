"""Clusters equal a plain loop over all vectors and centroids."""

from __future__ import annotations

import hashlib

import numpy as np

from geoaudience.llm import centroids


def plain_clusters(rows: list[tuple[int, list[float]]], clusters: int, rounds: int):
    x = np.floor(np.array([v for _, v in rows]) * 256).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda k: (hashlib.sha256(f"2:{rows[k][0]}".encode()).hexdigest(), x[k].tolist()))
    centres = x[first[:clusters]]
    for turn in range(rounds + 1):
        distance = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if turn < rounds:
            centres = np.array(
                [x[cluster == k].sum(axis=0) // max(1, (cluster == k).sum()) if (cluster == k).any() else c for k, c in enumerate(centres)]
            )
    return cluster, distance.min(axis=1), centres


def test_clusters_equal_a_plain_loop(spark):
    rng = np.random.default_rng(1)
    places = rng.normal(size=(9, 6))
    rows = [(k, (places[k % 9] + rng.normal(size=6) * 0.3).tolist()) for k in range(700)]
    # Ties and repeats: equal vectors, and one id twice.
    rows += [(1000 + k, rows[3][1]) for k in range(40)] + [(5, [0.5] * 6), (5, [0.5] * 6), (1, [9000.25] * 6)]
    # Rows that take no part.
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [None] + [1.0] * 5), (2004, [float("nan")] * 6), (2005, [float("inf")] * 6)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "id long, vector array<double>, cluster string").repartition(5)
    found = centroids.cluster_vectors(df, "id", "vector", 6, clusters=12, rounds=5).collect()
    cluster, distance, centres = plain_clusters(rows, 12, 5)
    assert sorted((r.id, r.cluster, r.distance) for r in found) == sorted(
        (i, int(c), int(d)) for (i, _), c, d in zip(rows, cluster, distance)
    )
    for r in found:
        assert r.centroid == centres[r.cluster].tolist()
        assert r.cluster_inertia == distance[cluster == r.cluster].sum() and r.inertia == distance.sum()


def test_no_vectors_and_fewer_than_clusters(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], "id long, vector array<float>")
    assert centroids.cluster_vectors(df.limit(0), "id", "vector", 2).collect() == []
    assert sorted(r.cluster for r in centroids.cluster_vectors(df, "id", "vector", 2).collect()) == [0, 0]


def test_bounds_hold_for_every_vector_of_a_cluster():
    rng = np.random.default_rng(3)
    for _ in range(200):
        old = rng.normal(size=(6, 3)) * 5
        new = old + rng.normal(size=(6, 3)) * rng.choice([0.0, 0.3, 4.0])
        radius = rng.random(6) * 6
        loose = centroids.loosening(old, new, radius)
        assert (loose <= np.linalg.norm(new - old, axis=1).max() + 1e-9).all()
        for k in range(6):
            way = rng.normal(size=(50, 3))
            x = old[k] + way / np.linalg.norm(way, axis=1, keepdims=True) * radius[k] * rng.random((50, 1))
            for j in set(range(6)) - {k}:
                nearer = np.linalg.norm(x - old[j], axis=1) - np.linalg.norm(x - new[j], axis=1)
                assert (nearer <= loose[k] + 1e-9).all()
