"""Clusters of vectors against plain k-means in Python's integers. The vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from streamfold.llm.centroids import Rotation, cluster_vectors, nearest

VECTORS = "vec_id long, embedding array<float>, label int, cluster int"


def plain(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]
    centroids = [v for _, v in start]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, m) in zip(kept, found) if m == n]
            if mine:
                centroids[n] = [sum(x) // len(mine) for x in zip(*mine)]
    found = assign()
    per = {n: sum(d for d, m in found if m == n) for _, n in found}
    return sorted((i, n, d, per[n], sum(per.values()), centroids[n]) for (i, _), (d, n) in zip(kept, found))


def test_clusters_equal_plain_kmeans(spark):
    rng = random.Random(3)
    rows = [(i, [rng.choice([-1.5, 0.0, 0.25, 2.0]) + rng.gauss(0, 0.05) * (i % 3) for _ in range(6)]) for i in range(300)]
    rows = [(i, None if v is None else [float(np.float32(x)) for x in v]) for i, v in rows]
    rows += [(1000 + i, rows[5][1]) for i in range(50)]
    rows += [(2000, None), (2001, [1.0]), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [float("nan")] * 6), (2004, [float("-inf")] + [0.0] * 5), (2005, [])]
    found = cluster_vectors(spark.createDataFrame([(i, v, 1, 7) for i, v in rows], VECTORS), clusters=9, rounds=3, dimensions=6, leading=2)
    assert sorted(map(tuple, found.collect())) == plain(rows, 9, 3, 6)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = [(1, [0.5, -0.001]), (2, [0.5, -0.001]), (3, [9.0, 9.0])]
    found = cluster_vectors(spark.createDataFrame([(*r, None, None) for r in rows], VECTORS), dimensions=2, leading=1)
    assert sorted(map(tuple, found.collect())) == plain(rows, 40, 5, 2)
    assert cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_components_too_large_for_exact_distances_fail(spark):
    with pytest.raises(Exception, match="component"):
        cluster_vectors(spark.createDataFrame([(1, [3e30, 0.0], None, None)], VECTORS), dimensions=2)


def test_bounds_never_lose_the_nearest():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-500, 500, (3000, 16)) * rng.integers(0, 2, 16)
    centroids = np.concatenate([vectors[:30], vectors[:5]])
    rotate = Rotation(len(vectors), vectors.sum(0).astype(float), (vectors.T @ vectors).astype(float), leading=3)
    chosen, distances = nearest(vectors, rotate(vectors), centroids, rotate(centroids))
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (chosen == every.argmin(axis=1)).all() and (distances == every.min(axis=1)).all()
