"""Clusters equal a plain search over all centroids, in Python's own integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from ovenflow.llm import centroids

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def plain(rows, dimensions, clusters, rounds, scale=64):
    kept = [
        (i, [math.floor(scale * float(np.float32(x))) for x in v])
        for i, v, _ in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    means = [v for _, v in order[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for c in range(len(means)):
            members = [v for (_, v), (_, at) in zip(kept, found) if at == c]
            if members:
                means[c] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    return sorted((i, c, d, sum(e for e, at in found if at == c), sum(e for e, _ in found), means[c]) for (i, _), (d, c) in zip(kept, found))


def made(n, dimensions, seed=5):
    """Random vectors around a few points, with many copies of one and rows that can't be used."""
    rng = random.Random(seed)
    middles = [[rng.uniform(-1, 1) for _ in range(dimensions)] for _ in range(7)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)], "x") for i in range(n)]
    rows += [(n + i, rows[0][1], "x") for i in range(n // 3)]
    rows += [(2 * n, None, "x"), (2 * n + 1, [0.0] * dimensions, None), (2 * n + 2, [1.0] * (dimensions - 1), "x")]
    rows += [(2 * n + 3, [None] + [0.5] * (dimensions - 1), "x"), (2 * n + 4, [math.nan] * dimensions, "x"), (2 * n + 5, [math.inf] * dimensions, "x")]
    return rows + rows[3:5]


@pytest.mark.parametrize(("n", "dimensions", "clusters"), [(300, 8, 16), (120, 3, 5), (4, 6, 16), (60, 1, 4)])
def test_equals_plain_search(spark, n, dimensions, clusters):
    rows = made(n, dimensions)
    found = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), dimensions=dimensions, clusters=clusters)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, dimensions, clusters, 3)


def test_bounds_hold_and_rule_centroids_out():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-60, 60, (6, 1, 64)) + rng.integers(-9, 9, (6, 80, 64))
    vectors = vectors.reshape(-1, 64)
    means = vectors[::40]
    simplex = centroids.Simplex.over(means)
    possible = centroids.possible(simplex.apexes(vectors), simplex.apexes(means))
    exact = centroids.squared_distances(vectors, means)
    assert possible[np.arange(len(vectors)), exact.argmin(axis=1)].all()
    assert possible.mean() < 0.3


def test_empty_table_and_components_out_of_range(spark):
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(Exception, match="must not exceed"):
        centroids.cluster_vectors(spark.createDataFrame([(1, [1e30] * 64, "x")], SCHEMA)).collect()
