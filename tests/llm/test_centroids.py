import hashlib
import random

import numpy as np

from textgraph.llm import centroids

VECTORS = "vec_id bigint, embedding array<float>, v string"


def _brute(rows, clusters, rounds, seed="2"):
    kept = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in e]) for i, e, _ in rows
            if e is not None and len(e) == 3 and all(x is not None and np.isfinite(x) for x in e)]
    places = [v for _, v in sorted((hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(), v) for i, v in kept)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(places))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for k, own in members.items():
            places[k] = [sum(column) // len(own) for column in zip(*own)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    total = sum(d for _, _, d in found)
    return sorted((i, k, d, sum(e for _, j, e in found if j == k), total, tuple(places[k])) for i, k, d in found)


def test_clusters_equal_comparing_everything(spark):
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5, 0.4) for _ in range(3)], "x") for i in range(300)]
    rows += [(300 + i, [1.0, 1.0, 0.5 * i], "x") for i in range(4)] * 3  # ties and repeated rows
    rows += [(400, None, "x"), (401, [], "x"), (402, [1.0, 2.0], "x"), (403, [1.0, None, 2.0], None),
             (404, [1.0, float("nan"), 0.0], "x"), (405, [float("-inf"), 0.0, 0.0], "x"), (406, [0.0, 0.0, 0.0], "x")]
    out = centroids.cluster_vectors(spark.createDataFrame(rows, VECTORS).repartition(3), clusters=12, rounds=3, dimensions=3).collect()
    assert sorted((*r[:5], tuple(r.centroid)) for r in out) == _brute(rows, 12, 3)


def test_few_equal_huge_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0, 3.0], "x") for i in range(3)], VECTORS)
    assert {(r.cluster, r.distance, r.inertia) for r in centroids.cluster_vectors(same, dimensions=3).collect()} == {(0, 0, 0)}
    huge = spark.createDataFrame([(1, [3e38, 0.0, 0.0], "x"), (2, [-3e38, 0.0, 0.0], "x")], VECTORS)
    assert {r.distance for r in centroids.cluster_vectors(huge, dimensions=3).collect()} == {0}
    assert centroids.cluster_vectors(same.limit(0), dimensions=3).collect() == []


def test_bounds_skip_most_centroids_and_never_the_nearest():
    rng = np.random.default_rng(1)
    places = rng.integers(-5000, 5000, (40, 8))
    v = places[rng.integers(0, 40, 2000)] + rng.integers(-200, 200, (2000, 8))
    pivots = centroids.choose_pivots(places)
    cluster, distance, compared = centroids.nearest_centroids(v, centroids.pivot_distances(v, pivots), places, pivots)
    every = ((v[:, None] - places[None]) ** 2).sum(axis=2)
    assert (cluster == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert compared < 0.2 * every.size
