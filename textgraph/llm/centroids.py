"""K-means over integer vectors, skipping centroids by Ptolemy's inequality.

For any four points, ``|xp * cq - xq * cp| / pq`` is a lower bound of the distance from ``x``
to ``c``. The pivots ``p`` and ``q`` stay fixed, so each vector's distances to them are
computed once and written beside it. In a round, a vector is compared with the centroid of
the smallest bound first; only centroids whose bound doesn't exceed that distance are then
compared exactly. Bounds are rounded down by more than floating point can err, and distances
and means are integers, so the result equals that of comparing everything with everything.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.llm.common import materialize

SCALE = 256
PIVOT_PAIRS = 8
ROUNDING = 2.0 ** -46  # far above the relative error of the few operations in a bound
ROWS = 1024            # vectors compared at a time


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int = SCALE) -> DataFrame:
    """``vec_id, v`` with ``v = floor(scale * x)`` for each component ``x``.

    Vectors that are null, have another length or hold null or non-finite components are left
    out. Components too large for distances to fit a bigint are taken as the largest that do.
    """
    most = float(math.isqrt(2 ** 62 // dimensions) // 2)
    x = F.col("embedding")
    usable = (F.size(x) == dimensions) & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(most)), F.lit(-most))))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.cast("array<bigint>").alias("v"))


def choose_pivots(points: np.ndarray, pairs: int = PIVOT_PAIRS) -> np.ndarray:
    """Up to ``pairs`` pairs of distinct ``points``, the farthest apart first, no point twice."""
    apart = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    chosen = []
    while len(chosen) < pairs and apart.size and apart.max() > 0:
        p, q = np.unravel_index(apart.argmax(), apart.shape)
        chosen.append((points[p], points[q]))
        apart[[p, q]] = apart[:, [p, q]] = 0
    return np.array(chosen, np.int64).reshape(len(chosen), 2, points.shape[1])


def pivot_distances(v: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances from each row of ``v`` to both pivots of every pair: (rows, pairs, 2)."""
    out = np.empty((len(v), len(pivots), 2))
    for i, pair in enumerate(pivots):
        for j, pivot in enumerate(pair):
            out[:, i, j] = np.sqrt(((v - pivot) ** 2).sum(axis=1))
    return out


def nearest_centroids(v: np.ndarray, cached: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid of each row (ties: the smaller number), its squared distance, and the comparisons made."""
    to_pivots = pivot_distances(centroids, pivots)
    between = np.sqrt(((pivots[:, 0] - pivots[:, 1]) ** 2).sum(axis=1).astype(float))
    bound = np.zeros((len(v), len(centroids)))
    for i in range(len(pivots)):
        a, b = np.outer(cached[:, i, 0], to_pivots[:, i, 1]), np.outer(cached[:, i, 1], to_pivots[:, i, 0])
        np.maximum(bound, (np.abs(a - b) - ROUNDING * (a + b)) / between[i], out=bound)
    first = bound.argmin(axis=1)
    best = ((v - centroids[first]) ** 2).sum(axis=1)
    row, other = np.nonzero(bound * bound * (1 - ROUNDING) <= best[:, None])
    exact = ((v[row] - centroids[other]) ** 2).sum(axis=1)
    # Each row keeps at least its first candidate, so every row has a smallest entry.
    order = np.lexsort((other, exact, row))
    start = order[np.searchsorted(row, np.arange(len(v)))]
    return other[start], exact[start], len(v) + len(row)


def _rows(batch, pairs: int):
    """Slices of a record batch as ``(ids, vectors, cached distances to the pairs of pivots)``."""
    for a in range(0, batch.num_rows, ROWS):
        part = batch.slice(a, ROWS)
        n = part.num_rows
        yield (part.column(0), part.column(1).flatten().to_numpy().reshape(n, -1),
               part.column(2).flatten().to_numpy().reshape(n, pairs, 2))


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for a in range(0, batch.num_rows, ROWS):
                part = batch.slice(a, ROWS)
                v = part.column(1).flatten().to_numpy().reshape(part.num_rows, -1)
                near = pivot_distances(v, pivots).reshape(part.num_rows, 2 * len(pivots))
                ends = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * near.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.ListArray.from_arrays(ends, pa.array(near.ravel()))], ["vec_id", "v", "near"])

    return vectors.mapInArrow(run, "vec_id bigint, v array<bigint>, near array<double>")


def _moved(vectors: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of the mean of each one's vectors."""
    def run(batches):
        import pyarrow as pa
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, v, near in _rows(batch, len(pivots)):
                cluster, _, _ = nearest_centroids(v, near, centroids, pivots)
                np.add.at(sums, cluster, v)
                counts += np.bincount(cluster, minlength=len(centroids))
        met = np.flatnonzero(counts)
        if len(met):
            yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(counts[met]), pa.array(sums[met].tolist(), pa.list_(pa.int64()))],
                                             ["cluster", "n", "total"])

    parts = vectors.mapInArrow(run, "cluster bigint, n bigint, total array<bigint>")
    total = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, sums in parts.groupBy("cluster").agg(F.sum("n"), F.array(*total)).collect():  # one row per centroid
        moved[cluster] = [int(s) // n for s in sums]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: str = "2") -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid`` for every usable vector.

    Clustering starts from the ``clusters`` vectors whose id and ``seed`` have the smallest
    digests, or from all if there are fewer. A centroid that loses all its vectors stays where
    it is. ``distance`` is squared and measured between integer vectors (see
    :func:`integer_vectors`, which also says which rows are left out); inertia is its sum.
    Repeated rows count each time. An empty table gives an empty result.
    """
    usable = integer_vectors(vectors, dimensions)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.select(digest.alias("digest"), "v").orderBy("digest", "v").limit(clusters).collect()
    centroids = np.array([row["v"] for row in first], np.int64).reshape(-1, dimensions)
    pivots = choose_pivots(centroids)
    cached = materialize(_with_pivots(usable, pivots), "centroid-vectors")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(cached, centroids, pivots)

    def assign(batches):
        import pyarrow as pa
        for batch in batches:
            for ids, v, near in _rows(batch, len(pivots)):
                cluster, distance, _ = nearest_centroids(v, near, centroids, pivots)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = materialize(cached.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "centroid-members")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per centroid
    summary = assigned.sparkSession.createDataFrame(
        [(cluster, own, sum(inertia.values()), centroids[cluster].tolist()) for cluster, own in inertia.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
