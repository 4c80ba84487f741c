"""Find each query vector's nearest vectors by cosine with vantage-point trees.

Vectors are dealt over shards, and each shard builds one tree: a vantage point, and the
rest split by their distance to it. The triangle inequality tells which half cannot hold a
nearer vector than those found. ``slack`` relaxes the rule: 1 gives exact results, larger
values leave halves that are merely unlikely. Equal vectors are searched once.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgraph.llm.common import materialize

SHARD_VECTORS = 10_000
QUERY_BLOCK = 1_000
LEAF = 64
SLACK = 1.15
TIE = 1e-12       # rounding allowed for in squared distances
DIGITS = 12       # scores equal to so many places are a tie


class VantageTree:
    """A tree over unit vectors; distances are Euclidean, which orders them as cosines do."""

    def __init__(self, units: np.ndarray):
        self.units, self.nodes = units, []
        self.root = self._build(np.arange(len(units)))

    def _build(self, members: np.ndarray) -> int:
        number = len(self.nodes)
        self.nodes.append(None)
        if len(members) <= LEAF:
            self.nodes[number] = (members, None)
            return number
        point, rest = members[0], members[1:]
        away = np.linalg.norm(self.units[rest] - self.units[point], axis=1)
        order = np.argsort(away, kind="stable")
        halves = np.array_split(order, 2)
        self.nodes[number] = (np.array([point]), [
            (self._build(rest[half]), away[half[0]], away[half[-1]]) for half in halves])
        return number

    def _away(self, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * queries @ self.units[members].T))

    def _homes(self, queries: np.ndarray) -> np.ndarray:
        """The leaf that each query reaches by always taking the half it lies in."""
        homes, stack = np.zeros(len(queries), int), [(self.root, np.arange(len(queries)))]
        while stack:
            node, active = stack.pop()
            members, halves = self.nodes[node]
            homes[active] = node
            if halves and len(active):
                (near, _, edge), (far, start, _) = halves
                inside = self._away(queries[active], members)[:, 0] <= (edge + start) / 2
                stack += [(near, active[inside]), (far, active[~inside])]
        return homes

    def search(self, queries: np.ndarray, k: int, slack: float) -> np.ndarray:
        """Distance of the ``k``-th nearest vector of each query, infinite where there are fewer.

        Each query first looks into its own leaf, so that the walk over the whole tree,
        made by all queries together, starts with tight bounds.
        """
        best = np.full((len(queries), k), np.inf)

        def offer(active: np.ndarray, away: np.ndarray) -> None:
            better = away.min(axis=1) < best[active, -1]
            best[active[better]] = np.sort(np.hstack([best[active[better]], away[better]]), axis=1)[:, :k]

        homes = self._homes(queries)
        for leaf in np.unique(homes):
            own = (homes == leaf).nonzero()[0]
            offer(own, self._away(queries[own], self.nodes[leaf][0]))
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, active, least = stack.pop()
            # No vector below is nearer than ``least``, by the triangle inequality.
            open_ = (least * slack <= best[active, -1]) & (homes[active] != node)
            active = active[open_]
            if len(active):
                members, halves = self.nodes[node]
                away = self._away(queries[active], members)
                offer(active, away)
                for half, low, high in halves or ():
                    stack.append((half, active, np.maximum(0, np.maximum(low - away[:, 0], away[:, 0] - high))))
        return best[:, -1]

    def within(self, queries: np.ndarray, reach: np.ndarray, slack: float) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and a vector no farther from it than ``reach``, ties included."""
        reach, found = np.sqrt(reach ** 2 + TIE), []
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, active, least = stack.pop()
            active = active[least * slack <= reach[active]]
            if len(active):
                members, halves = self.nodes[node]
                away = self._away(queries[active], members)
                rows, columns = (away <= reach[active, None]).nonzero()
                found.append((active[rows], members[columns]))
                for half, low, high in halves or ():
                    stack.append((half, active, np.maximum(0, np.maximum(low - away[:, 0], away[:, 0] - high)) - TIE ** 0.5))
        return tuple(np.concatenate(c) for c in zip(*found))


def _valid(vectors: DataFrame, vector: str) -> DataFrame:
    """``id, vector, size`` of the vectors that have a direction and only finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists(vector, lambda x: x != 0)
    return vectors.where(F.col(vector).isNotNull()).where(finite).where(nonzero)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, slack: float = SLACK,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest other rows of each query row.

    Scores are cosines of the original vectors in double precision; ties go to the smaller
    id, also between multiples of one vector. Vectors that are null, zero or hold null or
    non-finite numbers take no part, and vectors of different length are never compared. Rows
    that repeat an id each count, but never as neighbours of their own id.
    """
    columns = [F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    rows = _valid(vectors.select(*columns), "vector").withColumn("size", F.size("vector"))
    asked = _valid(queries.select(*columns), "vector").withColumn("size", F.size("vector"))
    # Of equal vectors only the k + 1 smallest ids can be among the nearest.
    equal = Window.partitionBy("vector").orderBy("id")
    distinct = materialize(
        rows.withColumn("nth", F.row_number().over(equal)).where(F.col("nth") <= k + 1)
        .groupBy("size", "vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "vectors-distinct")
    shards = distinct.count() // SHARD_VECTORS + 1
    blocks = asked.count() // QUERY_BLOCK + 1
    held = distinct.groupBy("size", F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard")).agg(
        F.collect_list(F.struct("vector", "ids")).alias("held"))
    wanted = asked.groupBy("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vector", "id")).alias("asked"))

    def matrix(column) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def run(batches):
        import pyarrow as pa
        for batch in batches:
            for row in range(batch.num_rows):
                held, asked = batch.column(0)[row].values, batch.column(1)[row].values
                points, wanted = matrix(held.field("vector")), matrix(asked.field("vector"))
                ids, names = held.field("ids").to_pylist(), asked.field("id").to_pylist()
                lengths, own = np.linalg.norm(points, axis=1), np.linalg.norm(wanted, axis=1)
                tree = VantageTree(points / lengths[:, None])
                units = wanted / own[:, None]
                asking, places = tree.within(units, tree.search(units, k + 1, slack), slack)
                order = np.argsort(asking, kind="stable")
                found = []
                for q, near in enumerate(np.split(places[order], np.cumsum(np.bincount(asking, minlength=len(wanted)))[:-1])):
                    scores = (points[near] * wanted[q]).sum(axis=1) / (lengths[near] * own[q])
                    pairs = [(-s.round(DIGITS), i, s) for p, s in zip(near, scores) for i in ids[p] if i != names[q]]
                    found += [(names[q], i, s) for _, i, s in sorted(pairs)[:k]]
                columns = list(zip(*found)) or [()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    parts = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = held.join(wanted, "size").repartition(parts, "shard", "block").select("held", "asked")
    near = pairs.mapInArrow(run, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.round("score", DIGITS).desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
