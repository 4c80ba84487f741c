"""Per-document clustering of graph nodes.

Every document gets its own k-means model over the unscaled feature vector
``[start_pos, end_pos, wid, rho]``. All documents are fitted in one job: nodes are
grouped by document and each group (one document's nodes, bounded by that document's
length) is fitted with NumPy inside the task. The algorithm is deterministic:
farthest-point seeding from the first point, then Lloyd iterations.

Silhouette, centres and counts are plain aggregates over the labelled nodes. The
silhouette uses ``mean ||x - y||^2 over y in C = ||x - mean(C)||^2 + var(C)``, so it
needs one row per point and cluster, never one row per pair of points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.functions.partitioning import by_key

FEATURE_COLUMNS = ("start_pos", "end_pos", "wid", "rho")
DIMENSIONS = len(FEATURE_COLUMNS)

CLUSTERED_SCHEMA = ("doc_id long, node_key string, text string, categories array<string>, "
                    "features array<double>, prediction int")


def feature_vector(columns=FEATURE_COLUMNS):
    return F.array(*[F.col(c).cast("double") for c in columns]).alias("features")


def node_features(nodes: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """``doc_id, node_key, features``: the chosen columns as doubles, nulls and NaN kept."""
    return nodes.select("doc_id", "node_key", feature_vector(columns))


def clusterable_nodes(nodes: DataFrame, columns=FEATURE_COLUMNS) -> DataFrame:
    """Nodes that take part in clustering: text and categories present (an empty list
    counts as present) and every feature neither null nor NaN."""
    complete = F.forall("features", lambda x: x.isNotNull() & ~F.isnan(x))
    return (nodes.select("doc_id", "node_key", "text", "categories", feature_vector(columns))
            .where(F.col("text").isNotNull() & F.col("categories").isNotNull() & complete))


def kmeans_labels(points: np.ndarray, k: int, max_iter: int) -> np.ndarray:
    """Deterministic k-means labels for points already in their canonical order.

    Seeds: the first point, then repeatedly the point farthest (squared Euclidean) from
    its nearest seed, earliest on ties, until ``k`` seeds or that distance is 0. Lloyd
    rounds assign to the nearest centre (lower index on ties) and move centres to their
    members' mean (an empty cluster keeps its centre) until assignments repeat, at most
    ``max_iter`` assignments. Labels are renumbered by first member in point order.
    """
    n = len(points)
    if n == 0:
        return np.zeros(0, dtype=np.int32)
    k = min(k, len(np.unique(points, axis=0)))
    seeds = [0]
    nearest = ((points - points[0]) ** 2).sum(axis=1)
    while len(seeds) < k:
        far = int(np.argmax(nearest))
        if nearest[far] <= 0:
            break
        seeds.append(far)
        nearest = np.minimum(nearest, ((points - points[far]) ** 2).sum(axis=1))
    centres = points[seeds].copy()

    def assign(c: np.ndarray) -> np.ndarray:
        dist = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        return dist.argmin(axis=1)

    labels = assign(centres)
    for _ in range(max_iter - 1):
        for j in range(len(centres)):
            members = labels == j
            if members.any():
                centres[j] = points[members].mean(axis=0)
        moved = assign(centres)
        if np.array_equal(moved, labels):
            break
        labels = moved
    _, first = np.unique(labels, return_index=True)
    renumber = np.empty(labels.max() + 1, dtype=np.int32)
    renumber[labels[np.sort(first)]] = np.arange(len(first), dtype=np.int32)
    return renumber[labels]


def silhouette_scores(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Per-point silhouette under squared Euclidean distance, O(n * clusters).

    Mean squared distance from x to the members of C is ``||x - mean(C)||^2 + var(C)``;
    for x's own cluster the mean over the other members is that times n / (n - 1).
    A point alone in its cluster, or with a = b, scores 0.
    """
    clusters = np.unique(labels)
    if len(clusters) < 2:
        return np.zeros(len(points))
    means = np.stack([points[labels == c].mean(axis=0) for c in clusters])
    sizes = np.array([(labels == c).sum() for c in clusters], dtype=np.float64)
    spread = np.array([((points[labels == c] - means[i]) ** 2).sum(axis=1).mean() for i, c in enumerate(clusters)])
    to_mean = ((points[:, None, :] - means[None, :, :]) ** 2).sum(axis=2) + spread[None, :]
    own = np.searchsorted(clusters, labels)
    own_size = sizes[own]
    with np.errstate(divide="ignore", invalid="ignore"):
        a = to_mean[np.arange(len(points)), own] * own_size / (own_size - 1)
        others = to_mean.copy()
        others[np.arange(len(points)), own] = np.inf
        b = others.min(axis=1)
        score = (b - a) / np.maximum(a, b)
    score[(own_size == 1) | (a == b)] = 0.0
    return score


def _cluster_group(k: int, max_iter: int, with_scores: bool):
    columns = ["doc_id", "node_key", "text", "categories", "features", "prediction"]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        points = np.vstack(pdf["features"].to_numpy()).astype(np.float64)
        order = np.lexsort((pdf["node_key"].to_numpy(), points[:, 0]))
        pdf = pdf.iloc[order].reset_index(drop=True)
        points = points[order]
        pdf["prediction"] = kmeans_labels(points, k, max_iter)
        if with_scores:
            pdf["score"] = silhouette_scores(points, pdf["prediction"].to_numpy())
            return pdf[columns + ["score"]]
        return pdf[columns]
    return fit


def cluster_nodes(clusterable: DataFrame, k: int = 4, max_iter: int = 20, with_scores: bool = False) -> DataFrame:
    """Label each clusterable node with its document's k-means cluster (``prediction``).

    ``k`` is capped at the number of distinct points of the document. With
    ``with_scores`` each node also gets its silhouette ``score``, computed in the same pass.
    """
    cols = by_key(clusterable.select("doc_id", "node_key", "text", "categories", "features"), "doc_id")
    schema = CLUSTERED_SCHEMA + (", score double" if with_scores else "")
    return cols.groupBy("doc_id").applyInPandas(_cluster_group(k, max_iter, with_scores), schema)


def silhouette_from_scores(clustered: DataFrame) -> DataFrame:
    """``doc_id, clusters, silhouette`` from nodes labelled with ``with_scores=True``."""
    per_doc = clustered.groupBy("doc_id").agg(F.countDistinct("prediction").cast("int").alias("clusters"),
                                              F.avg("score").alias("mean_score"))
    return per_doc.select("doc_id", "clusters",
                          F.when(F.col("clusters") > 1, F.col("mean_score")).alias("silhouette"))


def _center_columns() -> list:
    return [F.avg(F.col("features")[i]).alias(f"c{i}") for i in range(DIMENSIONS)]


def cluster_centers(clustered: DataFrame) -> DataFrame:
    """``doc_id, prediction, center, size``: element-wise mean of the members' features."""
    agg = clustered.groupBy("doc_id", "prediction").agg(*_center_columns(), F.count(F.lit(1)).alias("size"))
    return agg.select("doc_id", "prediction",
                      F.array(*[F.col(f"c{i}") for i in range(DIMENSIONS)]).alias("center"), "size")


def _sq_dist(features: str, center: str):
    return F.aggregate(
        F.zip_with(F.col(features), F.col(center), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x)


def cluster_silhouette(clustered: DataFrame) -> DataFrame:
    """``doc_id, clusters, silhouette``: mean silhouette under squared Euclidean distance;
    null when the document has one cluster; a point alone in its cluster scores 0."""
    centers = cluster_centers(clustered)
    spread = (clustered.join(centers, ["doc_id", "prediction"])
              .groupBy("doc_id", "prediction")
              .agg(F.first("center").alias("center"), F.first("size").alias("size"),
                   F.sum(_sq_dist("features", "center")).alias("ss")))
    spread = spread.select("doc_id", F.col("prediction").alias("other"), "center", "size",
                           (F.col("ss") / F.col("size")).alias("var"))
    pairs = clustered.select("doc_id", "node_key", "prediction", "features").join(spread, "doc_id")
    mean_dist = _sq_dist("features", "center") + F.col("var")
    own = F.col("prediction") == F.col("other")
    per_point = pairs.groupBy("doc_id", "node_key").agg(
        F.max(F.when(own & (F.col("size") > 1), mean_dist * F.col("size") / (F.col("size") - 1))).alias("a"),
        F.max(F.when(own, F.col("size"))).alias("own_size"),
        F.min(F.when(~own, mean_dist)).alias("b"),
        F.count(F.lit(1)).alias("clusters"))
    score = (F.when((F.col("own_size") == 1) | (F.col("a") == F.col("b")), F.lit(0.0))
             .otherwise((F.col("b") - F.col("a")) / F.greatest("a", "b")))
    per_doc = per_point.groupBy("doc_id").agg(F.max("clusters").cast("int").alias("clusters"),
                                              F.avg(score).alias("mean_score"))
    return per_doc.select("doc_id", "clusters",
                          F.when(F.col("clusters") > 1, F.col("mean_score")).alias("silhouette"))


def cluster_entity_counts(clustered: DataFrame) -> DataFrame:
    """Mentions per document, cluster and exact (text, categories): ``cluster_entities``."""
    return clustered.groupBy("doc_id", "prediction", "text", "categories") \
        .agg(F.count(F.lit(1)).alias("cluster_entities"))


def dominant_cluster(entity_counts: DataFrame, docs: DataFrame) -> DataFrame:
    """Per document, the cluster of its most repeated entity (not the largest cluster):
    highest count, ties to lowest prediction, then text, then categories."""
    key = F.struct((-F.col("cluster_entities")).alias("neg"), "prediction", "text", "categories")
    best = entity_counts.groupBy("doc_id").agg(F.min(key).alias("best"))
    return best.join(docs.select("doc_id", "ts"), "doc_id") \
        .select("doc_id", "ts", F.col("best.prediction").alias("prediction"))


def _ship_by_value() -> None:
    """Pickle this module's functions by value, so executors need not have the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
