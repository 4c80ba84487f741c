"""A four-document example checked by hand: extraction, totals, leaders, clusters, panels."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from textgraph.operators import cluster, counts, extract, graph, timeseries

UTC = dt.timezone.utc
DOCS = [
    (1, dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC), "Aspirin inhibits COX1. Aspirin reduces pain. COX1 causes fever."),
    (2, dt.datetime(2024, 1, 1, 0, 1, tzinfo=UTC), "Water reduces fever. Cell."),
    (3, dt.datetime(2024, 1, 1, 0, 3, tzinfo=UTC), "Mild fever."),
    (4, dt.datetime(2024, 1, 1, 0, 4, tzinfo=UTC), "Nothing here."),
]
LEXICON = [("aspirin", 100, 0.5, ["drug"]), ("cox1", 5000, 0.75, ["gene", "protein"]),
           ("pain", 20000, 0.25, ["disease"]), ("water", 40000, 0.125, None), ("cell", 60000, 0.5, []),
           ("fever", 90000, 0.5, ["disease"])]
TRIGGERS = [("inhibits", "inhibits"), ("reduces", "reduces"), ("causes", "causes")]


@pytest.fixture(scope="module")
def example(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, ts timestamp, text string")
    lexicon = spark.createDataFrame(LEXICON, "surface string, wid long, rho double, categories array<string>")
    triggers = spark.createDataFrame(TRIGGERS, "surface string, label string")
    mentions = extract.lexicon_mentions(docs, extract.lexicon_resolved(lexicon), keep_sentence=True).cache()
    relations = extract.lexicon_relations(docs, mentions, triggers).cache()
    nodes = (mentions.join(docs.select("doc_id", "ts"), "doc_id")
             .withColumn("node_key", F.col("node_id").cast("string")).cache())
    edges = relations.join(docs.select("doc_id", "ts"), "doc_id").cache()
    return docs, nodes, edges


def test_nodes_and_edges(example):
    _, nodes, edges = example
    got = sorted((r.doc_id, r.text, r.start_pos, r.end_pos) for r in nodes.collect())
    assert got == [(1, "Aspirin", 0, 7), (1, "Aspirin", 23, 30), (1, "COX1", 17, 21), (1, "COX1", 45, 49),
                   (1, "fever", 57, 62), (1, "pain", 39, 43), (2, "Cell", 21, 25), (2, "Water", 0, 5),
                   (2, "fever", 14, 19), (3, "fever", 5, 10)]
    got = sorted((r.doc_id, r.text, r.src_pos, r.dst_pos) for r in edges.collect())
    assert got == [(1, "causes", 45, 57), (1, "inhibits", 0, 17), (1, "reduces", 23, 39), (2, "reduces", 0, 14)]


def test_totals(example):
    _, nodes, edges = example
    ent = {(r.text, tuple(r.categories)): r["count"] for r in counts.entity_totals(nodes).collect()}
    assert ent == {("fever", ("disease",)): 3, ("Aspirin", ("drug",)): 2, ("COX1", ("gene", "protein")): 2,
                   ("Cell", ()): 1, ("pain", ("disease",)): 1}
    rel = {r.text: r["count"] for r in counts.relation_totals(edges).collect()}
    assert rel == {"reduces": 2, "causes": 1, "inhibits": 1}


def test_leaders(example):
    docs, nodes, edges = example
    ent = [(r.doc_id, r.text, r["count"]) for r in counts.entity_leaders(docs, nodes).orderBy("doc_id").collect()]
    assert ent == [(1, "Aspirin", 2), (2, "Aspirin", 2), (3, "fever", 3), (4, "fever", 3)]
    rel = [(r.doc_id, r.text, r["count"]) for r in counts.relation_leaders(docs, edges).orderBy("doc_id").collect()]
    assert rel == [(1, "causes", 1), (2, "reduces", 2), (3, "reduces", 2), (4, "reduces", 2)]


def test_leaders_from_prior_snapshot(spark, example):
    docs, nodes, _ = example
    prior = spark.createDataFrame([("pain", ["disease"], 5)], "text string, categories array<string>, count long")
    ent = [(r.doc_id, r.text, r["count"])
           for r in counts.entity_leaders(docs, nodes, prior=prior).orderBy("doc_id").collect()]
    assert ent == [(1, "pain", 6), (2, "pain", 6), (3, "pain", 6), (4, "pain", 6)]


def test_clusters_and_silhouette(example):
    docs, nodes, _ = example
    clustered = cluster.cluster_nodes(cluster.clusterable_nodes(nodes)).cache()
    labels = {}
    for r in clustered.orderBy("doc_id", F.col("features")[0]).collect():
        labels.setdefault(r.doc_id, []).append(r.prediction)
    assert labels == {1: [0, 1, 0, 2, 1, 3], 2: [0, 1], 3: [0]}
    sil = {r.doc_id: r.silhouette for r in cluster.cluster_silhouette(clustered).collect()}
    assert sil[1] == pytest.approx(0.666630, abs=1e-6)
    assert sil[2] == 0 and sil[3] is None
    scored = cluster.cluster_nodes(cluster.clusterable_nodes(nodes), with_scores=True)
    fast = {r.doc_id: r.silhouette for r in cluster.silhouette_from_scores(scored).collect()}
    assert fast[1] == pytest.approx(0.666630, abs=1e-6)
    assert fast[2] == 0 and fast[3] is None
    dom = {r.doc_id: r.prediction for r in
           cluster.dominant_cluster(cluster.cluster_entity_counts(clustered), docs).collect()}
    assert dom == {1: 0, 2: 0, 3: 0}


def test_panels(example):
    docs, nodes, edges = example
    rho = timeseries.rho_moving_average(docs, nodes, 60).orderBy("bucket_start").collect()
    assert [None if r.mean_rho is None else round(r.mean_rho, 6) for r in rho] == [0.541667, 0.375, None, 0.5, None]
    assert [None if r.moving_avg is None else round(r.moving_avg, 6) for r in rho] == [
        None, 0.541667, None, 0.458333, None]
    dst = timeseries.avg_edge_destination(docs, edges, 60).orderBy("bucket_start").collect()
    assert [None if r.mean_dst_pos is None else round(r.mean_dst_pos, 6) for r in dst][:2] == [37.666667, 14.0]
    src = timeseries.avg_edge_source(docs, edges, 60).orderBy("bucket_start").collect()
    assert [None if r.mean_src_pos is None else round(r.mean_src_pos, 6) for r in src][:2] == [22.666667, 0.0]


def test_graph_documents_have_empty_arrays(example):
    docs, nodes, edges = example
    graphs = {r.doc_id: r for r in graph.graph_documents(docs, nodes, edges).collect()}
    assert graphs[4].nodes == [] and graphs[4].links == []
    assert [n.name for n in graphs[1].nodes] == ["0", "17", "23", "39", "45", "57"]
    assert graphs[3].links == []


def test_silhouette_matches_pairwise_brute_force():
    import numpy as np
    rng = np.random.default_rng(5)
    points = np.vstack([rng.normal(c, 1.0, size=(6, 4)) for c in (0, 8, 20)])
    labels = cluster.kmeans_labels(points, 4, 20)
    fast = cluster.silhouette_scores(points, labels)
    for i, x in enumerate(points):
        own = labels == labels[i]
        dist = ((points - x) ** 2).sum(axis=1)
        if own.sum() == 1:
            assert fast[i] == 0
            continue
        a = dist[own].sum() / (own.sum() - 1)
        b = min(dist[labels == c].mean() for c in set(labels) if c != labels[i])
        assert fast[i] == pytest.approx((b - a) / max(a, b), rel=1e-9, abs=1e-12)


def test_kmeans_fewer_points_than_k():
    import numpy as np
    same = np.array([[1.0, 1, 1, 1]] * 3)
    assert list(cluster.kmeans_labels(same, 4, 20)) == [0, 0, 0]
    two = np.array([[0.0, 0, 0, 0], [5.0, 5, 5, 5], [0.0, 0, 0, 0]])
    assert list(cluster.kmeans_labels(two, 4, 20)) == [0, 1, 0]
