"""Three small documents whose counts, arrays, lookups and panels are worked out by hand."""

import datetime as dt
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from textgraph.operators import cluster, counts, graph, lookup, timeseries
from textgraph.plans.outputs import rebuild_outputs
from textgraph.sources import feed
from textgraph.streaming.messages import encode_messages

at = lambda minute: dt.datetime(2024, 1, 1, 0, minute, tzinfo=dt.timezone.utc)
DOCS = [(1, at(0)), (2, at(1)), (3, at(3))]
NODES = [(1, at(0), "0", 0, "A", 0, 1, 10, 0.5, ["x"]), (1, at(0), "9", 9, "A", 9, 10, 10, math.nan, ["x"]),
         (1, at(0), "5", 5, "B", 5, 6, 40, 0.7, ["y", "z"]), (2, at(1), "3", 3, "B", 3, 4, None, None, None)]
EDGES = [(1, at(0), 1, 0, None, 88, 99), (1, at(0), 0, 1, "s", 5, 77), (1, at(0), 0, 0, "r", 0, 5), (2, at(1), 0, 0, "r", 3, 3)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id long, ts timestamp")


@pytest.fixture(scope="module")
def nodes(spark):
    return spark.createDataFrame(NODES, "doc_id long, ts timestamp, node_key string, node_id long, text string, start_pos long, "
                                 "end_pos long, wid long, rho double, categories array<string>")


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "doc_id long, ts timestamp, sentence_id int, edge_idx int, text string, src_pos long, dst_pos long")


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_counts_per_document(nodes, edges):
    assert rows(counts.doc_entity_counts(nodes)) == [(1, "A", ["x"], 2), (1, "B", ["y", "z"], 1), (2, "B", None, 1)]
    assert rows(counts.doc_relation_counts(edges)) == [(1, "r", 1), (1, "s", 1), (1, None, 1), (2, "r", 1)]


def test_ranks_follow_count_then_text(spark):
    totals = spark.createDataFrame([("b", 2), ("a", 2), (None, 2), ("c", 9), ("d", 1)], "text string, count long")
    top = counts.top_n(totals, counts.relation_order(), 4).orderBy("rank")
    assert [tuple(r) for r in top.collect()] == [(1, "c", 9), (2, None, 2), (3, "a", 2), (4, "b", 2)]


def test_arrays_run_parallel(docs, nodes, edges):
    first, second, third = graph.node_arrays(docs, nodes).orderBy("doc_id").collect()
    assert (first.node_id, first.text, first.wid, first.end_pos) == (["0", "5", "9"], ["A", "B", "A"], [10, 40, 10], [1, 6, 10])
    assert (second.wid, second.rho, second.categories) == ([None], [None], [None]) and third.text == third.rho == []
    first, _, third = graph.edge_arrays(docs, edges).orderBy("doc_id").collect()
    assert (first.text, first.src_pos, first.dst_pos) == (["r", "s", None], [0, 5, 88], [5, 77, 99]) and third.text == []


def test_viewer_rows(docs, nodes, edges):
    graphs = graph.graph_documents(docs, nodes, edges)
    assert rows(graph.viewer_nodes(graphs)) == [(1, 0, "0", "A", "x", "x"), (1, 1, "5", "B", "y", "y"), (1, 2, "9", "A", "x", "x"),
                                               (2, 0, "3", "B", "None", "None")]
    assert rows(graph.viewer_edges(graphs)) == [(1, 0, 0, 5, "r", "r"), (1, 1, 5, 77, "s", "s"), (1, 2, 88, 99, None, None),
                                               (2, 0, 3, 3, "r", "r")]


def test_edges_find_their_ends(nodes, edges):
    assert rows(graph.resolved_triples(nodes, edges), "doc_id", "subject", "relation", "object") == [(1, "A", "r", "B"), (2, "B", "r", "B")]
    assert rows(graph.dangling_edges(nodes, edges), "doc_id", "text", "missing") == [(1, "s", "target"), (1, None, "both")]


def test_lookups(spark, docs):
    asked = spark.createDataFrame([(1, "get-doc-by-id", 2), (2, "get-doc-id", None), (3, "search", 1), (4, "get-doc-by-id", 77)],
                                  "lookup_id long, route string, doc_id long")
    assert [tuple(r) for r in lookup.list_graph_ids(docs, 2).orderBy("position").collect()] == [(1, 1, at(0).replace(tzinfo=None)), (2, 2, at(1).replace(tzinfo=None))]
    assert lookup.graph_count(docs).first()[0] == 3
    assert sorted(r.doc_id for r in lookup.new_graph_ids(docs, asked).collect()) == [1, 3]


def test_centres_are_means(spark):
    points = spark.createDataFrame([(1, 0, [0.0, 1.0, 2.0, 3.0]), (1, 0, [2.0, 3.0, 4.0, 5.0]), (1, 1, [9.0] * 4)],
                                   "doc_id long, prediction int, features array<double>")
    assert rows(cluster.cluster_centers(points)) == [(1, 0, [1.0, 2.0, 3.0, 4.0], 2), (1, 1, [9.0] * 4, 1)]


def test_panels_by_minute(spark, docs, nodes, edges):
    series = lambda df: [tuple(r)[1:] for r in df.orderBy("bucket_start").collect()]
    assert series(timeseries.graph_time_histogram(graph.graph_documents(docs, nodes, edges), 60)) == [(1, 3, 3), (1, 1, 1), (0, 0, 0), (1, 0, 0)]
    assert series(timeseries.wid_moving_average(docs, nodes, 60)) == [(20.0, None), (None, None), (None, None), (None, None)]
    leaders = spark.createDataFrame([(at(0), t) for t in "aaabbccd"] + [(at(3), None), (at(3), "a")], "ts timestamp, text string")
    assert rows(timeseries.top_term_counts(docs, leaders, 60), "term", "is_other", "records") == [
        ("Other", True, 1), ("Other", True, 1), ("a", False, 1), ("a", False, 3), ("b", False, 2), ("c", False, 2)]
    dominant = docs.withColumn("prediction", F.when(F.col("doc_id") != 2, F.col("doc_id").cast("int"))).union(
        spark.createDataFrame([(9, at(0), 7)], "doc_id long, ts timestamp, prediction int"))
    assert series(timeseries.last_dominant_cluster(docs, dominant, 60)) == [(7,), (3,)]


def test_messages_hold_id_and_text(spark):
    docs = spark.createDataFrame([(12, 'a "b"\né')], "doc_id long, text string")
    message = encode_messages(docs).first()
    assert bytes(message.key) == b"12" and json.loads(bytes(message.value).decode()) == {"text": 'a "b"\né'}
    shipped = spark.createDataFrame([(1, "v", 2)], "offset long, `@version` string, n int")
    assert feed.drop_envelope_fields(shipped).columns == ["offset", "n"]
