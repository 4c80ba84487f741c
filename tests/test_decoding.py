"""Jobs that write several graph tables decode the annotator's replies once."""

import datetime as dt
import json

import pytest

from textgraph.operators import graph
from textgraph.plans.feed_graphs import build_feed_graphs, write_feed_graphs
from textgraph.schemas import FEED_RECORDS
from textgraph.session import kept_on_disk

REPLIES = "reply_id long, doc_id long, attempt int, requested_at timestamp, status int, body string"
at = lambda minute: dt.datetime(2025, 3, 1, 0, minute, tzinfo=dt.timezone.utc)


def _body(*texts):
    nodes = {str(i): {"text": t, "start_pos": i, "end_pos": i + 1, "wid": i, "rho": 0.5, "categories": ["drug"]} for i, t in enumerate(texts)}
    return json.dumps({"nodes": nodes, "sentences": [{"edges": [{"edge_name": "treats", "src_pos": 0, "dst_pos": 1}]}]})


@pytest.fixture()
def records(spark):
    # Made up for the test: a repeated record, an id without a reply, one without a key and one without a value.
    rows = [(0, 0, b"1"), (0, 0, b"1"), (1, 0, b"2"), (2, 0, b"3"), (3, 0, None), (4, 0, b"5")]
    return spark.createDataFrame([(o, p, at(o), key, None if o == 4 else b'{"text": "a b"}', "topic", 0) for o, p, key in rows], FEED_RECORDS)


@pytest.fixture()
def replies(spark):
    """Replies, and how many of them were read so far. Made up: one comes twice, others have no or a broken body."""
    rows = [(1, 1, 1, at(1), 200, _body("alphol", None)), (1, 1, 1, at(1), 200, _body("alphol", None)), (2, 1, 2, at(2), 200, _body("late")),
            (3, 2, 1, at(1), 500, None), (4, 2, 2, at(2), 200, '{"nodes": {}, "sentences": []}'), (5, 3, 1, at(1), 200, '{"nodes": {'),
            (6, 3, 1, at(1), 200, None), (7, 3 + (1 << 40), 1, at(1), 200, _body("lost"))]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch
    return spark.createDataFrame(rows, REPLIES).mapInPandas(counted, REPLIES), read, len(rows)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_written_graph_tables_decode_replies_once(spark, records, replies, scratch):
    table, read, there = replies
    g = build_feed_graphs(records, table)
    written = write_feed_graphs(g, scratch, "docs", "nodes", "edges")
    assert read.value == there
    for name in ("docs", "nodes", "edges"):
        assert _rows(getattr(written, name)) == _rows(getattr(g, name))
    assert written.docs.count() == 2 and written.nodes.count() == 4  # a reply that comes twice counts twice


def test_graphs_and_arrays_share_their_sorted_rows(spark, records, replies):
    g = build_feed_graphs(records, replies[0])
    want = _rows(graph.node_arrays(g.docs, g.nodes))
    with kept_on_disk(graph.sorted_node_rows(g.nodes)):
        for df in (graph.node_arrays(g.docs, g.nodes), graph.graph_documents(g.docs, g.nodes, g.edges)):
            assert "InMemoryTableScan" in df._jdf.queryExecution().executedPlan().toString()
        assert _rows(graph.node_arrays(g.docs, g.nodes)) == want
