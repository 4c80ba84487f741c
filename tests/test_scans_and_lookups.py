"""Blocked prefix scans and the lookup replay against brute-force answers."""

import datetime as dt
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from textgraph.functions.scan import offset_block, range_block, running_aggregate
from textgraph.operators import lookup
from textgraph.plans.feed_graphs import build_feed_graphs, load_feed_graphs
from textgraph.sources.tables import read_table

UTC = dt.timezone.utc


def test_running_aggregate_matches_brute_force(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(3), i, rng.choice([None, rng.randrange(100)])) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, pos long, v long")
    for kind, inclusive in [("sum", True), ("max", False), ("min", True)]:
        got = running_aggregate(df, "v", kind, ["pos"], offset_block("pos", 16), ["g"], "r", inclusive)
        got = {(r.g, r.pos): r.r for r in got.collect()}
        for g, pos, _ in rows:
            prior = [v for gg, p, v in rows if gg == g and (p <= pos if inclusive else p < pos) and v is not None]
            if kind == "sum":
                want = sum(prior)
            else:
                want = (max if kind == "max" else min)(prior) if prior else None
            assert got[(g, pos)] == want, (kind, g, pos)


def test_lookup_replay_matches_brute_force(spark):
    t0 = dt.datetime(2025, 3, 1, tzinfo=UTC)
    docs = [(i, t0 + dt.timedelta(minutes=7 * i)) for i in range(1, 30)] + [(99, t0 + dt.timedelta(minutes=14))]
    rng = random.Random(3)
    routes = ["search", "get-doc-id", "get-doc-by-id", "other"]
    lookups = []
    for i in range(120):
        route = rng.choice(routes)
        at = t0 + dt.timedelta(minutes=rng.randrange(-10, 260))
        doc = rng.choice([None, 5, 99, 12345, 29]) if route == "get-doc-by-id" else None
        lookups.append((i, "v", at, route, doc))
    gdf = spark.createDataFrame(docs, "doc_id long, ts timestamp")
    ldf = spark.createDataFrame(lookups, "lookup_id long, viewer string, requested_at timestamp, route string, doc_id long")
    got = {r.lookup_id: (r.result_id, r.ids) for r in lookup.lookup_replay(gdf, ldf, list_cap=10).collect()}
    for lid, _, at, route, doc in lookups:
        seen = [(ts, d) for d, ts in docs if ts <= at]
        if route == "search":
            want = (max(seen)[1] if seen else None, None)
        elif route == "get-doc-id":
            want = (None, min(len(seen), 10))
        elif route == "get-doc-by-id":
            want = (doc if any(d == doc for _, d in seen) else None, None)
        else:
            want = (None, None)
        assert got[lid] == want, lid


def test_blocks_are_even_wherever_the_rows_are(spark):
    """Most rows fall into one second, many of them into one instant; each block holds its share."""
    rng = random.Random(5)
    rows = [(rng.choice([5, 5, 5, 6, rng.randrange(10 ** 9)]), i, rng.randrange(100)) for i in range(4000)]
    df = spark.createDataFrame(rows, "t long, ord long, v long")
    block = range_block(df, F.col("t"), F.col("ord"), blocks=16)
    got = df.withColumn("b", block).orderBy("t", "ord").collect()
    assert [r.b for r in got] == sorted(r.b for r in got)
    sizes = Counter(r.b for r in got)
    assert len(sizes) == 16 and max(sizes.values()) < 2 * len(rows) / 16
    running = {r.ord: r.r for r in running_aggregate(df, "v", "sum", ["t", "ord"], block, out="r").collect()}
    total = 0
    for t, i, v in sorted(rows):
        total += v
        assert running[i] == total
    assert df.limit(0).withColumn("b", range_block(df.limit(0), F.col("t"))).collect() == []


def test_lookups_return_the_graphs_asked_for(spark, small_tables, scratch, monkeypatch):
    built = load_feed_graphs(spark, small_tables).graphs
    graphs = {r.doc_id: (r.ts, r.nodes, r.links) for r in built.collect()}
    stored = lookup.store_graphs(built, os.path.join(scratch, "graphs"))
    newest = lookup.latest_graph(stored).first()
    assert (newest.timestamp, newest.id) == max((g[0], d) for d, g in graphs.items())
    asked = spark.createDataFrame([(d, "get-doc-by-id") for d in [*list(graphs)[:3], -5, None]], "doc_id long, route string")
    for few in (lookup.LITERAL_IDS, 2):
        monkeypatch.setattr(lookup, "LITERAL_IDS", few)
        assert {r.id: (r.timestamp, r.nodes, r.edges) for r in lookup.graphs_by_id(stored, asked).collect()} == {
            d: graphs[d] for d in list(graphs)[:3]}


def test_a_lookup_reads_only_row_groups_that_may_hold_the_id(spark, scratch):
    ids = range(0, 400_000, 2)
    graphs = spark.range(ids.start, ids.stop, ids.step, 4).select(
        F.col("id").alias("doc_id"), F.timestamp_seconds("id").alias("ts"),
        F.array(F.struct(F.repeat(F.sha2(F.col("id").cast("string"), 256), 9).alias("text"))).alias("nodes"), F.array().alias("links"))
    stored = lookup.store_graphs(graphs, os.path.join(scratch, "graphs"))

    def rows_read(doc_id):
        found = lookup.fetch_graphs(stored, [doc_id])
        assert len(found.collect()) == (doc_id in ids)
        plan = found._jdf.queryExecution().executedPlan()
        while plan.children().size():
            plan = plan.children().apply(0)
        return plan.metrics().apply("numOutputRows").value()

    assert 0 < rows_read(1234) < len(ids) / 8
    assert rows_read(1235) == 0  # within the ids' range, but in no row group by the Bloom filters


def test_lookups_on_empty_graphs(spark, small_tables, scratch):
    none = build_feed_graphs(read_table(spark, small_tables, "feed_records").where("false"), read_table(spark, small_tables, "annotator_replies"))
    empty = none.docs
    assert lookup.latest_graph(lookup.store_graphs(none.graphs, scratch)).count() == 0
    assert lookup.graph_count(empty).first().graphs == 0
    assert lookup.list_graph_ids(empty).count() == 0
