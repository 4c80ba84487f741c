"""Panels from rollups equal the panels computed from the rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from textgraph.operators import rollups, timeseries
from textgraph.plans import outputs

UTC = dt.timezone.utc
START = dt.datetime(2025, 3, 1, tzinfo=UTC)


def _tables(spark, seed, ids):
    """Made-up outputs of documents ``ids`` over 20 days."""
    rng = random.Random(seed)
    docs = [(i, START + dt.timedelta(seconds=rng.choice([rng.randrange(20 * 86400), rng.randrange(300)]), microseconds=rng.randrange(10 ** 6))) for i in ids]
    node = lambda d, t: (d, t, rng.choice([None, float("nan"), rng.randrange(1024) / 1024]), rng.choice([None, rng.randrange(10 ** 6)]))
    edge = lambda d, t: (d, t, rng.choice([None, rng.randrange(500)]), rng.randrange(500))
    leader = lambda d, t: (d, t, rng.choice(["a", "b", "b", "c", "d", None]))
    made = {"graphs": (docs, ""), "nodes": ([node(*d) for d in docs for _ in range(rng.randrange(4))], ", rho double, wid long"),
            "edges": ([edge(*d) for d in docs for _ in range(rng.randrange(3))], ", dst_pos long, src_pos long"),
            "entity_leaders": ([leader(*d) for d in docs], ", text string"), "relation_leaders": ([leader(*d) for d in docs], ", text string"),
            "dominant_clusters": ([(*d, rng.choice([None, 0, 1, 2])) for d in docs], ", prediction int")}
    return {name: spark.createDataFrame(rows, "doc_id long, ts timestamp" + more) for name, (rows, more) in made.items()}


def _pyramid(t, since=0):
    return {"bucket_sums": rollups.bucket_sums(t["graphs"], t["nodes"], t["edges"]),
            "bucket_terms": rollups.bucket_terms(t["entity_leaders"], t["relation_leaders"]),
            "bucket_latest": rollups.bucket_latest(t["dominant_clusters"], since)}


def _from_rows(t, start, end, interval):
    within = lambda df: df.where(F.col("ts") >= F.lit(start).cast("timestamp")).where(F.col("ts") < F.lit(end).cast("timestamp"))
    t = {name: within(df) for name, df in t.items()}
    b = timeseries.buckets_for(t["graphs"], interval)
    panels = {"rho_moving_average": timeseries.rho_moving_average(t["graphs"], t["nodes"], b), "wid_moving_average": timeseries.wid_moving_average(t["graphs"], t["nodes"], b),
              "avg_edge_destination": timeseries.avg_edge_destination(t["graphs"], t["edges"], b), "avg_edge_source": timeseries.avg_edge_source(t["graphs"], t["edges"], b),
              "top_entity_leaders": timeseries.top_term_counts(t["graphs"], t["entity_leaders"], b), "top_relation_leaders": timeseries.top_term_counts(t["graphs"], t["relation_leaders"], b),
              "last_dominant_cluster": timeseries.last_dominant_cluster(t["graphs"], t["dominant_clusters"], b)}
    rows = set()
    for panel, df in panels.items():
        for r in df.collect():
            named = {r["term"]: r["records"]} if "term" in df.columns else {k: v for k, v in r.asDict().items() if k != "bucket_start"}
            rows |= {(panel, r.bucket_start, k, None if v is None else round(v, 6)) for k, v in named.items()}
    return rows


def _panel_rows(df):
    return {(r.panel, r.bucket_start, r.series, None if r.value is None else round(r.value, 6)) for r in df.collect()}


@pytest.mark.parametrize("start, end, interval", [
    ("2025-03-01T00:00:00Z", "2025-04-01T00:00:00Z", None), ("2025-03-02T10:17:23Z", "2025-03-12T23:59:59Z", 86400), ("2025-03-01T00:00:07Z", "2025-03-01T00:04:41Z", None)])
def test_panels_equal_those_from_the_rows(spark, start, end, interval):
    tables = _tables(spark, 1, range(400))
    assert _panel_rows(rollups.panels(_pyramid(tables), start, end, interval)) == _from_rows(tables, start, end, interval)


def test_batches_add_up_and_rows_can_be_withdrawn(spark):
    """The second batch gives a quarter of the first one's documents other rows."""
    first, second = _tables(spark, 2, range(200)), _tables(spark, 3, range(150, 260))
    gone = {name: df.where("doc_id >= 150") for name, df in first.items()}
    valid = {name: df.where("doc_id < 150") for name, df in first.items()}
    a, b, minus = _pyramid(first, 1), _pyramid(second, 2), _pyramid(gone)
    both = {name: a[name].union(b[name]).union(rollups.withdrawn(minus[name])) for name in ("bucket_sums", "bucket_terms")}
    both["bucket_latest"] = a["bucket_latest"].union(b["bucket_latest"]).union(
        rollups.renewed_latest(valid["dominant_clusters"], gone["dominant_clusters"], 2))
    now = {name: valid[name].union(second[name]) for name in first}
    span = ("2025-03-01T00:00:00Z", "2025-03-15T12:30:00Z", 3600)
    assert _panel_rows(rollups.panels(both, *span)) == _from_rows(now, *span)


def test_no_documents_and_other_widths(spark):
    none = {name: df.limit(0) for name, df in _pyramid(_tables(spark, 1, range(3))).items()}
    assert rollups.panels(none).collect() == []
    with pytest.raises(ValueError):
        rollups.panels(none, interval_seconds=7)


def test_refresh_reads_rollups_only(spark, small_tables, scratch):
    from textgraph.plans.feed_graphs import load_feed_graphs
    paths = outputs.rebuild_outputs(load_feed_graphs(spark, small_tables), scratch)
    found = outputs.dashboard_refresh(spark, scratch)
    rows = {name: outputs.scan_outputs(spark, paths[name]) for name in (
        "graphs", "nodes", "edges", "entity_leaders", "relation_leaders", "dominant_clusters")}
    assert _panel_rows(found) == _from_rows(rows, "2000-01-01T00:00:00Z", "2100-01-01T00:00:00Z", None)
    assert {os.path.basename(os.path.dirname(f)) for f in found.inputFiles()} == set(rollups.ROLLUPS)
