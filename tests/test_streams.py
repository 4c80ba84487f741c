"""Streams equal the batch result whatever the micro-batch split, across a restart."""

import contextlib
import datetime as dt
import json
import os
import time
from pyspark.sql import functions as F

from textgraph.plans.feed_graphs import load_feed_graphs
from textgraph.sources.tables import read_table


def _split_feed(spark, small_tables, folder, parts):
    """Copy the feed table into ``parts`` files, in offset order, as a broker would deliver it."""
    records = read_table(spark, small_tables, "feed_records")
    bounds = records.agg(F.max("offset")).first()[0] + 1
    step = bounds // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        records.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step)) \
            .coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _graph_rows(df):
    return sorted((r.doc_id, r.ts, len(r.nodes), len(r.links), tuple(n.name for n in r.nodes)) for r in df.collect())


def test_scans_of_daily_outputs_skip_other_days(spark, small_tables, scratch):
    from textgraph.plans.outputs import scan_outputs
    from textgraph.sinks.writers import write_by_day
    nodes = load_feed_graphs(spark, small_tables).nodes
    write_by_day(nodes, scratch)
    found = scan_outputs(spark, scratch, "2025-03-08T00:00:00Z", "2025-03-15T00:00:00Z")
    want = nodes.where("ts >= timestamp'2025-03-08T00:00:00Z' and ts < timestamp'2025-03-15T00:00:00Z'")
    assert found.count() == want.count() > 0 and "day" not in found.columns
    assert 0 < len(found.inputFiles()) and "PartitionFilters: [isnotnull(day" in found._jdf.queryExecution().toString()


# Made-up records: each document is published twice, and the earlier record, in partition 0,
# says something else than the later one.
REVISIONS = [(partition, offset, minute, doc_id, text) for doc_id, first, second in (
    (1, "alphol treats betosis", "gammin treats betosis"), (2, "gammin", "gammin and gammin"), (3, "nothing", "alphol"))
    for partition, offset, minute, text in ((1, doc_id, 10, first), (0, 50 + doc_id, 30, second))]
