"""The six store outputs and the running totals, written from graph tables.

``rebuild_outputs`` is the batch backfill: it rebuilds every output afresh, replacing
what an earlier run wrote. ``dashboard_refresh`` reads the written outputs back for a
time range and computes the seven dashboard panels together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import cluster, counts, graph, rollups
from textgraph.plans.feed_graphs import FeedGraphs
from textgraph.sinks.writers import write_by_day, write_output

OUTPUTS = ("graphs", "nodes", "edges", "node_arrays", "edge_arrays", "entity_leaders",
           "relation_leaders", "dominant_clusters", "entity_totals", "relation_totals", *rollups.ROLLUPS)


def output_paths(out_dir: str) -> dict[str, str]:
    return {name: os.path.join(out_dir, name) for name in OUTPUTS}


def rebuild_outputs(g: FeedGraphs, out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Overwrite every output under ``out_dir`` from the graph tables ``g``.

    Flat nodes and edges are written first and every other output is derived from the
    written copies, which cuts the lineage and avoids recomputing the reply parsing.
    """
    spark = g.docs.sparkSession
    paths = output_paths(out_dir)
    write_by_day(g.nodes.select("doc_id", "ts", "node_key", "node_id", "text", "start_pos", "end_pos", "wid",
                                "rho", "categories"), paths["nodes"], fmt)
    write_by_day(g.edges.select("doc_id", "ts", "sentence_id", "edge_idx", "text", "src_pos", "dst_pos"),
                 paths["edges"], fmt)
    nodes = spark.read.format(fmt).load(paths["nodes"]).drop("day")
    edges = spark.read.format(fmt).load(paths["edges"]).drop("day")
    docs = g.docs
    write_output(graph.graph_documents(docs, nodes, edges), paths["graphs"], fmt)
    docs = spark.read.format(fmt).load(paths["graphs"]).select("doc_id", "ts")
    write_output(graph.node_arrays(docs, nodes), paths["node_arrays"], fmt)
    write_output(graph.edge_arrays(docs, edges), paths["edge_arrays"], fmt)
    write_output(counts.entity_leaders(docs, nodes), paths["entity_leaders"], fmt)
    write_output(counts.relation_leaders(docs, edges), paths["relation_leaders"], fmt)
    clustered = cluster.cluster_nodes(cluster.clusterable_nodes(nodes))
    write_output(cluster.dominant_cluster(cluster.cluster_entity_counts(clustered), docs),
                 paths["dominant_clusters"], fmt)
    write_output(counts.entity_totals(nodes), paths["entity_totals"], fmt)
    write_output(counts.relation_totals(edges), paths["relation_totals"], fmt)
    leaders = [spark.read.format(fmt).load(paths[name]) for name in ("entity_leaders", "relation_leaders")]
    write_output(rollups.bucket_sums(docs, nodes, edges), paths["bucket_sums"], fmt)
    write_output(rollups.bucket_terms(*leaders), paths["bucket_terms"], fmt)
    write_output(rollups.bucket_latest(spark.read.format(fmt).load(paths["dominant_clusters"])), paths["bucket_latest"], fmt)
    return paths


def scan_outputs(spark: SparkSession, path: str, start=None, end=None, fmt: str = "parquet") -> DataFrame:
    """Rows of a written output with ``start <= ts < end`` (either bound optional).

    The range is pushed into the Parquet scan; of outputs written by day, only the folders
    of the range (and of a day on either side, for any session time zone) are read.
    """
    df = spark.read.format(fmt).load(path)
    daily = "day" in df.columns
    if start is not None:
        first = F.lit(start).cast("timestamp")
        df = df.where(F.col("ts") >= first)
        df = df.where(F.col("day") >= F.date_sub(first, 1)) if daily else df
    if end is not None:
        last = F.lit(end).cast("timestamp")
        df = df.where(F.col("ts") < last)
        df = df.where(F.col("day") <= F.date_add(last, 1)) if daily else df
    return df.drop("day") if daily else df


def dashboard_refresh(spark: SparkSession, out_dir: str, start: str | None = None, end: str | None = None,
                      interval_seconds: int | None = None, fmt: str = "parquet") -> DataFrame:
    """All seven panels over the outputs for ``[start, end)`` in one long table, from their
    rollups alone: ``panel, bucket_start, series, value``."""
    paths = output_paths(out_dir)
    return rollups.panels({name: spark.read.schema(schema).format(fmt).load(paths[name]) for name, schema in rollups.ROLLUPS.items()},
                          start, end, interval_seconds)
