"""The whole streaming job: feed documents plus annotations become graphs.

The streaming plan classifies records and keeps the position of each document's earliest
record in keyed state. Each micro-batch then runs the batch operators on its own documents
and writes every output into ``batch_id=N`` folders; running totals are snapshot N =
snapshot N-1 merged with the batch, and leaders start from snapshot N-1.

When an earlier record of a document arrives later, the document is processed again. The
batch takes the old graph's counts out of the totals and lists the document as replaced, and
readers leave out its earlier rows. So graphs and totals don't depend on the order of arrival.

The list of replaced documents is written last and marks the batch as finished. Readers look
at finished batches only, so no output shows a batch that another output lacks. Everything a
batch writes is a function of its rows and snapshot N-1, so a replayed batch rewrites
identical files and a restart resumes from the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textgraph.operators import cluster, counts, graph, rollups
from textgraph.plans.feed_graphs import graphs_of_documents
from textgraph.session import kept_on_disk, settings
from textgraph.sinks.writers import batch_path, latest_snapshot, publish_snapshot, snapshot_versions, write_batch
from textgraph.sources import feed
from textgraph.streaming.state import STATE_STORE, earliest_per_key

_DOC = "doc_id bigint, ts timestamp, "
BATCH_OUTPUTS = {
    "documents": _DOC + "text string, partition int, offset bigint",
    "rejects": "partition int, offset bigint, ts timestamp, reason string",
    "graphs": _DOC + ("nodes array<struct<name:string,text:string,categories:array<string>,wid:bigint,rho:double>>, "
                      "links array<struct<source:bigint,target:bigint,value:string>>"),
    "nodes": _DOC + ("node_key string, node_id bigint, text string, start_pos bigint, end_pos bigint, wid bigint, "
                     "rho double, categories array<string>"),
    "edges": _DOC + "sentence_id int, edge_idx int, text string, src_pos bigint, dst_pos bigint",
    "node_arrays": _DOC + ("node_id array<string>, text array<string>, start_pos array<bigint>, end_pos array<bigint>, "
                           "wid array<bigint>, rho array<double>, categories array<array<string>>"),
    "edge_arrays": _DOC + "text array<string>, src_pos array<bigint>, dst_pos array<bigint>",
    "entity_leaders": _DOC + "text string, categories array<string>, count bigint",
    "relation_leaders": _DOC + "text string, count bigint",
    "dominant_clusters": _DOC + "prediction int",
    **rollups.ROLLUPS,
}
SNAPSHOTS = {"entity_totals": "text string, categories array<string>, count bigint",
             "relation_totals": "text string, count bigint"}
WAITING = "waiting"  # snapshots of the documents that have no usable reply yet
WAITING_SCHEMA = BATCH_OUTPUTS["documents"] + ", revised boolean"
REPLACED = "replaced"  # per finished batch, the documents whose earlier rows no longer count

# Replies come from a table, or from a function that gives them for a batch's documents.
Replies = DataFrame | Callable[[DataFrame], DataFrame]


def _snapshot(spark: SparkSession, root: str, before: int, schema: str) -> DataFrame:
    path = latest_snapshot(spark, root, before)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)


def _corrected(spark: SparkSession, out_dir: str, name: str, batch_id: int, replaced: DataFrame | None) -> DataFrame:
    """The totals ``name`` before the batch, without the earlier graphs of ``replaced`` documents."""
    before = _snapshot(spark, os.path.join(out_dir, name), batch_id, SNAPSHOTS[name])
    if replaced is None:
        return before
    rows, count, keys = (("nodes", counts.entity_totals, counts.ENTITY_KEYS) if name == "entity_totals"
                         else ("edges", counts.relation_totals, counts.RELATION_KEYS))
    old = count(read_stream_output(spark, out_dir, rows, batch_id).join(replaced, "doc_id", "left_semi"))
    return counts.merge_counts(before, old.withColumn("count", -F.col("count")), keys, drop_null_keys=False).where("count > 0")


def process_batch(batch: DataFrame, batch_id: int, replies: Replies, out_dir: str) -> None:
    """Run one micro-batch of new or revised records through the graph operators.

    Documents that had no usable reply in earlier batches are tried again with it. A batch
    without new records writes nothing unless such a document has its reply now.
    """
    spark = batch.sparkSession
    path = {name: os.path.join(out_dir, name) for name in [*BATCH_OUTPUTS, *SNAPSHOTS, WAITING, REPLACED]}
    batch = batch.persist()
    new = batch.where("reason is null").select("doc_id", "ts", "text", "partition", "offset", "revised")
    waiting = _snapshot(spark, path[WAITING], batch_id, WAITING_SCHEMA)
    quiet, none_waiting = batch.isEmpty(), waiting.isEmpty()
    docs = new if none_waiting else new.unionByName(waiting.join(new, "doc_id", "left_anti"))
    if quiet and none_waiting:
        batch.unpersist()
        return
    current = replies(docs) if callable(replies) else replies
    g = graphs_of_documents(docs, current.join(docs.select("doc_id"), "doc_id", "left_semi"))
    if quiet and g.docs.isEmpty():
        batch.unpersist()
        return

    def written(name: str, df: DataFrame) -> DataFrame:
        write_batch(df, path[name], batch_id)
        return spark.read.schema(BATCH_OUTPUTS[name]).parquet(batch_path(path[name], batch_id))

    written("rejects", batch.where("reason is not null").select("partition", "offset", "ts", "reason"))
    written("documents", new.drop("revised"))
    with kept_on_disk(g.parsed, g.docs):  # replies are decoded once for all three outputs
        nodes = written("nodes", g.nodes.select("doc_id", "ts", "node_key", "node_id", "text", "start_pos", "end_pos", "wid",
                                                "rho", "categories"))
        edges = written("edges", g.edges.select("doc_id", "ts", "sentence_id", "edge_idx", "text", "src_pos", "dst_pos"))
        with kept_on_disk(graph.sorted_node_rows(nodes), graph.sorted_edge_rows(edges)):  # graphs and arrays hold the same rows
            gdocs = written("graphs", graph.graph_documents(g.docs, nodes, edges)).select("doc_id", "ts")
            written("node_arrays", graph.node_arrays(gdocs, nodes))
            written("edge_arrays", graph.edge_arrays(gdocs, edges))
    publish_snapshot(docs.join(gdocs, "doc_id", "left_anti"), path[WAITING], batch_id)
    revised = gdocs.join(docs.where("revised"), "doc_id", "left_semi").select("doc_id")
    replaced = None if revised.isEmpty() else revised
    prev_e = _corrected(spark, out_dir, "entity_totals", batch_id, replaced)
    prev_r = _corrected(spark, out_dir, "relation_totals", batch_id, replaced)
    entity_leaders = written("entity_leaders", counts.entity_leaders(gdocs, nodes, prior=prev_e))
    relation_leaders = written("relation_leaders", counts.relation_leaders(gdocs, edges, prior=prev_r))
    publish_snapshot(counts.merge_counts(prev_e, counts.entity_totals(nodes), counts.ENTITY_KEYS),
                     path["entity_totals"], batch_id)
    publish_snapshot(counts.merge_counts(prev_r, counts.relation_totals(edges), counts.RELATION_KEYS,
                                         drop_null_keys=False), path["relation_totals"], batch_id)
    clustered = cluster.cluster_nodes(cluster.clusterable_nodes(nodes))
    dominant = written("dominant_clusters", cluster.dominant_cluster(cluster.cluster_entity_counts(clustered), gdocs))
    sums, terms = rollups.bucket_sums(gdocs, nodes, edges), rollups.bucket_terms(entity_leaders, relation_leaders)
    latest = rollups.bucket_latest(dominant, batch_id)
    if replaced is not None:
        before = {name: read_stream_output(spark, out_dir, name, batch_id) for name in (
            "graphs", "nodes", "edges", "entity_leaders", "relation_leaders", "dominant_clusters")}
        old = {name: rows.join(replaced, "doc_id", "left_semi") for name, rows in before.items()}
        sums = sums.union(rollups.withdrawn(rollups.bucket_sums(old["graphs"], old["nodes"], old["edges"])))
        terms = terms.union(rollups.withdrawn(rollups.bucket_terms(old["entity_leaders"], old["relation_leaders"])))
        valid = before["dominant_clusters"].join(replaced, "doc_id", "left_anti")
        latest = latest.union(rollups.renewed_latest(valid, old["dominant_clusters"], batch_id))
    written("bucket_sums", sums)
    written("bucket_terms", terms)
    written("bucket_latest", latest)
    publish_snapshot(revised, path[REPLACED], batch_id)
    batch.unpersist()


def earliest_records(records: DataFrame) -> DataFrame:
    """Classified records: of each document the one with the smallest ``(partition, offset)``
    until now, and each rejected record once."""
    classified = feed.classify_records(feed.drop_envelope_fields(records))
    key = F.when(F.col("reason").isNull(), F.col("doc_id")).otherwise(-feed.record_position() - 1)
    return earliest_per_key(classified.withColumn("record_key", key), "record_key").drop("record_key")


def start_graph_stream(records: DataFrame, replies: Replies, out_dir: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the graph stream over ``records`` (streaming feed records) with the annotator
    ``replies`` and write all outputs under ``out_dir``.

    ``replies`` is a table, or a function of the documents to annotate. A function may read
    the table anew, so that each micro-batch sees the replies that arrived since the stream
    began, or call an annotator (``operators.annotate.call_annotator``). With
    ``available_now=False`` the stream goes on; every ``processing_time`` it also tries the
    documents without a reply again, whether or not new records arrived.
    """
    writer = (earliest_records(records).writeStream.foreachBatch(lambda b, i: process_batch(b, i, replies, out_dir))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    # A stream that is to end with its input must not go on with empty micro-batches.
    with settings(records.sparkSession, STATE_STORE | {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(not available_now).lower()}):
        return writer.start()


def read_stream_output(spark: SparkSession, out_dir: str, name: str, before: int | None = None) -> DataFrame:
    """One output as all finished batches leave it, or those with ids below ``before``.

    A document's rows come from the last batch that gave it a graph. Of running totals this
    is the newest snapshot.
    """
    root, done = os.path.join(out_dir, name), snapshot_versions(spark, os.path.join(out_dir, REPLACED))
    done = [version for version in done if before is None or version < before]
    if name in SNAPSHOTS:
        return _snapshot(spark, root, done[-1] + 1 if done else 0, SNAPSHOTS[name])
    if not done:
        return spark.createDataFrame([], BATCH_OUTPUTS[name])
    rows = spark.read.schema(BATCH_OUTPUTS[name] + ", batch_id bigint").parquet(root).where(F.col("batch_id") <= done[-1])
    if name == "documents":
        return feed.feed_documents(rows.withColumn("reason", F.lit(None)))
    if name == "rejects" or name in rollups.ROLLUPS:
        return rows.drop("batch_id")
    replaced = (spark.read.schema("doc_id bigint, version bigint").parquet(os.path.join(out_dir, REPLACED))
                .where(F.col("version") <= done[-1]).groupBy("doc_id").agg(F.max("version").alias("since")))
    if replaced.isEmpty():
        return rows.drop("batch_id")
    return (rows.join(replaced, "doc_id", "left").where("since is null or batch_id >= since")
            .select(*[c for c in rows.columns if c != "batch_id"]))
