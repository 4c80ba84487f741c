"""Graph documents from the broker feed and the annotator's replies (batch form).

Graph documents are the accepted feed documents that have a chosen annotator reply;
their nodes and edges are that reply flattened. The streaming job produces the same
rows micro-batch by micro-batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators.graph import graph_documents
from textgraph.session import kept_on_disk
from textgraph.sinks.writers import write_output
from textgraph.sources import feed, replies
from textgraph.sources.tables import read_table


@dataclass
class FeedGraphs:
    classified: DataFrame   # every feed record with doc_id/text or a reject reason
    documents: DataFrame    # accepted feed documents: doc_id, ts, text, partition, offset
    parsed: DataFrame       # every annotator reply, decoded
    outcomes: DataFrame     # one row per annotated document
    docs: DataFrame         # graph documents: doc_id, ts
    nodes: DataFrame        # graph nodes: reply_nodes columns plus ts
    edges: DataFrame        # graph edges: reply_edges columns plus ts

    @property
    def graphs(self) -> DataFrame:
        return graph_documents(self.docs, self.nodes, self.edges)


def build_feed_graphs(records: DataFrame, reply_rows: DataFrame) -> FeedGraphs:
    classified = feed.classify_records(records)
    return graphs_of_documents(feed.feed_documents(classified), reply_rows, classified)


def graphs_of_documents(documents: DataFrame, reply_rows: DataFrame,
                        classified: DataFrame | None = None) -> FeedGraphs:
    """Graph tables of already accepted documents (``doc_id, ts, ...``) and their replies."""
    parsed = replies.parse_replies(reply_rows).drop("body")
    outcomes = replies.annotation_outcomes(parsed)
    ok = outcomes.where(F.col("outcome") == "ok").select("doc_id")
    docs = documents.select("doc_id", "ts").join(ok, "doc_id", "left_semi")
    chosen = replies.chosen_replies(parsed, outcomes)
    nodes = replies.reply_nodes(chosen).join(docs, "doc_id")
    edges = replies.reply_edges(chosen).join(docs, "doc_id")
    return FeedGraphs(classified, documents, parsed, outcomes, docs, nodes, edges)


def load_feed_graphs(spark: SparkSession, base_dir: str) -> FeedGraphs:
    """Build the graph tables from the ``feed_records`` and ``annotator_replies`` tables."""
    return build_feed_graphs(read_table(spark, base_dir, "feed_records"),
                             read_table(spark, base_dir, "annotator_replies"))


def write_feed_graphs(g: FeedGraphs, out_dir: str, *tables: str) -> FeedGraphs:
    """``g`` with the named ``tables`` (of ``docs``, ``nodes`` and ``edges``) written once under
    ``out_dir``, for jobs that read them several times. Replies are decoded once for all of them."""
    spark, written = g.docs.sparkSession, {}
    with kept_on_disk(*[g.parsed, g.docs] if len(tables) > 1 else []):
        for name in tables:
            df = getattr(g, name)
            written[name] = spark.read.schema(df.schema).parquet(write_output(df, os.path.join(out_dir, name)))
    return replace(g, **written)
