"""Jobs over a folder of input tables.

Each function takes ``(spark, base_dir)``, reads the tables it needs from ``base_dir``
(``<name>.parquet``) and returns a DataFrame. Jobs that must write (outputs, snapshots,
streams) write under a fresh folder in the session's checkpoint root and return what
they wrote, read back.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import (agreement, article_network, categories, cluster, corpus_graph as corpus, counts, extract,
                                 graph, lookup, search, sketches, timeseries)
from textgraph.plans import exports, outputs
from textgraph.plans.articles import build_article_graphs, run_article_job
from textgraph.plans.feed_graphs import FeedGraphs, load_feed_graphs, write_feed_graphs
from textgraph.session import checkpoint_root, new_run_dir
from textgraph.sinks.writers import publish_snapshot, snapshot_versions, write_by_day, write_output
from textgraph.sources import articles as article_source
from textgraph.sources import feed
from textgraph.sources import replies as reply_source
from textgraph.sources.tables import read_table

TOP_N = 10
# Example range of the node-output scan: one week.
SCAN_START = "2025-03-08T00:00:00Z"
SCAN_END = "2025-03-15T00:00:00Z"


def _articles(spark, base_dir):
    return read_table(spark, base_dir, "articles")


def _article_graphs(spark, base_dir):
    return build_article_graphs(_articles(spark, base_dir), read_table(spark, base_dir, "lexicon"),
                                read_table(spark, base_dir, "trigger_words"))


# Article path ---------------------------------------------------------------------------

def _written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as the output ``name`` under a fresh folder and return it read back."""
    path = write_output(df, new_run_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _json_written(documents: DataFrame, name: str) -> DataFrame:
    """Write the ``json`` column as JSON Lines, one document a line, beside the table itself."""
    table = _written(documents, name)
    table.select("json").write.text(new_run_dir(documents.sparkSession, f"{name}-lines"))
    return table


def _article_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return article_source.article_documents(_articles(spark, base_dir))


def article_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the document table of the article files (``doc_id, ts, text``), and beside it
    the quarantined articles with their reasons."""
    _written(article_rejects(spark, base_dir), "article-rejects")
    return _written(_article_documents(spark, base_dir), "article-documents")


def article_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return article_source.article_rejects(_articles(spark, base_dir))


def article_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the ingested documents as broker messages: ``key, value`` as bytes."""
    from textgraph.streaming.messages import encode_messages, write_message_files
    topic = new_run_dir(spark, "article-topic")
    write_message_files(encode_messages(_article_documents(spark, base_dir)), topic)
    return spark.read.parquet(topic)


def text_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.text_segments(_article_documents(spark, base_dir))


def lexicon_resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    return extract.lexicon_resolved(read_table(spark, base_dir, "lexicon"))


def lexicon_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    docs = _article_documents(spark, base_dir)
    mentions = extract.lexicon_mentions(docs, extract.lexicon_resolved(read_table(spark, base_dir, "lexicon")))
    with extract.small_batches(spark):
        return _written(mentions, "lexicon-nodes")


def lexicon_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    built = _article_graphs(spark, base_dir)
    return _written(built.edges, "lexicon-edges")


def article_graphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole article job into a fresh folder; return the written graphs."""
    out = new_run_dir(spark, "article-graphs")
    paths = run_article_job(_articles(spark, base_dir), read_table(spark, base_dir, "lexicon"),
                            read_table(spark, base_dir, "trigger_words"), out)
    return spark.read.parquet(paths["graphs"])


def search_network(spark: SparkSession, base_dir: str, words: Sequence[str] = ("mice", "dose")) -> DataFrame:
    """One graph from the articles that hold all of ``words``."""
    return search.search_network(_article_documents(spark, base_dir), read_table(spark, base_dir, "lexicon"),
                                 read_table(spark, base_dir, "trigger_words"), words)


def search_trends(spark: SparkSession, base_dir: str, words: Sequence[str] = ("mice", "dose")) -> DataFrame:
    """The relations of ``search_network`` by publication year."""
    return search.search_trends(_article_documents(spark, base_dir), _articles(spark, base_dir), read_table(spark, base_dir, "lexicon"),
                                read_table(spark, base_dir, "trigger_words"), words)


def current_article_network(spark: SparkSession, base_dir: str) -> DataFrame:
    """The network of all articles in their newest versions, merged in two deliveries: the
    second withdraws what it revises of the first."""
    root, articles = new_run_dir(spark, "article-network"), _articles(spark, base_dir)
    middle = articles.agg(F.timestamp_micros(F.avg(F.unix_micros("received_at")).cast("bigint")).alias("t")).first()["t"]
    early = F.coalesce(F.col("received_at") < F.lit(middle), F.lit(False))
    for delivery in (articles.where(early), articles.where(~early)):
        article_network.merge_articles(delivery, read_table(spark, base_dir, "lexicon"), read_table(spark, base_dir, "trigger_words"), root)
    return article_network.read_network(spark, root)


def article_top_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    built = _article_graphs(spark, base_dir)
    return counts.top_n(counts.entity_totals(built.nodes), counts.entity_order(), TOP_N)


# Feed and annotator replies ---------------------------------------------------------------

def feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_rejects(feed.classify_records(read_table(spark, base_dir, "feed_records")))


def late_feed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.late_records(read_table(spark, base_dir, "feed_records"))


def annotation_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    parsed = reply_source.parse_replies(read_table(spark, base_dir, "annotator_replies"))
    return reply_source.annotation_outcomes(parsed)


def _chosen(spark, base_dir):
    parsed = reply_source.parse_replies(read_table(spark, base_dir, "annotator_replies"))
    return reply_source.chosen_replies(parsed, reply_source.annotation_outcomes(parsed))


def reply_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_source.reply_nodes(_chosen(spark, base_dir))


def reply_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return reply_source.reply_edges(_chosen(spark, base_dir))


def reply_offset_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    from textgraph.operators.validate import offset_mismatches
    g = load_feed_graphs(spark, base_dir)
    return offset_mismatches(g.nodes, g.documents)


# Graph documents ----------------------------------------------------------------------------

def rebuild_graphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Graph documents of the whole feed, computed as a batch."""
    return load_feed_graphs(spark, base_dir).graphs


def rebuild_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill all outputs into a fresh folder; return the written graph documents."""
    out = new_run_dir(spark, "outputs")
    paths = outputs.rebuild_outputs(load_feed_graphs(spark, base_dir), out)
    return spark.read.parquet(paths["graphs"])


def graph_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    return _json_written(exports.graph_json(rebuild_graphs(spark, base_dir)), "graph-documents")


def node_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return _written(graph.node_arrays(g.docs, g.nodes), "node-arrays")


def edge_arrays(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return _written(graph.edge_arrays(g.docs, g.edges), "edge-arrays")


def viewer_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.viewer_nodes(rebuild_graphs(spark, base_dir))


def viewer_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return graph.viewer_edges(rebuild_graphs(spark, base_dir))


def resolved_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return graph.resolved_triples(g.nodes, g.edges)


def dangling_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return graph.dangling_edges(g.nodes, g.edges)


def scan_outputs_by_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the node output, then read back the nodes of one week, as a dashboard does."""
    out = new_run_dir(spark, "node-output")
    g = load_feed_graphs(spark, base_dir)
    write_by_day(g.nodes.select("doc_id", "ts", "node_key", "text", "start_pos", "end_pos", "wid", "rho", "categories"), out)
    return outputs.scan_outputs(spark, out, SCAN_START, SCAN_END)


# Counts and leaders ---------------------------------------------------------------------------

def doc_entity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.doc_entity_counts(load_feed_graphs(spark, base_dir).nodes)


def doc_relation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.doc_relation_counts(load_feed_graphs(spark, base_dir).edges)


def entity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.entity_totals(load_feed_graphs(spark, base_dir).nodes)


def relation_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.relation_totals(load_feed_graphs(spark, base_dir).edges)


def top_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.top_n(entity_totals(spark, base_dir), counts.entity_order(), TOP_N)


def top_relations(spark: SparkSession, base_dir: str) -> DataFrame:
    return counts.top_n(relation_totals(spark, base_dir), counts.relation_order(), TOP_N)


def _written_graphs(spark: SparkSession, base_dir: str, *tables: str) -> FeedGraphs:
    """The feed's graph tables; those named are decoded once, for jobs that read them several times."""
    return write_feed_graphs(load_feed_graphs(spark, base_dir), new_run_dir(spark, "feed-graphs"), *tables)


def _replace_snapshot(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` as the next version of snapshot ``name``, at the same place in every run."""
    spark = df.sparkSession
    root = os.path.join(checkpoint_root(spark), name)
    versions = snapshot_versions(spark, root)
    return spark.read.parquet(publish_snapshot(df, root, versions[-1] + 1 if versions else 1))


def entity_totals_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the corpus totals into the previous snapshot and publish the new snapshot."""
    merged = counts.merge_counts(read_table(spark, base_dir, "entity_snapshot"),
                                 entity_totals(spark, base_dir), counts.ENTITY_KEYS)
    return _replace_snapshot(merged, "entity-totals")


def relation_totals_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    merged = counts.merge_counts(read_table(spark, base_dir, "relation_snapshot"),
                                 relation_totals(spark, base_dir), counts.RELATION_KEYS, drop_null_keys=False)
    return _replace_snapshot(merged, "relation-totals")


def entity_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _written_graphs(spark, base_dir, "docs", "nodes")
    return _written(counts.entity_leaders(g.docs, g.nodes), "entity-leaders")


def relation_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _written_graphs(spark, base_dir, "docs", "edges")
    return _written(counts.relation_leaders(g.docs, g.edges), "relation-leaders")


def approx_top_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_top_entities(load_feed_graphs(spark, base_dir).nodes, TOP_N)


def approx_distinct_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return sketches.approx_distinct_per_day(g.docs, g.nodes)


# Clustering --------------------------------------------------------------------------------------

def node_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster.node_features(load_feed_graphs(spark, base_dir).nodes)


def clusterable_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster.clusterable_nodes(load_feed_graphs(spark, base_dir).nodes)


def cluster_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster.cluster_nodes(clusterable_nodes(spark, base_dir))


def cluster_silhouette(spark: SparkSession, base_dir: str) -> DataFrame:
    clustered = cluster.cluster_nodes(clusterable_nodes(spark, base_dir), with_scores=True)
    return cluster.silhouette_from_scores(clustered)


def cluster_centers(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster.cluster_centers(cluster_nodes(spark, base_dir))


def cluster_entity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cluster.cluster_entity_counts(cluster_nodes(spark, base_dir))


def _dominant(g):
    clustered = cluster.cluster_nodes(cluster.clusterable_nodes(g.nodes))
    return cluster.dominant_cluster(cluster.cluster_entity_counts(clustered), g.docs)


def dominant_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    return _written(_dominant(load_feed_graphs(spark, base_dir)), "dominant-clusters")


def leader_json_export(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _written_graphs(spark, base_dir, "docs", "nodes", "edges")
    return _json_written(exports.leader_json(
        counts.entity_leaders(g.docs, g.nodes), counts.relation_leaders(g.docs, g.edges), _dominant(g)), "leader-documents")


# The graph of the whole corpus --------------------------------------------------------------------

def corpus_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge all graph documents into one stored graph of the corpus; return its relations."""
    root = new_run_dir(spark, "corpus-graph")
    g = load_feed_graphs(spark, base_dir)
    corpus.merge_into_graph(g.nodes, g.edges, root)
    return corpus.read_graph(spark, root)


def repurposing_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drugs that may help against further diseases, by the genes and proteins between them."""
    return corpus.repurposing_candidates(corpus_graph(spark, base_dir), load_feed_graphs(spark, base_dir).nodes)


def entity_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How central each entity of the corpus graph is."""
    return corpus.entity_importance(corpus_graph(spark, base_dir), new_run_dir(spark, "entity-importance"))


def entity_category_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn categories from entity names, save the model, and name one for entities without any."""
    names = categories.entity_names(read_table(spark, base_dir, "lexicon"), load_feed_graphs(spark, base_dir).nodes)
    return categories.fill_in_categories(_written(names, "entity-names"), new_run_dir(spark, "entity-categories"))


# Built-in extractor beside the annotator ---------------------------------------------------------

def _article_replies(spark, base_dir, built):
    """Documents with a chosen reply, and those replies, decoded."""
    documents = built.documents.select("doc_id")
    parsed = reply_source.parse_replies(read_table(spark, base_dir, "article_replies").join(documents, "doc_id", "left_semi"))
    outcomes = reply_source.annotation_outcomes(parsed)
    return outcomes.where("outcome = 'ok'").select("doc_id"), reply_source.chosen_replies(parsed, outcomes)


def extractor_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per annotated article, the mentions that the extractor and the annotator share."""
    built = _article_graphs(spark, base_dir)
    annotated, chosen = _article_replies(spark, base_dir, built)
    mentions = built.nodes.join(annotated, "doc_id", "left_semi")
    return agreement.extractor_agreement(annotated, mentions, reply_source.reply_nodes(chosen))


def article_relation_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relation labels of the extractor over all articles, beside the annotator's."""
    built = _article_graphs(spark, base_dir)
    annotated, chosen = _article_replies(spark, base_dir, built)
    return agreement.relation_totals_by_side(annotated, built.edges, reply_source.reply_edges(chosen))


# Lookups ---------------------------------------------------------------------------------------------

def _lookups(spark, base_dir):
    return read_table(spark, base_dir, "graph_lookups")


def graph_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feed's graphs as a table for lookups by id; return it read back."""
    return lookup.store_graphs(rebuild_graphs(spark, base_dir), new_run_dir(spark, "graph-store"))


def latest_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.latest_graph(graph_store(spark, base_dir))


def list_graph_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.list_graph_ids(load_feed_graphs(spark, base_dir).docs)


def graphs_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.graphs_by_id(graph_store(spark, base_dir), _lookups(spark, base_dir))


def graph_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.graph_count(load_feed_graphs(spark, base_dir).docs)


def new_graph_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.new_graph_ids(load_feed_graphs(spark, base_dir).docs, _lookups(spark, base_dir))


def lookup_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup.lookup_replay(_written_graphs(spark, base_dir, "docs").docs, _lookups(spark, base_dir))


# Dashboard panels --------------------------------------------------------------------------------------

def graph_time_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return timeseries.graph_time_histogram(rebuild_graphs(spark, base_dir))


def rho_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return timeseries.rho_moving_average(g.docs, g.nodes)


def wid_moving_average(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return timeseries.wid_moving_average(g.docs, g.nodes)


def avg_edge_destination(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return timeseries.avg_edge_destination(g.docs, g.edges)


def avg_edge_source(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return timeseries.avg_edge_source(g.docs, g.edges)


def top_entity_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _written_graphs(spark, base_dir, "docs", "nodes")
    return timeseries.top_term_counts(g.docs, counts.entity_leaders(g.docs, g.nodes))


def top_relation_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    g = _written_graphs(spark, base_dir, "docs", "edges")
    return timeseries.top_term_counts(g.docs, counts.relation_leaders(g.docs, g.edges))


def last_dominant_cluster(spark: SparkSession, base_dir: str) -> DataFrame:
    g = load_feed_graphs(spark, base_dir)
    return timeseries.last_dominant_cluster(g.docs, _dominant(g))


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the outputs, then refresh all seven panels over their whole time range."""
    out = new_run_dir(spark, "dashboard")
    outputs.rebuild_outputs(load_feed_graphs(spark, base_dir), out)
    return outputs.dashboard_refresh(spark, out)


# Streams ------------------------------------------------------------------------------------------------
# Each runs its stream over everything available in the table folder (``availableNow``),
# checkpointed under a fresh folder of the checkpoint root, and returns the final result.

def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the feed topic as a stream; return the accepted documents."""
    from textgraph.streaming import feed as feed_stream
    from textgraph.streaming.sources import read_table_stream
    run = new_run_dir(spark, "feed-ingest")
    _run(feed_stream.start_feed_ingest(read_table_stream(spark, base_dir, "feed_records"),
                                       os.path.join(run, "out"), os.path.join(run, "checkpoint")))
    return feed_stream.ingested_documents(spark, os.path.join(run, "out"))


def _graph_stream_run(spark, base_dir):
    from textgraph.streaming.graph import start_graph_stream
    from textgraph.streaming.sources import read_table_stream
    run = new_run_dir(spark, "graph-stream")
    out = os.path.join(run, "out")
    _run(start_graph_stream(read_table_stream(spark, base_dir, "feed_records"),
                            lambda docs: read_table(spark, base_dir, "annotator_replies"), out,
                            os.path.join(run, "checkpoint")))
    return out


def feed_annotation_graphs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the graph stream with the built-in annotator inside it: there is no reply table.

    Documents whose calls all fail wait, and are sent again with the next micro-batch.
    Returns the graph documents written.
    """
    from textgraph.operators.annotate import call_annotator, lexicon_annotations
    from textgraph.streaming.graph import read_stream_output, start_graph_stream
    from textgraph.streaming.sources import read_table_stream
    run = new_run_dir(spark, "annotation-stream")
    out = os.path.join(run, "out")
    lexicon, triggers = read_table(spark, base_dir, "lexicon"), read_table(spark, base_dir, "trigger_words")
    _run(start_graph_stream(
        read_table_stream(spark, base_dir, "feed_records"),
        lambda docs: call_annotator(docs, lambda left: lexicon_annotations(left, lexicon, triggers), run),
        out, os.path.join(run, "checkpoint")))
    return read_stream_output(spark, out, "graphs")


def graph_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the whole graph stream; return the graph documents it wrote."""
    from textgraph.streaming.graph import read_stream_output
    out = _graph_stream_run(spark, base_dir)
    return read_stream_output(spark, out, "graphs")


def stream_entity_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the graph stream; return the entity leader series it recorded batch by batch."""
    from textgraph.streaming.graph import read_stream_output
    out = _graph_stream_run(spark, base_dir)
    return read_stream_output(spark, out, "entity_leaders")


def _totals_run(spark, base_dir, build, keys, schema):
    from textgraph.streaming import totals
    from textgraph.streaming.sources import read_table_stream
    run = new_run_dir(spark, "stream-totals")
    out = os.path.join(run, "out")
    _run(totals.start_totals(build(read_table_stream(spark, base_dir, "annotator_replies")), out,
                             os.path.join(run, "checkpoint")))
    return totals.current_totals(spark, out, keys, schema)


def stream_entity_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    from textgraph.streaming.totals import entity_count_stream
    return _totals_run(spark, base_dir, entity_count_stream, ["text", "categories"],
                       "text string, categories array<string>, count bigint")


def stream_relation_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    from textgraph.streaming.totals import relation_count_stream
    return _totals_run(spark, base_dir, relation_count_stream, ["text"], "text string, count bigint")


def stream_document_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live ten-minute document counts with a one-hour watermark; return each window's newest count."""
    from textgraph.streaming.histogram import current_histogram, start_histogram
    from textgraph.streaming.sources import read_table_stream
    run = new_run_dir(spark, "histogram")
    out = os.path.join(run, "out")
    _run(start_histogram(read_table_stream(spark, base_dir, "feed_records"), out,
                         os.path.join(run, "checkpoint")))
    return current_histogram(spark, out)


def annotate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annotate every feed document with the built-in lexicon annotator; one reply row each."""
    from textgraph.operators.annotate import lexicon_annotations
    docs = feed.feed_documents(feed.classify_records(read_table(spark, base_dir, "feed_records")))
    return lexicon_annotations(docs, read_table(spark, base_dir, "lexicon"),
                               read_table(spark, base_dir, "trigger_words"))
