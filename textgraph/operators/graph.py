"""Per-document graphs: nesting, column arrays, viewer shapes and edge resolution.

A graph is one document's nodes and links. Nesting collects one document's rows into
sorted arrays; the group is a single document, so its size is bounded by that
document's length, never by the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textgraph.schemas import GRAPH_LINK, GRAPH_NODE



def _empty(type_ddl: str):
    return F.expr(f"cast(array() as {type_ddl})")


_NODES_DDL = "array<struct<name:string,text:string,categories:array<string>,wid:bigint,rho:double>>"
_LINKS_DDL = "array<struct<source:bigint,target:bigint,value:string>>"


def sorted_node_rows(nodes: DataFrame) -> DataFrame:
    """Per document, node rows ordered by start position (nulls last), then node key."""
    row = F.struct(F.col("start_pos").isNull().alias("k0"), F.col("start_pos").alias("k1"),
                   F.col("node_key").alias("k2"), "text", "start_pos", "end_pos", "wid", "rho",
                   "categories")
    return nodes.groupBy("doc_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))


def sorted_edge_rows(edges: DataFrame) -> DataFrame:
    """Per document, edge rows ordered by sentence, then place in it."""
    row = F.struct("sentence_id", "edge_idx", "text", "src_pos", "dst_pos")
    return edges.groupBy("doc_id").agg(F.sort_array(F.collect_list(row)).alias("rows"))


def graph_documents(docs: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, ts, nodes, links``; no nodes or links gives empty arrays.

    ``nodes`` need ``doc_id, node_key, text, start_pos, wid, rho, categories``;
    ``edges`` need ``doc_id, sentence_id, edge_idx, text, src_pos, dst_pos``.
    """
    node_list = sorted_node_rows(nodes).select(
        "doc_id",
        F.transform("rows", lambda r: F.struct(
            r["k2"].alias("name"), r["text"].alias("text"), r["categories"].alias("categories"),
            r["wid"].alias("wid"), r["rho"].alias("rho"))).cast(T.ArrayType(GRAPH_NODE)).alias("nodes"))
    link_list = sorted_edge_rows(edges).select(
        "doc_id",
        F.transform("rows", lambda r: F.struct(
            r["src_pos"].alias("source"), r["dst_pos"].alias("target"),
            r["text"].alias("value"))).cast(T.ArrayType(GRAPH_LINK)).alias("links"))
    return (docs.select("doc_id", "ts")
            .join(node_list, "doc_id", "left")
            .join(link_list, "doc_id", "left")
            .select("doc_id", "ts",
                    F.coalesce("nodes", _empty(_NODES_DDL)).alias("nodes"),
                    F.coalesce("links", _empty(_LINKS_DDL)).alias("links")))


def _field(name: str):
    """A one-argument lambda for ``transform`` that takes field ``name`` of each element."""
    return lambda r: r[name]


def node_arrays(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Seven parallel arrays per document in graph node order; nulls keep their place."""
    rows = sorted_node_rows(nodes)
    fields = [("k2", "node_id", "array<string>"), ("text", "text", "array<string>"),
              ("start_pos", "start_pos", "array<bigint>"), ("end_pos", "end_pos", "array<bigint>"),
              ("wid", "wid", "array<bigint>"), ("rho", "rho", "array<double>"),
              ("categories", "categories", "array<array<string>>")]
    joined = docs.select("doc_id", "ts").join(rows, "doc_id", "left")
    return joined.select("doc_id", "ts", *[
        F.coalesce(F.transform("rows", _field(f)), _empty(t)).alias(name) for f, name, t in fields])


def edge_arrays(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Three parallel arrays per document in (sentence_id, edge_idx) order."""
    rows = sorted_edge_rows(edges)
    fields = [("text", "array<string>"), ("src_pos", "array<bigint>"), ("dst_pos", "array<bigint>")]
    joined = docs.select("doc_id", "ts").join(rows, "doc_id", "left")
    return joined.select("doc_id", "ts", *[
        F.coalesce(F.transform("rows", _field(f)), _empty(t)).alias(f) for f, t in fields])


def viewer_nodes(graphs: DataFrame) -> DataFrame:
    """Viewer node rows: ``doc_id, node_idx, id, label, title, group``; title and group are the
    first category, or ``None`` for a null or empty list."""
    exploded = graphs.select("doc_id", F.posexplode("nodes").alias("node_idx", "n"))
    title = F.coalesce(F.get(F.col("n.categories"), 0), F.lit("None"))
    return exploded.select("doc_id", F.col("node_idx").cast("int"), F.col("n.name").alias("id"),
                           F.col("n.text").alias("label"), title.alias("title"), title.alias("group"))


def viewer_edges(graphs: DataFrame) -> DataFrame:
    """Viewer edge rows: ``doc_id, link_idx, from, to, weight, title``; the label is both
    weight and title."""
    exploded = graphs.select("doc_id", F.posexplode("links").alias("link_idx", "l"))
    return exploded.select("doc_id", F.col("link_idx").cast("int"), F.col("l.source").alias("from"),
                           F.col("l.target").alias("to"), F.col("l.value").alias("weight"),
                           F.col("l.value").alias("title"))


def _endpoint_nodes(nodes: DataFrame) -> DataFrame:
    """One node per (doc_id, node_id): the one with the smallest key when keys collide."""
    return (nodes.where(F.col("node_id").isNotNull())
            .groupBy("doc_id", "node_id")
            .agg(F.min(F.struct("node_key", "text", "categories")).alias("n"))
            .select("doc_id", "node_id", "n.text", "n.categories"))


def _match_endpoints(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    ends = _endpoint_nodes(nodes)
    src = ends.select("doc_id", F.col("node_id").alias("src_pos"), F.col("text").alias("subject"),
                      F.col("categories").alias("subject_categories"), F.lit(True).alias("src_hit"))
    dst = ends.select("doc_id", F.col("node_id").alias("dst_pos"), F.col("text").alias("object"),
                      F.col("categories").alias("object_categories"), F.lit(True).alias("dst_hit"))
    return (edges.join(src, ["doc_id", "src_pos"], "left")
            .join(dst, ["doc_id", "dst_pos"], "left"))


def resolved_triples(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Subject, relation, object per edge whose two ends both match a node of the document."""
    m = _match_endpoints(nodes, edges)
    return (m.where(F.col("src_hit") & F.col("dst_hit"))
            .select("doc_id", "sentence_id", "edge_idx", "subject", F.col("text").alias("relation"),
                    "object", "subject_categories", "object_categories"))


def dangling_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges with an end that matches no node; ``missing`` is source, target or both."""
    m = _match_endpoints(nodes, edges)
    src_ok = F.coalesce(F.col("src_hit"), F.lit(False))
    dst_ok = F.coalesce(F.col("dst_hit"), F.lit(False))
    missing = (F.when(~src_ok & ~dst_ok, F.lit("both"))
               .when(~src_ok, F.lit("source")).otherwise(F.lit("target")))
    return (m.where(~(src_ok & dst_ok))
            .select("doc_id", "sentence_id", "edge_idx", "text", "src_pos", "dst_pos",
                    missing.alias("missing")))
