"""One knowledge graph of the whole corpus, and what can be read off it.

Entities are entity ids (``wid``) across all documents; a relation joins two of them under
a label and keeps its evidence. Both tables are sums, so new documents are merged into a
stored graph without reading the old ones again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textgraph.sinks.writers import latest_snapshot, publish_snapshot, snapshot_versions

RELATION = ("source_wid", "relation", "target_wid")
DRUG, DISEASE, BRIDGES = "drug", "disease", ("gene", "protein")
DAMPING = 0.85
TOLERANCE = 1e-4


def entity_names(nodes: DataFrame) -> DataFrame:
    """``wid, text, count``: how often each entity is called what."""
    return nodes.where("wid is not null and text is not null").groupBy("wid", "text").agg(F.count("*").alias("count"))


def corpus_relations(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``source_wid, relation, target_wid, edges, documents, first_ts, last_ts``.

    Edges count when both ends match a node with an entity id; where several nodes of a
    document share a position, the one with the smallest key stands for it.
    """
    ends = (nodes.where("node_id is not null").groupBy("doc_id", "node_id")
            .agg(F.min(F.struct("node_key", "wid"))["wid"].alias("wid")).where("wid is not null"))
    source = ends.select("doc_id", F.col("node_id").alias("src_pos"), F.col("wid").alias("source_wid"))
    target = ends.select("doc_id", F.col("node_id").alias("dst_pos"), F.col("wid").alias("target_wid"))
    joined = edges.join(source, ["doc_id", "src_pos"]).join(target, ["doc_id", "dst_pos"])
    # Per document first: what remains to be counted is one row per document and relation.
    per_document = joined.groupBy("doc_id", "source_wid", F.col("text").alias("relation"), "target_wid").agg(
        F.count("*").alias("edges"), F.min("ts").alias("ts"))
    return per_document.groupBy(*RELATION).agg(
        F.sum("edges").alias("edges"), F.count("*").alias("documents"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def merge_into_graph(nodes: DataFrame, edges: DataFrame, root: str) -> None:
    """Add the graphs of documents that are new to the graph stored under ``root``.

    A merge becomes visible as a whole: the relation table of a version is written last,
    and readers take the names of the same version.
    """
    spark = nodes.sparkSession
    names, relations = entity_names(nodes), corpus_relations(nodes, edges)
    name_root, relation_root = os.path.join(root, "entities"), os.path.join(root, "relations")
    versions = snapshot_versions(spark, relation_root)
    version = versions[-1] + 1 if versions else 1
    if versions:
        names = names.unionByName(spark.read.parquet(latest_snapshot(spark, name_root, version))).groupBy(
            "wid", "text").agg(F.sum("count").alias("count"))
        relations = relations.unionByName(spark.read.parquet(latest_snapshot(spark, relation_root))).groupBy(*RELATION).agg(
            F.sum("edges").alias("edges"), F.sum("documents").alias("documents"),
            F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    publish_snapshot(names, name_root, version)
    publish_snapshot(relations, relation_root, version)


def usual_names(names: DataFrame) -> DataFrame:
    """``wid, name``: each entity's commonest text, ties to the smallest."""
    return names.groupBy("wid").agg(F.min(F.struct(-F.col("count"), "text"))["text"].alias("name"))


def read_graph(spark: SparkSession, root: str) -> DataFrame:
    """The stored graph: the columns of ``corpus_relations`` with ``source`` and ``target`` names."""
    version = snapshot_versions(spark, os.path.join(root, "relations"))[-1]
    relations = spark.read.parquet(latest_snapshot(spark, os.path.join(root, "relations"), version + 1))
    names = usual_names(spark.read.parquet(latest_snapshot(spark, os.path.join(root, "entities"), version + 1)))
    named = relations.join(names.select(F.col("wid").alias("source_wid"), F.col("name").alias("source")), "source_wid", "left") \
        .join(names.select(F.col("wid").alias("target_wid"), F.col("name").alias("target")), "target_wid", "left")
    return named.select(*RELATION, "source", "target", "edges", "documents", "first_ts", "last_ts")


def repurposing_candidates(graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drugs and diseases that the corpus joins through genes or proteins but never directly.

    ``drug_wid, disease_wid, drug, disease, bridges, bridge_wids``.
    """
    kinds = nodes.where("wid is not null").select("wid", F.explode("categories").alias("kind")).distinct()
    is_a = lambda *names: kinds.where(F.col("kind").isin(*names)).select("wid").distinct()
    ends = graph.where("source_wid <> target_wid").select(F.col("source_wid").alias("a"), F.col("target_wid").alias("b"))
    linked = ends.union(ends.select("b", "a")).distinct()
    at_bridge = linked.join(is_a(*BRIDGES).withColumnRenamed("wid", "b"), "b")
    drugs = at_bridge.join(is_a(DRUG).withColumnRenamed("wid", "a"), "a").select(F.col("a").alias("drug_wid"), "b")
    diseases = at_bridge.join(is_a(DISEASE).withColumnRenamed("wid", "a"), "a").select(F.col("a").alias("disease_wid"), "b")
    found = (drugs.join(diseases, "b").where("drug_wid <> disease_wid").groupBy("drug_wid", "disease_wid")
             .agg(F.array_sort(F.collect_set("b")).alias("bridge_wids"))
             .join(linked.toDF("drug_wid", "disease_wid"), ["drug_wid", "disease_wid"], "left_anti"))
    names = usual_names(entity_names(nodes))
    return (found.join(names.toDF("drug_wid", "drug"), "drug_wid", "left").join(names.toDF("disease_wid", "disease"), "disease_wid", "left")
            .select("drug_wid", "disease_wid", "drug", "disease", F.size("bridge_wids").cast("bigint").alias("bridges"), "bridge_wids"))


def entity_importance(graph: DataFrame, root: str) -> DataFrame:
    """``wid, name, importance``: the share of time a reader who follows relations spends at
    each entity, starting afresh with chance ``1 - DAMPING``.

    Each round is written under ``root``; rounds end when no value moves by more than
    ``TOLERANCE``, which leaves less than a tenth of a per cent of error.
    """
    spark = graph.sparkSession
    ends = graph.select(F.col("source_wid").alias("wid"), F.col("source").alias("name")).union(graph.select("target_wid", "target"))
    ends = ends.groupBy("wid").agg(F.first("name").alias("name"))
    steps = graph.groupBy("source_wid", "target_wid").agg(F.sum("edges").alias("edges"))
    leaving = Window.partitionBy("source_wid")
    steps = steps.select(F.col("source_wid").alias("wid"), "target_wid", (F.col("edges") / F.sum("edges").over(leaving)).alias("share"))

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(root, name))
        return spark.read.parquet(os.path.join(root, name))

    steps = written(steps, "steps")
    sources = steps.select("wid").distinct().withColumn("leaves", F.lit(True))
    ranks = written(ends.join(sources, "wid", "left").withColumn("importance", F.lit(1.0)), "round=0")
    entities = ranks.count()
    ranks, moved, number = ranks.withColumn("importance", F.lit(1.0 / max(entities, 1))), 1.0, 0
    while entities and moved > TOLERANCE:
        number += 1
        resting = ranks.where("leaves is null").agg(F.sum("importance")).first()[0] or 0.0
        arriving = ranks.join(steps, "wid").groupBy(F.col("target_wid").alias("wid")).agg(
            F.sum(F.col("importance") * F.col("share")).alias("arriving"))
        now = (1 - DAMPING) / entities + DAMPING * (F.coalesce("arriving", F.lit(0.0)) + resting / entities)
        ranks = written(ranks.join(arriving, "wid", "left").select(
            "wid", "name", "leaves", now.alias("importance"), F.abs(now / F.col("importance") - 1).alias("moved")), f"round={number}")
        moved = ranks.agg(F.max("moved")).first()[0]
    return ranks.select("wid", "name", "importance")
