"""JSON documents in the store's shapes: graph documents and leader series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Microsecond ISO-8601 in UTC, so that parsing a document gives back the exact instant.
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _json(struct: Column) -> Column:
    return F.to_json(struct, JSON_OPTIONS)


def graph_json(graphs: DataFrame) -> DataFrame:
    """``doc_id, json``: ``{timestamp, nodes: [{name, text, categories, wid, rho}],
    links: [{source, target, value}]}``; nulls are written, NaN is the bare token NaN."""
    doc = _json(F.struct(F.col("ts").alias("timestamp"), "nodes", "links"))
    return graphs.select("doc_id", F.regexp_replace(doc, r'"rho":"NaN"', '"rho":NaN').alias("json"))


def python_list_text(values: Column) -> Column:
    """A list of strings written as Python prints it: ``['gene', 'protein']``, ``[None]`` or ``[]``."""
    quoted = F.transform(values, lambda v: F.coalesce(F.concat(F.lit("'"), v, F.lit("'")), F.lit("None")))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def leader_json(entity_leaders: DataFrame, relation_leaders: DataFrame, dominant: DataFrame) -> DataFrame:
    """``kind, doc_id, json`` for the three series the store keeps as text documents."""
    ts = F.col("ts").alias("@timestamp")
    entities = entity_leaders.select(
        F.lit("entity").alias("kind"), "doc_id",
        _json(F.struct(ts, "text", python_list_text(F.col("categories")).alias("categories"))).alias("json"))
    relations = relation_leaders.select(
        F.lit("relation").alias("kind"), "doc_id",
        _json(F.struct(ts, F.coalesce(F.col("text"), F.lit("None")).alias("text"))).alias("json"))
    clusters = dominant.select(
        F.lit("cluster").alias("kind"), "doc_id",
        _json(F.struct(ts, F.col("prediction").cast("int").alias("prediction"))).alias("json"))
    return entities.unionByName(relations).unionByName(clusters)
