"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.llm.common import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), labelled by its smallest node.

    Alternates two steps that hang each node's neighbours onto its smallest neighbour
    (first the larger neighbours, then the smaller ones) until every component is a star.
    The number of rounds grows with the logarithm of the component's size; a node with
    very many neighbours is spread by map-side minima and splittable joins.
    """
    stars = materialize(edges.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "components")
    before = None
    while True:
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(lowest, "u")
        stars = materialize(smaller.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                            .union(lowest.select("u", "m")).distinct(), "components")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select(F.col("v"), F.col("v")).distinct())
