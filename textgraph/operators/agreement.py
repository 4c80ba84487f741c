"""Compare the built-in extractor with the annotator on the same article texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extractor_agreement(annotated: DataFrame, mentions: DataFrame, nodes: DataFrame) -> DataFrame:
    """``doc_id, both, extractor_only, annotator_only, same_entity`` per document of ``annotated``.

    Mentions agree when they cover the same characters; ``same_entity`` counts those where
    some node of the annotator also has the extractor's entity.
    """
    span = ["doc_id", "start_pos", "end_pos"]
    theirs = nodes.where("start_pos is not null and end_pos is not null").groupBy(*span).agg(F.collect_set("wid").alias("wids"))
    ours = mentions.select(*span, F.col("wid"), F.lit(1).alias("ours"))
    spans = ours.join(theirs.withColumn("theirs", F.lit(1)), span, "full")
    both = F.col("ours").isNotNull() & F.col("theirs").isNotNull()
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    found = spans.groupBy("doc_id").agg(
        count(both, "both"), count(F.col("theirs").isNull(), "extractor_only"), count(F.col("ours").isNull(), "annotator_only"),
        count(both & F.array_contains("wids", F.col("wid")), "same_entity"))
    columns = ["both", "extractor_only", "annotator_only", "same_entity"]
    return annotated.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in columns])


def relation_totals_by_side(annotated: DataFrame, extracted: DataFrame, replied: DataFrame) -> DataFrame:
    """``text, count, extractor_count, annotator_count`` per relation label of either side.

    ``count`` is the extractor's total over all documents, the other two are totals over
    the documents of ``annotated``. Null is a label of its own.
    """
    known = annotated.select("doc_id", F.lit(1).alias("known"))
    ours = extracted.join(known, "doc_id", "left").select("text", F.lit(1).alias("n"), F.coalesce("known", F.lit(0)).alias("e"), F.lit(0).alias("a"))
    theirs = replied.join(known, "doc_id", "left_semi").select("text", F.lit(0).alias("n"), F.lit(0).alias("e"), F.lit(1).alias("a"))
    return ours.union(theirs).groupBy("text").agg(
        F.sum("n").alias("count"), F.sum("e").alias("extractor_count"), F.sum("a").alias("annotator_count"))
