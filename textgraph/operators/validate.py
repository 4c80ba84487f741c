"""Validation of annotator output against the document texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def offset_mismatches(nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Mentions whose offsets do not point at their own text (code points, end-exclusive):
    ``doc_id, node_key, text, start_pos, end_pos, found``; ``found`` is the substring when
    the offsets are valid, else null."""
    joined = nodes.select("doc_id", "node_key", "text", "start_pos", "end_pos").join(
        documents.select("doc_id", F.col("text").alias("doc_text")), "doc_id")
    s, e = F.col("start_pos"), F.col("end_pos")
    valid = (s.isNotNull() & e.isNotNull() & (s >= 0) & (e >= s) & (e <= F.length("doc_text")))
    found = F.when(valid, F.substring("doc_text", (s + 1).cast("int"), (e - s).cast("int")))
    flagged = joined.select("doc_id", "node_key", "text", "start_pos", "end_pos", found.alias("found"),
                            valid.alias("valid"))
    return (flagged.where(~F.col("valid") | ~F.col("found").eqNullSafe(F.col("text")))
            .drop("valid"))
