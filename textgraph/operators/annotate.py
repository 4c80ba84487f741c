"""Annotation: external annotator adapter and the built-in Spark annotator.

``annotate`` calls a pluggable annotator (an HTTP client or a loaded model) from inside
the tasks through ``mapInPandas``: one client per partition, bounded retries, and one
output row per attempt in the shape of the ``annotator_replies`` table, so
``annotation_outcomes`` and the flattening operators read either source.

``lexicon_annotations`` is the built-in annotator as a Spark job: the lexicon extractor's
mentions and relations encoded as reply bodies, with no per-row Python.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.operators import extract
from textgraph.sinks.writers import write_output

REPLY_SCHEMA = ("reply_id long, doc_id long, attempt int, requested_at timestamp, status int, body string")

# An annotator takes (doc_id, text) and returns (status, body).
Annotator = Callable[[int, str], tuple[int, str | None]]


def annotate(docs: DataFrame, make_annotator: Callable[[], Annotator], max_attempts: int = 3,
             backoff_seconds: float = 0.0) -> DataFrame:
    """Send each document's text to the annotator, retrying a failed call up to
    ``max_attempts`` times; one row per attempt (``reply_id``: ``doc_id`` shifted by four
    bits, plus the attempt)."""
    def run(batches):
        annotator = make_annotator()
        for pdf in batches:
            rows = []
            for doc_id, text in zip(pdf["doc_id"], pdf["text"]):
                for attempt in range(1, max_attempts + 1):
                    requested = pd.Timestamp.now(tz="UTC")
                    try:
                        status, body = annotator(int(doc_id), text)
                    except Exception as exc:  # a transport failure counts as a failed attempt
                        status, body = 599, str(exc)
                    rows.append(((int(doc_id) * 16 + attempt + (1 << 63)) % (1 << 64) - (1 << 63), int(doc_id), attempt, requested, int(status), body))
                    if status == 200:
                        break
                    if backoff_seconds:
                        time.sleep(backoff_seconds * attempt)
            yield pd.DataFrame(rows, columns=["reply_id", "doc_id", "attempt", "requested_at", "status", "body"])
    return docs.select("doc_id", "text").mapInPandas(run, REPLY_SCHEMA)


def call_annotator(docs: DataFrame, annotator: Callable[[DataFrame], DataFrame], out_dir: str,
                   max_attempts: int = 3) -> DataFrame:
    """Send ``docs`` to ``annotator`` and return the replies of the calls that succeeded.

    ``annotator`` takes documents and returns their replies: ``lexicon_annotations``, or
    ``annotate`` with an external client. Documents without a reply of status 200 are sent
    again, ``max_attempts`` times in all; the others don't wait for them. All replies, also
    those of failed calls, are written under ``out_dir``.
    """
    spark, root = docs.sparkSession, os.path.join(out_dir, f"replies-{uuid.uuid4().hex[:12]}")
    left = docs
    for attempt in range(1, max_attempts + 1):
        path = os.path.join(root, f"call={attempt}")
        write_output(annotator(left).withColumn("attempt", F.lit(attempt)), path)
        left = left.join(spark.read.schema(REPLY_SCHEMA).parquet(path).where("status = 200").select("doc_id"), "doc_id", "left_anti")
        if left.isEmpty():
            break
    return spark.read.schema(REPLY_SCHEMA).parquet(root).where("status = 200")


def lexicon_annotations(docs: DataFrame, lexicon: DataFrame, triggers: DataFrame) -> DataFrame:
    """Reply rows from the built-in extractor: one status-200 reply per document whose body
    holds ``nodes`` keyed by start offset and ``sentences[].edges``."""
    mentions, relations = extract.extract_graphs(docs, lexicon, triggers)
    node_map = mentions.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("node_id").cast("string"),
        F.struct("text", "start_pos", "end_pos", "wid", "rho", "categories")))).alias("nodes"))
    sentence_edges = (relations.groupBy("doc_id", "sentence_id")
                      .agg(F.sort_array(F.collect_list(F.struct("edge_idx", "src_pos", "dst_pos",
                                                                F.col("text").alias("edge_name")))).alias("e")))
    sentences = sentence_edges.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
        "sentence_id", F.transform("e", lambda x: x.dropFields("edge_idx")).alias("edges")))).alias("s"))
    body = F.to_json(F.struct(
        F.coalesce("nodes", F.create_map().cast("map<string,struct<text:string,start_pos:bigint,end_pos:bigint,"
                                                 "wid:bigint,rho:double,categories:array<string>>>")).alias("nodes"),
        F.coalesce(F.transform("s", lambda x: x.dropFields("sentence_id")),
                   F.array().cast("array<struct<edges:array<struct<src_pos:bigint,dst_pos:bigint,"
                                  "edge_name:string>>>>")).alias("sentences")),
        {"ignoreNullFields": "false"})
    joined = docs.select("doc_id", "ts").join(node_map, "doc_id", "left").join(sentences, "doc_id", "left")
    return joined.select((F.shiftleft("doc_id", 4) + 1).alias("reply_id"), "doc_id", F.lit(1).alias("attempt"),
                         F.col("ts").alias("requested_at"), F.lit(200).alias("status"), body.alias("body"))


def _ship_by_value() -> None:
    """Pickle this module's functions by value, so executors need not have the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
