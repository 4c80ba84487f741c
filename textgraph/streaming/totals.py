"""Running entity and relation totals over the annotation stream, in keyed state.

Each document is counted once, from its earliest usable reply, in whatever order and
micro-batches the replies arrive. The totals are a streaming aggregation whose state never
expires; each micro-batch emits the keys it changed.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from textgraph.schemas import REPLY_BODY
from textgraph.sinks.writers import path_exists, write_batch
from textgraph.sources.replies import distinct_node_entries, parse_replies


def chosen_reply_stream(replies: DataFrame) -> DataFrame:
    """``p, sign``: decoded replies to add to (1) or take from (-1) the totals.

    A document counts through its earliest usable reply. State keeps that reply; when an
    earlier one arrives in a later micro-batch, the former choice is taken back.
    """
    usable = parse_replies(replies).where("usable").select("doc_id", "reply_id", "requested_at", "body")

    def choose(_key, frames, state):
        kept = state.get if state.exists else None
        best = kept
        for frame in frames:
            first = frame.nsmallest(1, ["requested_at", "reply_id"]).iloc[0]
            found = (int(first["requested_at"].value), int(first["reply_id"]), first["body"])
            best = found if best is None or found[:2] < tuple(best[:2]) else best
        if best is not kept:
            state.update(best)
            changes = [(best[2], 1)] + ([(kept[2], -1)] if kept else [])
            yield pd.DataFrame(changes, columns=["body", "sign"])

    changes = usable.groupBy("doc_id").applyInPandasWithState(
        choose, "body string, sign bigint", "requested_at bigint, reply_id bigint, body string", "append",
        GroupStateTimeout.NoTimeout)
    return changes.select(F.from_json("body", REPLY_BODY, {"allowNonNumericNumbers": "true"}).alias("p"), "sign")


def entity_count_stream(replies: DataFrame) -> DataFrame:
    nodes = chosen_reply_stream(replies).select("sign", F.explode(distinct_node_entries(F.col("p.nodes"))).alias("e"))
    rows = nodes.select("sign", F.col("e.value.text").alias("text"), F.col("e.value.categories").alias("categories"))
    return (rows.where(F.col("text").isNotNull() & F.col("categories").isNotNull())
            .groupBy("text", "categories").agg(F.sum("sign").alias("count")))


def relation_count_stream(replies: DataFrame) -> DataFrame:
    sentences = chosen_reply_stream(replies).select("sign", F.explode("p.sentences").alias("s"))
    edges = sentences.select("sign", F.explode("s.edges").alias("e"))
    return edges.select("sign", F.col("e.edge_name").alias("text")).groupBy("text").agg(F.sum("sign").alias("count"))


def start_totals(counts_stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Emit the changed totals of every micro-batch into ``out_dir/batch_id=N``."""
    return (counts_stream.writeStream.outputMode("update")
            .foreachBatch(lambda b, i: write_batch(b, out_dir, i))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_totals(spark: SparkSession, out_dir: str, keys, schema: str) -> DataFrame:
    """The latest emitted total of every key."""
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], schema)
    updates = spark.read.parquet(out_dir)
    return (updates.groupBy(*keys).agg(F.max_by("count", "batch_id").alias("count"))
            .where("count > 0").select(*keys, F.col("count").cast("long")))


def _ship_by_value() -> None:
    """Pickle this module's functions by value, so executors need not have the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
