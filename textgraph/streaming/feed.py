"""The feed as a stream: parse, quarantine, keep each document once.

Each micro-batch writes its accepted records and its rejects into ``batch_id=N``
folders (a replay overwrites the same folder). The document table is read as the
accepted record with the smallest (partition, offset) per document, which is exact
whatever the micro-batch split, replay or restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textgraph.sinks.writers import path_exists, write_batch
from textgraph.sources import feed

ACCEPTED = "accepted"
REJECTED = "rejects"

_ACCEPTED_SCHEMA = "doc_id bigint, ts timestamp, text string, partition int, offset bigint, reason string"
_REJECTED_SCHEMA = "partition int, offset bigint, ts timestamp, reason string"


def start_feed_ingest(records: DataFrame, out_dir: str, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream over ``records`` (a streaming DataFrame of feed records)."""
    classified = feed.classify_records(feed.drop_envelope_fields(records))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.where("reason is null").select("doc_id", "ts", "text", "partition", "offset", "reason"),
                    os.path.join(out_dir, ACCEPTED), batch_id)
        write_batch(batch.where("reason is not null").select("partition", "offset", "ts", "reason"),
                    os.path.join(out_dir, REJECTED), batch_id)
        batch.unpersist()

    writer = classified.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    return writer.start()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


def ingested_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """``doc_id, ts, text, partition, offset``: one row per document over all batches."""
    return feed.feed_documents(_read(spark, os.path.join(out_dir, ACCEPTED), _ACCEPTED_SCHEMA))


def ingested_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """``partition, offset, ts, reason``: one row per distinct rejected record."""
    return feed.feed_rejects(_read(spark, os.path.join(out_dir, REJECTED), _REJECTED_SCHEMA))
