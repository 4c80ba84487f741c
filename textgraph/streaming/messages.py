"""Broker messages: encode documents and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def encode_messages(docs: DataFrame) -> DataFrame:
    """``key, value`` bytes per document: the id in ASCII decimal and ``{"text": ...}`` in UTF-8."""
    return docs.select(F.col("doc_id").cast("string").cast("binary").alias("key"),
                       F.encode(F.to_json(F.struct("text")), "UTF-8").alias("value"))


def write_message_files(messages: DataFrame, folder: str) -> None:
    """Publish ``key, value`` rows to a topic kept as files, which file streams read."""
    messages.write.mode("append").parquet(folder)


def write_messages(messages: DataFrame, topic: str, servers: str) -> None:
    """Publish ``key, value`` rows to a Kafka topic (needs the Kafka connector on the classpath)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())
