"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into ``spark.sql.shuffle.partitions`` parts.

    Used before CPU-heavy per-document work (JSON decoding, segmentation): the explicit
    partition count keeps adaptive execution from folding small-but-expensive data into
    one task, and later windows and aggregates keyed by the same columns reuse this
    partitioning instead of shuffling again.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys)
