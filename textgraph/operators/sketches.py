"""Bounded-memory estimates: frequent entities and distinct entities per day.

Frequent items use Misra-Gries summaries with ``k = ceil(1 / eps)`` counters: each
partition summarises its own rows with at most ``k`` counters (Arrow batches through
``mapInPandas``), the summaries are merged by adding counters and subtracting the
``(k+1)``-th largest (Agarwal et al., "Mergeable summaries", PODS 2012). Every estimate
is at most ``eps * N`` below the true count, whatever the partitioning.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a 1 % standard error.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgraph.operators.counts import _entity_rows
from textgraph.operators.timeseries import buckets_for

ENTITY_KEY_SCHEMA = "struct<text:string,categories:array<string>>"


def misra_gries(counters: int):
    """A ``mapInPandas`` function: one partition's rows (``key``) to at most ``counters``
    (``key, count``) pairs."""
    def summarise(batches):
        table: dict = {}
        for pdf in batches:
            for key, c in pdf["key"].value_counts(sort=False).items():
                table[key] = table.get(key, 0) + int(c)
            if len(table) > counters:
                cut = sorted(table.values(), reverse=True)[counters]
                table = {k: v - cut for k, v in table.items() if v > cut}
        yield pd.DataFrame({"key": pd.Series(list(table.keys()), dtype=object),
                            "count": pd.Series(list(table.values()), dtype="int64")})
    return summarise


def frequent_items(keys: DataFrame, eps: float) -> DataFrame:
    """``key, est_count`` for the keys that survive a merged Misra-Gries summary."""
    k = math.ceil(1 / eps)
    partial = keys.select("key").mapInPandas(misra_gries(k), "key string, count long")
    summed = partial.groupBy("key").agg(F.sum("count").alias("count"))
    head = summed.orderBy(F.col("count").desc(), F.col("key")).limit(k + 1)
    ranked = head.select("key", "count", F.count(F.lit(1)).over(Window.partitionBy(F.lit(1))).alias("kept"),
                         F.min("count").over(Window.partitionBy(F.lit(1))).alias("floor"))
    cut = F.when(F.col("kept") > k, F.col("floor")).otherwise(F.lit(0))
    return ranked.select("key", (F.col("count") - cut).alias("est_count")).where(F.col("est_count") > 0)


def approx_top_entities(nodes: DataFrame, n: int = 10, eps: float = 0.001) -> DataFrame:
    """At most ``n`` entities ``text, categories, est_count`` with estimates within
    ``eps * N`` of the true count (``N`` = counted nodes)."""
    keys = _entity_rows(nodes).select(F.to_json(F.struct("text", "categories")).alias("key"))
    est = frequent_items(keys, eps)
    decoded = est.select(F.from_json("key", ENTITY_KEY_SCHEMA).alias("k"), "est_count")
    return (decoded.select(F.col("k.text").alias("text"), F.col("k.categories").alias("categories"),
                           F.col("est_count").cast("long"))
            .orderBy(F.col("est_count").desc(), "text", "categories").limit(n))


def approx_distinct_per_day(docs: DataFrame, nodes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day_start, est_entities``: estimated distinct (text, categories) per UTC day, from
    the first to the last document's day, 0 for an empty day."""
    b = buckets_for(docs, 86400)
    if b is None:
        return docs.sparkSession.createDataFrame([], "day_start timestamp, est_entities double")
    rows = _entity_rows(nodes).select("ts", F.xxhash64("text", "categories").alias("h"))
    per_day = rows.groupBy(b.index().alias("bucket")).agg(F.approx_count_distinct("h", rsd).alias("est"))
    return (b.spine(docs.sparkSession).join(per_day, "bucket", "left")
            .select(F.col("bucket_start").alias("day_start"),
                    F.coalesce(F.col("est"), F.lit(0)).cast("double").alias("est_entities")))


def _ship_by_value() -> None:
    """Pickle this module's functions by value, so executors need not have the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
