"""Entity and relation counts: per document, corpus totals, merges, top-n and leaders.

Keys compare exactly: case and white space matter, and the category list ``[a, b]``
differs from ``[b, a]`` and from ``[]``. Grouped counts combine map-side, so a hot
entity costs one row per map task in the shuffle, not one row per mention.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.scan import range_block, running_aggregate

ENTITY_KEYS = ("text", "categories")
RELATION_KEYS = ("text",)


def doc_entity_counts(nodes: DataFrame) -> DataFrame:
    """Mentions per document and (text, categories); null keys kept as their own values."""
    return nodes.groupBy("doc_id", *ENTITY_KEYS).agg(F.count(F.lit(1)).alias("count"))


def doc_relation_counts(edges: DataFrame) -> DataFrame:
    """Edges per document and label; a null label is its own key."""
    return edges.groupBy("doc_id", *RELATION_KEYS).agg(F.count(F.lit(1)).alias("count"))


def _entity_rows(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("text").isNotNull() & F.col("categories").isNotNull())


def entity_totals(nodes: DataFrame) -> DataFrame:
    """Corpus totals per (text, categories); nodes with null text or categories left out."""
    return _entity_rows(nodes).groupBy(*ENTITY_KEYS).agg(F.count(F.lit(1)).alias("count"))


def relation_totals(edges: DataFrame) -> DataFrame:
    """Corpus totals per label; a null label is one row."""
    return edges.groupBy(*RELATION_KEYS).agg(F.count(F.lit(1)).alias("count"))


def merge_counts(previous: DataFrame, partial: DataFrame, keys: Sequence[str],
                 drop_null_keys: bool = True) -> DataFrame:
    """Sum earlier totals and new counts per key (``UNION ALL`` then regroup).

    Associative and commutative, so merging in any number of parts gives one result.
    """
    both = previous.select(*keys, "count").unionByName(partial.select(*keys, "count"))
    if drop_null_keys:
        for k in keys:
            both = both.where(F.col(k).isNotNull())
    return both.groupBy(*keys).agg(F.sum("count").cast("long").alias("count"))


def entity_order(count: str = "count") -> list[Column]:
    return [F.col(count).desc(), F.col("text").asc_nulls_first(), F.col("categories").asc_nulls_first()]


def relation_order(count: str = "count") -> list[Column]:
    return [F.col(count).desc(), F.col("text").asc_nulls_first()]


def top_n(totals: DataFrame, order: Sequence[Column], n: int = 10) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1 to n.

    ``orderBy().limit()`` plans as a per-partition top-n merged once
    (``TakeOrderedAndProject``), so only ``n`` rows per partition move.
    """
    head = totals.orderBy(*order).limit(n)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def _rank_key(keys: Sequence[str], count: str) -> Column:
    """Sort key of a leader candidate: highest count first, then keys ascending, nulls first."""
    fields = [(-F.col(count)).alias("neg")]
    for k in keys:
        fields += [F.col(k).isNotNull().alias(f"has_{k}"), F.col(k).alias(k)]
    return F.struct(*fields)


def _literal(row, schema) -> Column:
    return F.struct(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in schema.fields])


def _leaders(docs: DataFrame, items: DataFrame, keys: Sequence[str], block: Column | None,
             prior: DataFrame | None = None) -> DataFrame:
    """After each document in (ts, doc_id) order, the key with the highest running count.

    Counts only grow, so the leader after document D is the best (count, keys) pair
    reached at or before D. Both running steps are blocked prefix scans (blocks of equally
    many documents by default): per key over its documents, then over all documents. ``prior`` holds
    totals from before the first document (one snapshot, such as an earlier micro-batch's).
    """
    block = block if block is not None else range_block(docs, F.unix_micros("ts"), F.col("doc_id"))
    per_doc = (items.groupBy("doc_id", *keys).agg(F.count(F.lit(1)).alias("n"))
               .join(docs.select("doc_id", "ts"), "doc_id"))
    cum = running_aggregate(per_doc, "n", "sum", order_by=["ts", "doc_id"], block=block,
                            partition_by=list(keys), out="cum")
    prior_best = None
    if prior is not None:
        before = prior.select(*[F.col(k).alias(f"p_{k}") for k in keys], F.col("count").alias("p_count"))
        cond = [cum[k].eqNullSafe(before[f"p_{k}"]) for k in keys]
        cum = (cum.join(before, cond, "left")
               .withColumn("cum", F.col("cum") + F.coalesce(F.col("p_count"), F.lit(0))))
        best_row = prior.agg(F.min(_rank_key(keys, "count")).alias("b"))
        value = best_row.first()["b"]
        if value is not None:
            prior_best = _literal(value, best_row.schema["b"].dataType)
    best = cum.groupBy("doc_id").agg(F.min(_rank_key(keys, "cum")).alias("best"))
    timeline = docs.select("doc_id", "ts").join(best, "doc_id", "left")
    scanned = running_aggregate(timeline, "best", "min", order_by=["ts", "doc_id"], block=block,
                                out="leader")
    if prior_best is not None:
        scanned = scanned.withColumn("leader", F.least(F.col("leader"), prior_best))
    return (scanned.where(F.col("leader").isNotNull())
            .select("doc_id", "ts", *[F.col(f"leader.{k}").alias(k) for k in keys],
                    (-F.col("leader.neg")).cast("long").alias("count")))


def entity_leaders(docs: DataFrame, nodes: DataFrame, block: Column | None = None,
                   prior: DataFrame | None = None) -> DataFrame:
    """Leading (text, categories) after each document: ``doc_id, ts, text, categories, count``.
    Ties go to text, then categories, ascending; null keys are not counted."""
    return _leaders(docs, _entity_rows(nodes), ENTITY_KEYS, block, prior)


def relation_leaders(docs: DataFrame, edges: DataFrame, block: Column | None = None,
                     prior: DataFrame | None = None) -> DataFrame:
    """Leading label after each document: ``doc_id, ts, text, count``; null is a label and
    sorts first on ties."""
    return _leaders(docs, edges, RELATION_KEYS, block, prior)
