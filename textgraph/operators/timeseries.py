"""Dashboard panels: date histograms, moving averages, leader term counts.

Buckets are ``[start, start + interval)`` with ``start`` a multiple of the interval
since 1970-01-01T00:00Z, from the bucket of the earliest graph document to that of the
latest, empty ones included. Only the bucket range (two timestamps) reaches the driver;
the per-bucket aggregates are grouped counts that combine map-side, and the spine of
buckets is generated by ``spark.range``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Candidate widths of the automatic interval, in seconds: 1 s, 10 s, 1 min, 10 min,
# 1 h, 1 d and 7 d; the smallest that gives at most 100 buckets is used.
AUTO_INTERVALS = (1, 10, 60, 600, 3600, 86400, 604800)
AUTO_MAX_BUCKETS = 100
MOVING_WINDOW = 5
TOP_TERMS = 3
OTHER_TERM = "Other"


@dataclass(frozen=True)
class Buckets:
    interval_us: int
    first: int   # bucket index of the earliest document
    last: int    # bucket index of the latest document

    def index(self, ts: str = "ts"):
        return F.floor(F.unix_micros(F.col(ts)) / F.lit(self.interval_us)).cast("long")

    def spine(self, spark) -> DataFrame:
        """One row per bucket: ``bucket, bucket_start``."""
        return spark.range(self.first, self.last + 1).select(
            F.col("id").alias("bucket"),
            F.timestamp_micros(F.col("id") * F.lit(self.interval_us)).alias("bucket_start"))


def auto_interval_seconds(first_us: int, last_us: int) -> int:
    for seconds in AUTO_INTERVALS:
        width = seconds * 1_000_000
        if last_us // width - first_us // width + 1 <= AUTO_MAX_BUCKETS:
            return seconds
    return AUTO_INTERVALS[-1]


def buckets_for(docs: DataFrame, interval_seconds: int | Buckets | None = None, ts: str = "ts") -> Buckets | None:
    """Bucket layout over the documents' time range; None when there are no documents.

    Panels pass their ``interval_seconds`` on to here. It may be a layout found before, so
    that several panels over the same documents look up their range once.
    """
    if isinstance(interval_seconds, Buckets):
        return interval_seconds
    row = docs.agg(F.min(F.unix_micros(ts)).alias("lo"), F.max(F.unix_micros(ts)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    lo, hi = int(row["lo"]), int(row["hi"])
    seconds = interval_seconds or auto_interval_seconds(lo, hi)
    width = seconds * 1_000_000
    return Buckets(width, lo // width, hi // width)


def _empty(docs: DataFrame, schema: str) -> DataFrame:
    return docs.sparkSession.createDataFrame([], schema)


def graph_time_histogram(graphs: DataFrame, interval_seconds: int | None = None) -> DataFrame:
    """``bucket_start, documents, nodes, edges`` per bucket; empty buckets give zeros."""
    b = buckets_for(graphs, interval_seconds)
    if b is None:
        return _empty(graphs, "bucket_start timestamp, documents bigint, nodes bigint, edges bigint")
    agg = graphs.groupBy(b.index().alias("bucket")).agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum(F.size("nodes")).cast("long").alias("nodes"),
        F.sum(F.size("links")).cast("long").alias("edges"))
    return (b.spine(graphs.sparkSession).join(agg, "bucket", "left")
            .select("bucket_start", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                      for c in ("documents", "nodes", "edges")]))


def _bucket_mean(items: DataFrame, b: Buckets, value) -> DataFrame:
    return items.groupBy(b.index().alias("bucket")).agg(F.avg(value).alias("mean"))


def moving_average(means: DataFrame, window: int = MOVING_WINDOW, include_current: bool = False) -> DataFrame:
    """Average of ``mean`` over up to ``window`` nearest earlier non-null buckets (plus the
    current one when asked); null for a bucket with no mean or nothing earlier.

    Runs over one row per bucket, so the single ordered window is small.
    """
    present = means.where(F.col("mean").isNotNull())
    frame = Window.orderBy("bucket").rowsBetween(-window, 0 if include_current else -1)
    return present.select("bucket", F.avg("mean").over(frame).alias("moving_avg"))


def mean_series(spark: SparkSession, b: Buckets, means: DataFrame, name: str, moving: bool) -> DataFrame:
    """One row per bucket of ``b`` from ``bucket, mean``, with the moving average if asked."""
    out = b.spine(spark).join(means, "bucket", "left")
    if moving:
        out = out.join(moving_average(means), "bucket", "left")
        return out.select("bucket_start", F.col("mean").alias(name),
                          F.when(F.col("mean").isNotNull(), F.col("moving_avg")).alias("moving_avg"))
    return out.select("bucket_start", F.col("mean").alias(name))


def _mean_panel(docs: DataFrame, items: DataFrame, value, name: str, interval_seconds, moving: bool) -> DataFrame:
    b = buckets_for(docs, interval_seconds)
    if b is None:
        return _empty(docs, f"bucket_start timestamp, {name} double" + (", moving_avg double" if moving else ""))
    return mean_series(docs.sparkSession, b, _bucket_mean(items, b, value), name, moving)


def _no_nan(col: str):
    return F.when(~F.isnan(F.col(col)), F.col(col))


def rho_moving_average(docs: DataFrame, nodes: DataFrame, interval_seconds: int | None = None) -> DataFrame:
    """Mean node ``rho`` per bucket (each node once; null and NaN ignored) and its moving average."""
    return _mean_panel(docs, nodes, _no_nan("rho"), "mean_rho", interval_seconds, True)


def wid_moving_average(docs: DataFrame, nodes: DataFrame, interval_seconds: int | None = None) -> DataFrame:
    """Mean node ``wid`` per bucket and its moving average."""
    return _mean_panel(docs, nodes, F.col("wid"), "mean_wid", interval_seconds, True)


def avg_edge_destination(docs: DataFrame, edges: DataFrame, interval_seconds: int | None = None) -> DataFrame:
    """Mean edge ``dst_pos`` per bucket, each edge once."""
    return _mean_panel(docs, edges, F.col("dst_pos"), "mean_dst_pos", interval_seconds, False)


def avg_edge_source(docs: DataFrame, edges: DataFrame, interval_seconds: int | None = None) -> DataFrame:
    """Mean edge ``src_pos`` per bucket, each edge once."""
    return _mean_panel(docs, edges, F.col("src_pos"), "mean_src_pos", interval_seconds, False)


def term_series(spark: SparkSession, b: Buckets, counted: DataFrame, n: int = TOP_TERMS) -> DataFrame:
    """Rows per bucket for the ``n`` texts with the most rows over the whole range, plus ``Other``
    (``is_other`` true) for the bucket's remaining rows, null texts included.

    ``counted`` holds ``bucket, text, records``. The top-n table has at most ``n`` rows, so
    broadcasting it is safe at any scale.
    """
    top = (counted.where(F.col("text").isNotNull()).groupBy("text").agg(F.sum("records").alias("rows"))
           .orderBy(F.col("rows").desc(), F.col("text").asc()).limit(n)
           .select(F.col("text").alias("top_text")))
    tagged = counted.join(F.broadcast(top), F.col("text") == F.col("top_text"), "left")
    is_other = F.col("top_text").isNull()
    grouped = tagged.groupBy("bucket", F.when(is_other, F.lit(OTHER_TERM)).otherwise(F.col("text")).alias("term"),
                             is_other.alias("is_other")).agg(F.sum("records").alias("records"))
    return grouped.join(b.spine(spark), "bucket").select("bucket_start", "term", "is_other", "records")


def top_term_counts(docs: DataFrame, leaders: DataFrame, interval_seconds: int | None = None,
                    n: int = TOP_TERMS) -> DataFrame:
    """How often the ``n`` commonest texts led in each bucket: see :func:`term_series`."""
    b = buckets_for(docs, interval_seconds)
    if b is None:
        return _empty(docs, "bucket_start timestamp, term string, is_other boolean, records bigint")
    counted = leaders.groupBy(b.index().alias("bucket"), "text").agg(F.count(F.lit(1)).alias("records"))
    return term_series(docs.sparkSession, b, counted, n)


def last_dominant_cluster(docs: DataFrame, dominant: DataFrame, interval_seconds: int | None = None) -> DataFrame:
    """Per bucket with rows, the ``prediction`` of the row with the greatest (ts, doc_id)."""
    b = buckets_for(docs, interval_seconds)
    if b is None:
        return _empty(docs, "bucket_start timestamp, prediction int")
    last = (dominant.where(F.col("prediction").isNotNull())
            .groupBy(b.index().alias("bucket"))
            .agg(F.max_by("prediction", F.struct("ts", "doc_id")).alias("prediction")))
    return last.join(b.spine(docs.sparkSession), "bucket").select("bucket_start", "prediction")
