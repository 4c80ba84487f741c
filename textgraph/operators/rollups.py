"""Dashboard panels from a pyramid of rollups, without reading the rows behind them.

Each level holds, per bucket of its width, sums and counts that add up: over micro-batches,
from finer to coarser buckets, and with a minus sign for rows that are withdrawn. A panel
over a time range takes its own width in the middle of the range and finer levels at the
ends, so it reads few rows whatever the range and however many documents there are.

Three tables make up the pyramid:

- ``bucket_sums``: documents, nodes and edges, and the sum and count of each averaged value;
- ``bucket_terms``: how often each text led, per series of leaders;
- ``bucket_latest``: the newest dominant cluster. As a maximum can't be taken back, a batch
  that withdraws rows writes the buckets concerned anew (``renewed``), which voids what
  batches before it (smaller ``since``) said about them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.operators import timeseries
from textgraph.operators.timeseries import AUTO_INTERVALS as WIDTHS

MEANS = {"rho": "mean_rho", "wid": "mean_wid", "dst_pos": "mean_dst_pos", "src_pos": "mean_src_pos"}
_COUNTED = ["documents", "nodes", "edges"] + [f"{m}_{part}" for m in MEANS for part in ("count", "sum")]
ROLLUPS = {
    "bucket_sums": "width int, bucket bigint, " + ", ".join(f"{c} {'double' if c.endswith('_sum') else 'bigint'}" for c in _COUNTED),
    "bucket_terms": "width int, bucket bigint, leaders string, text string, records bigint",
    "bucket_latest": "width int, bucket bigint, ts timestamp, doc_id bigint, prediction int, since bigint, renewed boolean",
}


def _levels(rows: DataFrame) -> DataFrame:
    """Rows with a ``second``, once for every width, with the ``bucket`` they fall into."""
    return rows.withColumn("width", F.explode(F.array(*[F.lit(w) for w in WIDTHS]))) \
        .withColumn("bucket", F.floor(F.col("second") / F.col("width")))


def _second(ts: str = "ts") -> Column:
    return F.floor(F.unix_micros(ts) / 1_000_000).alias("second")


def _measured(items: DataFrame, count: str, **values: Column) -> DataFrame:
    measures = [F.count("*").alias(count)]
    for name, value in values.items():
        measures += [F.count(value).alias(f"{name}_count"), F.sum(value.cast("double")).alias(f"{name}_sum")]
    return items.groupBy(_second()).agg(*measures)


def bucket_sums(docs: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    rho = F.when(~F.isnan("rho"), F.col("rho"))
    parts = [_measured(docs, "documents"), _measured(nodes, "nodes", rho=rho, wid=F.col("wid")),
             _measured(edges, "edges", dst_pos=F.col("dst_pos"), src_pos=F.col("src_pos"))]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return _levels(rows).groupBy("width", "bucket").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _COUNTED])


def bucket_terms(entity_leaders: DataFrame, relation_leaders: DataFrame) -> DataFrame:
    rows = entity_leaders.select("ts", "text", F.lit("entity").alias("leaders")).union(
        relation_leaders.select("ts", "text", F.lit("relation").alias("leaders")))
    seconds = rows.groupBy(_second(), "leaders", "text").agg(F.count("*").alias("records"))
    return _levels(seconds).groupBy("width", "bucket", "leaders", "text").agg(F.sum("records").alias("records"))


def bucket_latest(dominant: DataFrame, since: int = 0, renewed: bool = False) -> DataFrame:
    rows = dominant.where("prediction is not null").select(_second(), F.struct("ts", "doc_id", "prediction").alias("latest"))
    latest = _levels(rows).groupBy("width", "bucket").agg(F.max("latest").alias("latest"))
    return latest.select("width", "bucket", "latest.*", F.lit(since).cast("bigint").alias("since"), F.lit(renewed).alias("renewed"))


def withdrawn(rollup: DataFrame) -> DataFrame:
    """``rollup`` with all its sums and counts negative."""
    amounts = [c for c in rollup.columns if c in (*_COUNTED, "records")]
    return rollup.withColumns({c: -F.col(c) for c in amounts})


def renewed_latest(dominant: DataFrame, gone: DataFrame, since: int) -> DataFrame:
    """``bucket_latest`` anew for all buckets in which rows of ``gone`` were, from the valid rows
    ``dominant``; a bucket left without rows has no prediction."""
    touched = _levels(gone.select(_second()).distinct()).select("width", "bucket").distinct()
    widest = F.floor(F.unix_micros("ts") / (WIDTHS[-1] * 1_000_000))
    near = dominant.join(F.broadcast(touched.where(F.col("width") == WIDTHS[-1]).select(F.col("bucket").alias("b"))), widest == F.col("b"), "left_semi")
    return touched.join(bucket_latest(near), ["width", "bucket"], "left").select(
        "width", "bucket", "ts", "doc_id", "prediction", F.lit(since).cast("bigint").alias("since"), F.lit(True).alias("renewed"))


def _cover(rollup: DataFrame, start: Column | None, end: Column | None, seconds: int) -> DataFrame:
    """Rollup rows that together make up ``[start, end)``, and ``at``: their bucket of width ``seconds``.

    A level's bucket counts if it lies in the range and the next coarser bucket around it doesn't.
    """
    widths = [w for w in WIDTHS if seconds % w == 0]

    def inside(width: int) -> Column:
        first = F.floor(F.col("bucket") * F.col("width") / width) * width
        return (F.lit(True) if start is None else first >= start) & (F.lit(True) if end is None else first + width <= end)

    chosen = [(F.col("width") == w) & inside(w) & (~inside(wider) if wider else F.lit(True)) for w, wider in zip(widths, [*widths[1:], None])]
    return rollup.where(F.col("width").isin(widths)).where(reduce(Column.__or__, chosen)).withColumn(
        "at", F.floor(F.col("bucket") * F.col("width") / seconds))


def panels(rollup: dict[str, DataFrame], start: str | None = None, end: str | None = None, interval_seconds: int | None = None) -> DataFrame:
    """All seven panels for ``[start, end)`` in one long table: ``panel, bucket_start, series, value``.

    ``start`` and ``end`` are whole seconds; ``interval_seconds`` is one of the pyramid's
    widths, by default the one that gives at most 100 buckets.
    """
    spark = rollup["bucket_sums"].sparkSession
    bounds = [None if t is None else F.unix_seconds(F.lit(t).cast("timestamp")) for t in (start, end)]
    if interval_seconds is not None and interval_seconds not in WIDTHS:
        raise ValueError(f"the interval must be one of {WIDTHS} seconds")
    filled = _cover(rollup["bucket_sums"], *bounds, 1).groupBy("at").agg(F.sum("documents").alias("n")).where("n > 0")
    b = timeseries.buckets_for(filled.select(F.timestamp_seconds("at").alias("ts")), interval_seconds)
    if b is None:
        return spark.createDataFrame([], "panel string, bucket_start timestamp, series string, value double")
    seconds = b.interval_us // 1_000_000
    sums = _cover(rollup["bucket_sums"], *bounds, seconds).groupBy(F.col("at").alias("bucket")).agg(*[F.sum(c).alias(c) for c in _COUNTED])
    out = []

    def add(df: DataFrame, panel: str, series: Column, value: str) -> None:
        out.append(df.select(F.lit(panel).alias("panel"), "bucket_start", series.alias("series"), F.col(value).cast("double").alias("value")))

    for measure, panel in (("rho", "rho_moving_average"), ("wid", "wid_moving_average"), ("dst_pos", "avg_edge_destination"), ("src_pos", "avg_edge_source")):
        means = sums.where(F.col(f"{measure}_count") > 0).select("bucket", (F.col(f"{measure}_sum") / F.col(f"{measure}_count")).alias("mean"))
        found = timeseries.mean_series(spark, b, means, MEANS[measure], panel.endswith("moving_average"))
        for column in found.columns[1:]:
            add(found, panel, F.lit(column), column)
    terms = _cover(rollup["bucket_terms"], *bounds, seconds).groupBy("leaders", "text", F.col("at").alias("bucket")).agg(F.sum("records").alias("records"))
    for leaders in ("entity", "relation"):
        add(timeseries.term_series(spark, b, terms.where((F.col("leaders") == leaders) & (F.col("records") > 0))), f"top_{leaders}_leaders", F.col("term"), "records")
    renewed = F.max(F.when(F.col("renewed"), F.col("since"))).over(Window.partitionBy("width", "bucket"))
    valid = rollup["bucket_latest"].withColumn("renewed_at", renewed).where("renewed_at is null or since >= renewed_at").where("prediction is not null")
    latest = _cover(valid, *bounds, seconds).groupBy(F.col("at").alias("bucket")).agg(F.max_by("prediction", F.struct("ts", "doc_id")).alias("prediction"))
    add(latest.join(b.spine(spark), "bucket"), "last_dominant_cluster", F.lit("prediction"), "prediction")
    return reduce(DataFrame.unionByName, out)
