"""Graph lookups the viewer makes: latest graph, id list, fetch by id, count, replay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textgraph.functions.scan import range_block, running_aggregate

BY_ID_ROUTE = "get-doc-by-id"
LIST_ROUTE = "get-doc-id"
SEARCH_ROUTE = "search"
LITERAL_IDS = 5_000


def _as_reply(graphs: DataFrame) -> DataFrame:
    return graphs.select(F.col("doc_id").alias("id"), F.col("ts").alias("timestamp"), "nodes",
                         F.col("links").alias("edges"))


def store_graphs(graphs: DataFrame, path: str, expected_per_file: int = 1_000_000) -> DataFrame:
    """Write graph documents for lookups by id under ``path``, and read them back.

    Each file is sorted by ``doc_id``, so that the statistics of its row groups and pages
    cover few ids, and has a Bloom filter that tells which row groups lack an id.
    """
    (graphs.sortWithinPartitions("doc_id").write.mode("overwrite")
     .option("parquet.bloom.filter.enabled#doc_id", "true")
     .option("parquet.bloom.filter.expected.ndv#doc_id", str(expected_per_file))
     .option("parquet.bloom.filter.adaptive.enabled", "true")
     .option("parquet.block.size", str(16 << 20))
     .parquet(path))
    return graphs.sparkSession.read.schema(graphs.schema).parquet(path)


def fetch_graphs(stored: DataFrame, ids: Sequence[int]) -> DataFrame:
    """The graphs with the given ids; only the parts of the files that may hold them are read."""
    return _as_reply(stored.where(F.col("doc_id").isin(list(ids))))


def latest_graph(stored: DataFrame) -> DataFrame:
    """The newest graph (greatest ts, then doc_id); no row when there is none.

    ``stored`` (here and in ``graphs_by_id``) is the table that ``store_graphs`` wrote. Only
    ids and times are looked through; then the one graph is fetched.
    """
    newest = stored.select("ts", "doc_id").orderBy(F.col("ts").desc(), F.col("doc_id").desc()).head(1)
    return fetch_graphs(stored, [row["doc_id"] for row in newest])


def list_graph_ids(graphs: DataFrame, limit: int = 100) -> DataFrame:
    """``position, doc_id, ts`` of the ``limit`` earliest graphs by (ts, doc_id)."""
    order = [F.col("ts").asc(), F.col("doc_id").asc()]
    head = graphs.select("doc_id", "ts").distinct().orderBy(*order).limit(limit)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                       "doc_id", "ts")


def requested_ids(lookups: DataFrame) -> DataFrame:
    """Distinct ids that viewers fetched by id."""
    return (lookups.where((F.col("route") == BY_ID_ROUTE) & F.col("doc_id").isNotNull())
            .select("doc_id").distinct())


def graphs_by_id(stored: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every requested id that is a graph; unknown ids give no row.

    Up to ``LITERAL_IDS`` ids are looked up in the files' indexes, more are joined.
    """
    wanted = requested_ids(lookups)
    few = wanted.limit(LITERAL_IDS + 1).collect()
    if len(few) <= LITERAL_IDS:
        return fetch_graphs(stored, [row["doc_id"] for row in few])
    return _as_reply(stored.join(wanted, "doc_id", "left_semi"))


def graph_count(graphs: DataFrame) -> DataFrame:
    """``graphs``: the number of graph documents, uncapped."""
    return graphs.agg(F.count(F.lit(1)).alias("graphs"))


def new_graph_ids(graphs: DataFrame, lookups: DataFrame) -> DataFrame:
    """Graphs no viewer has fetched by id: ``doc_id, ts``."""
    return graphs.select("doc_id", "ts").join(requested_ids(lookups), "doc_id", "left_anti")


def lookup_replay(graphs: DataFrame, lookups: DataFrame, list_cap: int = 100) -> DataFrame:
    """Answer each logged request against the graphs with ``ts <= requested_at``.

    Graphs and requests are merged into one timeline (a graph sorts before a request at
    the same instant); a blocked prefix scan gives, at each request, the number of graphs
    seen and the latest one. Fetch-by-id is an equi-join with a time condition.
    """
    docs = graphs.select("doc_id", "ts")
    doc_events = docs.select(F.col("ts").alias("t"), F.lit(0).alias("kind"), F.col("doc_id").alias("ord"),
                             F.lit(1).alias("one"), F.struct("ts", "doc_id").alias("latest"))
    req_events = lookups.select(F.col("requested_at").alias("t"), F.lit(1).alias("kind"),
                                F.col("lookup_id").alias("ord"), F.lit(0).alias("one"),
                                F.lit(None).cast("struct<ts:timestamp,doc_id:bigint>").alias("latest"))
    timeline = doc_events.unionByName(req_events)
    order = ["t", "kind", "ord"]
    block = range_block(timeline, F.unix_micros("t"), F.col("kind"), F.col("ord"))
    counted = running_aggregate(timeline, "one", "sum", order, block, out="seen")
    scanned = running_aggregate(counted, "latest", "max", order, block, out="newest")
    at_request = scanned.where(F.col("kind") == 1).select(
        F.col("ord").alias("lookup_id"), "seen", F.col("newest.doc_id").alias("newest_id"))
    # Only fetches by id need the join; the other requests have no id and would all meet in one task.
    columns = ["lookup_id", "route", "requested_at", "doc_id", "doc_ts"]
    by_id = F.coalesce((F.col("route") == BY_ID_ROUTE) & F.col("doc_id").isNotNull(), F.lit(False))
    fetched = (lookups.where(by_id).join(docs.withColumnRenamed("ts", "doc_ts"), "doc_id", "left").select(columns)
               .unionByName(lookups.where(~by_id).withColumn("doc_ts", F.lit(None).cast("timestamp")).select(columns)))
    joined = fetched.join(at_request, "lookup_id")
    route = F.col("route")
    seen_doc = F.col("doc_ts").isNotNull() & (F.col("doc_ts") <= F.col("requested_at"))
    result = (F.when(route == SEARCH_ROUTE, F.col("newest_id"))
              .when(route == BY_ID_ROUTE, F.when(seen_doc, F.col("doc_id"))))
    ids = F.when(route == LIST_ROUTE, F.least(F.col("seen"), F.lit(list_cap)).cast("int"))
    return joined.select("lookup_id", "route", result.cast("long").alias("result_id"), ids.alias("ids"))
