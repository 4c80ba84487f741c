"""One network of all articles that follows their revisions.

Articles are delivered again when they are revised. Only the newest version of each counts,
so what a revision no longer says must leave the network. Under a root folder are kept, as
numbered versions:

- ``articles``: the newest version of every article, with the digest of its text;
- ``live``: the documents (distinct texts) of these articles, and the merge that added each;
- ``documents``, ``document_relations``, ``document_names``: what each merge read out of new texts;
- ``names``, ``relations``: the totals over live documents.

A merge reads only new texts. For a text that no current article holds any more, it takes the
stored counts of that document off the totals. ``relations`` is written last: without it, a
merge has not happened and can be run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.operators import extract
from textgraph.operators.corpus_graph import RELATION, usual_names
from textgraph.operators.search import relations_per_document
from textgraph.sinks.writers import publish_snapshot, snapshot_path, snapshot_versions
from textgraph.sources.articles import articles_with_text

SCHEMAS = {
    "articles": "pmcid string, article_id bigint, received_at timestamp, digest binary",
    "live": "digest binary, doc_id bigint, since bigint",
    "documents": "doc_id bigint, ts timestamp, text string, digest binary",
    "document_relations": "source_wid bigint, relation string, target_wid bigint, doc_id bigint, edges bigint, documents bigint",
    "document_names": "wid bigint, text string, doc_id bigint, count bigint",
    "relations": "source_wid bigint, relation string, target_wid bigint, edges bigint, documents bigint",
    "names": "wid bigint, text string, count bigint",
}


def _read(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    if not version:
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(snapshot_path(os.path.join(root, name), version))


def _newest(spark: SparkSession, root: str) -> int:
    return max(snapshot_versions(spark, os.path.join(root, "relations")), default=0)


def _of_documents(spark: SparkSession, root: str, name: str, last: int, documents: DataFrame) -> DataFrame:
    """What the merges up to ``last`` stored in ``name`` about ``documents`` (``doc_id, since``)."""
    if not last:
        return spark.createDataFrame([], SCHEMAS[name])
    stored = spark.read.schema(SCHEMAS[name] + ", version bigint").parquet(os.path.join(root, name)).where(F.col("version") <= last)
    return stored.join(documents.select("doc_id", F.col("since").alias("version")), ["doc_id", "version"], "left_semi").drop("version")


def newest_versions(articles: DataFrame) -> DataFrame:
    """The last received row of each ``pmcid``, ties to the greatest id; rows without one all stay."""
    single = F.when(F.col("pmcid").isNull(), F.col("article_id"))
    return (articles.groupBy("pmcid", single.alias("single"))
            .agg(F.max(F.struct("received_at", "article_id", "digest")).alias("last"))
            .select("pmcid", "last.article_id", "last.received_at", "last.digest"))


def merge_articles(articles: DataFrame, lexicon: DataFrame, triggers: DataFrame, root: str) -> None:
    """Add delivered ``articles`` to the network stored under ``root``.

    The result doesn't depend on how articles are spread over merges, nor on their order;
    an article delivered again unchanged changes nothing.
    """
    spark = articles.sparkSession
    last = _newest(spark, root)

    def written(name: str, df: DataFrame) -> DataFrame:
        columns = spark.createDataFrame([], SCHEMAS[name]).columns
        publish_snapshot(df.select(*columns), os.path.join(root, name), last + 1)
        return _read(spark, root, name, last + 1)

    delivered = articles_with_text(articles)
    known = _read(spark, root, "articles", last)
    current = written("articles", newest_versions(known.unionByName(delivered.select(*known.columns))))
    live = _read(spark, root, "live", last)
    gone = live.join(current, "digest", "left_anti")
    fresh = current.join(live, "digest", "left_anti").groupBy("digest").agg(F.min(F.struct("article_id", "received_at")).alias("first"))
    fresh = fresh.select("digest", F.col("first.article_id").alias("article_id"), F.col("first.received_at").alias("ts"))
    documents = written("documents", delivered.select("article_id", "received_at", "text", "digest").join(
        fresh, ["article_id", "digest"]).where("received_at = ts").dropDuplicates(["article_id"]).withColumnRenamed("article_id", "doc_id"))
    written("live", live.join(current, "digest", "left_semi").unionByName(
        documents.select("digest", "doc_id", F.lit(last + 1).cast("bigint").alias("since"))))

    mentions, edges = extract.extract_graphs(documents.drop("digest"), lexicon, triggers)
    relations = written("document_relations", relations_per_document(mentions, edges).select(
        *RELATION, "doc_id", F.col("n").alias("edges"), F.lit(1).cast("bigint").alias("documents")))
    names = written("document_names", mentions.groupBy("doc_id", "wid", "text").agg(F.count("*").alias("count")))

    for name, keys, added in (("names", ["wid", "text"], names), ("relations", list(RELATION), relations)):
        sums = [c for c in _read(spark, root, name, 0).columns if c not in keys]
        removed = _of_documents(spark, root, f"document_{name}", last, gone).select(*keys, *[(-F.col(c)).alias(c) for c in sums])
        total = _read(spark, root, name, last).unionByName(added.select(*keys, *sums)).unionByName(removed)
        written(name, total.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums]).where(F.col(sums[0]) > 0))


def read_network(spark: SparkSession, root: str) -> DataFrame:
    """``source_wid, relation, target_wid, source, target, edges, documents`` over the current articles."""
    last = _newest(spark, root)
    names = usual_names(_read(spark, root, "names", last))
    return (_read(spark, root, "relations", last)
            .join(names.select(F.col("wid").alias("source_wid"), F.col("name").alias("source")), "source_wid")
            .join(names.select(F.col("wid").alias("target_wid"), F.col("name").alias("target")), "target_wid")
            .select(*RELATION, "source", "target", "edges", "documents"))


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, ts, text`` of the distinct texts of all current articles."""
    last = _newest(spark, root)
    return _of_documents(spark, root, "documents", last, _read(spark, root, "live", last)).select("doc_id", "ts", "text")
