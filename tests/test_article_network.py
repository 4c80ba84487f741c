"""The article network follows revisions, however deliveries are split and ordered."""

import os

import pytest
from pyspark.sql import functions as F

from textgraph.operators.article_network import merge_articles, read_documents, read_network
from textgraph.schemas import ARTICLES
from textgraph.sources.articles import articles_with_text
from textgraph.sources.tables import read_table

# id, pmcid, hour of arrival, text. The last version of P1 goes back to its first text.
ROWS = [(1, "P1", 1, "Abc blocks def."), (2, "P1", 2, "Abc blocks xyz."), (3, "P1", 3, "Abc blocks def."),
        (4, "P2", 2, "ABC blocks def. ABC."), (5, "P2", 2, "XYZ blocks abc. ABC."), (6, None, 1, "Abc blocks xyz."),
        (7, None, 5, "Abc blocks xyz."), (8, "P3", 1, "Def blocks def."), (9, "P3", 2, "Nothing."), (10, "P3", 9, " ")]


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, "f", i, pmcid, None, None, hour, text) for i, pmcid, hour, text in ROWS]
    articles = spark.createDataFrame(rows, "article_id long, file_name string, file_pos int, pmcid string, journal string, pub_date date, "
                                     "hour long, lead string")
    articles = articles.withColumn("received_at", F.timestamp_seconds(F.col("hour") * 3600)).withColumn(
        "full_text", F.struct(F.col("lead").alias("text"), F.lit(None).cast(ARTICLES["full_text"].dataType["sections"].dataType).alias("sections")))
    lexicon = spark.createDataFrame([("abc", 7, 0.5, ["drug"]), ("def", 8, 0.5, None), ("xyz", 9, 0.5, None)],
                                    "surface string, wid bigint, rho double, categories array<string>")
    return articles.select(*ARTICLES.names), lexicon, spark.createDataFrame([("blocks", "inhibits")], "surface string, label string")


@pytest.mark.parametrize("deliveries", [[range(1, 11)], [[1, 4, 8], [2, 6], [3, 5, 7, 9, 10]], [[3, 5, 10, 9], [2, 4, 7, 8], [1, 6, 3]]])
def test_only_the_newest_versions_count(spark, tables, scratch, deliveries):
    articles, lexicon, triggers = tables
    for ids in deliveries:
        merge_articles(articles.where(F.col("article_id").isin(list(ids))), lexicon, triggers, scratch)
    assert sorted(tuple(r) for r in read_network(spark, scratch).collect()) == [
        (7, "inhibits", 8, "Abc", "def", 1, 1), (7, "inhibits", 9, "Abc", "XYZ", 1, 1), (9, "inhibits", 7, "XYZ", "Abc", 1, 1)]
    assert sorted(r.text for r in read_documents(spark, scratch).collect()) == [
        "Abc blocks def.", "Abc blocks xyz.", "Nothing.", "XYZ blocks abc. ABC."]


def test_two_deliveries_equal_one(spark, small_tables, scratch):
    articles, lexicon, triggers = (read_table(spark, small_tables, name) for name in ("articles", "lexicon", "trigger_words"))
    half = F.xxhash64("article_id") % 2 == 0
    for root, parts in (("one", [articles]), ("two", [articles.where(half), articles.where(~half)])):
        for part in parts:
            merge_articles(part, lexicon, triggers, os.path.join(scratch, root))
    one, two = (sorted(map(str, read_network(spark, os.path.join(scratch, root)).collect())) for root in ("one", "two"))
    assert one == two and one
    newest = {}
    for r in articles_with_text(articles).collect():
        key = r.pmcid or r.article_id
        newest[key] = max(newest.get(key, (r.received_at, 0, "")), (r.received_at, r.article_id, r.text))
    texts = sorted(r.text for r in read_documents(spark, os.path.join(scratch, "two")).collect())
    assert texts == sorted({text for _, _, text in newest.values()})
