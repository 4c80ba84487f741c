"""Find documents by words and join what they say into one graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.operators import extract


def find_documents(docs: DataFrame, words: Sequence[str]) -> DataFrame:
    """The rows of ``docs`` (``doc_id, ts, text``) that hold every one of ``words`` as a whole word, in any case."""
    wanted = sorted({w.lower() for w in words})
    pieces = F.transform(F.regexp_extract_all("text", F.lit(extract.WORD_PATTERN), 0), F.lower)
    return docs.where(F.size(F.array_intersect(pieces, F.array(*[F.lit(w) for w in wanted]))) == len(wanted))


def relations_per_document(mentions: DataFrame, relations: DataFrame) -> DataFrame:
    """``source_wid, relation, target_wid, doc_id, n``: how often each document states each relation."""
    at = mentions.select("doc_id", "start_pos", "wid")
    source = at.select("doc_id", F.col("start_pos").alias("src_pos"), F.col("wid").alias("source_wid"))
    target = at.select("doc_id", F.col("start_pos").alias("dst_pos"), F.col("wid").alias("target_wid"))
    return (relations.join(source, ["doc_id", "src_pos"]).join(target, ["doc_id", "dst_pos"])
            .groupBy("source_wid", F.col("text").alias("relation"), "target_wid", "doc_id").agg(F.count("*").alias("n")))


def _found_relations(docs: DataFrame, lexicon: DataFrame, triggers: DataFrame,
                     words: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """What the documents with all of ``words`` state: relations per document, and entity names."""
    mentions, relations = extract.extract_graphs(find_documents(docs, words), lexicon, triggers)
    names = (mentions.groupBy("wid", "text").agg((-F.count("*")).alias("n"))
             .groupBy("wid").agg(F.min(F.struct("n", "text"))["text"].alias("name")))
    return relations_per_document(mentions, relations), names


def _summed(per_document: DataFrame, names: DataFrame, *by: str) -> DataFrame:
    edges = per_document.groupBy("source_wid", "relation", "target_wid", *by).agg(
        F.sum("n").alias("edges"), F.count("*").alias("documents"))
    return (edges.join(names.select(F.col("wid").alias("source_wid"), F.col("name").alias("source")), "source_wid")
            .join(names.select(F.col("wid").alias("target_wid"), F.col("name").alias("target")), "target_wid")
            .select("source_wid", "relation", "target_wid", *by, "source", "target", "edges", "documents"))


def search_network(docs: DataFrame, lexicon: DataFrame, triggers: DataFrame, words: Sequence[str]) -> DataFrame:
    """The relations that the documents with all of ``words`` state, joined into one graph.

    Returns ``source_wid, relation, target_wid, source, target, edges, documents``: how many
    edges say so and in how many documents. An entity is named by its commonest spelling in
    these documents. Only documents found are searched for entities.
    """
    return _summed(*_found_relations(docs, lexicon, triggers, words))


def search_trends(docs: DataFrame, articles: DataFrame, lexicon: DataFrame, triggers: DataFrame,
                  words: Sequence[str]) -> DataFrame:
    """The rows of ``search_network`` split by ``year``, so that one sees what is gaining interest.

    The year is that of ``pub_date`` in the article that gave the document its id; articles
    without a date count under the year null.
    """
    per_document, names = _found_relations(docs, lexicon, triggers, words)
    years = articles.select(F.col("article_id").alias("doc_id"), F.year("pub_date").alias("year"))
    return _summed(per_document.join(years, "doc_id"), names, "year")
