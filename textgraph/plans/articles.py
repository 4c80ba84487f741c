"""Batch job from article files to one knowledge graph per document.

Articles are assembled and de-duplicated into documents, the built-in lexicon extractor
finds mentions and trigger relations, and each document's graph is nested. The job
writes the document table, the quarantine, nodes, edges and graph documents.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.operators import extract
from textgraph.operators.graph import graph_documents
from textgraph.sinks.writers import write_output
from textgraph.sources import articles as article_source


@dataclass
class ArticleGraphs:
    documents: DataFrame
    rejects: DataFrame
    nodes: DataFrame     # lexicon mentions with sentence_id
    edges: DataFrame     # trigger relations

    @property
    def graphs(self) -> DataFrame:
        nodes = self.nodes.select("doc_id", F.col("node_id").cast("string").alias("node_key"), "text",
                                  "start_pos", "end_pos", "wid", "rho", "categories")
        return graph_documents(self.documents, nodes, self.edges)


def build_article_graphs(articles: DataFrame, lexicon: DataFrame, triggers: DataFrame) -> ArticleGraphs:
    documents = article_source.article_documents(articles)
    rejects = article_source.article_rejects(articles)
    mentions, relations = extract.extract_graphs(documents, lexicon, triggers)
    return ArticleGraphs(documents, rejects, mentions, relations)


def run_article_job(articles: DataFrame, lexicon: DataFrame, triggers: DataFrame, out_dir: str,
                    fmt: str = "parquet") -> dict[str, str]:
    """Write documents, rejects, nodes, edges and graphs under ``out_dir``.

    Documents are written first and read back, so extraction starts from a written
    table instead of recomputing ingest, and a lost executor re-runs only its stage.
    """
    spark = articles.sparkSession
    built = build_article_graphs(articles, lexicon, triggers)
    paths = {name: os.path.join(out_dir, name) for name in ("documents", "rejects", "nodes", "edges", "graphs")}
    write_output(built.documents, paths["documents"], fmt)
    write_output(built.rejects, paths["rejects"], fmt)
    documents = spark.read.format(fmt).load(paths["documents"])
    mentions, relations = extract.extract_graphs(documents, lexicon, triggers)
    write_output(mentions, paths["nodes"], fmt)
    mentions = spark.read.format(fmt).load(paths["nodes"])
    write_output(relations, paths["edges"], fmt)
    edges = spark.read.format(fmt).load(paths["edges"])
    graphs = ArticleGraphs(documents, built.rejects, mentions, edges).graphs
    write_output(graphs, paths["graphs"], fmt)
    return paths


def load_article_files(spark: SparkSession, files: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Load a folder of delivered article files into a document table: ``doc_id, text, copies``.

    Ids come from the texts, so a text has the same one in every delivery. Articles without
    text are written to the quarantine beside the documents.
    """
    articles = article_source.read_article_files(spark, files)
    rejects = article_source.article_rejects(articles).where("reason = 'no_text'")
    write_output(rejects, os.path.join(out_dir, "rejects"), fmt)
    return spark.read.format(fmt).load(write_output(article_source.article_texts(articles), os.path.join(out_dir, "documents"), fmt))
