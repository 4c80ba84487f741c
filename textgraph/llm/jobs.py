"""Corpus jobs over a folder of input tables; each takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm import (centroids, decontamination, fill_in_middle, language, licenses, line_dedup, neighbours,
                           ngram_join, packing, pii, quality, simhash)
from textgraph.llm.common import materialize
from textgraph.sources.tables import read_table


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return packing.pack_digests(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every place in the documents that holds a benchmark item, edits included."""
    return decontamination.find_benchmark_items(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the passages that repeat an earlier document's."""
    return line_dedup.remove_repeated_lines(read_table(spark, base_dir, "documents"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the quarter that the model has not seen, for measuring it.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit_language_model(docs.where(~held_out))
    return language.predict_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document: 4-word n-gram sets at least 85 % alike."""
    return ngram_join.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def license_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence that each document is, and the licences that its lines name."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"), licenses.license_digests(spark))


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.summarize_personal_data(materialize(pii.find_personal_data(read_table(spark, base_dir, "documents")), "personal-spans"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned without labels."""
    docs = read_table(spark, base_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality_model(docs))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty clusters of the embeddings; each centroid is given by a digest of its components."""
    found = centroids.cluster_vectors(read_table(spark, base_dir, "embeddings"))
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def middle_last_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents cut for training to fill gaps, as digests of the new and the restored text."""
    cut = fill_in_middle.fill_in_middle(read_table(spark, base_dir, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.original_text(), 256).alias("restored_sha256"))


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.similar_documents(read_table(spark, base_dir, "documents"))
