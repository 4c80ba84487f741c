"""Prepare a table of documents for training: screen, de-duplicate and pack it.

``run`` applies all stages to the documents of a folder. Each stage takes what the one
before kept, as written to the shared checkpoint folder, so a lost executor or a restart
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm import decontamination, language, line_dedup, ngram_join, packing
from textgraph.llm.common import materialize
from textgraph.session import small_batches
from textgraph.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the labelled ones teach."""
    return language.keep_identified(docs, language.fit_language_model(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that repeat an earlier document; documents that lose all their text go."""
    cut = line_dedup.remove_repeated_lines(docs).where("removed_lines = 0 or text rlike '[^ \\t\\r\\n]'")
    length = F.when(F.col("removed_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word n-grams, 80 % alike."""
    return ngram_join.keep_one_per_group(docs, words=5, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of at most 4096 tokens: a row per document piece with its token ids."""
    return packing.pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        kept = stage(spark, docs, sf_dir)
        with small_batches(spark):
            docs = materialize(kept, f"pipeline-{name}")
    return docs
