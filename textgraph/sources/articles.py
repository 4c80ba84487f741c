"""Article deliveries: read, assemble the full text, keep each distinct text once.

An article's text is its lead followed by each section's text in order with no
separator; null parts are skipped. Articles with exactly equal text form one document
whose id is the smallest ``article_id`` among them. Equality is decided on the SHA-256
digest plus the length of the text, so only 40 bytes per article cross the shuffle to
find duplicates; the text itself is shuffled once, already reduced map-side to one copy.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.schemas import ARTICLES
from textgraph.sources.json_arrays import read_json_arrays

LARGE_FILE = 128 << 20  # JSON arrays of more bytes are split over tasks

# Unicode-aware: white space is any code point with the White_Space property.
_BLANK = r"(?U)^\s*$"


def read_articles(spark: SparkSession, path: str | list[str], fmt: str = "json") -> DataFrame:
    """Read article files with the declared schema.

    ``json`` files hold one JSON array of articles each, ``jsonl`` files one article a
    line; ``parquet`` reads the columnar form. Large files are split over tasks. Articles
    delivered without an ``article_id`` get one from their text, the same on every read.
    """
    if fmt == "json":
        articles = _read_arrays(spark, path)
    else:
        articles = spark.read.schema(ARTICLES).format("json" if fmt == "jsonl" else fmt).load(path)
    own = F.shiftrightunsigned(F.xxhash64(_text()), 1)
    return articles.withColumn("article_id", F.coalesce("article_id", own))


def _read_arrays(spark: SparkSession, path: str | list[str]) -> DataFrame:
    reader = spark.read.schema(ARTICLES).option("multiLine", True)
    listed = spark.read.format("binaryFile").load(path).select("path", "length")  # opens no file
    large = [f.path for f in listed.where(F.col("length") > LARGE_FILE).collect()]
    if not large:
        return reader.json(path)
    small = [f.path for f in listed.where(F.col("length") <= LARGE_FILE).collect()]
    split = read_json_arrays(spark, large, ARTICLES)
    return split.union(reader.json(small)) if small else split


def read_article_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of article files, of which some hold a JSON array and others a JSON object a line.

    Only in an array file does a line open with a bracket, so one pass over the lines tells
    the forms apart; what reaches Spark's driver are the names of the files.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    forms = (lines.groupBy(F.col("_metadata.file_path").alias("file"))
             .agg(F.max(F.col("value").rlike(r"^\s*\[")).alias("is_array")).collect())
    files = {fmt: [unquote(f.file) for f in forms if f.is_array == (fmt == "json")] for fmt in ("json", "jsonl")}
    parts = [read_articles(spark, found, fmt) for fmt, found in files.items() if found]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], ARTICLES)


def _text():
    return F.concat_ws("", F.col("full_text.text"), F.col("full_text.sections.text"))


def assemble_full_text(articles: DataFrame) -> DataFrame:
    """Adds ``text``: lead then section texts, no separator, null parts skipped."""
    return articles.withColumn("text", _text())


def _keyed(articles: DataFrame) -> DataFrame:
    assembled = assemble_full_text(articles)
    return assembled.select(
        "article_id", "received_at", "text",
        F.coalesce(F.col("text").rlike(_BLANK), F.lit(True)).alias("blank"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.length("text").alias("chars"))


def articles_with_text(articles: DataFrame) -> DataFrame:
    """``article_id, pmcid, received_at, text, digest`` of the articles whose text isn't blank."""
    assembled = assemble_full_text(articles).where(~F.col("text").rlike(_BLANK))
    return assembled.select("article_id", "pmcid", "received_at", "text", F.unhex(F.sha2("text", 256)).alias("digest"))


def article_documents(articles: DataFrame) -> DataFrame:
    """One row per distinct non-blank text: ``doc_id, ts, text`` (text never altered)."""
    keyed = _keyed(articles).where(~F.col("blank"))
    first = F.min(F.struct("article_id", "received_at", "text")).alias("first")
    return (keyed.groupBy("digest", "chars").agg(first)
            .select(F.col("first.article_id").alias("doc_id"), F.col("first.received_at").alias("ts"),
                    F.col("first.text").alias("text")))


def article_texts(articles: DataFrame) -> DataFrame:
    """``doc_id, text, copies``: one row per distinct non-blank text and how many articles hold it."""
    keyed = _keyed(articles).where(~F.col("blank"))
    return (keyed.groupBy("digest", "chars").agg(F.min(F.struct("article_id", "text")).alias("first"), F.count("*").alias("copies"))
            .select(F.col("first.article_id").alias("doc_id"), F.col("first.text").alias("text"), "copies"))


def article_rejects(articles: DataFrame) -> DataFrame:
    """Articles that are not the kept row of a document: ``article_id, reason, duplicate_of``.

    ``no_text`` for a blank text; ``duplicate`` with the id of the document of equal text.
    """
    keyed = _keyed(articles)
    blank = keyed.where(F.col("blank")).select(
        "article_id", F.lit("no_text").alias("reason"), F.lit(None).cast("long").alias("duplicate_of"))
    present = keyed.where(~F.col("blank")).select("article_id", "digest", "chars")
    doc_ids = present.groupBy("digest", "chars").agg(F.min("article_id").alias("doc_id"))
    dupes = (present.join(doc_ids, ["digest", "chars"])
             .where(F.col("article_id") != F.col("doc_id"))
             .select("article_id", F.lit("duplicate").alias("reason"), F.col("doc_id").alias("duplicate_of")))
    return blank.unionByName(dupes)


# Reference SQL (DuckDB) for the article quarantine, used by the tests. It compares texts
# directly; the DataFrame version compares digests.
ARTICLE_REJECTS_SQL = """
WITH texts AS (
  SELECT article_id, received_at,
         concat(coalesce(full_text.text, ''),
                coalesce(array_to_string(list_transform(full_text.sections, lambda s: coalesce(s.text, '')), ''), '')) AS text
  FROM articles),
flagged AS (SELECT *, regexp_full_match(text, '\\s*') AS blank FROM texts),
docs AS (SELECT text, min(article_id) AS doc_id FROM flagged WHERE NOT blank GROUP BY text)
SELECT article_id, 'no_text' AS reason, NULL::BIGINT AS duplicate_of FROM flagged WHERE blank
UNION ALL
SELECT f.article_id, 'duplicate', d.doc_id FROM flagged f JOIN docs d ON f.text = d.text
WHERE NOT f.blank AND f.article_id <> d.doc_id
"""
