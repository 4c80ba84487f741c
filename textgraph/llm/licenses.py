"""Recognise licence texts by the digest of their canonical form.

Case, punctuation, copyright lines and equivalent spellings don't matter to a licence, so
they are normalised away; what is left is hashed and looked up among the digests of known
licences. Whole documents are looked up, and each of their lines, where notices stand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textgraph.llm.license_texts import NOTICES, SPELLINGS, TEXTS

# What follows "copyright" where a line of a licence's own sentences happens to begin with it.
IN_SENTENCES = ("also|and|are|disclaimer|doctrines|holders?|if|interest|laws?|license|licence|like|line|notices?|on|owners?|ownership|"
                "patent|permission|statement|the (software|library)|those|treaty")
COPYRIGHT_LINE = rf"^ ?(copyright(?! ({IN_SENTENCES})( |$))|c [0-9]{{4}}|all rights reserved)( |$)"


def _plain(text: Column) -> Column:
    """``text`` in lower case with one blank for anything but letters, digits and line ends."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _without_copyright(plain: Column) -> Column:
    """The lines of ``_plain`` text, emptied where they only state a copyright."""
    return F.transform(F.split(plain, "\n", -1), lambda line: F.when(line.rlike(COPYRIGHT_LINE), "").otherwise(line))


def _digest(lines: Column) -> Column:
    """Digest of ``lines`` as one text with single blanks and usual spellings."""
    words = F.trim(F.regexp_replace(F.array_join(lines, " "), " {2,}", " "))
    for spelling, usual in SPELLINGS:
        words = F.replace(words, F.lit(spelling), F.lit(usual))
    return F.sha2(words, 256)


def license_digests(spark: SparkSession, texts: Sequence[tuple[str, str]] = (*TEXTS, *NOTICES)) -> DataFrame:
    """``license, digest`` of known ``texts``, given as pairs of identifier and text."""
    known = spark.createDataFrame(list(texts), "license string, text string")
    return known.select("license", _digest(_without_copyright(_plain(F.col("text")))).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, license, notices`` for every row of ``docs``.

    ``license`` is the licence whose text the whole document is, else null; ``notices`` are
    the licences that single lines name, sorted. Null and empty texts have neither.
    """
    def units(lines: Column) -> Column:
        # Line -1 stands for the whole text.
        whole = F.array(F.struct(F.lit(-1).alias("line"), lines.alias("text")))
        return F.concat(whole, F.transform(lines, lambda text, i: F.struct(i.alias("line"), F.array(text).alias("text"))))

    # A one-element array normalises each text once for both uses.
    lines = F.array(_without_copyright(_plain(F.col("text"))))
    digests = docs.where("text is not null").select("doc_id", F.explode(F.flatten(F.transform(lines, units))).alias("unit")).select(
        "doc_id", "unit.line", _digest(F.col("unit.text")).alias("digest"))
    found = digests.join(known, "digest").groupBy("doc_id").agg(
        F.min(F.when(F.col("line") < 0, F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(F.col("line") >= 0, F.col("license")))).alias("notices"))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"))
