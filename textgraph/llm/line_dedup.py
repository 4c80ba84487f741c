"""Remove passages of several lines that repeat across the corpus.

A rolling hash runs over the hashes of each two neighbouring lines, and its values are counted
over the corpus. A text is cut where that count changes: where a passage that many texts share
meets a text's own lines, or another passage. Such borders follow from the lines alone, so a
passage is cut alike wherever it stands and whatever is inserted before it. The chunks between
the borders are compared as wholes, by the hashes of all their lines, after a byte comparison
has made sure that each hash stands for one line only. All but the first copy are removed.

A line that stands alone between two borders counts together with its neighbours, and a long
line is a chunk by itself. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textgraph.llm.bloom import add_possible
from textgraph.llm.common import materialize

LONG_LINE = 50  # a line of more words is a passage by itself


def _windows(text: Column) -> Column:
    """Neighbouring lines of ``text`` as structs ``first, last`` (line numbers from 0), ``before, here``
    (their hashes) and ``one, two`` (the lines). Blank lines are passed over; a long line also has
    a window of its own, with ``before`` 0."""
    lines = F.filter(F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(
        at.alias("at"), F.xxhash64(line).alias("hash"), line.alias("line"))), lambda x: x["line"].rlike(r"\S"))

    def window(a: Column, b: Column, before: Column) -> Column:
        return F.struct(a["at"].alias("first"), b["at"].alias("last"), before.alias("before"), b["hash"].alias("here"),
                        a["line"].alias("one"), b["line"].alias("two"))

    def both(found: Column) -> Column:
        pairs = F.zip_with(F.slice(found, 1, F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, 2, F.size(found)),
                           lambda a, b: window(a, b, a["hash"]))
        long = F.filter(found, lambda x: (F.length(x["line"]) > 2 * LONG_LINE) & (F.size(F.split(x["line"], r"\s+")) > LONG_LINE))
        return F.concat(pairs, F.transform(long, lambda x: window(x, x, F.lit(0).cast("bigint"))))

    # A one-element array evaluates the lines once for all their uses.
    return F.flatten(F.transform(F.array(lines), both))


def _counted_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, first, last, before, here, n`` of all windows that occur ``n > 1`` times."""
    rolling = F.xxhash64("before", "here").alias("window")
    exploded = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_id"), F.explode(_windows(F.col("text"))).alias("w"))
    windows = materialize(exploded.select("doc_id", "text_id", "w.first", "w.last", "w.before", "w.here"), "line-windows")
    often = materialize(windows.groupBy(rolling).agg(F.count("*").alias("n")).where("n > 1"), "line-repeats")
    possible = materialize(add_possible(windows.withColumn("window", F.xxhash64("before", "here")), "window", often, "window", "_possible")
                           .where("_possible").drop("_possible"), "line-chunks")
    # The byte comparison: every hash in a chunk must stand for one line only.
    texts = add_possible(exploded.select("w.*").withColumn("window", rolling), "window", often, "window", "_possible").where("_possible")
    lines = texts.select(F.explode(F.array("one", "two")).alias("line")).groupBy(F.xxhash64("line").alias("hash"))
    unequal = materialize(lines.agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a <> b").select("hash"), "line-unequal")
    counted = possible.join(often, "window").drop("window")
    return counted if unequal.isEmpty() else (
        counted.join(unequal, F.col("before") == F.col("hash"), "left_anti").join(unequal, F.col("here") == F.col("hash"), "left_anti"))


def line_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, first, last, content`` of every chunk of lines that may repeat as a whole.

    A window lies inside a chunk if neither neighbouring window occurs more often; chunks are
    runs of such windows. Lines outside of them stand alone between more frequent passages.
    ``content`` holds two hashes of the lines that a copy must share.
    """
    text = Window.partitionBy("doc_id", "text_id", "alone")
    order = text.orderBy("first")
    beside = lambda column, step: F.when(
        (F.lag("last", 1).over(order) == F.col("first")) if step < 0 else (F.lead("first", 1).over(order) == F.col("last")),
        F.lag(column, 1).over(order) if step < 0 else F.lead(column, 1).over(order))
    # Rows repeated with one id and text are one text here.
    windows = _counted_windows(docs).withColumn("alone", F.col("before") == 0).repartition("doc_id", "text_id") \
        .dropDuplicates(["doc_id", "text_id", "first", "alone"])
    near = windows.withColumns({"n_before": F.coalesce(beside("n", -1), F.lit(0)), "n_after": F.coalesce(beside("n", 1), F.lit(0)),
                                "next": beside("here", 1)})
    inside = near.withColumn("inside", F.col("alone") | ((F.col("n") >= F.col("n_before")) & (F.col("n") >= F.col("n_after"))))
    linked = inside.withColumns({"follows": F.coalesce(beside("inside", -1), F.lit(False)), "leads": F.coalesce(beside("inside", 1), F.lit(False))})
    runs = linked.withColumn("chunk", F.sum((~F.col("follows") | F.col("alone")).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    hashes = lambda lines: F.struct(F.xxhash64(lines).alias("a"), F.xxhash64(F.lit("chunk"), lines).alias("b"))
    listed = F.array_sort(F.collect_list(F.struct("first", "before", "here")))
    # Where a run repeats itself, each turn is a chunk of its own.
    again = Window.partitionBy("doc_id", "text_id", "alone", "chunk", "before", "here").orderBy("first")
    turns = runs.where("inside").withColumn("turn", F.row_number().over(again))
    chunks = turns.groupBy("doc_id", "text_id", "alone", "chunk", "turn").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), listed.alias("lines")).select(
        "doc_id", "text_id", "first", "last", hashes(F.concat(F.array(F.col("lines")[0]["before"]), F.col("lines.here"))).alias("content"))
    between = linked.where("not inside")
    after = between.where("not leads").select(
        "doc_id", "text_id", F.col("last").alias("first"), "last", hashes(F.array("before", "here", "next")).alias("content"))
    opening = between.where("n_before = 0").select(
        "doc_id", "text_id", "first", F.col("first").alias("last"), hashes(F.array(F.lit(None).cast("bigint"), "before", "here")).alias("content"))
    return chunks.union(after).union(opening)


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, text_id, first, last`` (line numbers) of all chunks that repeat an earlier one.

    The earliest copy, by ``doc_id`` and then line, is not listed, so every line stays somewhere.
    ``text_id`` tells apart different texts under one ``doc_id``. Null texts have no lines.
    """
    chunks = materialize(line_chunks(docs), "line-contents")
    place = F.struct("doc_id", "text_id", "first")
    # Written out, so that the join deals both sides anew and can split a very common passage.
    earliest = materialize(chunks.groupBy("content").agg(F.min(place).alias("keep"), F.count("*").alias("n")).where("n > 1"), "line-earliest")
    return chunks.join(earliest, "content").where(place != F.col("keep")).select("doc_id", "text_id", "first", "last")


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_lines`` added.

    Blank lines inside a passage go with it. Every row stays, also one that loses all its
    text (then empty). Null texts stay null, and rows without ``doc_id`` stay as they are. Rows
    that repeat an id are cut each by its own text. A column ``removed_lines`` of ``docs`` is
    replaced; no other name clashes.
    """
    numbers = F.array_distinct(F.flatten(F.collect_list(F.sequence("first", "last")))).alias("gone")
    cut = repeated_chunks(docs).groupBy("doc_id", "text_id").agg(numbers).alias("cut")
    text, gone = F.col("docs.text"), F.col("cut.gone")
    lines = F.split(text, "\n", -1)
    kept = F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n")
    same = (F.col("docs.doc_id") == F.col("cut.doc_id")) & (F.xxhash64(text) == F.col("cut.text_id"))
    return docs.alias("docs").join(cut, same, "left").select(
        *[F.when(gone.isNull(), text).otherwise(kept).alias("text") if c == "text" else F.col(f"docs.`{c}`")
          for c in docs.columns if c != "removed_lines"],
        F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"))
