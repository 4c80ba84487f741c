"""Annotator replies: decode bodies, choose one reply per document, flatten it.

A reply is usable when its status is 200 and its body is a JSON object whose member
``nodes`` is an object and ``sentences`` an array (NaN numbers allowed). Per document
the usable reply with the smallest ``(requested_at, reply_id)`` is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textgraph.functions.partitioning import by_key
from textgraph.schemas import REPLY_BODY


def is_whole_object(text: Column) -> Column:
    """True when ``text`` is one JSON object with nothing after it.

    JSON functions stop at the end of the first value. What follows it would have to open
    with ``]`` to pass inside an array and with ``}`` to pass inside an object, so a text
    that passes inside both holds nothing more.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone & closed, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object; bare NaN numbers are allowed.

    The decoder itself is lenient (it keeps what it read of a truncated body), so
    completeness is checked separately on a copy whose NaN tokens read as null.
    """
    neutral = F.regexp_replace(text, r"([:\[,]\s*)NaN(?=\s*[,\]}])", "$1null")
    return is_whole_object(neutral)


def parse_replies(replies: DataFrame) -> DataFrame:
    """Decode every reply body: adds ``parsed``, ``usable``, ``n_nodes`` and ``n_edges``."""
    parsed = F.from_json("body", REPLY_BODY, {"allowNonNumericNumbers": "true"})
    if not replies.isStreaming:
        # Spread decoding by the unique reply id: even a document retried very often is
        # decoded by many tasks; the per-document choice below combines map-side.
        replies = by_key(replies, "reply_id")
    staged = replies.select("reply_id", "doc_id", "attempt", "requested_at", "status", "body",
                            parsed.alias("parsed"))
    nodes = F.col("parsed.nodes")
    sentences = F.col("parsed.sentences")
    usable = ((F.col("status") == 200) & is_json_object(F.col("body"))
              & nodes.isNotNull() & sentences.isNotNull())
    edge_total = F.aggregate(
        sentences, F.lit(0).cast("long"),
        lambda acc, s: acc + F.when(s["edges"].isNull(), F.lit(0)).otherwise(F.size(s["edges"])))
    return staged.select(
        "*",
        F.coalesce(usable, F.lit(False)).alias("usable"),
        F.size(F.array_distinct(F.map_keys(nodes))).cast("long").alias("n_nodes"),
        edge_total.alias("n_edges"))


def annotation_outcomes(parsed: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, attempts, outcome, reply_id, nodes, edges``.

    ``outcome`` is ``ok`` when a reply is chosen, ``bad_reply`` when some reply had
    status 200 but none was usable, else ``failed``. A plain grouped aggregate, so
    a document retried very often is combined map-side before the shuffle.
    """
    chosen = F.min(F.when(F.col("usable"), F.struct("requested_at", "reply_id", "n_nodes", "n_edges")))
    agg = parsed.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        chosen.alias("chosen"),
        F.max((F.col("status") == 200).cast("int")).alias("any_200"))
    ok = F.col("chosen").isNotNull()
    outcome = (F.when(ok, F.lit("ok"))
               .when(F.col("any_200") == 1, F.lit("bad_reply"))
               .otherwise(F.lit("failed")))
    return agg.select(
        "doc_id", "attempts", outcome.alias("outcome"),
        F.col("chosen.reply_id").alias("reply_id"),
        F.col("chosen.n_nodes").alias("nodes"),
        F.col("chosen.n_edges").alias("edges"))


def chosen_replies(parsed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The decoded body of each document's chosen reply: ``doc_id, reply_id, parsed``."""
    chosen = outcomes.where(F.col("outcome") == "ok").select("doc_id", "reply_id")
    return parsed.join(chosen, ["doc_id", "reply_id"]).select("doc_id", "reply_id", "parsed")


def distinct_node_entries(nodes):
    """Entries of the decoded ``nodes`` map with a repeated member name kept once, at its
    last occurrence. Sorts inside the row (key, then position descending) and keeps the
    first entry of each key: no shuffle, and usable on a stream."""
    tagged = F.transform(F.map_entries(nodes), lambda e, i: F.struct(
        e["key"].alias("key"), (-i).alias("neg_pos"), e["value"].alias("value")))
    # A one-element array sorts the entries once, not again for every entry looked at.
    return F.flatten(F.transform(F.array(F.array_sort(tagged)), lambda ordered: F.filter(
        ordered, lambda e, i: (i == 0) | (F.get(ordered, i - 1)["key"] != e["key"]))))


def reply_nodes(chosen: DataFrame) -> DataFrame:
    """One row per distinct member of ``nodes``; a repeated member name keeps its last value.

    ``node_id`` is the member name read as a decimal integer, null otherwise. Nothing is
    filtered: null fields stay null and a NaN ``rho`` stays NaN.
    """
    exploded = chosen.select("doc_id", F.explode(distinct_node_entries(F.col("parsed.nodes"))).alias("e"))
    node_id = F.when(F.col("e.key").rlike(r"^-?[0-9]+\z"), F.expr("try_cast(e.key as bigint)"))
    return exploded.select(
        "doc_id", F.col("e.key").alias("node_key"), node_id.alias("node_id"),
        F.col("e.value.text").alias("text"), F.col("e.value.start_pos").alias("start_pos"),
        F.col("e.value.end_pos").alias("end_pos"), F.col("e.value.wid").alias("wid"),
        F.col("e.value.rho").alias("rho"), F.col("e.value.categories").alias("categories"))


def reply_edges(chosen: DataFrame) -> DataFrame:
    """One row per edge of every sentence: ``doc_id, sentence_id, edge_idx, text, src_pos,
    dst_pos``. Repeats, self-loops and dangling ends are kept."""
    sentences = chosen.select("doc_id", F.posexplode("parsed.sentences").alias("sentence_id", "sentence"))
    edges = sentences.select("doc_id", "sentence_id",
                             F.posexplode("sentence.edges").alias("edge_idx", "edge"))
    return edges.select(
        "doc_id", F.col("sentence_id").cast("int"), F.col("edge_idx").cast("int"),
        F.col("edge.edge_name").alias("text"), F.col("edge.src_pos").alias("src_pos"),
        F.col("edge.dst_pos").alias("dst_pos"))
