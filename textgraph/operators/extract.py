"""The built-in extractor: text segmentation, lexicon linking and trigger relations.

Text is cut losslessly into maximal runs of letters or digits (word pieces) and runs of
everything else. Offsets are in code points, and a sentence ends at a piece that holds
``.``, ``!``, ``?`` or a newline. Mentions are runs of words separated by single spaces whose
lower-cased form is a lexicon surface; relations link consecutive mentions of a sentence when
a trigger word lies between them.

Texts are segmented inside their rows, without a shuffle. A prefix index of the terms looked
for is held as one bit table of bounded size: a run of words grows only while it begins some
term, so what a text costs depends on its own words and not on the longest term. The few runs
that pass are joined with the terms themselves, which removes false hits of the bit table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from textgraph.session import TEXTS_AT_ONCE, new_run_dir, small_batches
from textgraph.sinks.writers import write_output

PIECE_PATTERN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}]+"
WORD_PATTERN = r"[\p{L}\p{N}]+"
SENTENCE_BREAK = r"[.!?\n]"
# Term tables up to this size are broadcast; larger ones use a shuffle join (adaptive
# execution splits a hot term's partition).
BROADCAST_MAX_BYTES = 64 << 20
# Bits of the prefix index: 32 per word of the terms, at most 64 MB.
INDEX_BITS = range(15, 30)
# Pieces looked through at once. Working on a piece takes some 150 bytes, so this bounds a
# task's memory however many texts Spark hands over together; one longer text stays whole.
PIECES_AT_ONCE = 1 << 18
GAP_SPACE, GAP_BREAK, GAP_OTHER = 1, 2, 0
WHOLE = np.uint64(0x9E3779B97F4A7C15)  # tells a whole term from a term that merely begins like it

_RUNS = ArrayType(StructType().add("piece_idx", IntegerType()).add("words", IntegerType()).add("start_pos", LongType())
                  .add("end_pos", LongType()).add("sentence_id", IntegerType()))


def _codes(pieces: str):
    """Per piece, a hash of a word's lower-cased form or the kind of a gap. Gaps and words alternate."""
    parity = F.when(F.get(pieces, F.lit(0)).rlike(r"^[\p{L}\p{N}]"), 0).otherwise(1)
    return F.transform(pieces, lambda p, i: F.when(i % 2 == F.col("parity"), F.xxhash64(F.lower(p)))
                       .when(p == " ", GAP_SPACE).when(p.rlike(SENTENCE_BREAK), GAP_BREAK).otherwise(GAP_OTHER)), parity


def _longer(run: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of the runs of words ``run`` with one more ``word``."""
    mixed = (run ^ word) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _parts(pieces: np.ndarray) -> Iterator[slice]:
    """Cut texts of so many ``pieces`` each into stretches of at most ``PIECES_AT_ONCE``, or of one text."""
    ends, at = np.cumsum(pieces, dtype=np.int64), 0
    while at < len(pieces):
        before = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, before + PIECES_AT_ONCE, "right")))
        yield slice(at, end)
        at = end


def _find_runs(index: np.ndarray | None):
    """A column function that finds, in segmented texts, the runs of words that ``index`` knows.

    Without an index every single word is a run.
    """
    def known(hashes):
        at = hashes >> np.uint64(64 - int(len(index) * 8).bit_length() + 1)
        return index[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 == 1

    def find(codes, parity, lengths):
        pieces = codes.value_lengths().fill_null(0).to_numpy().astype(np.int64)
        row_end = np.cumsum(pieces)
        first = row_end - pieces
        code, length = codes.flatten().to_numpy(), lengths.flatten().to_numpy()
        row = np.repeat(np.arange(len(pieces)), pieces)
        is_word = (np.arange(len(code)) - first[row]) % 2 == parity.to_numpy()[row]
        ends = np.concatenate([[0], np.cumsum(length, dtype=np.int64)])
        breaks = np.concatenate([[0], np.cumsum(~is_word & (code == GAP_BREAK))])
        joined = np.zeros(len(code), bool)  # a word that a single space parts from the next one
        joined[:-2] = is_word[:-2] & (code[1:-1] == GAP_SPACE) & (row[:-2] == row[2:])
        start = np.flatnonzero(is_word)
        last, hashes, words, found = start, _longer(np.zeros(len(start), np.uint64), code[start].view(np.uint64)), 1, []
        while len(start):
            whole = known(hashes ^ WHOLE) if index is not None else np.ones(len(start), bool)
            found.append((start[whole], last[whole], np.full(np.count_nonzero(whole), words)))
            if index is None:
                break
            grows = joined[last] & known(hashes)
            start, last, hashes = start[grows], last[grows] + 2, hashes[grows]
            hashes, words = _longer(hashes, code[last].view(np.uint64)), words + 1
        start, last, words = (np.concatenate(c) for c in zip(*found)) if found else [np.empty(0, np.int64)] * 3
        order = np.lexsort((last, start))
        start, last, words = start[order], last[order], words[order]
        base = first[row[start]]
        fields = [(start - base).astype(np.int32), words.astype(np.int32), ends[start] - ends[base], ends[last + 1] - ends[base],
                  (breaks[start] - breaks[base]).astype(np.int32)]
        offsets = np.searchsorted(start, np.concatenate([[0], row_end])).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
            [pa.array(f) for f in fields], [f.name for f in _RUNS.elementType.fields]))

    def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _parts(batch[0].value_lengths().fill_null(0).to_numpy()):
                yield find(*(column[texts] for column in batch))

    return F.arrow_udf(run, _RUNS)


def _segmented(docs: DataFrame, index: np.ndarray | None) -> DataFrame:
    """``doc_id, pieces, runs``: each text's pieces and the runs of words found in it."""
    staged = docs.select("doc_id", F.regexp_extract_all("text", F.lit(PIECE_PATTERN), 0).alias("pieces"))
    codes, parity = _codes("pieces")
    staged = staged.withColumn("parity", parity)
    return staged.select("doc_id", "pieces", _find_runs(index)(codes, F.col("parity"), F.transform("pieces", F.length)).alias("runs"))


def text_segments(docs: DataFrame) -> DataFrame:
    """One row per word piece: ``doc_id, piece_idx, start_pos, end_pos, sentence_id, surface``.
    ``surface`` is the piece lower-cased (full Unicode case mapping, no normalization)."""
    words = F.transform("runs", lambda r: F.struct(
        r["piece_idx"].alias("piece_idx"), r["start_pos"].alias("start_pos"), r["end_pos"].alias("end_pos"),
        r["sentence_id"].alias("sentence_id"), F.lower(F.get("pieces", r["piece_idx"])).alias("surface")))
    return _segmented(docs, None).select("doc_id", F.inline(words))


def lexicon_resolved(lexicon: DataFrame) -> DataFrame:
    """One entry per lower-cased surface: highest ``rho``, then lowest ``wid``, then
    categories ascending with null first. ``words`` counts its word pieces."""
    form = F.lower("surface")
    rank = F.struct((-F.col("rho")).alias("neg_rho"), "wid", F.col("categories").isNotNull().alias("has_cat"),
                    "categories")
    best = (lexicon.distinct().groupBy(form.alias("surface")).agg(F.min(rank).alias("best")))
    return best.select(
        "surface", F.size(F.regexp_extract_all("surface", F.lit(WORD_PATTERN), 0)).cast("int").alias("words"),
        F.col("best.wid").alias("wid"), (-F.col("best.neg_rho")).alias("rho"),
        F.col("best.categories").alias("categories"))


def _trigger_labels(triggers: DataFrame) -> DataFrame:
    """``surface, label`` of each trigger, lower-cased. A trigger is a single word; others match nothing."""
    return (triggers.where(F.col("surface").rlike(rf"^({WORD_PATTERN})\z"))
            .groupBy(F.lower("surface").alias("surface")).agg(F.min("label").alias("label")))


def _prefix_index(terms: DataFrame, words: int) -> np.ndarray:
    """The bit table of all beginnings of ``terms`` (``surface``), which hold ``words`` words in all.

    Only the set bits travel to Spark's driver, as bitmaps of at most 64 MB together.
    """
    bits = min(max((32 * words).bit_length(), INDEX_BITS[0]), INDEX_BITS[-1])

    def run(batches):
        for batch in batches:
            found = []
            for codes in batch.column(0).to_pylist():
                hashes = np.zeros(1, np.uint64)
                for word in np.array(codes, np.int64).view(np.uint64):
                    hashes = _longer(hashes, word)
                    found.append(hashes)
                found.append(hashes ^ WHOLE)
            at = np.concatenate(found or [np.empty(0, np.uint64)]) >> np.uint64(64 - bits)
            yield pa.RecordBatch.from_arrays([pa.array(at.view(np.int64))], ["bit"])

    positions = terms.select(F.transform(F.split("surface", " "), lambda w: F.xxhash64(w))).mapInArrow(run, "bit bigint")
    blocks = (positions.groupBy(F.shiftright("bit", 15).alias("block"))
              .agg(F.expr("bitmap_construct_agg(bit & 32767)").alias("bitmap")).collect())
    table = np.zeros(1 << (bits - 3), np.uint8)
    for block, bitmap in blocks:
        table[block << 12:(block + 1) << 12] = np.frombuffer(bitmap, np.uint8)
    return table


def find_terms(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Every place in ``docs`` whose words, joined by single spaces, are the ``surface`` of a term.

    Returns ``doc_id, start_pos, end_pos, sentence_id, text`` and the columns of ``terms``.
    """
    size = F.octet_length(F.to_json(F.struct(*terms.columns)))
    total, words = terms.agg(F.sum(size), F.sum(F.size(F.split("surface", " ")))).first()
    runs = F.transform("runs", lambda r: F.struct(
        r["start_pos"].alias("start_pos"), r["end_pos"].alias("end_pos"), r["sentence_id"].alias("sentence_id"),
        F.array_join(F.slice("pieces", r["piece_idx"] + 1, 2 * r["words"] - 1), "").alias("text")))
    found = _segmented(docs, _prefix_index(terms, words or 0)).select("doc_id", F.inline(runs)).withColumn("surface", F.lower("text"))
    return found.join(F.broadcast(terms) if (total or 0) <= BROADCAST_MAX_BYTES else terms, "surface")


def _mentions(found: DataFrame) -> DataFrame:
    """The entries ``found`` that no longer one, and no equally long earlier one, overlaps."""
    order = Window.partitionBy("doc_id").orderBy("start_pos", "end_pos")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.max("end_pos").over(before) <= F.col("start_pos"), F.lit(True)).cast("int")
    group = found.withColumn("apart", apart).withColumn("group", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rivals = group.withColumn("near", F.collect_list(F.struct("start_pos", "end_pos")).over(Window.partitionBy("doc_id", "group")))
    length = F.col("end_pos") - F.col("start_pos")
    beaten = F.exists("near", lambda d: (d["start_pos"] < F.col("end_pos")) & (F.col("start_pos") < d["end_pos"])
                      & (((d["end_pos"] - d["start_pos"]) > length)
                         | (((d["end_pos"] - d["start_pos"]) == length) & (d["start_pos"] < F.col("start_pos")))))
    return rivals.where(~beaten).select("doc_id", F.col("start_pos").alias("node_id"), "text", "start_pos", "end_pos", "wid", "rho",
                                        "categories", "sentence_id")


def _relations(mentions: DataFrame, hits: DataFrame) -> DataFrame:
    """Edges between consecutive ``mentions`` with a trigger of ``hits`` between them."""
    events = mentions.select("doc_id", "sentence_id", "start_pos", "end_pos", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("label")) \
        .unionByName(hits.select("doc_id", "sentence_id", "start_pos", F.lit(None).cast("long").alias("end_pos"), F.lit(1).alias("kind"), "label"))
    running = (Window.partitionBy("doc_id", "sentence_id").orderBy("start_pos", "kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    marked = events.select(
        "*", F.sum(1 - F.col("kind")).over(running).alias("gap"),
        F.last("end_pos", ignorenulls=True).over(running).alias("prev_end"))
    labels = (marked.where((F.col("kind") == 1) & (F.col("gap") >= 1) & (F.col("start_pos") >= F.col("prev_end")))
              .groupBy("doc_id", "sentence_id", "gap")
              .agg(F.min_by("label", "start_pos").alias("label")))
    seq = Window.partitionBy("doc_id", "sentence_id").orderBy("start_pos")
    pairs = mentions.select("doc_id", "sentence_id", F.col("start_pos").alias("src_pos"),
                            F.lead("start_pos").over(seq).alias("dst_pos"),
                            F.row_number().over(seq).alias("gap")).where(F.col("dst_pos").isNotNull())
    edges = pairs.join(labels, ["doc_id", "sentence_id", "gap"])
    idx = Window.partitionBy("doc_id", "sentence_id").orderBy("src_pos")
    return edges.select("doc_id", F.col("sentence_id").cast("int"),
                        (F.row_number().over(idx) - 1).cast("int").alias("edge_idx"),
                        F.col("label").alias("text"), F.col("src_pos").cast("long"), F.col("dst_pos").cast("long"))


def lexicon_mentions(docs: DataFrame, resolved: DataFrame, keep_sentence: bool = False) -> DataFrame:
    """Mentions of lexicon entries: ``doc_id, node_id, text, start_pos, end_pos, wid, rho,
    categories`` with ``node_id = start_pos`` and ``text`` the original substring.

    A candidate is dropped when it overlaps a longer one (in code points) or an equally
    long one that starts earlier, so kept mentions never overlap.
    """
    found = _mentions(find_terms(docs, resolved.select("surface", "wid", "rho", "categories")))
    return found if keep_sentence else found.drop("sentence_id")


def lexicon_relations(docs: DataFrame, mentions: DataFrame, triggers: DataFrame) -> DataFrame:
    """Edges between consecutive mentions of a sentence with a trigger piece between them,
    labelled by the earliest such trigger: ``doc_id, sentence_id, edge_idx, text, src_pos,
    dst_pos``. ``mentions`` must carry ``sentence_id`` (``lexicon_mentions(keep_sentence=True)``)."""
    return _relations(mentions, find_terms(docs, _trigger_labels(triggers)))


def extract_graphs(docs: DataFrame, lexicon: DataFrame, triggers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mentions and relations of ``docs``, from one reading of their texts.

    Lexicon entries and trigger words are looked for together, and what is found is written
    once under the session's checkpoint folder.
    """
    spark, term = docs.sparkSession, ["surface", "wid", "rho", "categories"]
    entries = lexicon_resolved(lexicon).select(*term, F.lit(True).alias("entry"))
    terms = entries.join(_trigger_labels(triggers).withColumn("trigger", F.lit(True)), "surface", "full")
    with small_batches(spark):
        path = write_output(find_terms(docs, terms), new_run_dir(spark, "terms"))
    found = spark.read.parquet(path)
    mentions = _mentions(found.where("entry"))
    return mentions, _relations(mentions, found.where("trigger").select("doc_id", "sentence_id", "start_pos", "label"))


def _ship_by_value() -> None:
    """Pickle this module's functions by value, so executors need not have the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()


# Reference SQL (DuckDB) for the resolved lexicon, used by the tests.
LEXICON_RESOLVED_SQL = """
WITH forms AS (SELECT DISTINCT lower(surface) AS surface, wid, rho, categories FROM lexicon),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY surface
      ORDER BY rho DESC, wid ASC, categories ASC NULLS FIRST) AS rn
  FROM forms)
SELECT surface, len(regexp_extract_all(surface, '[\\p{L}\\p{N}]+'))::INTEGER AS words, wid, rho, categories
FROM ranked WHERE rn = 1
"""
