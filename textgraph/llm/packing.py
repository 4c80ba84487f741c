"""Pack tokenised documents into training sequences of a fixed capacity by best fit.

Documents are range-sorted by length, so each knows its rank. Documents of one length are
interchangeable, and so are sequences with the same gap left; the matching therefore runs
over *runs*: the longest documents look for the smallest gap that still holds them, the
r-th document of a run takes the r-th place of the gap's run, the gaps shrink, and the
sweep goes on with what is left. There are at most ``capacity`` lengths and gaps however
many documents there are, so the sweep's input and output stay small; each document then
looks up its place by its rank in one distributed join.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textgraph.llm.common import few_texts, materialize, worker_cache
from textgraph.session import small_batches

CAPACITY = 4096
END_ID = 1
CACHED_WORDS = 400_000
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
RUNS = "length bigint, first_rank bigint, documents bigint, first_sequence bigint, per_sequence bigint, used bigint"


class WordEncoder:
    """Token ids of whole texts, word by word, with the ids of seen words kept.

    The vocabulary's splitting never joins text across a blank or a line end, so a text's
    ids are those of its blank-separated chunks in order. A chunk that is a plain word,
    with or without a closing full stop or comma, goes straight to the merge model; all
    others take the tokenizer's full path. The kept words are bounded by ``CACHED_WORDS``.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.normalizer = self.tokenizer.model, self.tokenizer.normalizer
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        # The byte alphabet: printable bytes stand for themselves, the others for 256 onwards.
        self.byte_chars = {b: 256 + n for n, b in enumerate(others)}
        self.known: dict[str, bytes] = {"": b""}

    def _word(self, word: str) -> bytes:
        if word.isascii():
            text = word.lower()
        else:
            text = self.normalizer.normalize_str(word)
            if not text.isalpha():
                return self._any(word)
            text = text.encode().decode("latin-1").translate(self.byte_chars)
        return b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(text)])

    def _any(self, chunk: str) -> bytes:
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    def _learn(self, chunk: str) -> None:
        known, core = self.known, chunk.rstrip(".,")
        if not core.isalpha():
            known[chunk] = self._any(chunk)
            return
        if core not in known:
            known[core] = self._word(core)
        if core != chunk:
            tail = chunk[len(core):]
            if tail not in known:
                known[tail] = self._any(tail)
            known[chunk] = known[core] + known[tail]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        chunks = text.replace("\n", " ").split(" ")
        known = self.known
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
                known[""] = b""
            for chunk in set(chunks):
                if chunk not in known:
                    self._learn(chunk)
            return b"".join(map(known.__getitem__, chunks))


def tokenize_documents(docs: DataFrame, tokenizer_file: str | None = None,
                       capacity: int = CAPACITY) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids`` with ``ids`` as little-endian unsigned
    32-bit integers. A document ends with id 1, so a null or empty text gives one piece
    of length 1. ``tokenizer_file`` defaults to the word vocabulary in ``TOKENIZER_DIR``.
    """
    path = tokenizer_file

    def cut(batches):
        import pyarrow as pa
        file = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        encoder = worker_cache(f"encoder_{file}", lambda: WordEncoder(file))
        end, step = END_ID.to_bytes(4, "little"), 4 * capacity
        for batch in few_texts(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                rows += [(doc_id, k, at // 4, min(len(ids) - at, step) // 4, ids[at:at + step])
                         for k, at in enumerate(range(0, len(ids), step))]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


def best_fit_runs(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts`` (documents per length) by best fit, longest first.

    Returns runs ``(length, first_rank, documents, first_sequence, per_sequence, used)``:
    documents ranked from ``first_rank`` among those of their length go ``per_sequence``
    to a sequence, from ``first_sequence`` on, behind the ``used`` ids already there.
    """
    gaps: list[int] = []                              # sizes of open gaps, ascending
    open_runs: dict[int, list[tuple[int, int]]] = {}  # gap size -> runs of sequences
    runs, sequences = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in open_runs:
                insort(gaps, gap)
                open_runs[gap] = []
            open_runs[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = open_runs[gap].pop()
                if not open_runs[gap]:
                    del open_runs[gap], gaps[at]
            else:
                gap, first = capacity, sequences
                number = -(-left // (capacity // length))
                sequences += number
            each = gap // length
            filled = min(number, left // each)
            if filled:
                runs.append((length, rank, filled * each, first, each, capacity - gap))
                leave(gap - each * length, first, filled)
                rank, left = rank + filled * each, left - filled * each
            if filled < number:
                if left:
                    runs.append((length, rank, left, first + filled, each, capacity - gap))
                    leave(gap - left * length, first + filled, 1)
                    filled, left = filled + 1, 0
                leave(gap, first + filled, number - filled)
    return runs


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; other columns stay.

    ``pieces`` needs ``doc_id, piece, length`` with ``1 <= length <= capacity``. Repeated
    rows are packed as often as they occur. Only counts per length and per partition
    reach the driver; the broadcast runs are bounded by a small multiple of ``capacity``.
    """
    spark = pieces.sparkSession
    ranked = materialize(
        pieces.repartitionByRange(F.col("length").desc(), F.xxhash64("doc_id", "piece"))
        .sortWithinPartitions(F.col("length").desc())
        .withColumn("_place", F.monotonically_increasing_id()), "packing-ranked")
    part = F.shiftrightunsigned("_place", 33)
    found = (ranked.groupBy("length", part.alias("_part"))
             .agg(F.count("*").alias("n"), F.min("_place").alias("first")).collect())
    counts: dict[int, int] = {}
    segments = []
    for row in sorted(found, key=lambda r: r["first"]):
        before = counts.get(row["length"], 0)
        segments.append((row["length"], row["_part"], before - row["first"]))
        counts[row["length"]] = before + row["n"]
    segment = F.broadcast(spark.createDataFrame(segments, "length bigint, _part bigint, shift bigint"))
    runs = F.broadcast(spark.createDataFrame(best_fit_runs(counts, capacity), RUNS))
    rank = F.col("_place") + F.col("shift")
    placed = (ranked.withColumn("_part", part).join(segment, ["length", "_part"])
              .withColumn("_rank", rank).join(runs, "length")
              .where((F.col("_rank") >= F.col("first_rank"))
                     & (F.col("_rank") < F.col("first_rank") + F.col("documents")))
              .withColumn("_nth", F.col("_rank") - F.col("first_rank")))
    return placed.select(
        *pieces.columns,
        (F.col("first_sequence") + F.expr("_nth div per_sequence")).alias("sequence_id"),
        (F.col("used") + F.col("_nth") % F.col("per_sequence") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece with its ids, sequence and offset.

    Places are found without the ids, which are by far the largest column and move once, to
    join their places. Document ids may repeat, so a number of each row ties the two together.
    """
    pieces = tokenize_documents(docs, tokenizer_file, capacity).withColumn("_row", F.monotonically_increasing_id())
    with small_batches(docs.sparkSession):
        pieces = materialize(pieces, "packing-pieces")
    placed = assign_sequences(pieces.drop("ids"), capacity).join(pieces.select("_row", "ids"), "_row")
    return placed.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset")


def pack_digests(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """As ``pack_documents``, with a checksum in place of the ids: a compact packing plan."""
    pieces = tokenize_documents(docs, tokenizer_file, capacity).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return assign_sequences(materialize(pieces, "packing-pieces"), capacity)
