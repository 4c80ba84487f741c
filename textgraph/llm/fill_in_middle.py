"""Cut texts into prefix, middle and suffix, and put the middle last.

A model trained on such texts learns to fill a gap from both sides. Cuts fall between units
of a text: runs of letters and single other characters. A text's unit boundaries are held in
a compressed set, and the two cuts are looked up there by rank.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

CHUNK = 1 << 16          # offsets covered by one container
ARRAY_OFFSETS = 4096     # beyond, a plain array takes more room than a bitmap
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class BoundarySet:
    """A sorted set of offsets that returns its ``k``-th member.

    Offsets are split by their high bits into containers, each stored as the smallest of an
    array of offsets, a bitmap, or runs of neighbouring offsets.
    """

    def __init__(self, present: np.ndarray):
        """The positions at which ``present`` is true."""
        self.containers, counts = [], []
        for start in range(0, len(present), CHUNK):
            chunk = present[start:start + CHUNK]
            count = int(np.count_nonzero(chunk))
            if count:
                self.containers.append((start, *self._container(chunk, count)))
                counts.append(count)
        self.ends = np.cumsum(counts, dtype=np.int64)

    @staticmethod
    def _container(chunk: np.ndarray, count: int):
        first = chunk.copy()
        first[1:] &= ~chunk[:-1]
        runs = int(np.count_nonzero(first))
        if 4 * runs < min(2 * count, CHUNK // 8):
            starts = np.flatnonzero(first)
            last = chunk.copy()
            last[:-1] &= ~chunk[1:]
            lengths = np.flatnonzero(last) - starts + 1
            return "runs", starts.astype(np.uint16), np.cumsum(lengths)
        if count <= ARRAY_OFFSETS:
            return "array", np.flatnonzero(chunk).astype(np.uint16), None
        bits = np.packbits(chunk, bitorder="little")
        return "bitmap", bits, np.cumsum(np.bitwise_count(bits), dtype=np.int64)

    def __len__(self) -> int:
        return int(self.ends[-1]) if len(self.ends) else 0

    def select(self, k: int) -> int:
        """The ``k``-th smallest offset, from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.ends, k, "right"))
        start, kind, values, ends = self.containers[at]
        k -= int(self.ends[at - 1]) if at else 0
        if kind == "array":
            return start + int(values[k])
        part = int(np.searchsorted(ends, k, "right"))
        k -= int(ends[part - 1]) if part else 0
        if kind == "runs":
            return start + int(values[part]) + k
        return start + 8 * part + int(np.flatnonzero(np.unpackbits(values[part:part + 1], bitorder="little"))[k])


def unit_boundaries(text: str) -> BoundarySet:
    """Offsets, in code points, at which a unit of ``text`` starts or ends."""
    letters = (np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32) | 32) - np.uint32(97) < 26
    present = np.ones(len(letters) + 1, bool)
    present[1:-1] = ~(letters[:-1] & letters[1:])
    return BoundarySet(present)


@F.arrow_udf(StructType().add("n", LongType()).add("prefix_end", LongType()).add("middle_end", LongType()))
def _cuts(text, first, second):
    import pyarrow as pa
    found = []
    for value, a, b in zip(text, first.to_pylist(), second.to_pylist()):
        units = unit_boundaries(value.as_py())
        n = len(units) - 1
        low, high = sorted((a % (n + 1), b % (n + 1)))
        found.append((n, units.select(low), units.select(high)))
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 3,
                                      ["n", "prefix_end", "middle_end"])


def fill_in_middle(docs: DataFrame, seed: str = "1", plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``docs``.

    ``n`` counts the text's units. ``form`` is ``psm`` (prefix, suffix, middle), ``spm``
    (suffix, prefix, middle) or ``plain``, the unchanged text. Plain are ``plain_percent`` of
    the texts, empty ones, and those that hold a marker already; of the others,
    ``suffix_first_percent`` are ``spm``. Cuts and forms follow from ``seed`` and ``doc_id``
    alone, so rows that repeat an id are treated alike. A null text counts as empty and a null
    ``doc_id`` as the empty string. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = {f"h{i}": F.conv(F.substring(digest, 8 * i - 7, 8), 16, 10).cast("bigint") for i in range(1, 5)}
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(draws)
    cut = drawn.withColumn("cut", _cuts("text", "h1", "h2")).select("*", "cut.*")
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    end = F.col("prefix_end").cast("int"), F.col("middle_end").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), end[0]))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", end[0] + 1, end[1] - end[0]))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", end[1] + 1, F.length("text")))
    cuts = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", "n", "form", F.when(cuts, F.col("prefix_end")).alias("prefix_chars"),
        F.when(cuts, F.col("middle_end") - F.col("prefix_end")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(F.col("text")).alias("output"))


def original_text(output: str = "output", form: str = "form"):
    """The text that :func:`fill_in_middle` was given, from the columns it returned.

    The text held no marker, so the first occurrence of each is the one that was put in.
    """
    text = F.col(output)
    middle = F.substring_index(text, MIDDLE, -1)
    front = F.substring_index(text, MIDDLE, 1)
    psm = F.concat(F.substring(F.substring_index(front, SUFFIX, 1), F.lit(len(PREFIX) + 1), F.length(text)), middle,
                   F.substring_index(front, SUFFIX, -1))
    spm = F.concat(F.substring_index(front, PREFIX, -1), middle,
                   F.substring(F.substring_index(front, PREFIX, 1), F.lit(len(SUFFIX) + 1), F.length(text)))
    return F.when(F.col(form) == "psm", psm).when(F.col(form) == "spm", spm).otherwise(text)
