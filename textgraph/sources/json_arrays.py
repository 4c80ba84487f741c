"""Read one large JSON array of objects with many tasks.

Spark reads a file with a JSON array in a single task. Here Spark's text reader splits the
file into blocks, and two passes find where the objects begin and end:

1. each block reports how it changes the nesting, both for a start within a string and
   outside of one, as a block alone can't tell;
2. going through these reports in order gives every block its true start, so it can cut out
   its objects. Only objects that cross a border between blocks are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ESCAPE = re.compile(r"\\.", re.DOTALL)


def _pieces(batches) -> Iterator[tuple[str, int, str]]:
    """``file, block, piece`` in file order; every piece ended with a closing brace, now cut off."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _step(piece: str, in_string: bool, depth: int) -> tuple[bool, int]:
    """String state and nesting after ``piece`` and its closing brace."""
    parts = _ESCAPE.sub("", piece).split('"')
    depth += sum(part.count("{") for part in parts[in_string::2])
    in_string ^= len(parts) % 2 == 0
    return in_string, depth - (not in_string)


def _block_changes(batches):
    """Per block: does it flip the string state; nesting change and lowest nesting for both starts."""
    import pyarrow as pa
    names = ["file", "block", "flips", "change_outside", "low_outside", "change_inside", "low_inside"]
    key, states, lows = None, [], []

    def row():
        values = [*key, states[0][0], states[0][1], lows[0], states[1][1], lows[1]]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names)

    for file, block, piece in _pieces(batches):
        if key != (file, block):
            if key:
                yield row()
            key, states, lows = (file, block), [(False, 0), (True, 0)], [0, 0]
        states = [_step(piece, *state) for state in states]
        lows = [min(low, depth) for low, (_, depth) in zip(lows, states)]
    if key:
        yield row()


def _block_starts(changes: list) -> dict[tuple[str, int], tuple[bool, int, int]]:
    """Per block: string state and nesting at its start, and the block where the open object began."""
    starts, file = {}, None
    for c in changes:
        if c.file != file:
            file, in_string, depth, owner = c.file, False, 0, c.block
        starts[c.file, c.block] = in_string, depth, owner
        change, low = (c.change_inside, c.low_inside) if in_string else (c.change_outside, c.low_outside)
        if depth + low <= 0:
            owner = c.block
        in_string, depth = in_string ^ c.flips, depth + change
    return starts


def array_objects(spark: SparkSession, files: list[str]) -> DataFrame:
    """``text``: every object of the JSON arrays in ``files``, as written. Other elements are skipped.

    Spark's driver keeps one small entry per block of ``spark.sql.files.maxPartitionBytes``.
    """
    pieces = spark.read.option("lineSep", "}").text(files).select("_metadata.file_path", "_metadata.file_block_start", "value")
    changes = pieces.mapInArrow(_block_changes, "file string, block bigint, flips boolean, change_outside bigint, "
                                "low_outside bigint, change_inside bigint, low_inside bigint")
    starts = _block_starts(changes.orderBy("file", "block").collect())

    def cut(batches):
        import pyarrow as pa
        found, size = [], 0
        key, owner, open_pieces = None, None, []
        for file, block, piece in _pieces(batches):
            if key != (file, block):
                if open_pieces:
                    found.append((*key, owner, "".join(open_pieces)))
                key, open_pieces = (file, block), []
                in_string, depth, owner = starts[key]
            if depth == 0:
                begin = piece.find("{")
                if begin < 0:  # what follows the last object
                    continue
                piece, owner = piece[begin:], block
                whole = True
            elif not open_pieces:
                whole = False
            in_string, depth = _step(piece, in_string, depth)
            open_pieces.append(piece + "}")
            size += len(piece)
            if depth == 0:
                found.append((file, block, None if whole else owner, "".join(open_pieces)))
                open_pieces = []
            if size > 1 << 22:
                yield _batch(pa, found)
                found, size = [], 0
        if open_pieces:
            found.append((*key, owner, "".join(open_pieces)))
        yield _batch(pa, found)

    parts = pieces.mapInArrow(cut, "file string, block bigint, owner bigint, text string")
    crossing = parts.where("owner is not null").groupBy("file", "owner").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("block", "text")))["text"], "").alias("text"))
    return parts.where("owner is null").select("text").union(crossing.select("text"))


def _batch(pa, rows):
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.string(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "block", "owner", "text"])


def read_json_arrays(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """The objects of the JSON arrays in ``files`` as rows of ``schema``."""
    return array_objects(spark, files).select(F.from_json("text", schema).alias("row")).select("row.*")
