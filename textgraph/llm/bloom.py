"""A blocked Bloom filter made of DataFrame rows.

Each key falls into one block of four 64-bit words and sets one bit in each. A probe reads
a single block, so testing a table against the filter is one small broadcast join. The
filter has at most ``MAX_BLOCKS`` rows whatever the number of keys: beyond about eight keys
a block it passes more false hits, which callers remove by an exact join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 17
KEYS_PER_BLOCK = 8
WORDS = 4


def _bits(key: Column) -> list[Column]:
    """The bit that ``key`` sets in each word of its block."""
    mixed = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    return [F.call_function("shiftleft", one, F.shiftrightunsigned(mixed, 6 * w).bitwiseAND(F.lit(63)).cast("int"))
            for w in range(WORDS)]


def add_possible(rows: DataFrame, column: str, keys: DataFrame, key: str, name: str) -> DataFrame:
    """Add boolean ``name`` to ``rows``: false where ``column`` is surely no value of ``key`` in ``keys``.

    True may be wrong for a few rows; null is never possible.
    """
    present = keys.select(F.col(key).alias("_key")).where("_key is not null")
    blocks = min(MAX_BLOCKS, 1 << (present.count() // KEYS_PER_BLOCK).bit_length())
    words = [F.bit_or(bit).alias(f"_w{w}") for w, bit in enumerate(_bits(F.col("_key")))]
    bloom = present.groupBy(F.pmod(F.xxhash64("_key"), F.lit(blocks)).alias("_block")).agg(*words)
    probed = rows.withColumn("_block", F.pmod(F.xxhash64(column), F.lit(blocks))).join(F.broadcast(bloom), "_block", "left")
    inside = reduce(Column.__and__, [F.col(f"_w{w}").bitwiseAND(bit) != 0 for w, bit in enumerate(_bits(F.col(column)))])
    return probed.withColumn(name, F.coalesce(inside & F.col(column).isNotNull(), F.lit(False))) \
        .drop("_block", *[f"_w{w}" for w in range(WORDS)])
