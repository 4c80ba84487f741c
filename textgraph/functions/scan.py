"""Running aggregates over a long ordered sequence without one task seeing it all.

A running ``sum``/``min``/``max`` over a whole table ordered by time (or by offset)
would be a window with no partition key: Spark moves every row into one task. Instead
this is a two-level parallel prefix scan:

1. rows are grouped into ordered blocks (between quantiles of the order, or a range of offsets);
2. each block's total is computed by a partial aggregate (map-side combine);
3. the running value of the block totals (one row per block, a small table) gives
   each block the value carried in from all earlier blocks;
4. a window inside each block, joined with that carry, gives the exact result.

A block only has to be small enough for one task. ``range_block`` cuts where the rows are, so
a million rows of one minute are as many blocks as a million rows of one year.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_PER_BLOCK = 32

_AGGS = {"sum": F.sum, "min": F.min, "max": F.max}


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "min":
        return F.least(local, carry)
    return F.greatest(local, carry)


def running_aggregate(df: DataFrame, value: str, kind: str, order_by: Sequence[Column | str],
                      block: Column, partition_by: Sequence[str] = (), out: str = "running",
                      inclusive: bool = True) -> DataFrame:
    """Add column ``out``: ``kind`` (sum, min or max) of ``value`` over the rows of the same
    ``partition_by`` group that come at or before the row (strictly before when
    ``inclusive`` is false) in ``order_by`` order.

    ``block`` must be non-decreasing in ``order_by`` order within a group.
    Nulls in ``value`` are ignored; a row with nothing before it gets null (0 for sum).
    """
    agg = _AGGS[kind]
    keys = list(partition_by)
    blk = "__block"
    staged = df.withColumn(blk, block)
    last = Window.currentRow if inclusive else -1
    inner = (Window.partitionBy(*keys, blk).orderBy(*order_by)
             .rowsBetween(Window.unboundedPreceding, last))
    local = staged.withColumn("__local", agg(value).over(inner))
    totals = staged.groupBy(*keys, blk).agg(agg(value).alias("__total"))
    outer = (Window.partitionBy(*keys).orderBy(blk)
             .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*keys, blk, agg("__total").over(outer).alias("__carry"))
    # Null-safe: null is a key like any other and carries its value on, too.
    carry = carry.select("__carry", *[F.col(k).alias(f"__of_{k}") for k in [*keys, blk]])
    same = [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in [*keys, blk]]
    joined = local.join(carry, reduce(Column.__and__, same), "left")
    return (joined.withColumn(out, _combine(kind, F.col("__local"), F.col("__carry")))
            .drop("__local", "__carry", blk, *[f"__of_{k}" for k in [*keys, blk]]))


def range_block(df: DataFrame, *order_by: Column, blocks: int | None = None) -> Column:
    """Block id that splits the rows of ``df`` evenly in the order of the integer columns ``order_by``.

    Borders are quantiles of a fixed-size random sample, found in one pass; by default there
    are as many blocks as shuffle partitions. The column also serves for other rows on the
    same order.
    """
    blocks = blocks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = F.struct(*[c.cast("bigint").alias(f"c{i}") for i, c in enumerate(order_by)])
    sample = df.select(place.alias("p")).orderBy(F.xxhash64("p")).limit(SAMPLE_PER_BLOCK * blocks).collect()
    ordered = sorted(tuple(row["p"]) for row in sample)
    borders = sorted({ordered[len(ordered) * i // blocks] for i in range(1, blocks)}) if ordered else []
    if not borders:
        return F.lit(0)
    fields = ",".join(f"c{i}:bigint" for i in range(len(order_by)))
    known = F.from_json(F.lit(json.dumps([{f"c{i}": v for i, v in enumerate(b)} for b in borders])), f"array<struct<{fields}>>")
    # A binary search for the number of borders at or before the row, by halving steps.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(borders).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= place, at + step).otherwise(at))


def offset_block(offset: str, size: int = 1 << 20) -> Column:
    """Block id for offset-ordered scans: ``size`` consecutive offsets per block."""
    return F.floor(F.col(offset) / F.lit(size)).cast("long")
