"""Output writers.

Outputs are Parquet by default or JSON Lines in the store's document shapes. Streaming
outputs are written per micro-batch into ``batch_id=N`` folders that a replay of batch N
overwrites, so a replayed batch changes nothing. Snapshots (running totals) are
versioned folders; a version counts once its commit marker is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_output(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write ``df`` to ``path`` in ``fmt`` (parquet, json or any installed connector)."""
    writer = df.write.mode(mode)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", False)
    writer.format(fmt).save(path)
    return path


def write_by_day(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write ``df`` in one folder per UTC day of ``ts``, so that scans of a time range skip the rest."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("ts") / F.lit(86_400_000_000)).cast("int"))
    df.withColumn("day", day).write.mode("overwrite").partitionBy("day").format(fmt).save(path)
    return path


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> str:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    return write_output(df, batch_path(root, batch_id), fmt, "overwrite")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whichever file system it names."""
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def publish_snapshot(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as snapshot ``version`` under ``root``.

    A version becomes visible only when its commit marker (``_SUCCESS``) exists, which
    Spark's commit protocol writes last, so readers see the previous complete snapshot
    or the new one, never a half-written one. Rewriting the same version (a replayed
    batch) replaces it with identical rows.
    """
    target = os.path.join(root, f"version={version:012d}")
    write_output(df, target)
    return target


def snapshot_versions(spark: SparkSession, root: str) -> list[int]:
    """Committed snapshot versions under ``root``, ascending."""
    fs, p = _hadoop_fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def snapshot_path(root: str, version: int) -> str:
    return os.path.join(root, f"version={version:012d}")


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest committed snapshot (below ``before`` when given), or None."""
    versions = [v for v in snapshot_versions(spark, root) if before is None or v < before]
    return snapshot_path(root, versions[-1]) if versions else None
