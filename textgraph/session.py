"""Session helpers: a tuned SparkSession and the shared folder for checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Texts that Spark hands over to Python together. A batch stays in memory while it is worked on.
TEXTS_AT_ONCE = 500


def build_session(master: str | None = None, app_name: str = "textgraph",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings every job here relies on.

    Session time zone is UTC (all timestamps are UTC instants), adaptive execution is on
    so joins pick their strategy and skewed partitions are split at run time, and Arrow
    carries the data of the few pandas-backed operators.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system (HDFS, object store), never a
    machine-local folder, so jobs raise when it is unset. Only a local-mode session
    (one machine) without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
        root = ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="textgraph-"))
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is configured."""
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        spark.conf.set(CHECKPOINT_CONF, fallback)
        spark.sparkContext.setCheckpointDir(fallback)
        current = fallback
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Hold the session's settings at ``values`` for the duration of a ``with`` block."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def kept_on_disk(*tables: DataFrame) -> Iterator[None]:
    """Within a ``with`` block, keep the rows of ``tables`` on the executors' disks once they are computed.

    Whatever is built on ``tables``, before or within the block, reads them from there. They
    take no memory, however large they are.
    """
    for table in tables:
        table.persist(StorageLevel.DISK_ONLY)
    try:
        yield
    finally:
        for table in tables:
            table.unpersist()


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """What is written in this ``with`` block hands over at most ``TEXTS_AT_ONCE`` texts to Python at a time."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(key))
    return settings(spark, {key: str(min(now, TEXTS_AT_ONCE) if now > 0 else TEXTS_AT_ONCE)})
