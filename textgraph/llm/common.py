"""Helpers shared by the corpus operators."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from textgraph.session import TEXTS_AT_ONCE, new_run_dir


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage: what follows survives the loss of executors without running
    the expensive steps before it again, and later scans read only the columns they use.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_texts(batches: Iterator) -> Iterator:
    """The rows of Arrow ``batches``, at most ``TEXTS_AT_ONCE`` at a time, so that what a task makes of them stays small."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS_AT_ONCE):
            yield batch.slice(at, TEXTS_AT_ONCE)


def worker_cache(name: str, make: Callable[[], object]) -> object:
    """An object that all tasks of one Python worker process share.

    Functions travel by value, so their module globals start afresh in each task; models
    and vocabularies that are costly to load live here instead.
    """
    home = sys.modules.setdefault("textgraph_worker_cache", types.ModuleType("textgraph_worker_cache"))
    if not hasattr(home, name):
        setattr(home, name, make())
    return getattr(home, name)
