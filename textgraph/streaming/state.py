"""Keyed streaming state: the earliest record of each key, revised when an earlier one arrives.

State holds only the position of the record chosen so far. It is checkpointed with the
query, so a restart or a replayed batch emits nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import BooleanType, StructType

# The state store that holds state for ``transformWithState``.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}


class EarliestRecord(StatefulProcessor):
    """Emits a record when it comes before all records of its key seen until now.

    ``revised`` tells that the key was emitted before, from a later record.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.earliest = handle.getValueState("earliest", "partition int, offset bigint")

    def handleInputRows(self, key, rows, timerValues):
        first = min(rows, key=lambda r: (r["partition"], r["offset"]))  # one row at a time, however many there are
        known = self.earliest.get()
        if known is None or (first["partition"], first["offset"]) < tuple(known):
            self.earliest.update((first["partition"], first["offset"]))
            yield Row(**first.asDict(), revised=known is not None)

    def close(self) -> None:
        pass


def earliest_per_key(stream: DataFrame, key: str) -> DataFrame:
    """The record with the smallest ``(partition, offset)`` of each ``key``, and ``revised``.

    A later micro-batch emits the key again when it holds an earlier record, so the last
    emission of every key is the same whatever the order of arrival. With a timed trigger,
    micro-batches also run when nothing new arrived.
    """
    schema = StructType([*stream.schema.fields]).add("revised", BooleanType())
    return stream.groupBy(key).transformWithState(EarliestRecord(), schema, "Append", "ProcessingTime")


def _ship_by_value() -> None:
    """Pickle this module's functions by value, so executors need not have the package."""
    import sys

    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
