"""Run streaming queries and write each micro-batch exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hourbook.session import is_local, overridden
from hourbook.sources.files import join_path
from hourbook.sources.scratch import scratch_scope
from hourbook.sources.tables import BatchLog, Table, Version

# A month of state does not fit in executor heap memory, so default to RocksDB on local disk.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_BEFORE_FIRST_BATCH = -1
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query definition and a reader for its output.

    `store` is called with each micro-batch, emitted in the given output `mode`, and its batch ID.
    The checkpoint is stored under `output` alongside the tables, so a job recreated with the same
    directory resumes where the previous one stopped.
    """

    stream: DataFrame
    store: Callable[[DataFrame, int], object]
    output: str
    read: Callable[[], DataFrame]
    mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or else `availableNow`."""
        spark = self.stream.sparkSession
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.stream.writeStream.outputMode(self.mode).foreachBatch(
            self._store_and_tidy
        )
        checkpoint_path = join_path(self.output, "checkpoint")
        # A query copies the session config on start, so the overrides are only needed until then.
        with _start_lock, overridden(spark, _state_store_defaults(spark)):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)

    def catch_up(self, every: str | None = None) -> DataFrame:
        """Call `start`, await termination and return the stored result, which may be empty."""
        self.start(every).awaitTermination()
        try:
            return self.read()
        except FileNotFoundError:
            empty_df = self.stream.sparkSession.createDataFrame(
                [], self.stream.schema
            ).limit(0)
            self._store_and_tidy(empty_df, _BEFORE_FIRST_BATCH)
            return self.read()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            self.store(batch_df, batch_id)


def find_batch_version(table: Table, batch_id: int) -> Version | None:
    """Return the table version this micro-batch wrote, if any, based on its `batch` metadata.

    Spark replays the last batch after a restart. A step that increments stored values must then
    reuse its earlier write to avoid double counting.
    """
    batch_versions = list(
        takewhile(
            lambda version: version.note.get("batch") == batch_id, table.versions()
        )
    )
    return batch_versions[-1] if batch_versions else None


def append_idempotent(log: BatchLog, df: DataFrame, batch_id: int) -> DataFrame:
    """Append a micro-batch unless a previous attempt already did, and return the stored rows."""
    return log.read_version(
        find_batch_version(log, batch_id) or log.write(df, batch=batch_id)
    )


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the query config, using `STATE_STORE_CONF` for keys the session has not set."""
    conf = {
        key: spark.conf.get(key, default) for key, default in STATE_STORE_CONF.items()
    }
    if is_local(spark):
        # Each partition opens a state store, and more partitions than cores don't help locally.
        num_partitions = min(
            int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)),
            spark.sparkContext.defaultParallelism,
        )
        conf[_SHUFFLE_PARTITIONS_KEY] = str(num_partitions)
    return conf
