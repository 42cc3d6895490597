"""Exactly-once streaming sinks.

A sink's directory holds its data in `table` and its checkpoint in `progress`. Restarting a stream
with the same directory resumes from the checkpoint and restores its state.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgermart import files
from ledgermart.session import is_local, overriding
from ledgermart.sinks.keyed import DELETED, KeyedTable
from ledgermart.sinks.parquet import read_parts

# Duplicates and cancellation legs may arrive years apart, so state never expires and must be
# stored on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Number of recent table versions to retain so that in-flight reads of them can finish.
_RETAINED_VERSIONS = 32

# Serialize stream startup, because each start temporarily overrides session settings.
_START_LOCK = Lock()


class StreamSink(ABC):
    """Base class for writing a streaming DataFrame to a checkpointed output directory."""

    def __init__(self, stream: DataFrame, output_dir: str) -> None:
        self.stream = stream
        self.spark = stream.sparkSession
        self.table_path = files.join(output_dir, "table")
        self.progress_path = files.join(output_dir, "progress")

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with `every` as its trigger interval, or `availableNow` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._writer()
            .option("checkpointLocation", self.progress_path)
            .trigger(**trigger)
        )
        with _START_LOCK, overriding(self.spark, _get_state_store_defaults(self.spark)):
            return writer.start()

    def drain(self) -> DataFrame:
        """Process all available input, stop, and return the table."""
        self.start().awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer for this sink."""


class AppendSink(StreamSink):
    """Appends rows to a Parquet table, optionally partitioned by `partition_by`."""

    def __init__(
        self, stream: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(stream, output_dir)
        self.partition_by = partition_by

    def read(self) -> DataFrame:
        written_df = self.spark.read.schema(self.stream.schema).parquet(self.table_path)
        return written_df.select(*self.stream.columns)

    def _writer(self) -> DataStreamWriter:
        writer = self.stream.writeStream.format("parquet").option(
            "path", self.table_path
        )
        return writer.partitionBy(*self.partition_by)


class UpsertSink(StreamSink):
    """Merges aggregation updates into a keyed table, creating one version per micro-batch."""

    def __init__(self, stream: DataFrame, output_dir: str, key: Sequence[str]) -> None:
        super().__init__(stream, output_dir)
        self.table = KeyedTable(self.spark, self.table_path, key)

    def read(self) -> DataFrame:
        if self.table.last_version() is None:
            return read_parts(self.spark, self.stream.drop(DELETED).schema, [])
        return self.table.read()

    def _writer(self) -> DataStreamWriter:
        return self.stream.writeStream.outputMode("update").foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.last_version() == batch_id:
            # This batch was merged before a restart. It must still run to rebuild its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.table.merge(batch_id, changes=batch_df)
            if batch_id % _RETAINED_VERSIONS == 0:
                self.table.expire(keep=_RETAINED_VERSIONS)


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for state settings the user has not set. A query copies them at startup."""
    defaults = dict(_STATE_SETTINGS)
    if is_local(spark):
        # State partitions are never coalesced, and local mode gains nothing from the default 200.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
