"""Base class for streaming jobs, handling the root folder, checkpoint location and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from landfall.session import configure, get_missing_settings
from landfall.sinks.tables import BatchTable, HistoryTable, KeyedTable, save
from landfall.workspace import escape_glob, get_shared_folder

# Required columns for each type of input stream.
QUEUE_COLUMNS = ("message_id", "sent_at", "body")
EVENT_COLUMNS = ("event_id", "received_at", "payload")
LISTING_COLUMNS = ("bucket_name", "object_key")

# Duplicates must be dropped however late they arrive, so no watermark may evict state. State is kept on disk
# in RocksDB with changelog checkpointing. These defaults apply unless the session overrides them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _apply_state_settings(spark: SparkSession) -> Iterator[None]:
    """Apply the state store defaults temporarily, since a query copies the session's settings at startup."""
    missing_settings = get_missing_settings(spark, STATE_SETTINGS)
    for name, value in missing_settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in missing_settings:
            spark.conf.unset(name)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``root``.

    A job restarted with the same root resumes from that checkpoint.
    """

    inputs: Sequence[Sequence[str]] = (QUEUE_COLUMNS,)

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not root.strip("/ "):
            raise ValueError("a streaming job needs a root folder of its own")
        get_shared_folder(spark)
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's query over its input streams, including the sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the job with the trigger interval ``every``, such as '20 seconds', or ``availableNow`` if omitted."""
        for stream, columns in zip(streams, self.inputs, strict=True):
            if not (stream.isStreaming and set(columns) <= set(stream.columns)):
                raise ValueError(
                    f"expected a streaming DataFrame with the columns {', '.join(columns)}"
                )
        streams = [
            stream.select(*columns) for stream, columns in zip(streams, self.inputs)
        ]
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.writer(*streams)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
        )
        with _apply_state_settings(self.spark):
            return writer.start()

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def batch_table(self, name: str, schema: str) -> BatchTable:
        """Return a table under the job's root that each micro-batch appends to."""
        return BatchTable(self.spark, f"{self.root}/{name}", schema)

    def history_table(self, name: str, schema: str) -> HistoryTable:
        """Return a table under the job's root that each micro-batch appends to, for lookups by later batches."""
        return HistoryTable(self.batch_table(name, schema))

    def keyed_table(
        self, name: str, schema: str, keys: Sequence[str], order_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Return a table under the job's root that each micro-batch upserts into."""
        return KeyedTable(self.batch_table(name, schema), keys, order_by)

    def take_in(self, batch: DataFrame) -> DataFrame:
        """Stage a micro-batch as Parquet and read it back in the job's own session.

        It can then be reused without recomputing the stream's stateful operators, and joined with adaptive query
        execution (AQE), which Spark disables in the session of a stateful stream.
        """
        save(batch, f"{self.root}/inbox")
        return self.spark.read.schema(batch.schema).parquet(
            escape_glob(f"{self.root}/inbox")
        )
