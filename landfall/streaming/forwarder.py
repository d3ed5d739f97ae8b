"""Streaming job that converts storage events into one flat queue message per record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    lit,
    posexplode_outer,
    struct,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from landfall.operators import events
from landfall.sources.queues import parquet_queue
from landfall.streaming.job import EVENT_COLUMNS, StreamJob

_OUTBOX_SCHEMA = (
    "message_id string, sent_at timestamp, body string, "
    "status struct<event_id: bigint, status_code: int, sent_count: int, sent_keys: array<string>>"
)


def parse_message_origin(message_id: Column | str) -> list[Column]:
    """Parse the source ``event_id`` and ``record_pos`` from a forwarded message's ID."""
    return [
        substring_index(message_id, "/", 1).cast("bigint").alias("event_id"),
        substring_index(message_id, "/", -1).cast("int").alias("record_pos"),
    ]


class Forwarder(StreamJob):
    """Publishes messages to an outbox that a listener can read as a stream. The result is one status per event.

    An event's status is stored on its first outbox row, so Spark's file sink commits the status and the messages
    atomically and exactly once.
    """

    inputs = (EVENT_COLUMNS,)

    @property
    def outbox(self) -> str:
        """The folder that the messages are published to."""
        return f"{self.root}/outbox"

    def writer(self, storage_events: DataFrame) -> DataStreamWriter:
        position = col("record_pos")
        status = struct("event_id", "status_code", "sent_count", "sent_keys")
        rows = events.build_forwarded_messages(storage_events).select(
            "*", posexplode_outer("bodies").alias("record_pos", "body")
        )
        rows = rows.select(
            concat(
                col("event_id").cast("string"), lit("/"), position.cast("string")
            ).alias("message_id"),
            current_timestamp().alias("sent_at"),
            "body",
            when(coalesce(position, lit(0)) == 0, status).alias("status"),
        )
        return rows.writeStream.format("parquet").option("path", self.outbox)

    def published(self) -> DataFrame:
        """Return the published messages as a stream of ``message_id``, ``sent_at`` and ``body``."""
        return parquet_queue(self.spark, self.outbox)

    def result(self) -> DataFrame:
        outbox = self.spark.read.schema(_OUTBOX_SCHEMA).parquet(self.outbox)
        return outbox.where(col("status").isNotNull()).select("status.*")
