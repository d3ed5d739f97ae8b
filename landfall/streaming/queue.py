"""Streaming jobs that deduplicate queue notifications and collect invalid messages in a dead-letter table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, first
from pyspark.sql.streaming import DataStreamWriter

from landfall.operators import messages
from landfall.operators.traffic import deduplicate_notifications
from landfall.streaming.job import StreamJob


class Deduplicator(StreamJob):
    """Writes one notification per storage change, however late its duplicates arrive."""

    _SCHEMA = "bucket_name string, object_key string, event_time timestamp, message_id string, ref_pos int"

    def writer(self, queue: DataFrame) -> DataStreamWriter:
        # A redelivered message contains the same notifications, so no message-level deduplication state is needed.
        notifications = deduplicate_notifications(
            messages.explode_references(messages.parse_messages(queue))
        )
        return notifications.writeStream.format("parquet").option(
            "path", f"{self.root}/announcements"
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self._SCHEMA).parquet(
            f"{self.root}/announcements"
        )


class DeadLetterCollector(StreamJob):
    """Maintains one row per unprocessable message, with its rejection reason and delivery count."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "message_id string, sent_at timestamp, reason string, bad_pos int, deliveries bigint, body string"
        self.table = self.keyed_table("rejects", schema, ["message_id"])

    def writer(self, queue: DataFrame) -> DataStreamWriter:
        detail_columns = (
            first(name).alias(name) for name in ("sent_at", "reason", "bad_pos", "body")
        )
        rejected_messages = messages.filter_rejected_messages(
            messages.parse_messages(queue)
        )
        dead_letters = rejected_messages.groupBy("message_id").agg(
            count("*").alias("deliveries"), *detail_columns
        )
        return dead_letters.writeStream.outputMode("update").foreachBatch(
            self.table.add
        )

    def result(self) -> DataFrame:
        return self.table.read()
