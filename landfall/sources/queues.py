"""Reads folders of queue messages as streams of ``message_id``, ``sent_at`` and ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, trim

from landfall.sources.tables import SCHEMAS, stream_reader


def parquet_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages from Parquet files with the ``queue_messages`` schema, such as a forwarder's outbox."""
    return (
        stream_reader(spark, SCHEMAS["queue_messages"])
        .parquet(folder)
        .where(col("message_id").isNotNull())
    )


def text_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Stream messages from text files, one body per line. Duplicate lines within a file count as redeliveries."""
    bodies = stream_reader(spark, "body string").text(folder).where(trim("body") != "")
    return bodies.select(
        sha2(concat_ws("\n", "_metadata.file_path", "body"), 256).alias("message_id"),
        col("_metadata.file_modification_time").alias("sent_at"),
        "body",
    )
