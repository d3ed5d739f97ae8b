"""Schemas and readers for the input tables, each a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from landfall.session import configure
from landfall.workspace import escape_glob

SCHEMAS = {
    "stored_objects": (
        "object_id bigint, bucket_name string, object_key string, size_bytes bigint, modified_at timestamp"
    ),
    "object_lines": "object_id bigint, line_no bigint, line_text string",
    "object_blobs": "object_id bigint, raw_bytes binary",
    "storage_events": "event_id bigint, received_at timestamp, payload string",
    "queue_messages": "message_id string, sent_at timestamp, body string",
    "load_requests": "request_id bigint, received_at timestamp, body string",
    "manifest_entries": "manifest_id bigint, submitted_at timestamp, uri string",
    "listener_log": "run_id bigint, line_no bigint, line_text string",
    "output_files": "file_path string, size_bytes bigint, modified_at timestamp",
    "feed_columns": "feed string, col_name string, col_pos int, col_type string, is_required boolean",
}

# Input bytes per core in each micro-batch when processing a backlog.
BATCH_BYTES_PER_CORE = 256 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{escape_glob(data_dir)}/{name}.parquet")
    )


def stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a file stream reader with a bounded micro-batch size."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return (
        configure(spark)
        .readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream that picks up new files."""
    # The streaming file source only accepts a single file through a glob, so use a pattern with one alternative.
    return stream_reader(spark, SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{{{name}.parquet}}"
    )
