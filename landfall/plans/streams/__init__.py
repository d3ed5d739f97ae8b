"""Streaming jobs that process all available input and stop. Reruns with the same ``root`` process only new data."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.keys import LOCATION_COLUMNS
from landfall.plans.defaults import PARCELS_SCHEMA, PAYMENTS_SCHEMA
from landfall.sources.store import ObjectStore
from landfall.sources.tables import stream_table
from landfall.streaming.feeds import FeedUpsert, FolderIngest, SchemaRegistry
from landfall.streaming.forwarder import Forwarder, parse_message_origin
from landfall.streaming.monitors import (
    ArrivalMonitor,
    BurstTracker,
    ForwardAuditor,
    ObjectCatalog,
)
from landfall.streaming.queue import DeadLetterCollector, Deduplicator
from landfall.workspace import new_run_folder


def stream_forward(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish one flat message per storage event record, and return a status per event."""
    forwarder = Forwarder(spark, root or new_run_folder(spark, "stream_forward"))
    return forwarder.run(stream_table(spark, data_dir, "storage_events"))


def stream_dedupe_notifications(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once queue to one notification per storage change."""
    job = Deduplicator(
        spark, root or new_run_folder(spark, "stream_dedupe_notifications")
    )
    return job.run(stream_table(spark, data_dir, "queue_messages"))


def stream_dead_letters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each unprocessable message to a dead-letter table once, with its rejection reason."""
    job = DeadLetterCollector(
        spark, root or new_run_folder(spark, "stream_dead_letters")
    )
    return job.run(stream_table(spark, data_dir, "queue_messages"))


def stream_arrival_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate uploads, deletions and incoming bytes per bucket in hourly event-time windows."""
    job = ArrivalMonitor(spark, root or new_run_folder(spark, "stream_arrival_windows"))
    return job.run(stream_table(spark, data_dir, "storage_events"))


def stream_upload_bursts(
    spark: SparkSession, data_dir: str, root: str | None = None, minutes: int = 30
) -> DataFrame:
    """Sessionize uploads per folder, starting a new burst after an inactivity gap longer than ``minutes``."""
    job = BurstTracker(
        spark,
        root or new_run_folder(spark, "stream_upload_bursts"),
        timedelta(minutes=minutes),
    )
    return job.run(stream_table(spark, data_dir, "storage_events"))


def stream_forward_match(
    spark: SparkSession, data_dir: str, root: str | None = None, minutes: int = 15
) -> DataFrame:
    """Detect forwarded records whose notification is duplicated or still missing after ``minutes``."""
    job = ForwardAuditor(
        spark,
        root or new_run_folder(spark, "stream_forward_match"),
        timedelta(minutes=minutes),
    )
    return job.run(
        stream_table(spark, data_dir, "storage_events"),
        stream_table(spark, data_dir, "queue_messages"),
    )


def stream_object_catalog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain a catalog of each object's latest state from create and delete events that may arrive out of order."""
    job = ObjectCatalog(spark, root or new_run_folder(spark, "stream_object_catalog"))
    return job.run(stream_table(spark, data_dir, "storage_events"))
