"""Jobs that parse storage events and queue messages and reconcile them with the object store."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators import events, manifests, messages, reconcile, salvage, traffic
from landfall.sinks.tables import save
from landfall.sources.store import ObjectStore
from landfall.sources.tables import read_table
from landfall.workspace import new_run_folder


def _read_parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_messages(
        messages.deduplicate_messages(read_table(spark, data_dir, "queue_messages"))
    )


def _read_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.extract_references(read_table(spark, data_dir, "queue_messages"))


def notification_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify messages as flat, Records, unrecognized or malformed, and count deliveries per message."""
    parsed_df = messages.parse_messages(read_table(spark, data_dir, "queue_messages"))
    return parsed_df.groupBy("message_id", "kind").agg(count("*").alias("deliveries"))


def notification_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top-level bucket, key and event time from each message."""
    decoded_df = messages.with_flat_fields(_read_parsed_messages(spark, data_dir))
    return decoded_df.select(
        "message_id", *LOCATION_COLUMNS, "event_time_text", "event_time"
    )


def message_disposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each message is removed from the queue under each acknowledgement policy."""
    dispositions_df = messages.with_dispositions(_read_parsed_messages(spark, data_dir))
    return dispositions_df.select(
        "message_id", "ack", "ack_modular", "ack_standalone", "reference_count"
    )


def records_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode storage events into one row per record, including incomplete records."""
    records_df = events.explode_event_records(
        read_table(spark, data_dir, "storage_events")
    )
    return records_df.select(
        "event_id",
        "record_pos",
        *LOCATION_COLUMNS,
        "event_time_text",
        "event_name",
        "is_complete",
    )


def notification_publish(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish a notification for every stored file so that a consumer can replay the entire store.

    Writes the messages to the ``queue_messages`` table under ``root`` and returns its decoded contents.
    """
    root = root or new_run_folder(spark, "notification_publish")
    notifications_df = events.build_upload_notifications(
        ObjectStore.from_tables(spark, data_dir).visible().objects
    )
    published_df = save(notifications_df, f"{root}/queue_messages.parquet")
    return messages.with_flat_fields(messages.parse_messages(published_df)).select(
        *LOCATION_COLUMNS, "event_time_text", "body"
    )


def manifest_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid object references in the queue, with their read URIs and format check results."""
    return manifests.filter_valid_references(
        _read_references(spark, data_dir).drop("sent_at", "event_time")
    )


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notifications per stored object and identify notifications that reference missing objects."""
    return reconcile.reconcile(
        read_table(spark, data_dir, "stored_objects"), _read_references(spark, data_dir)
    )


def encoded_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notifications that fail to match their object only because the store form-encodes keys."""
    return reconcile.repair_encoded_keys(
        read_table(spark, data_dir, "stored_objects"), _read_references(spark, data_dir)
    )


def redrive_dead_letters(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recover object references from rejected messages and publish valid notifications for the matching objects.

    Writes the new messages to the ``queue_messages`` table under ``root``. Returns one row per recovered location.
    """
    root = root or new_run_folder(spark, "redrive_dead_letters")
    objects_df = ObjectStore.from_tables(spark, data_dir).visible().objects
    candidates_df = salvage.recover_references(
        messages.filter_rejected_messages(_read_parsed_messages(spark, data_dir))
    )
    resolved_df = save(
        salvage.resolve_object_ids(candidates_df, objects_df), f"{root}/found"
    )
    matched_objects_df = objects_df.join(
        resolved_df.select("object_id").distinct(), "object_id"
    )
    save(
        events.build_upload_notifications(matched_objects_df),
        f"{root}/queue_messages.parquet",
    )
    return resolved_df


def stranded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid records that are never forwarded because an incomplete record aborts processing of their event."""
    records_df = events.explode_event_records(
        read_table(spark, data_dir, "storage_events")
    )
    return reconcile.find_unforwarded_records(
        records_df, _read_references(spark, data_dir)
    )


def late_notifications(
    spark: SparkSession, data_dir: str, minutes: int = 10
) -> DataFrame:
    """Find notifications that arrive more than ``minutes`` out of order, to help choose a watermark delay."""
    return traffic.find_late_arrivals(
        _read_references(spark, data_dir), timedelta(minutes=minutes)
    )


def approx_distinct_objects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate daily and trailing 7-day counts of distinct objects referenced by notifications, per bucket.

    The daily sketches are stored in ``<root>/sketches`` and can be merged over any other date range.
    """
    root = root or new_run_folder(spark, "approx_distinct_objects")
    sketches_df = save(
        traffic.build_daily_key_sketches(_read_references(spark, data_dir)),
        f"{root}/sketches",
    )
    return traffic.estimate_trailing_key_counts(sketches_df, days=7).withColumnRenamed(
        "keys_trailing", "keys_week"
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between a storage change and its notification, per bucket."""
    return traffic.estimate_delay_quantiles(_read_references(spark, data_dir))


def frequent_objects(
    spark: SparkSession, data_dir: str, share: float = 0.005
) -> DataFrame:
    """Find heavy hitters: objects that account for at least ``share`` of all references and dominate consumer load."""
    heavy_hitters_df = traffic.find_heavy_hitters(
        _read_references(spark, data_dir), share
    )
    return heavy_hitters_df.withColumnsRenamed(
        {"count": "estimated_count", "total": "total_references"}
    )
