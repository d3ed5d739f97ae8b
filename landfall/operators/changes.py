"""Aggregations of object creation and removal events, based on the output of ``events.explode_event_records``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lag,
    lit,
    sequence,
    struct,
    unix_micros,
    when,
    window,
)

from landfall.functions import keys, times
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators.deliveries import SENDER_KEY
from landfall.operators.skew import skew_join


def _filter_change_events(records: DataFrame) -> DataFrame:
    return records.where(
        (col("is_creation") | col("is_removal")) & col("event_time").isNotNull()
    )


def aggregate_hourly_changes(records: DataFrame) -> DataFrame:
    """Aggregate creations, removals and created bytes per bucket and event-time hour. Supports batch and streaming."""
    return (
        _filter_change_events(records)
        .where(col("bucket_name") != "")
        .groupBy(
            "bucket_name", window("event_time", "1 hour")["start"].alias("window_start")
        )
        .agg(
            count_if("is_creation").alias("creations"),
            count_if("is_removal").alias("removals"),
            coalesce(F.sum(when(col("is_creation"), col("size_bytes"))), lit(0)).alias(
                "created_bytes"
            ),
        )
    )


def get_latest_states(records: DataFrame) -> DataFrame:
    """Return each object's state after its latest change. Supports batch and streaming.

    Removals win timestamp ties. Removed objects are kept as tombstones, so a late creation cannot restore them.
    """
    latest = F.max(
        struct("event_time", "is_removal", "event_id", "record_pos", "size_bytes")
    )
    return (
        _filter_change_events(records)
        .where(keys.has_bucket_and_key())
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            latest["event_time"].alias("changed_at"),
            latest["is_removal"].alias("is_deleted"),
            when(~latest["is_removal"], latest["size_bytes"]).alias("size_bytes"),
            count("*").alias("change_count"),
        )
    )


def uploads(records: DataFrame) -> DataFrame:
    """Return the bucket, ``folder``, key and event time of each creation event."""
    creation_events = _filter_change_events(records).where(
        col("is_creation") & keys.has_bucket_and_key()
    )
    return creation_events.select(
        "bucket_name",
        keys.folder("object_key").alias("folder"),
        "object_key",
        "event_time",
    )


def aggregate_upload_slots(
    upload_events: DataFrame, session_gap: timedelta
) -> DataFrame:
    """Aggregate ``uploads`` per key and time ``slot``. Slots are ``session_gap`` long, so none spans two sessions."""
    return upload_events.groupBy(
        *SENDER_KEY,
        times.time_slot_index("event_time", session_gap).alias("slot"),
        "object_key",
    ).agg(
        F.min("event_time").alias("first_at"),
        F.max("event_time").alias("last_at"),
        count("*").alias("uploads"),
    )


def sessionize_uploads(slots: DataFrame, session_gap: timedelta) -> DataFrame:
    """Merge any number of ``aggregate_upload_slots`` results into sessions, split at gaps longer than ``session_gap``.

    Sessions are per folder. Each window partition has one row per slot, regardless of the number of uploads.
    """
    slot_window = Window.partitionBy(*SENDER_KEY).orderBy("slot")
    idle_micros = unix_micros("first_at") - unix_micros(
        lag("last_at").over(slot_window)
    )
    session_starts = (
        slots.groupBy(*SENDER_KEY, "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn(
            "start",
            when(idle_micros <= times.to_micros(session_gap), None).otherwise(
                col("first_at")
            ),
        )
        .select(
            *SENDER_KEY, "slot", F.max("start").over(slot_window).alias("burst_start")
        )
    )
    return (
        skew_join(slots, session_starts, [*SENDER_KEY, "slot"])
        .groupBy(*SENDER_KEY, "burst_start")
        .agg(
            F.max("last_at").alias("burst_end"),
            F.sum("uploads").alias("uploads"),
            count_distinct("object_key").alias("distinct_keys"),
        )
    )


def explode_session_slots(sessions: DataFrame, session_gap: timedelta) -> DataFrame:
    """Explode each session from ``sessionize_uploads`` into one row per ``slot`` that it overlaps."""
    slots = sequence(
        times.time_slot_index("burst_start", session_gap),
        times.time_slot_index("burst_end", session_gap),
    )
    return sessions.withColumn("slot", explode(slots))
