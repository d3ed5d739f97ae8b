"""Reconciles the object listing, storage events and queue messages to find what was lost between them.

``references`` come from ``messages.extract_references`` and ``records`` from ``events.explode_event_records``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, unix_micros, when

from landfall.functions import keys, times
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators.skew import (
    skew_join,
    running_min,
    running_sum,
    with_running_aggregates,
)

# Composite key that identifies a change event in the store.
CHANGE_KEYS = [*LOCATION_COLUMNS, "event_time"]


def summarize_notifications(references: DataFrame) -> DataFrame:
    """Return the reference count and the first and last send times for each object location."""
    return references.groupBy(*LOCATION_COLUMNS).agg(
        F.count("*").alias("reference_count"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )


def find_unnotified_objects(objects: DataFrame, references: DataFrame) -> DataFrame:
    """Return the objects that no notification references."""
    return objects.join(
        references.select(*LOCATION_COLUMNS).distinct(), LOCATION_COLUMNS, "left_anti"
    )


def reconcile(objects: DataFrame, references: DataFrame) -> DataFrame:
    """Return one row per location in either input, with a ``finding`` of 'matched', 'unannounced' or 'missing'."""
    count = col("reference_count")
    finding = (
        when(count.isNull(), "unannounced")
        .when(col("object_id").isNull(), "missing")
        .otherwise("matched")
    )
    return objects.join(
        summarize_notifications(references.where(keys.has_bucket_and_key())),
        LOCATION_COLUMNS,
        "full",
    ).select(
        *LOCATION_COLUMNS,
        finding.alias("finding"),
        "object_id",
        coalesce(count, lit(0)).alias("reference_count"),
        "first_sent_at",
        "last_sent_at",
    )


def repair_encoded_keys(objects: DataFrame, references: DataFrame) -> DataFrame:
    """Return unmatched locations whose keys look form-encoded, with the object each decoded key matches, if any."""
    looks_encoded = keys.has_bucket_and_key() & col("object_key").rlike("[+%]")
    unmatched = summarize_notifications(references.where(looks_encoded)).join(
        objects, LOCATION_COLUMNS, "left_anti"
    )
    return (
        unmatched.withColumn("decoded_key", keys.form_decode(col("object_key")))
        .join(
            objects.withColumnRenamed("object_key", "decoded_key"),
            ["bucket_name", "decoded_key"],
            "left",
        )
        .select(*LOCATION_COLUMNS, "decoded_key", "object_id", "reference_count")
    )


def find_unforwarded_records(records: DataFrame, references: DataFrame) -> DataFrame:
    """Return valid records that were not forwarded; ``reached_queue`` flags objects queued by another route."""
    unforwarded = records.where(~col("is_forwarded") & keys.has_bucket_and_key())
    return skew_join(
        unforwarded, summarize_notifications(references), LOCATION_COLUMNS
    ).select(
        "event_id",
        "record_pos",
        col("forwarded_count").alias("blocker_pos"),
        *LOCATION_COLUMNS,
        col("reference_count").isNotNull().alias("reached_queue"),
    )


def sightings(records: DataFrame, references: DataFrame) -> DataFrame:
    """Union forwarded and queued change events with their ``seen_at`` times. Only the former have an ``event_id``."""
    forwarded = records.where("is_forwarded").select(
        *CHANGE_KEYS, col("received_at").alias("seen_at"), "event_id", "record_pos"
    )
    queued = references.select(*CHANGE_KEYS, col("sent_at").alias("seen_at"))
    return forwarded.unionByName(queued, allowMissingColumns=True).dropna(
        subset=CHANGE_KEYS
    )


def match_forwarded(observations: DataFrame, timeout: timedelta) -> DataFrame:
    """For each forwarded record from ``sightings``, count the matching notifications that follow within ``timeout``.

    A change event can repeat any number of times on both sides, so records are not joined to notifications.
    Instead, each record adds start and end markers for its match window to the event's timeline. Its match count
    is the number of notifications after the start marker minus the number after the end marker.
    """
    window_start, notification, window_end = range(3)
    role, count = col("role"), col("match_count")
    is_queued = col("event_id").isNull()
    queued = (
        observations.where(is_queued)
        .groupBy(*CHANGE_KEYS, "seen_at")
        .count()
        .withColumn("role", lit(notification))
    )
    markers = observations.where(~is_queued).withColumn(
        "role", explode(lit([window_start, window_end]))
    )
    timeline = markers.unionByName(queued, allowMissingColumns=True).withColumn(
        "at",
        unix_micros("seen_at")
        + when(role == window_end, times.to_micros(timeout)).otherwise(0),
    )
    timeline = with_running_aggregates(
        timeline,
        CHANGE_KEYS,
        ["at", "role", "event_id"],
        following=True,
        later=running_sum(col("count")),
        next_at=running_min(when(role == notification, col("at"))),
    )
    match_stats = (
        timeline.where(role != notification)
        .groupBy("event_id", "record_pos")
        .agg(
            (F.max("later") - F.min("later")).alias("match_count"),
            F.min(when(role == window_start, col("next_at") - col("at"))).alias(
                "delay"
            ),
        )
    )
    return match_stats.select(
        "event_id",
        "record_pos",
        count,
        when(count == 0, "missing")
        .when(count == 1, "delivered")
        .otherwise("doubled")
        .alias("verdict"),
        when(count > 0, times.floor_div(col("delay"), 1000)).alias("delay_ms"),
    )
