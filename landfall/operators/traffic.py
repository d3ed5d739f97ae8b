"""Notification volume, key cardinality and latency metrics, computed from ``messages.extract_references``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_micros,
    when,
)

from landfall.functions import keys, times
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators.profiles import SKETCH_BITS
from landfall.operators.skew import running_max, with_running_aggregates
from landfall.workspace import checkpoint, checkpoint_and_measure


def deduplicate_notifications(references: DataFrame) -> DataFrame:
    """Deduplicate notifications to one row per change event. Supports batch and streaming DataFrames.

    A reference without an event time is indistinguishable from a new upload, so it is treated as unique and keeps
    its ``message_id`` and ``ref_pos``.
    """
    lacks_event_time = col("event_time").isNull()
    fallback_keys = (
        when(lacks_event_time, col(name)).alias(name)
        for name in ("message_id", "ref_pos")
    )
    return (
        references.where(keys.has_bucket_and_key())
        .select(*LOCATION_COLUMNS, "event_time", *fallback_keys)
        .dropDuplicates()
    )


def find_late_arrivals(references: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return references more than ``tolerance`` behind the latest event time already sent for their bucket.

    ``is_stale`` is true if a notification for a newer change to the same object had already been sent.
    """
    timestamped = checkpoint(
        references.where(keys.has_bucket_and_key() & col("event_time").isNotNull())
    )
    # Ties on sent_at sort by event time, so references sent at the same moment cannot mark each other as late.
    order_by = ["sent_at", "event_time", "message_id"]
    max_time = running_max(col("event_time"))
    late = with_running_aggregates(
        timestamped, ["bucket_name"], order_by, newest_seen=max_time
    ).where(
        unix_micros("newest_seen") - unix_micros("event_time")
        > times.to_micros(tolerance)
    )
    stale = with_running_aggregates(
        timestamped, LOCATION_COLUMNS, order_by, newer=max_time
    ).where("newer > event_time")
    return late.join(
        stale.select("message_id", "ref_pos", "newer"),
        ["message_id", "ref_pos"],
        "left",
    ).select(
        "message_id",
        "ref_pos",
        "bucket_name",
        "event_time",
        "newest_seen",
        times.millis_between("event_time", "newest_seen").alias("behind_ms"),
        col("newer").isNotNull().alias("is_stale"),
    )


def build_daily_key_sketches(references: DataFrame) -> DataFrame:
    """Return the reference count and a HyperLogLog ``sketch`` of object keys per bucket and ``sent_day``."""
    return (
        references.where(keys.has_bucket_and_key())
        .groupBy("bucket_name", times.utc_date("sent_at").alias("sent_day"))
        .agg(
            count("*").alias("reference_count"),
            hll_sketch_agg("object_key", SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_trailing_key_counts(sketches: DataFrame, days: int) -> DataFrame:
    """For each row of ``build_daily_key_sketches``, estimate distinct keys that day and in the ``days`` ending on it."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(lit(list(range(days)))))
        .groupBy("bucket_name", date_add("sent_day", "age").alias("sent_day"))
        .agg(
            F.max(when(is_same_day, col("reference_count"))).alias("reference_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("keys_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("keys_trailing"),
        )
        .where(col("reference_count").isNotNull())
    )


def estimate_delay_quantiles(references: DataFrame) -> DataFrame:
    """Return approximate percentiles and the exact maximum of event-to-notification latency per bucket."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], 10_000
    )
    return (
        references.where((col("bucket_name") != "") & col("event_time").isNotNull())
        .withColumn("delay", times.millis_between("event_time", "sent_at"))
        .groupBy("bucket_name")
        .agg(
            count("*").alias("reference_count"),
            *(
                quantiles[index].alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
            F.max("delay").alias("max_ms"),
        )
    )


def find_heavy_hitters(references: DataFrame, min_share: float) -> DataFrame:
    """Return locations with at least ``min_share`` of all references, with their exact ``count`` and the ``total``."""
    counts = (
        references.where(keys.has_bucket_and_key()).groupBy(*LOCATION_COLUMNS).count()
    )
    counts, metrics = checkpoint_and_measure(counts, total=F.sum("count"))
    total = lit(metrics["total"]).cast("bigint")
    return counts.withColumn("total", total).where(col("count") / total >= min_share)
