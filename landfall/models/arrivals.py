"""Forecasts hourly uploads per bucket from their daily seasonality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from landfall.functions import times

# Each bucket's hourly profile is smoothed towards the store-wide profile, with a prior weight of this many uploads.
PRIOR_UPLOADS = 12


def count_hourly_uploads(
    objects: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count ``uploads`` per bucket and ``hour_start`` in ``[start, end)``. Hours with no uploads are omitted."""
    hour_start = timestamp_seconds(
        times.time_slot_index("modified_at", times.HOUR) * 3600
    )
    return (
        objects.where((col("modified_at") >= start) & (col("modified_at") < end))
        .groupBy("bucket_name", hour_start.alias("hour_start"))
        .agg(count("*").alias("uploads"))
    )


def forecast_uploads(
    objects: DataFrame, start: datetime, end: datetime, horizon_hours: int
) -> DataFrame:
    """Return ``predicted`` uploads per bucket for ``horizon_hours`` from ``end``, fitted on the preceding full days.

    Each hour gets its share of the bucket's mean daily uploads. Low-volume buckets are smoothed towards the store-wide
    hourly profile.
    """
    hour_of_day = pmod(times.time_slot_index("hour_start", times.HOUR), lit(24)).cast(
        "int"
    )

    def sum_uploads_at(hour: int) -> Column:
        return F.sum(when(col("hour") == hour, col("uploads")).otherwise(0))

    history = count_hourly_uploads(objects, start, end).withColumn("hour", hour_of_day)
    hourly_profile = struct(
        array(*map(sum_uploads_at, range(24))).alias("by_hour"),
        F.sum("uploads").alias("total"),
    )
    store_share = get("store.by_hour", hour_of_day) / col("store.total")
    share = (get("own.by_hour", hour_of_day) + PRIOR_UPLOADS * store_share) / (
        col("own.total") + PRIOR_UPLOADS
    )
    daily_uploads = col("own.total") / ((end - start) / times.DAY)
    return (
        history.groupBy("bucket_name")
        .agg(hourly_profile.alias("own"))
        .withColumn("store", history.agg(hourly_profile).scalar())
        .withColumn("ahead", explode(sequence(lit(0), lit(horizon_hours - 1))))
        .withColumn(
            "hour_start",
            timestamp_seconds(unix_seconds(lit(end)) + col("ahead") * 3600),
        )
        .select("bucket_name", "hour_start", (share * daily_uploads).alias("predicted"))
    )
