"""Analyses each sender's upload history. A sender is a folder within a bucket."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    get,
    lead,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from landfall.functions import keys, times
from landfall.operators.skew import (
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from landfall.workspace import checkpoint

SENDER_KEY = ["bucket_name", "folder"]
UPLOAD_ORDER = ["modified_at", "object_id"]
TOO_SMALL, TOO_LARGE = "too_small", "too_large"
# Minimum number of prior deliveries needed to compute a sender's baseline volume.
MIN_HISTORY = 3


def _with_adjacent_delivery(objects: DataFrame, **kwargs) -> DataFrame:
    objects = objects.withColumn("folder", keys.folder("object_key"))
    return with_running_aggregates(objects, SENDER_KEY, UPLOAD_ORDER, **kwargs)


def with_previous_delivery(objects: DataFrame, *columns: str) -> DataFrame:
    """Add ``previous``, a struct with the ``object_id`` and the given columns of the sender's previous upload."""
    return _with_adjacent_delivery(
        objects, previous=running_max(struct(*UPLOAD_ORDER, *columns))
    )


def with_next_delivery(objects: DataFrame) -> DataFrame:
    """Add ``next``, a struct with the ``object_id`` of the sender's next upload."""
    return _with_adjacent_delivery(
        objects, following=True, next=running_min(struct(*UPLOAD_ORDER))
    )


def find_missed_deliveries(objects: DataFrame, today: date) -> DataFrame:
    """Return delivery gaps longer than the sender's median gap, including the open gap since its last delivery.

    Senders with fewer than three delivery days have no established cadence. Each window partition has one row per day.
    """
    day_window = Window.partitionBy(*SENDER_KEY).orderBy("last_day")
    unbounded_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        objects.withColumn("folder", keys.folder("object_key"))
        .select(*SENDER_KEY, times.utc_date("modified_at").alias("last_day"))
        .where(col("last_day") < today)
        .distinct()
        .withColumn("next_day", lead("last_day").over(day_window))
        .withColumn("gap_days", datediff(coalesce("next_day", lit(today)), "last_day"))
        .withColumn(
            "pauses",
            collect_list(datediff("next_day", "last_day")).over(unbounded_window),
        )
        .where(size("pauses") >= 2)
        .withColumn(
            "usual_days", get(sort_array("pauses"), shiftright(size("pauses") - 1, 1))
        )
        .where(col("gap_days") > col("usual_days"))
        .drop("pauses")
    )


def detect_volume_anomalies(files: DataFrame, lookback: int, factor: int) -> DataFrame:
    """Add the baseline ``usual_rows`` and a ``verdict`` on each file's ``row_count``.

    ``usual_rows`` is the lower median over the sender's previous ``lookback`` deliveries. A file is 'too_small' or
    'too_large' if it is off by more than ``factor``, 'unjudged' if the baseline is null or 0, and 'normal' otherwise.
    Each row count is exploded onto the following deliveries, so no task has to sort all of a sender's files.
    """
    files = checkpoint(_with_adjacent_delivery(files, place=running_sum(lit(1))))
    join_keys = [*SENDER_KEY, "place"]
    next_positions = explode(sequence(col("place") + 1, col("place") + lookback)).alias(
        "place"
    )
    recent_counts = files.select(*SENDER_KEY, next_positions, "row_count").groupBy(
        *join_keys
    )
    median = get(
        sort_array(collect_list("row_count")), ((count("*") - 1) / 2).cast("int")
    )
    baselines = recent_counts.agg(
        when(count("*") >= MIN_HISTORY, median).alias("usual_rows")
    )
    row_count = col("row_count")
    baseline_count = col("usual_rows")
    verdict = (
        when(coalesce(baseline_count, lit(0)) == 0, "unjudged")
        .when(factor * row_count < baseline_count, TOO_SMALL)
        .when(row_count > factor * baseline_count, TOO_LARGE)
        .otherwise("normal")
    )
    return (
        files.join(baselines, join_keys, "left")
        .withColumn("verdict", verdict)
        .drop("place")
    )
