"""Jobs that train on data before a ``cutoff`` and return predictions alongside actual values for the rest."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from landfall.functions import times
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.models import arrivals
from landfall.models.feed_classifier import FeedClassifier, compute_shape_profiles
from landfall.models.load_time import LoadTimeModel
from landfall.operators import logs
from landfall.operators.skew import skew_join
from landfall.sources.csv import read_data_lines, read_outlines
from landfall.sources.store import ObjectStore
from landfall.sources.tables import read_table
from landfall.workspace import checkpoint

_CUTOFF = datetime(2025, 3, 22, tzinfo=UTC)


def load_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = _CUTOFF
) -> DataFrame:
    """Predict the duration of each held-out load from its object's size, to choose timeouts and plan backfills."""
    successful_loads = logs.extract_load_attempts(
        read_table(spark, data_dir, "listener_log")
    ).where(col("outcome") == logs.SAVED)
    examples = successful_loads.join(
        read_table(spark, data_dir, "stored_objects"), LOCATION_COLUMNS
    )
    examples = checkpoint(
        examples.select(
            "run_id", "line_no", "object_id", "started_at", "size_bytes", "duration_ms"
        )
    )
    is_training = col("started_at") < cutoff
    model = LoadTimeModel.fit(examples.where(is_training))
    predicted = model.predict(col("size_bytes")) if model else lit(None).cast("double")
    return examples.where(~is_training).select(
        "run_id",
        "line_no",
        "object_id",
        col("duration_ms").alias("actual_ms"),
        predicted.alias("predicted_ms"),
    )


def feed_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = _CUTOFF
) -> DataFrame:
    """Predict the feed of each held-out or unlabelled CSV file from its rows alone, to route misplaced uploads."""
    store = ObjectStore.from_tables(spark, data_dir).files("csv")
    feeds = (
        read_table(spark, data_dir, "feed_columns")
        .groupBy("feed")
        .agg(count("*").alias("declared"))
    )
    is_labelled = col("declared").isNotNull()
    is_training = is_labelled & (col("modified_at") < cutoff)
    objects = skew_join(
        read_outlines(store).where(col("row_count") > 0), feeds, ["feed"]
    )
    objects = checkpoint(
        objects.select(
            "object_id", "feed", "declared", "modified_at", "header_no", "lanes"
        )
    )
    profiles = checkpoint(compute_shape_profiles(read_data_lines(store, objects)))
    model = FeedClassifier.fit(
        profiles, objects.where(is_training).select("object_id", "feed")
    )
    holdout = objects.where(~is_training).select(
        "object_id", when(is_labelled, col("feed")).alias("known_feed")
    )
    return holdout.join(
        model.predict(profiles.join(holdout, "object_id", "left_semi")), "object_id"
    )


def arrival_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = _CUTOFF,
    past_days: int = 21,
    hours: int = 168,
) -> DataFrame:
    """Forecast each bucket's hourly uploads from its daily seasonality, to size the cluster ahead of peaks."""
    objects = read_table(spark, data_dir, "stored_objects")
    actual = arrivals.count_hourly_uploads(objects, cutoff, cutoff + hours * times.HOUR)
    return (
        arrivals.forecast_uploads(
            objects, cutoff - past_days * times.DAY, cutoff, hours
        )
        .join(actual, ["bucket_name", "hour_start"], "left")
        .select(
            "bucket_name",
            "hour_start",
            coalesce("uploads", lit(0)).alias("actual"),
            "predicted",
        )
    )
