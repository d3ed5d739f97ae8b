"""Tests for the model-based jobs, evaluated on held-out data."""

from __future__ import annotations

from collections import Counter
from statistics import mean, median

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from landfall.models.feed_classifier import FeedClassifier, compute_shape_profiles
from landfall.models.load_time import LoadTimeModel
from landfall.plans import forecasts, history
from tests.support.datasets import (
    append_rows,
    assert_same_rows,
    make_timestamp,
    rows_of,
)

CUTOFF = make_timestamp(days=21)


def test_load_time_model_outperforms_median_baseline(large_sample):
    attempts = large_sample.sql(history.log_attempts).to_pylist()
    baseline_ms = median(
        attempt["duration_ms"]
        for attempt in attempts
        if attempt["outcome"] == "saved"
        and attempt["started_at"] < CUTOFF
        and (attempt["bucket_name"], attempt["object_key"]) in large_sample.objects
    )
    held_out = rows_of(
        large_sample.run(forecasts.load_time_model), "actual_ms", "predicted_ms"
    )
    assert len(held_out) >= 30
    mae = mean(abs(actual - predicted) for actual, predicted in held_out)
    assert mae <= 0.7 * mean(abs(actual - baseline_ms) for actual, _ in held_out)


def test_load_time_model_is_robust_to_outliers(spark):
    size = col("id") * 1000
    duration = when(col("id") % 20 == 19, 10**8).otherwise(2000 + col("id") * 10)
    train_df = spark.range(2000).select(
        size.alias("size_bytes"), duration.alias("duration_ms")
    )
    predicted = (
        spark.range(1)
        .select(LoadTimeModel.fit(train_df).predict(lit(500_000)))
        .first()[0]
    )
    assert predicted == pytest.approx(7000, rel=0.05)
    assert LoadTimeModel.fit(train_df.limit(0)) is None


def test_feed_classifier_accuracy_is_at_least_90_percent(large_sample):
    rows = rows_of(
        large_sample.run(forecasts.feed_classifier),
        "known_feed",
        "predicted_feed",
        "confidence",
    )
    matches = [label == predicted for label, predicted, _ in rows if label]
    assert len(matches) >= 20 and mean(matches) >= 0.9
    assert all(0 <= confidence <= 1 for *_, confidence in rows)


def test_classifier_predicts_null_without_training_labels(spark):
    profiles_df = compute_shape_profiles(
        spark.createDataFrame(pa.table({"object_id": [1], "text": [",,"]}))
    )
    model = FeedClassifier.fit(
        profiles_df,
        profiles_df.select("object_id", lit("meters").alias("feed")).limit(0),
    )
    assert rows_of(model.predict(profiles_df)) == [(1, None, None)]


def test_seasonal_forecast_outperforms_mean_baseline(large_sample):
    uploads = rows_of(
        large_sample.tables["stored_objects"], "bucket_name", "modified_at"
    )
    train_counts = Counter(
        bucket
        for bucket, modified_at in uploads
        if make_timestamp() <= modified_at < CUTOFF
    )
    hourly_rows = rows_of(
        large_sample.run(forecasts.arrival_forecast),
        "bucket_name",
        "actual",
        "predicted",
    )
    assert train_counts.total() >= 1000 and len(hourly_rows) == 168 * len(train_counts)
    squared_error = sum(
        (actual - predicted) ** 2 for _, actual, predicted in hourly_rows
    )
    assert squared_error <= 0.9 * sum(
        (actual - train_counts[bucket] / (21 * 24)) ** 2
        for bucket, actual, _ in hourly_rows
    )


def test_forecast_ignores_uploads_outside_training_window(spark, tmp_path):
    def run_forecast(days):
        append_rows(
            tmp_path,
            "stored_objects",
            [
                (day, "b", f"{day}", 1, make_timestamp(days=day, hours=day % 5))
                for day in days
            ],
        )
        return rows_of(
            forecasts.arrival_forecast(spark, str(tmp_path)), "hour_start", "predicted"
        )

    assert_same_rows(run_forecast([0, 3, 20]), run_forecast([-1, 21, 25]))


def test_error_templates_cover_all_failures_and_classify_retryability(large_sample):
    failure_count = rows_of(large_sample.sql(history.log_attempts), "outcome").count(
        ("failed",)
    )
    templates = large_sample.run(history.error_templates).to_pylist()
    assert (
        sum(template["failures"] for template in templates)
        == failure_count
        > 10 * len(templates)
    )
    assert all(
        template["recovered"] <= template["retried"] <= template["failures"]
        for template in templates
    )
    assert {"transient", "permanent"} <= {template["verdict"] for template in templates}
