"""Jobs that analyze the logs and output folders of previous listener runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landfall.models.error_templates import learn_error_templates
from landfall.operators import logs, outputs
from landfall.sources.store import ObjectStore
from landfall.sources.tables import read_table
from landfall.workspace import new_run_folder


def log_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the history of load attempts from the raw logs, with each attempt's outcome and duration."""
    return logs.extract_load_attempts(read_table(spark, data_dir, "listener_log")).drop(
        "end_no"
    )


def load_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load volume, failures and exact duration percentiles per bucket."""
    return logs.compute_daily_throughput(
        log_attempts(spark, data_dir), read_table(spark, data_dir, "stored_objects")
    )


def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV file's latest upload has been loaded, and with what latency."""
    return logs.compute_freshness(
        log_attempts(spark, data_dir),
        ObjectStore.from_tables(spark, data_dir).files("csv").objects,
    )


def output_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that every load logged as saved has files in its output folder."""
    return outputs.verify_outputs(
        log_attempts(spark, data_dir), read_table(spark, data_dir, "output_files")
    )


def output_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify output folders as current, superseded or unlogged, so that duplicate data can be removed."""
    return outputs.plan_cleanup(
        log_attempts(spark, data_dir), read_table(spark, data_dir, "output_files")
    )


def retry_failed_loads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Retry the files whose last load attempt failed or was interrupted, and return the merged load history."""
    store = ObjectStore.from_tables(spark, data_dir)
    root = root or new_run_folder(spark, "retry_failed_loads")
    return logs.retry_unsaved(log_attempts(spark, data_dir), store, root).drop(
        "output_path", "error"
    )


def error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn recurring error templates from failed loads and classify them as retryable or permanent."""
    return learn_error_templates(read_table(spark, data_dir, "listener_log"))
