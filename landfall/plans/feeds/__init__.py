"""Batch jobs that consolidate a feed's files into one table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators import feeds, messages, quarantine
from landfall.plans.defaults import (
    PROCESSING_TIME,
    METERS_SCHEMA,
    METERS_WITH_VOLTAGE_SCHEMA,
    PAYMENTS_SCHEMA,
)
from landfall.sinks.tables import save
from landfall.sources.store import ObjectStore
from landfall.sources.tables import read_table
from landfall.workspace import new_run_folder


def _load_feed_csv_store(spark: SparkSession, data_dir: str, feed: str) -> ObjectStore:
    return ObjectStore.from_tables(spark, data_dir).feed(feed).files("csv").narrowed()


def source_file_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the queued payment files and compute control totals per source file and currency from the output."""
    root = root or new_run_folder(spark, "source_file_totals")
    store = ObjectStore.from_tables(spark, data_dir).feed("payments").files("csv")
    references = messages.extract_references(
        read_table(spark, data_dir, "queue_messages")
    )
    store = store.fetch(references.select(*LOCATION_COLUMNS).distinct())
    payments = save(
        feeds.consolidate(store, PAYMENTS_SCHEMA, datetime.now(UTC)), f"{root}/payments"
    )
    return feeds.compute_control_totals(payments, "amount", "currency")


def feed_union_by_name(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    feed: str = "meters",
    schema: Mapping[str, str] = METERS_WITH_VOLTAGE_SCHEMA,
    clock: datetime = PROCESSING_TIME,
) -> DataFrame:
    """Write all files of a feed as one typed table, even if their columns differ in order, case and number."""
    root = root or new_run_folder(spark, "feed_union_by_name")
    return save(
        feeds.consolidate(_load_feed_csv_store(spark, data_dir, feed), schema, clock),
        f"{root}/table",
    )


def typed_load_quarantine(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each feed with its declared schema and return the quarantined lines with their rejection reasons."""
    root = root or new_run_folder(spark, "typed_load_quarantine")
    store = ObjectStore.from_tables(spark, data_dir).files("csv")
    return quarantine.load_declared_feeds(
        store, read_table(spark, data_dir, "feed_columns"), root, datetime.now(UTC)
    )


def snapshot_changes(
    spark: SparkSession,
    data_dir: str,
    feed: str = "stock",
    key: str = "sku",
    value: str = "on_hand",
    value_type: str = "int",
) -> DataFrame:
    """Diff each sender's consecutive full snapshots to derive inserts, updates and deletes."""
    return feeds.diff_snapshots(
        _load_feed_csv_store(spark, data_dir, feed), key, value, value_type
    )


def compact_loads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compact the meter files into one deduplicated table partitioned by day, and summarize each partition."""
    root = root or new_run_folder(spark, "compact_loads")
    table = feeds.compact(
        _load_feed_csv_store(spark, data_dir, "meters"),
        METERS_SCHEMA,
        "read_at",
        f"{root}/meters",
    )
    return feeds.summarize_daily_partitions(table, "kwh").withColumnRenamed(
        "day", "read_day"
    )
