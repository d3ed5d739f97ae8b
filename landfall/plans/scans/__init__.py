"""Jobs that read the stored files in each supported format and report their rows or schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from landfall.functions import json
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.functions.lineage import SOURCE_FILE
from landfall.operators import profiles, schemas
from landfall.operators.feeds import source_file
from landfall.operators.ingest import FAILED
from landfall.plans.defaults import (
    PROCESSING_TIME,
    METERS_SCHEMA,
    TICKETS_SCHEMA,
    TRIPS_SCHEMA,
)
from landfall.sinks.tables import save
from landfall.sources.csv import read_outlines, read_by_name
from landfall.sources.json import read_documents
from landfall.sources.multiline import read_multiline
from landfall.sources.parquet import read_parquet
from landfall.sources.store import ObjectStore
from landfall.workspace import new_run_folder


def _report_damage(corrupt_files_df: DataFrame, root: str) -> None:
    save(corrupt_files_df.withColumn("status", lit(FAILED)), f"{root}/failed")


def file_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data rows in each CSV file."""
    return read_outlines(ObjectStore.from_tables(spark, data_dir).files("csv")).select(
        "object_id", *LOCATION_COLUMNS, "row_count"
    )


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred schema of every CSV file, one row per column."""
    return schemas.infer_csv_schemas(
        ObjectStore.from_tables(spark, data_dir).files("csv").narrowed()
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each CSV file using its header and inferred schema, and summarize the typed values per column."""
    return profiles.summarize_typed_columns(
        ObjectStore.from_tables(spark, data_dir).files("csv")
    )


def csv_scan_legacy_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each CSV file, keeping dates and whole-second timestamps as strings, and report the affected columns."""
    return profiles.summarize_legacy_times(
        ObjectStore.from_tables(spark, data_dir).files("csv")
    )


def csv_scan_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each CSV file without header parsing or type inference, and summarize columns by position."""
    return profiles.summarize_raw_columns(
        ObjectStore.from_tables(spark, data_dir).files("csv")
    )


def add_lineage_columns(
    spark: SparkSession, data_dir: str, clock: datetime = PROCESSING_TIME
) -> DataFrame:
    """Add the processing timestamp and source file to every CSV row, and return a summary per file."""
    return profiles.summarize_lineage(
        ObjectStore.from_tables(spark, data_dir).files("csv"), clock
    )


def csv_scan_multiline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticket CSV files, whose quoted notes contain newlines and escaped (doubled) quotes."""
    return read_multiline(
        ObjectStore.from_tables(spark, data_dir)
        .feed("tickets")
        .files("csv")
        .narrowed(),
        TICKETS_SCHEMA,
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse nested JSON Lines from the devices feed into typed columns, preserving corrupt lines as text."""
    store = (
        ObjectStore.from_tables(spark, data_dir)
        .feed("devices")
        .files("json")
        .narrowed()
    )
    document = col("document")
    return read_documents(store, read_outlines(store)).select(
        "object_id",
        json.get_string(document, "$.device_id").alias("device_id"),
        json.get_string(document, "$.seen_at").alias("seen_at"),
        json.get_number(document, "$.battery").alias("battery"),
        json.get_number(document, "$.geo.lat").alias("lat"),
        json.get_number(document, "$.geo.lon").alias("lon"),
        json.get_string_array(document, "$.tags").alias("tags"),
        json.get_integer(document, "$.firmware.major").alias("firmware_major"),
        when(document.isNull(), col("text")).alias("corrupt_line"),
    )


def json_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred nested schema of every JSON Lines file, one row per field path."""
    return schemas.infer_json_schemas(
        ObjectStore.from_tables(spark, data_dir).files("json").narrowed()
    )


def parquet_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the trip Parquet files across schema versions. Corrupt files are listed in ``<root>/failed``."""
    trips_df, corrupt_files_df = read_parquet(
        ObjectStore.from_tables(spark, data_dir).feed("trips").files("parquet"),
        TRIPS_SCHEMA,
    )
    _report_damage(corrupt_files_df, root or new_run_folder(spark, "parquet_scan"))
    vehicle_columns = (
        col(f"vehicle.{name}").alias(f"vehicle_{name}") for name in ("kind", "seats")
    )
    return trips_df.select(
        "object_id",
        "trip_id",
        "started_at",
        "distance_km",
        "riders",
        "stops",
        *vehicle_columns,
        "toll",
    )
