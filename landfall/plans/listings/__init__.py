"""Jobs that process the object listing and operator-submitted manifests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from landfall.functions import keys
from landfall.operators import deliveries, manifests, outputs
from landfall.sources.store import ObjectStore
from landfall.sources.tables import read_table


def key_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each object key into its file name, format and stems."""
    return read_table(spark, data_dir, "stored_objects").select(
        "object_id",
        keys.file_name("object_key").alias("file_name"),
        keys.file_format("object_key").alias("file_format"),
        keys.stem("object_key").alias("stem"),
        keys.file_stem("object_key").alias("first_stem"),
    )


def object_uri_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every manifest entry into bucket and key, and rebuild the URI that a loader reads."""
    entries = read_table(spark, data_dir, "manifest_entries").select(
        "manifest_id", "uri", *keys.split_uri("uri")
    )
    return entries.withColumn("read_uri", keys.object_uri(*keys.LOCATION_COLUMNS))


def output_path(
    spark: SparkSession, data_dir: str, output_root: str = "tmp"
) -> DataFrame:
    """Derive each CSV file's output folder from its stem and timestamp (to the second), and detect path collisions."""
    return outputs.find_folder_collisions(
        ObjectStore.from_tables(spark, data_dir).files("csv").objects, output_root
    )


def manifest_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand manifest entries, whether single files or folder prefixes, into the matching objects."""
    objects = ObjectStore.from_tables(spark, data_dir).visible().objects
    return manifests.expand_manifests(
        read_table(spark, data_dir, "manifest_entries"), objects
    )


def load_batch_plan(
    spark: SparkSession, data_dir: str, limit_bytes: int = 262_144
) -> DataFrame:
    """Group CSV files with identical headers into size-limited batches that are safe to read together."""
    return manifests.plan_batches(
        ObjectStore.from_tables(spark, data_dir).files("csv"), limit_bytes
    )


def delivery_gaps(
    spark: SparkSession, data_dir: str, today: date = date(2025, 3, 29)
) -> DataFrame:
    """Find senders that missed deliveries or stopped sending, based on each sender's delivery cadence."""
    return deliveries.find_missed_deliveries(
        ObjectStore.from_tables(spark, data_dir).visible().objects, today
    )
