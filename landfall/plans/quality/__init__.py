"""Data quality jobs that check source files before or alongside ingestion."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import duplicates, families, profiles, schemas
from landfall.sources.store import ObjectStore
from landfall.sources.tables import read_table


def _load_csv_store(spark: SparkSession, data_dir: str) -> ObjectStore:
    return ObjectStore.from_tables(spark, data_dir).files("csv")


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each CSV file's header against the expected schema for its feed."""
    return schemas.check_headers(
        _load_csv_store(spark, data_dir), read_table(spark, data_dir, "feed_columns")
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, removed, retyped or reordered columns between a sender's consecutive deliveries."""
    return schemas.detect_schema_drift(_load_csv_store(spark, data_dir))


def schema_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge file schemas into one schema per feed and report type conflicts."""
    return schemas.unify_schemas(_load_csv_store(spark, data_dir))


def schema_families(
    spark: SparkSession, data_dir: str, overlap: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Cluster CSV files by header similarity to find related schemas that could share a target table."""
    return families.cluster_headers(_load_csv_store(spark, data_dir), overlap)


def csv_damage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for malformed lines that a default CSV read silently pads, truncates or corrupts."""
    return profiles.audit_malformed_lines(_load_csv_store(spark, data_dir))


def inference_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that lose leading zeros, precision or time zones when cast to their inferred type."""
    return profiles.find_inference_losses(_load_csv_store(spark, data_dir))


def content_sniff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's actual format and delimiter, and flag files whose extension selects the wrong reader."""
    return profiles.detect_content_kind(
        ObjectStore.from_tables(spark, data_dir).visible()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column profiles per feed: null and distinct counts, and the longest and most frequent values."""
    return profiles.compute_exact_profile(_load_csv_store(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost column profiles per feed using approximate distinct counts and medians."""
    return profiles.compute_approx_profile(_load_csv_store(spark, data_dir))


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate CSV files that were re-uploaded under a different name and would be loaded twice."""
    return duplicates.find_duplicate_objects(_load_csv_store(spark, data_dir))


def resend_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group deliveries linked by overlapping rows. Each group must be deduplicated or reloaded together."""
    return duplicates.group_overlapping_objects(_load_csv_store(spark, data_dir))
