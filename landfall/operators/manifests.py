"""Validates file manifests, resolves them against the store and packs objects into batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
)

from landfall.functions import keys, times
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators.readers import ExtensionDispatchReader, CsvReader
from landfall.operators.skew import running_sum, with_running_aggregates
from landfall.sources.csv import read_outlines
from landfall.sources.store import ObjectStore
from landfall.workspace import checkpoint

FOLDER_SALTS = 64
_PACKING_BLOCKS = 4096


def filter_valid_references(references: DataFrame) -> DataFrame:
    """Keep references with a bucket and key, adding their read URI and flags for which readers support their format."""
    file_format = col("file_format")
    return (
        references.where(keys.has_bucket_and_key())
        .withColumn("file_format", keys.file_format("object_key"))
        .withColumns(
            {
                "csv_allowed": CsvReader().accepts(file_format),
                "any_allowed": ExtensionDispatchReader().accepts(file_format),
                "read_uri": keys.object_uri(*LOCATION_COLUMNS),
            }
        )
    )


def parse_manifest_uris(entries: DataFrame) -> DataFrame:
    """Return each distinct manifest ``uri`` with its bucket and key."""
    return (
        entries.select("uri").dropna().distinct().select("uri", *keys.split_uri("uri"))
    )


def expand_manifests(entries: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per manifest and object it matches, by exact key or by a prefix ending in '/'.

    Each object is exploded into its own key and all parent prefixes, which turns prefix matching into an equi-join.
    A folder may hold most of the store, so folder entries are salted to avoid skew.
    """
    is_folder = col("object_key").endswith("/")
    salted_entries = (
        entries.select("manifest_id", *keys.split_uri("uri"))
        .where(keys.has_bucket_and_key())
        .groupBy("manifest_id", *LOCATION_COLUMNS)
        .count()
        .withColumn(
            "salt",
            explode(sequence(lit(0), when(is_folder, FOLDER_SALTS - 1).otherwise(0))),
        )
    )
    prefixes = transform(
        keys.enclosing_folders("object_key"), lambda folder: concat(folder, lit("/"))
    )
    salted_objects = objects.withColumn(
        "object_key", explode(array_append(prefixes, col("object_key")))
    ).withColumn(
        "salt",
        when(is_folder, pmod(F.hash("object_id"), lit(FOLDER_SALTS))).otherwise(0),
    )
    return (
        salted_objects.join(salted_entries, [*LOCATION_COLUMNS, "salt"])
        .groupBy("manifest_id", "object_id")
        .agg(
            F.sum("count").alias("entry_count"),
            bool_or(~is_folder).alias("is_listed"),
            F.max("size_bytes").alias("size_bytes"),
        )
    )


def plan_batches(store: ObjectStore, limit_bytes: int) -> DataFrame:
    """Assign each object a ``batch_id``. A batch shares one header and holds at most ``limit_bytes``, or one object.

    Objects larger than half the limit get their own batch. The rest are bucketed by cumulative size in steps of half
    the limit. This avoids sequential bin packing and uses at most twice as many batches as the sizes alone require.
    """
    size = col("size_bytes")
    is_large = size > limit_bytes // 2
    objects = read_outlines(store).select(
        "object_id",
        coalesce("header", lit("")).alias("header_line"),
        greatest(size, lit(0)).alias("size_bytes"),
        pmod(F.hash("object_id"), lit(_PACKING_BLOCKS)).alias("block"),
    )
    objects_with_offsets = with_running_aggregates(
        checkpoint(objects),
        ["header_line"],
        ["object_id"],
        col("block"),
        offset=running_sum(when(~is_large, size)),
    )
    shared_batch_id = concat_ws(
        "-", sha2("header_line", 256), times.floor_div(col("offset") * 2, limit_bytes)
    )
    batch_id = when(is_large, concat_ws("-", lit("object"), "object_id")).otherwise(
        shared_batch_id
    )
    return objects_with_offsets.select(
        "object_id", "header_line", size, batch_id.alias("batch_id")
    )
