"""Audits output folders named by file stem and epoch second. This module never deletes data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    struct,
    substring_index,
    when,
)

from landfall.functions import keys
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators.logs import SAVED, last_attempt
from landfall.operators.skew import skew_join
from landfall.workspace import checkpoint


def find_folder_collisions(objects: DataFrame, root: str) -> DataFrame:
    """Return each object's output folder, how many objects share it and whether a later one overwrites it.

    Assumes that objects are loaded on arrival.
    """
    loads = objects.select(
        "object_id",
        "modified_at",
        keys.timestamped_output_dir(root, "object_key", "modified_at").alias(
            "output_path"
        ),
    )
    folder_stats = loads.groupBy("output_path").agg(
        count("*").alias("sharers"),
        F.max(struct("modified_at", "object_id"))["object_id"].alias("winner"),
    )
    return skew_join(loads, folder_stats, ["output_path"]).select(
        "object_id",
        "output_path",
        "sharers",
        (col("object_id") != col("winner")).alias("is_overwritten"),
    )


def verify_outputs(attempts: DataFrame, files: DataFrame) -> DataFrame:
    """Summarize each saved attempt's output folder from the ``files`` listing; ``ok`` is true if it is non-empty."""
    name = col("name")
    is_direct_child = concat_ws("/", "output_path", name) == col("file_path")
    is_data_file = is_direct_child & name.endswith(".parquet") & keys.is_visible(name)
    folder_stats = (
        files.withColumn("name", keys.file_name("file_path"))
        .withColumn("output_path", explode(keys.enclosing_folders("file_path")))
        .groupBy("output_path")
        .agg(
            count("*").alias("file_count"),
            count_if(is_data_file).alias("data_files"),
            F.sum(when(is_data_file, col("size_bytes"))).alias("data_bytes"),
            bool_or(is_direct_child & (name == "_SUCCESS")).alias("has_marker"),
        )
    )
    saved_attempts = attempts.where(col("outcome") == SAVED).select(
        "run_id", "line_no", "output_path"
    )
    return (
        skew_join(saved_attempts, folder_stats, ["output_path"])
        .fillna(
            {"file_count": 0, "data_files": 0, "data_bytes": 0, "has_marker": False}
        )
        .withColumn("ok", col("file_count") > 0)
        .select(
            *saved_attempts.columns,
            "file_count",
            "ok",
            "data_files",
            "data_bytes",
            "has_marker",
        )
    )


def plan_cleanup(attempts: DataFrame, files: DataFrame, depth: int = 3) -> DataFrame:
    """Classify the folders at the given ``depth`` as 'current', 'superseded' or 'unlogged'.

    A folder is current if it is the output of any object's latest saved attempt. A superseded folder is safe to
    delete if ``has_successor`` is true: every object that was saved there has a non-empty current folder.
    """
    path = col("file_path")
    folder_stats = (
        files.withColumn("output_path", substring_index(path, "/", depth))
        .where(col("output_path") != path)
        .groupBy("output_path")
        .agg(count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    non_empty_folders = files.select(
        explode(keys.enclosing_folders(path)).alias("current_path")
    ).distinct()

    saved_attempts = attempts.where(col("outcome") == SAVED)
    saved_attempts = checkpoint(
        saved_attempts.select(
            *LOCATION_COLUMNS, "started_at", "run_id", "line_no", "output_path"
        )
    )
    current_paths = saved_attempts.groupBy(*LOCATION_COLUMNS).agg(
        last_attempt("output_path")["output_path"].alias("current_path")
    )
    current_paths = skew_join(
        current_paths,
        non_empty_folders.withColumn("is_filled", lit(True)),
        ["current_path"],
    )
    logged_folders = (
        skew_join(saved_attempts, current_paths, LOCATION_COLUMNS)
        .groupBy("output_path")
        .agg(
            bool_or(col("output_path") == col("current_path")).alias("is_current"),
            bool_and(col("is_filled").isNotNull()).alias("is_replaced"),
        )
    )
    is_current = col("is_current")
    return folder_stats.join(logged_folders, "output_path", "left").select(
        "output_path",
        when(is_current, "current")
        .when(~is_current, "superseded")
        .otherwise("unlogged")
        .alias("verdict"),
        (~is_current & col("is_replaced")).eqNullSafe(True).alias("has_successor"),
        "file_count",
        "total_bytes",
    )
