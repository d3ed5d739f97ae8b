"""Schema inference, drift detection and header validation for delivered files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    arrays_overlap,
    arrays_zip,
    bit_and,
    col,
    collect_set,
    explode,
    get,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from landfall.functions import csv, types
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators.deliveries import UPLOAD_ORDER, with_previous_delivery
from landfall.operators.skew import skew_join
from landfall.sources.csv import (
    column_types,
    infer_layouts,
    read_layouts,
    read_outlines,
)
from landfall.sources.json import infer_paths, read_documents
from landfall.sources.store import ObjectStore
from landfall.workspace import checkpoint


def infer_csv_schemas(store: ObjectStore) -> DataFrame:
    """Return one row per column of each object, with its position, name and inferred type."""
    exploded_column = posexplode(arrays_zip("columns", "fits")).alias("col_pos", "col")
    columns = infer_layouts(store).select("object_id", exploded_column)
    return columns.select(
        "object_id",
        "col_pos",
        col("col.columns").alias("col_name"),
        types.narrowest_type(col("col.fits.mask"), col("col.fits.digits")).alias(
            "data_type"
        ),
    )


def infer_json_schemas(store: ObjectStore) -> DataFrame:
    """Return one row per object and field path. Nested fields are reported only if all their ancestors are structs."""
    path = col("field_path")
    paths = infer_paths(read_documents(store, read_outlines(store)))
    paths = checkpoint(paths.where((size(path) > 0) & (array_compact(path) == path)))
    leaves = paths.where(col("data_type") != "struct").select(
        "object_id", path.alias("above")
    )
    ancestors = transform(path, lambda _, depth: F.slice(path, 1, depth))
    leaf_descendants = paths.withColumn("above", explode(ancestors)).join(
        leaves, ["object_id", "above"], "left_semi"
    )
    return paths.join(leaf_descendants, ["object_id", "field_path"], "left_anti")


def group_declared_columns(feed_columns: DataFrame) -> DataFrame:
    """Return one row per feed, with its ``declared`` columns sorted by position."""
    column = struct("col_pos", "col_name", "col_type", "is_required")
    return feed_columns.groupBy("feed").agg(
        sort_array(collect_set(column)).alias("declared")
    )


def check_headers(store: ObjectStore, feed_columns: DataFrame) -> DataFrame:
    """Validate the header of each object in a declared feed against the feed's schema, ignoring case.

    ``verdict`` is the first that applies: 'unusable' (a required column is missing), 'incomplete', 'extended',
    'reordered', 'match'.
    """
    feed_schemas = group_declared_columns(feed_columns).select(
        "feed",
        csv.lowercase_names("declared.col_name").alias("expected"),
        csv.lowercase_names(
            F.filter("declared", lambda column: column["is_required"])["col_name"]
        ).alias("required"),
    )

    def subtract(left: str, right: str) -> Column:
        return F.filter(left, lambda name: ~array_contains(right, name))

    status = (
        when(arrays_overlap("missing_columns", "required"), "unusable")
        .when(size("missing_columns") > 0, "incomplete")
        .when(size("extra_columns") > 0, "extended")
        .when(col("names") != col("expected"), "reordered")
        .otherwise("match")
    )
    return (
        skew_join(read_layouts(store), feed_schemas, ["feed"], "inner")
        .withColumns(
            {
                "missing_columns": subtract("expected", "names"),
                "extra_columns": subtract("names", "expected"),
            }
        )
        .select(
            "object_id",
            "feed",
            status.alias("verdict"),
            "missing_columns",
            "extra_columns",
        )
    )


def detect_schema_drift(store: ObjectStore) -> DataFrame:
    """Return the columns 'added', 'removed', 'retyped' or 'moved' since the sender's previous non-empty file."""
    objects = infer_layouts(store).where(col("row_count") > 0)
    objects = checkpoint(
        objects.select(
            *LOCATION_COLUMNS, *UPLOAD_ORDER, "names", column_types().alias("types")
        )
    )
    old_pos = col("old_pos")
    new_pos = col("new_pos")
    change_kind = (
        when(old_pos.isNull(), "added")
        .when(new_pos.isNull(), "removed")
        .when(col("old_type") != col("new_type"), "retyped")
        .when(old_pos != new_pos, "moved")
    )

    def find_position(names_col: str) -> Column:
        return nullif(csv.find_column_index(names_col, col("col_name")), lit(-1))

    return (
        with_previous_delivery(objects, "names", "types")
        .withColumn("col_name", explode(array_union("names", "previous.names")))
        .withColumns(
            {
                "old_pos": find_position("previous.names"),
                "new_pos": find_position("names"),
            }
        )
        .withColumns(
            {
                "old_type": get("previous.types", old_pos),
                "new_type": get("types", new_pos),
            }
        )
        .withColumns(
            {"previous_id": col("previous.object_id"), "change_kind": change_kind}
        )
        .where(col("change_kind").isNotNull())
        .select(
            "object_id",
            "col_name",
            "previous_id",
            "change_kind",
            "old_type",
            "new_type",
            "old_pos",
            "new_pos",
        )
    )


def unify_schemas(store: ObjectStore) -> DataFrame:
    """Return the narrowest common type per feed and column name, and the types inferred for individual files."""
    objects = checkpoint(
        infer_layouts(store)
        .where(col("header").isNotNull())
        .select("feed", "names", "fits")
    )
    mask = col("fit.mask")
    digits = col("fit.digits")
    columns = (
        objects.withColumn("col_name", explode(array_distinct("names")))
        .withColumn("fit", get("fits", csv.find_column_index("names", col("col_name"))))
        .groupBy("feed", "col_name", mask.alias("mask"), digits.alias("digits"))
        .count()
    )
    mask, digits = col("mask"), col("digits")
    unified = columns.groupBy("feed", "col_name").agg(
        types.narrowest_type(bit_and(mask), F.max(digits)).alias("unified_type"),
        sort_array(
            collect_set(when(mask.isNotNull(), types.narrowest_type(mask, digits)))
        ).alias("seen_types"),
        F.sum("count").alias("object_count"),
    )
    return (
        skew_join(unified, objects.groupBy("feed").count(), ["feed"])
        .withColumn("in_all_objects", col("object_count") == col("count"))
        .drop("count")
    )
