"""Combines a feed's files into one table: typed, compacted, or as a change log between snapshots."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from landfall.functions import keys, times
from landfall.functions.lineage import SOURCE_FILE, with_lineage
from landfall.functions.names import column
from landfall.operators.deliveries import UPLOAD_ORDER, with_next_delivery
from landfall.sinks.tables import save
from landfall.sources.csv import (
    read_data_lines,
    read_layouts,
    column_positions,
    read_by_name,
    with_typed_cells,
)
from landfall.sources.store import ObjectStore
from landfall.workspace import checkpoint


def source_file() -> Column:
    """Return the object's file name as the lineage column, to be passed to a reader as a metadata column."""
    return keys.file_name("object_key").alias(SOURCE_FILE)


def consolidate(
    store: ObjectStore,
    schema: Mapping[str, str],
    run_time: datetime,
    *metadata_columns: str,
) -> DataFrame:
    """Read all objects with one ``schema``, adding ``object_id``, the listing's ``metadata_columns`` and lineage."""
    df = read_by_name(
        store,
        schema,
        keys.file_name("object_key").alias("_file_name"),
        *metadata_columns,
    )
    df = df.select("object_id", *metadata_columns, *map(column, schema), "_file_name")
    return with_lineage(df, col("_file_name"), run_time).drop("_file_name")


def compute_control_totals(
    df: DataFrame, amount_column: str, unit_column: str
) -> DataFrame:
    """Aggregate a consolidated table by source file name and unit: objects, rows, missing amounts and total amount."""
    per_object = df.groupBy(
        SOURCE_FILE, coalesce(unit_column, lit("")).alias(unit_column), "object_id"
    ).agg(
        count("*").alias("rows"),
        count(amount_column).alias("amounts"),
        F.sum(amount_column).alias("total"),
    )
    total = coalesce(F.sum("total"), lit(0)).cast(per_object.schema["total"].dataType)
    return per_object.groupBy(SOURCE_FILE, unit_column).agg(
        count("*").alias("object_count"),
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") - col("amounts")).alias("missing_amounts"),
        total.alias("total_amount"),
    )


def diff_snapshots(
    store: ObjectStore, key_column: str, value_column: str, value_type: str
) -> DataFrame:
    """Return the inserts, updates and deletes between each sender's consecutive full snapshots.

    Each line is emitted twice: as new for its own snapshot and as old for the next. A single aggregation then
    compares both versions of a key. If a key is duplicated within a snapshot, its last line is used.
    """
    schema = {key_column: "string", value_column: value_type}
    snapshots = read_layouts(store).where(col("row_count") > 0)
    snapshots = snapshots.select(
        *keys.LOCATION_COLUMNS,
        *UPLOAD_ORDER,
        "header_no",
        "lanes",
        column_positions(schema),
    )
    snapshots = with_next_delivery(checkpoint(snapshots))
    lines = read_data_lines(
        store, snapshots, "positions", col("next.object_id").alias("next_id")
    )
    typed_rows = with_typed_cells(
        lines.select("object_id", "next_id", "line_no", "fields", "positions"), schema
    )
    versions = typed_rows.where(column(key_column).isNotNull()).select(
        column(key_column),
        column(value_column),
        "line_no",
        posexplode(array("object_id", "next_id")).alias("age", "object_id"),
    )
    new_line_no, old_line_no = (
        when(col("age") == age, col("line_no")) for age in (0, 1)
    )
    new_value = max_by(column(value_column), new_line_no)
    old_value = max_by(column(value_column), old_line_no)
    change_kind = (
        when(F.max(old_line_no).isNull(), "insert")
        .when(F.max(new_line_no).isNull(), "delete")
        .when(~old_value.eqNullSafe(new_value), "update")
    )
    return (
        versions.where(col("object_id").isNotNull())
        .groupBy("object_id", column(key_column))
        .agg(
            change_kind.alias("change_kind"),
            old_value.alias(f"old_{value_column}"),
            new_value.alias(f"new_{value_column}"),
        )
        .where(col("change_kind").isNotNull())
    )


def compact(
    store: ObjectStore, schema: Mapping[str, str], time_column: str, path: str
) -> DataFrame:
    """Deduplicate the rows of all objects, write them as one table partitioned by ``day``, and return that table.

    Each row keeps the ``object_id`` and file name of its first delivery, plus a count of its ``deliveries``. Small
    partitions are written as one file, and large ones are split.
    """
    deduplicated = (
        read_by_name(store, schema, "modified_at", source_file())
        .groupBy(*map(column, schema))
        .agg(
            F.min(struct(*UPLOAD_ORDER, SOURCE_FILE)).alias("first"),
            count("*").alias("deliveries"),
        )
    )
    day = coalesce(times.utc_date(column(time_column)).cast("string"), lit("unknown"))
    df = deduplicated.select(
        *map(column, schema), "first.object_id", f"first.{SOURCE_FILE}", "deliveries"
    )
    return save(df.withColumn("day", day).hint("rebalance", "day"), path, ["day"])


def summarize_daily_partitions(table: DataFrame, amount_column: str) -> DataFrame:
    """Summarise a ``compact`` table per ``day``: rows kept and dropped, source objects, total amount and file count."""
    per_source = table.groupBy(
        "day", "object_id", col("_metadata.file_name").alias("file")
    ).agg(
        count("*").alias("kept"),
        F.sum("deliveries").alias("delivered"),
        F.sum(column(amount_column)).alias("amount"),
    )
    return per_source.groupBy("day").agg(
        F.sum("kept").alias("rows_kept"),
        F.sum(col("delivered") - col("kept")).alias("rows_dropped"),
        count_distinct("object_id").alias("source_objects"),
        F.sum("amount").alias(f"total_{amount_column}"),
        count_distinct("file").cast("int").alias("file_count"),
    )
