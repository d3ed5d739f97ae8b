"""Reads any number of CSV objects in one query plan, each with its own header and types.

A multi-path read with Spark's CSV source matches columns by position and infers one schema for all
files. This module treats headers and types as data, so the number of jobs does not depend on the number
of objects or layouts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from landfall.functions import csv, keys, types
from landfall.functions.evaluation import evaluate_once
from landfall.functions.names import column, quote_identifier
from landfall.sources.lines import (
    is_data_line,
    join_lines,
    compute_outline,
    outline_from_lane_stats,
)
from landfall.sources.store import ObjectStore


def with_column_names(objects: DataFrame, header_fields: Column) -> DataFrame:
    """Add ``header_fields``, the derived column names as ``columns``, and their lowercase forms as ``names``."""
    fields = col("header_fields")
    return (
        objects.withColumn("header_fields", coalesce(header_fields, array()))
        .withColumn("names", csv.lowercase_names(fields))
        .withColumn("names", evaluate_once(csv.find_duplicate_names(col("names"))))
        .withColumn("columns", csv.column_names(fields, col("names")))
        .withColumn("names", csv.lowercase_names("columns"))
    )


def read_outlines(store: ObjectStore) -> DataFrame:
    """Return each object's listing row with its ``feed`` and outline. ``row_count`` is 0 if it has no lines."""
    has_lanes = "lane" in store.lines.columns
    has_scanned_lanes = has_lanes and store.scanned_lanes is not None
    outlines = (
        outline_from_lane_stats(store.scanned_tallies)
        if has_scanned_lanes
        else compute_outline(store.lines, are_shuffled=has_lanes)
    )
    return store.objects.join(outlines, "object_id", "left").withColumns(
        {"feed": keys.feed("object_key"), "row_count": coalesce("row_count", lit(0))}
    )


def read_layouts(store: ObjectStore) -> DataFrame:
    """Return the ``read_outlines`` result with column names added. An object without a header has no columns."""
    return with_column_names(read_outlines(store), store.split_fields(col("header")))


def read_data_lines(
    store: ObjectStore, objects: DataFrame, *object_cols: Column | str
) -> DataFrame:
    """Return the data lines of ``objects`` (rows from ``read_outlines``) with their ``text`` and ``fields``.

    Each of ``object_cols`` is computed once per object and joined to its lines.
    """
    lines = join_lines(
        store.lines, objects.select("object_id", "header_no", "lanes", *object_cols)
    )
    return (
        lines.where(is_data_line())
        .withColumn("text", csv.strip_carriage_return(col("line_text")))
        .withColumn("fields", store.split_fields(col("text")))
    )


def column_positions(schema: Mapping[str, str]) -> Column:
    """Build a ``positions`` array with the index of each ``schema`` column in the object's ``names``."""
    return array(*(csv.find_column_index("names", lit(name)) for name in schema)).alias(
        "positions"
    )


def with_typed_cells(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Replace ``fields`` and ``positions`` with the typed columns of ``schema``, a mapping of name to type."""
    metadata_cols = [name for name in df.columns if name not in ("fields", "positions")]
    if conflicts := sorted(set(map(str.lower, schema)).intersection(metadata_cols)):
        raise ValueError(
            f"the schema cannot have columns called {', '.join(conflicts)}: they tell a row's origin"
        )
    raw_cols = (
        csv.get_field("fields", get("positions", index)).alias(name)
        for index, name in enumerate(schema)
    )
    typed_cols = {
        name: types.parse_as(column(name), data_type)
        for name, data_type in schema.items()
    }
    return df.select(*metadata_cols, *raw_cols).withColumns(typed_cols)


def schema_ddl(schema: Mapping[str, str]) -> str:
    """Return the DDL for the columns produced by reading with ``schema``."""
    return ", ".join(
        f"{quote_identifier(name)} {types.effective_type(data_type)}"
        for name, data_type in schema.items()
    )


def read_by_name(
    store: ObjectStore, schema: Mapping[str, str], *object_cols: Column | str
) -> DataFrame:
    """Return one row per data line with ``object_id``, ``line_no``, ``object_cols`` and the columns of ``schema``.

    Columns are matched by name against each object's header, ignoring case and order. Missing columns and
    values that cannot be parsed as the target type are null.
    """
    lines = read_data_lines(
        store, read_layouts(store), column_positions(schema), *object_cols
    )
    return with_typed_cells(lines.drop("header_no", "line_text", "text"), schema)


def select_by_name(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Conform a table loaded with inferred types to ``schema``, matching columns as ``read_by_name`` does."""
    source_cols = {
        name.lower(): (name, data_type) for name, data_type in reversed(df.dtypes)
    }

    def cast_column(name: str, target_type: str) -> Column:
        if name.lower() not in source_cols:
            return lit(None).cast(types.effective_type(target_type))
        source_name, source_type = source_cols[name.lower()]
        return types.convert_type(column(source_name), source_type, target_type)

    return df.select(
        *(
            cast_column(name, target_type).alias(name)
            for name, target_type in schema.items()
        )
    )


def _collect_cell_kinds(store: ObjectStore) -> DataFrame:
    """Collect ``kinds`` per object and column: each distinct type mask and digit count, with its last line number.

    A kind affects the column's type only if it occurs after the header, so types can be inferred without finding
    the headers first or shuffling any lines. A column has at most a hundred kinds.
    """
    cell = col("cell")
    mask = col("mask")
    line_text = col("line_text")
    fields = when(
        ~csv.is_blank(line_text),
        store.split_fields(csv.strip_carriage_return(line_text)),
    )
    digits = least(types.digit_count(cell), lit(types.MAX_PRECISION + 1))
    return (
        store.lines.select(
            "object_id", "line_no", posexplode(fields).alias("col_pos", "cell")
        )
        .withColumn("mask", when(cell != "", types.infer_type_mask(cell)))
        .withColumn("digits", when(types.has_type_bit(mask, types.DECIMAL), digits))
        .groupBy("object_id", "col_pos", "mask", "digits")
        .agg(F.max("line_no").alias("last_no"))
        .repartition("object_id")
        .groupBy("object_id", "col_pos")
        .agg(collect_list(struct("mask", "digits", "last_no")).alias("kinds"))
        .groupBy("object_id")
        .agg(
            sort_array(collect_list(struct("col_pos", "kinds")))["kinds"].alias("kinds")
        )
    )


def infer_layouts(store: ObjectStore) -> DataFrame:
    """Return the ``read_layouts`` result with ``fits``: each column's ``mask`` and ``digits`` for ``narrowest_type``."""

    def merge_type_stats(acc: Column, kind: Column) -> Column:
        mask = coalesce(acc["mask"].bitwiseAND(kind["mask"]), acc["mask"], kind["mask"])
        widened = struct(
            mask.alias("mask"), greatest(acc["digits"], kind["digits"]).alias("digits")
        )
        return when(kind["last_no"] > col("header_no"), widened).otherwise(acc)

    null_int = lit(None).cast("int")
    empty_stats = struct(null_int.alias("mask"), null_int.alias("digits"))

    def aggregate_type_stats(_: Column, position: Column) -> Column:
        return coalesce(
            aggregate(get("kinds", position), empty_stats, merge_type_stats),
            empty_stats,
        )

    objects = read_layouts(store).join(_collect_cell_kinds(store), "object_id", "left")
    return objects.withColumn("fits", transform("columns", aggregate_type_stats)).drop(
        "kinds"
    )


def column_types(legacy_times: bool = False) -> Column:
    """Return the inferred column types for a row from ``infer_layouts``."""
    return transform(
        "fits",
        lambda stats: types.narrowest_type(
            stats["mask"], stats["digits"], legacy_times
        ),
    )


def read_inferred(store: ObjectStore, legacy_times: bool = False) -> DataFrame:
    """Read a single-object store into a DataFrame with the object's column names and inferred types."""
    schemas = infer_layouts(store).select(
        "object_id", "header_no", "columns", column_types(legacy_times)
    )
    schema_rows = schemas.take(2)
    if len(schema_rows) != 1:
        raise ValueError(
            "objects differ in their schemas, so a table takes a store of exactly one"
        )
    object_id, header_no, names, data_types = schema_rows[0]

    lines = store.lines.where(col("object_id") == object_id).withColumn(
        "header_no", lit(header_no)
    )
    fields = store.split_fields(csv.strip_carriage_return(col("line_text")))
    fields_df = lines.where(is_data_line()).select(fields.alias("fields"))
    raw_df = fields_df.select(
        *(
            csv.get_field("fields", position).alias(f"_c{position}")
            for position in range(len(names))
        )
    )
    return raw_df.select(
        *map(types.parse_as, map(col, raw_df.columns), data_types)
    ).toDF(*names)
