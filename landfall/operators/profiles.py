"""Profiles source file contents per object, column and feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    array_remove,
    array_size,
    arrays_zip,
    bit_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    create_map,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    nullif,
    percentile_approx,
    posexplode,
    size,
    struct,
    substring,
    try_element_at,
    when,
    xxhash64,
)

from landfall.functions import csv, keys, types
from landfall.functions.content import detect_text_format
from landfall.functions.lineage import (
    LINEAGE_COLUMNS,
    column_names_with_lineage,
    with_lineage,
)
from landfall.sources.csv import read_data_lines, read_layouts, read_outlines
from landfall.sources.lines import is_content_line, is_data_line, join_lines
from landfall.sources.store import ObjectStore
from landfall.workspace import checkpoint

# The content kinds that each extension's reader supports.
EXPECTED_CONTENT = {
    "csv": ["comma", "plain", "empty"],
    "json": ["json", "empty"],
    "parquet": ["parquet"],
    "gz": ["gzip"],
}
# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The number of significant digits a double is guaranteed to preserve.
DOUBLE_DIGITS = 15
_COLUMN_KEYS = ["object_id", "col_pos"]


def _explode_cells(store: ObjectStore, objects: DataFrame) -> DataFrame:
    """Return each non-null ``cell`` in the data lines of ``objects``, with its ``object_id`` and ``col_pos``."""
    lines = read_data_lines(store, objects, size("columns").alias("width"))
    cells = lines.select(
        "object_id", "width", posexplode("fields").alias("col_pos", "cell")
    )
    return cells.where((col("col_pos") < col("width")) & (col("cell") != ""))


def _aggregate_per_column(
    objects: DataFrame, cells: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per column of ``objects``, with ``aggregates`` over its cells, or nulls if it has none."""
    columns = objects.select(
        "object_id",
        "row_count",
        posexplode(arrays_zip("columns", "header_fields")).alias("col_pos", "col"),
    ).withColumns(
        {"col_name": col("col.columns"), "header_field": col("col.header_fields")}
    )
    return columns.drop("col").join(
        cells.groupBy(*_COLUMN_KEYS).agg(*aggregates), _COLUMN_KEYS, "left"
    )


def _explode_typed_cells(store: ObjectStore, objects: DataFrame) -> DataFrame:
    """Extend ``_explode_cells`` with a compatible-type ``mask`` and the parsed ``number``, ``instant`` or ``flag``."""
    cell, mask = col("cell"), col("mask")
    return (
        _explode_cells(store, objects)
        .withColumn("mask", types.infer_type_mask(cell))
        .withColumns(
            {
                "number": when(
                    types.has_type_bit(mask, types.DOUBLE), cell.try_cast("double")
                ),
                "instant": when(
                    types.has_type_bit(mask, types.TIMESTAMP),
                    types.parse_timestamp(cell),
                ),
                "flag": when(
                    types.has_type_bit(mask, types.BOOLEAN), cell.try_cast("boolean")
                ),
            }
        )
    )


def summarize_typed_columns(store: ObjectStore) -> DataFrame:
    """Return the inferred type, value count and typed value range for each column of each object."""
    objects = checkpoint(read_layouts(store))
    mask = bit_and("mask")

    def when_all_match_type(type_bit: int, aggregate: Column) -> Column:
        return when(types.has_type_bit(mask, type_bit), aggregate)

    summary = _aggregate_per_column(
        objects,
        _explode_typed_cells(store, objects),
        types.narrowest_type(mask, F.max(types.digit_count(col("cell")))).alias(
            "data_type"
        ),
        F.count("*").alias("value_count"),
        when_all_match_type(types.DOUBLE, F.min("number")).alias("min_number"),
        when_all_match_type(types.DOUBLE, F.max("number")).alias("max_number"),
        when_all_match_type(types.TIMESTAMP, F.min("instant")).alias("min_time"),
        when_all_match_type(types.TIMESTAMP, F.max("instant")).alias("max_time"),
        when_all_match_type(types.BOOLEAN, count_if("flag")).alias("true_count"),
    )
    return summary.fillna({"data_type": "string", "value_count": 0}).drop(
        "row_count", "col_name", "header_field"
    )


def _explode_selected_cells(
    store: ObjectStore, objects: DataFrame, column_stats: DataFrame, stat_col: str
) -> DataFrame:
    """Return the non-null cells of columns with a non-null ``stat_col`` in ``column_stats``, along with that value.

    Spark uses sort-based aggregation for strings. Callers therefore compute numeric aggregates over all cells first,
    then use this second pass to fetch the few cells whose string values are needed.
    """
    selected_columns = (
        column_stats.dropna(subset=stat_col)
        .groupBy("object_id")
        .agg(collect_list(struct("col_pos", stat_col)).alias("of"))
    )
    lines = read_data_lines(
        store, objects.join(selected_columns, "object_id"), "of"
    ).select("object_id", "fields", inline("of"))
    return (
        lines.withColumn("cell", csv.get_field("fields", col("col_pos")))
        .dropna(subset="cell")
        .drop("fields")
    )


def _parse_date_prefix() -> Column:
    return substring("cell", 1, 10).try_cast("date")


def summarize_legacy_times(store: ObjectStore) -> DataFrame:
    """Infer each object's column types, parsing timestamps only if they have milliseconds and a time zone.

    ``stays_text`` flags the date and timestamp columns that remain strings; ``min_text`` is their minimum string.
    """
    objects = checkpoint(read_layouts(store))
    mask = bit_and("mask")
    is_parsed = types.has_type_bit(mask, types.MILLI_TIMESTAMP)
    stays_text = types.has_type_bit(mask, types.TIMESTAMP) & ~is_parsed
    summary = _aggregate_per_column(
        objects,
        _explode_typed_cells(store, objects),
        types.narrowest_type(
            mask, F.max(types.digit_count(col("cell"))), legacy_times=True
        ).alias("data_type"),
        stays_text.alias("stays_text"),
        when(is_parsed, F.min("instant")).alias("min_time"),
        when(is_parsed, F.max("instant")).alias("max_time"),
        when(
            stays_text, F.min(when(col("instant").isNotNull(), _parse_date_prefix()))
        ).alias("first_day"),
    )
    summary = checkpoint(summary.fillna({"data_type": "string", "stays_text": False}))
    # The minimum string falls on the earliest date, so only that date's values need a string comparison.
    candidates = _explode_selected_cells(store, objects, summary, "first_day").where(
        _parse_date_prefix() == col("first_day")
    )
    min_strings = candidates.groupBy(*_COLUMN_KEYS).agg(F.min("cell").alias("min_text"))
    return summary.join(min_strings, _COLUMN_KEYS, "left").drop(
        "row_count", "header_field", "first_day"
    )


def find_inference_losses(store: ObjectStore) -> DataFrame:
    """Return the columns that lose information when cast to their inferred type, each with an ``example``.

    ``lost_zeros`` counts numbers with leading zeros, which are usually codes. ``lost_digits`` counts other numbers
    that exceed the precision of their double column. ``lost_offsets`` counts timestamps with a non-UTC offset.
    """
    objects = checkpoint(read_layouts(store))
    cell = col("cell")
    cell_mask = col("mask")
    column_mask = bit_and("mask")
    is_number = types.has_type_bit(cell_mask, types.DOUBLE)
    potential_loss = (
        when(is_number & (cell < "1") & cell.rlike(r"\A[+-]?0[0-9]"), "lost_zeros")
        .when(
            is_number
            & cell.rlike(rf"\A[^1-9eE]*(?:[0-9]\.?){{{DOUBLE_DIGITS}}}[0.]*[1-9]"),
            "lost_digits",
        )
        .when(
            types.has_type_bit(cell_mask, types.TIMESTAMP)
            & cell.rlike(r"[+-](?!00:00)..:..\z"),
            "lost_offsets",
        )
    )
    data_type = types.narrowest_type(column_mask, F.max(types.digit_count(cell)))
    loss_conditions = {
        "lost_zeros": types.has_type_bit(column_mask, types.DOUBLE),
        "lost_digits": data_type == "double",
        "lost_offsets": types.has_type_bit(column_mask, types.TIMESTAMP),
    }
    at_risk_cells = {loss: when(col("risk") == loss, cell) for loss in loss_conditions}
    summary = _aggregate_per_column(
        objects,
        _explode_typed_cells(store, objects).withColumn("risk", potential_loss),
        data_type.alias("data_type"),
        F.count("*").alias("value_count"),
        *(
            when(loss_conditions[loss], F.count(cells)).otherwise(0).alias(loss)
            for loss, cells in at_risk_cells.items()
        ),
    )
    losses = array_compact(
        array(*(when(col(loss) > 0, loss) for loss in loss_conditions))
    )
    summary = checkpoint(summary.withColumn("losses", losses).where(size("losses") > 0))
    candidates = _explode_selected_cells(store, objects, summary, "losses").withColumn(
        "mask", types.infer_type_mask(cell)
    )
    examples = (
        candidates.where(array_contains("losses", potential_loss))
        .groupBy(*_COLUMN_KEYS)
        .agg(F.min(cell).alias("example"))
    )
    return summary.join(examples, _COLUMN_KEYS).drop(
        "row_count", "header_field", "losses"
    )


def summarize_raw_columns(store: ObjectStore) -> DataFrame:
    """Return row count, value count and first value per object column, read without a header or type inference."""
    objects = checkpoint(read_layouts(store))
    first_value = nullif("header_field", lit(""))
    return _aggregate_per_column(
        objects, _explode_cells(store, objects), F.count("*").alias("later_values")
    ).select(
        "object_id",
        csv.default_column_name(col("col_pos")).alias("col_name"),
        (col("row_count") + 1).alias("row_count"),
        (coalesce("later_values", lit(0)) + first_value.isNotNull().cast("int")).alias(
            "value_count"
        ),
        first_value.alias("first_value"),
    )


def summarize_lineage(store: ObjectStore, clock: datetime) -> DataFrame:
    """Add lineage to every data line and return each object's resulting columns, lineage values and row count."""
    objects = checkpoint(read_layouts(store).where(col("row_count") > 0))
    lines = read_data_lines(
        store, objects, keys.file_name("object_key").alias("file_name")
    )
    lineage_groups = with_lineage(lines, col("file_name"), clock).groupBy(
        "object_id", *LINEAGE_COLUMNS
    )
    return objects.select(
        "object_id", column_names_with_lineage("columns").alias("column_names")
    ).join(lineage_groups.agg(F.count("*").alias("row_count")), "object_id")


def audit_malformed_lines(store: ObjectStore) -> DataFrame:
    """Count, per object, the lines that a plain CSV read misparses, pads or truncates, and the values it drops."""
    width = col("width")
    line_text = col("line_text")
    fields = col("fields")
    objects = read_outlines(store).select(
        "object_id",
        "header_no",
        "lanes",
        array_min("lanes.lane_start").alias("first_no"),
        array_size(store.split_fields(col("header"))).alias("width"),
    )
    has_extra_fields = array_size(fields) > width
    extra_values = array_remove(F.slice(fields, width + 1, array_size(fields)), "")
    starts_with_bom = (col("line_no") == col("first_no")) & line_text.startswith(
        csv.BYTE_ORDER_MARK
    )
    audit = (
        join_lines(store.lines, objects)
        .withColumn("text", when(is_data_line(), csv.strip_carriage_return(line_text)))
        .withColumn("is_irregular", csv.has_ambiguous_quoting(col("text")))
        .withColumn(
            "fields", when(~col("is_irregular"), store.split_fields(col("text")))
        )
        .groupBy("object_id")
        .agg(
            F.count("text").alias("data_lines"),
            (F.count("*") - count_if(is_content_line())).alias("blank_lines"),
            count_if("is_irregular").alias("irregular_lines"),
            count_if(array_size(fields) < width).alias("short_lines"),
            count_if(has_extra_fields).alias("long_lines"),
            F.sum(when(has_extra_fields, array_size(extra_values))).alias(
                "lost_values"
            ),
            bool_or(starts_with_bom).alias("has_bom"),
            bool_or(line_text.endswith("\r")).alias("has_cr"),
        )
    )
    return (
        store.objects.select("object_id")
        .join(audit, "object_id", "left")
        .fillna(0)
        .fillna(False)
    )


def detect_content_kind(store: ObjectStore) -> DataFrame:
    """Detect each object's ``content_kind`` from its magic bytes or first line, and flag extension mismatches."""
    expected_kinds = create_map(
        *(lit(item) for pair in EXPECTED_CONTENT.items() for item in pair)
    )
    is_expected = array_contains(
        try_element_at(expected_kinds, "file_format"), col("content_kind")
    )
    return (
        read_outlines(store)
        .join(store.blobs.select("object_id", "binary_kind"), "object_id", "left")
        .select(
            "object_id",
            keys.file_format("object_key").alias("file_format"),
            coalesce("binary_kind", detect_text_format(col("header"))).alias(
                "content_kind"
            ),
        )
        .withColumn("is_mismatch", is_expected.eqNullSafe(False))
    )


def _explode_named_cells(store: ObjectStore) -> DataFrame:
    """Return ``feed``, lower-case ``col_name`` and ``cell`` for every cell, including nulls.

    Data lines with ambiguous quoting are skipped.
    """
    lines = read_data_lines(store, read_layouts(store), "feed", "names").where(
        ~csv.has_ambiguous_quoting(col("text"))
    )
    cells = lines.select(
        "feed", "fields", posexplode("names").alias("col_pos", "col_name")
    )
    return cells.select(
        "feed", "col_name", csv.get_field("fields", col("col_pos")).alias("cell")
    )


def compute_exact_profile(store: ObjectStore) -> DataFrame:
    """Compute cell, null and distinct counts, maximum length and most frequent value per feed and column name."""
    cell, count = col("cell"), col("count")
    most_frequent = F.min(
        when(cell.isNotNull(), struct((-count).alias("rarity"), cell))
    )
    return (
        _explode_named_cells(store)
        .groupBy("feed", "col_name", "cell")
        .count()
        .groupBy("feed", "col_name")
        .agg(
            F.sum(count).alias("cell_count"),
            F.sum(when(cell.isNull(), count).otherwise(0)).alias("null_count"),
            F.count(cell).alias("distinct_count"),
            F.max(length(cell)).alias("max_length"),
            most_frequent["cell"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )


def compute_approx_profile(store: ObjectStore) -> DataFrame:
    """Estimate the distinct count and median per feed and column name. Only sketches are shuffled, not raw values."""
    cell = col("cell")
    return (
        _explode_named_cells(store)
        .where(cell.isNotNull())
        .withColumn("number", types.parse_as(cell, "double"))
        .groupBy("feed", "col_name")
        .agg(
            F.count("*").alias("value_count"),
            F.count("number").alias("number_count"),
            hll_sketch_estimate(hll_sketch_agg(xxhash64(cell), SKETCH_BITS)).alias(
                "distinct_estimate"
            ),
            percentile_approx("number", 0.5, 1000).alias("median_estimate"),
        )
    )
