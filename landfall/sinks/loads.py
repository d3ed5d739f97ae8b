"""Writes any number of objects in one job, each to its own Parquet folder and with its own schema.

Spark's Parquet writer supports one schema per job, but every sender may use a different schema. Spark
therefore splits the fields, infers the types and routes each lane of an object to one task, which writes
the lane as a single part file through Arrow. File splits are written as they are scanned. Lines read from
a table are unordered, so they are shuffled once.

The ``write_*`` functions take a store whose objects have an ``output_path``. They are lazy and return one
write result per part; ``finalize_loads`` aggregates these into one load result per object.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline_outer,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    to_json,
    transform,
    unix_micros,
    when,
)

from landfall.functions import csv, json, keys
from landfall.sinks import parts
from landfall.sinks.columns import SEPARATOR, csv_builder, json_builder
from landfall.sources.csv import (
    column_types,
    infer_layouts,
    read_layouts,
    read_outlines,
)
from landfall.sources.json import infer_paths, read_documents
from landfall.sources.lines import (
    content_text,
    is_content_line,
    is_data_line,
    with_dense_lanes,
)
from landfall.sources.parquet import read_blobs, with_lanes
from landfall.sources.store import ObjectStore
from landfall.tasks import (
    get_join_partition_count,
    map_files,
    map_partitions,
    repartition_for_work,
)
from landfall.workspace import checkpoint, checkpoint_and_measure

# Part metadata for scanned lanes is broadcast up to this size. Above it, a shuffle join is used.
MAX_BROADCAST_BYTES = 64 << 20


def object_output_path(root: str, *identity_cols: str) -> Column:
    """Build an object's output path under ``root`` from a hash of its bucket, key and ``identity_cols``.

    Hashing prevents collisions between identical file names and path traversal outside the root. The hash prefix
    distributes the folders across subfolders, and the file stem is appended for readability.
    """
    digest = sha2(to_json(struct(*keys.LOCATION_COLUMNS, *identity_cols)), 256)
    safe_stem = substring(
        regexp_replace(keys.stem("object_key"), "[^A-Za-z0-9_]+", "-"), 1, 48
    )
    return concat(
        lit(f"{root}/"), regexp_replace(digest, "(..)(.{30}).*", "$1/$2-"), safe_stem
    )


def upload_folder_name() -> Column:
    """Build an upload's subfolder name from its modification time and size, which distinguish an object's uploads."""
    return concat_ws(
        "-", lit(parts.UPLOAD_PREFIX), unix_micros("modified_at"), "size_bytes"
    )


def _build_part_metadata(lane: Column, **extra_fields: Column) -> Column:
    """Build the metadata for writing one part, as JSON. A mostly null struct would be slow to pass to Arrow."""
    source_file = keys.file_name("object_key").alias("source_file")
    extra_cols = (value.alias(name) for name, value in extra_fields.items())
    return to_json(
        struct("object_id", "output_path", source_file, lane.alias("lane"), *extra_cols)
    ).alias("head")


def with_counted_lanes(store: ObjectStore) -> ObjectStore:
    """Assign the store's lines to lanes so that multiple ``write_*`` calls can reuse the assignment."""
    if store.scanned_lanes is not None or "lane" in store.lines.columns:
        return store
    return replace(store, lines=with_dense_lanes(store.lines))


def _partition_by_lane(store: ObjectStore) -> ObjectStore:
    """Return the store with each lane in a single partition, which adaptive query execution never splits.

    If a shuffle is needed, header detection, type inference and writing all reuse it. It uses at least as many
    partitions as a join, since the writer's join would otherwise scan and shuffle the lines again.
    """
    if store.scanned_lanes is not None:
        return replace(store, lines=store.scanned_lanes)
    lines = with_counted_lanes(store).lines
    min_partitions = get_join_partition_count(store.lines.sparkSession)
    return replace(
        store,
        lines=repartition_for_work(
            lines,
            "object_id",
            "lane",
            work_bytes=store.listed_bytes,
            at_least=min_partitions,
        ),
    )


def _lines_by_part(
    store: ObjectStore,
    objects: DataFrame,
    is_row: Column,
    *object_cols: str,
    **extra_fields: Column,
) -> DataFrame:
    """Return the ``text`` of each row in line order, with the ``object_cols`` of its object.

    Expects a store from ``_partition_by_lane``. The first line of each part has the part metadata in ``head``.
    """
    lane = coalesce("lane", lit(0))
    line_no = col("line_no")
    metadata_df = objects.select("*", inline_outer("lanes")).select(
        "object_id",
        lane.alias("lane"),
        "lane_start",
        "header_no",
        "header",
        _build_part_metadata(lane, **extra_fields),
        *object_cols,
    )
    metadata_col = when(line_no.eqNullSafe(col("lane_start")), col("head")).alias(
        "head"
    )
    text = when(is_row, content_text()).alias("text")
    join_keys = ["object_id", "lane"]
    if store.scanned_lanes is not None:
        metadata_df, metrics = checkpoint_and_measure(
            metadata_df, bytes=F.sum(octet_length(concat_ws("", "head", "header")))
        )
        if (metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES:
            empty_parts = metadata_df.where("lane_start IS NULL").select(
                "head", lit(None).cast("string"), *object_cols
            )
            return (
                store.lines.join(broadcast(metadata_df), join_keys)
                .select(metadata_col, text, *object_cols)
                .union(empty_parts)
            )
    joined_df = store.lines.join(
        metadata_df.hint("shuffle_hash"), join_keys, "right"
    ).select(*join_keys, line_no, metadata_col, text, *object_cols)
    return joined_df.sortWithinPartitions(*join_keys, "line_no").select(
        "head", "text", *object_cols
    )


def _encode_fields(store: ObjectStore, text: Column) -> Column:
    """Encode a line's fields as ``SEPARATOR``-delimited bytes. Nested values are far slower to pass to Arrow."""
    separator = lit(SEPARATOR).cast("string")
    unquoted = call_function("array_join", store.split_fields(text), separator)
    plain = F.replace(make_valid_utf8(text), lit(","), separator)
    return when(text.contains('"'), unquoted).otherwise(plain).cast("binary")


def _write_fields(
    store: ObjectStore,
    objects: DataFrame,
    is_row: Column,
    columns: Column,
    types: Column,
    processing_time: datetime,
) -> DataFrame:
    layout = struct(columns.alias("columns"), types.alias("types"))
    df = _lines_by_part(
        store, objects, is_row, layout=layout, column_count=size("columns")
    )
    df = df.select("head", _encode_fields(store, col("text")).alias("content"))
    return map_partitions(
        df,
        partial(parts.write_lines, csv_builder, processing_time),
        parts.WRITE_RESULT_SCHEMA,
    )


def write_csv(
    store: ObjectStore, processing_time: datetime, legacy_times: bool = False
) -> DataFrame:
    """Convert each CSV object to Parquet using its own header and inferred types."""
    store = _partition_by_lane(store)
    objects = infer_layouts(store)
    types = column_types(legacy_times)
    return _write_fields(
        store, objects, is_data_line(), col("columns"), types, processing_time
    )


def write_raw_csv(store: ObjectStore, processing_time: datetime) -> DataFrame:
    """Read each object as headerless CSV and write it to Parquet as string columns ``_c0``, ``_c1``, etc."""
    store = _partition_by_lane(store)
    columns = transform(
        "columns", lambda _, position: csv.default_column_name(position)
    )
    types = array_repeat(lit("string"), size("columns"))
    return _write_fields(
        store, read_layouts(store), is_content_line(), columns, types, processing_time
    )


def write_json(store: ObjectStore, processing_time: datetime) -> DataFrame:
    """Convert each JSON Lines object to Parquet using its own nested schema.

    Lines that are not JSON objects are kept in an extra column, ``_corrupt_record``. Only files that contain such
    lines are validated a second time.
    """
    store = _partition_by_lane(store)
    objects = read_outlines(store)
    field_paths = infer_paths(
        read_documents(store, objects, are_shuffled=store.scanned_lanes is None)
    )
    schemas = field_paths.groupBy("object_id").agg(
        collect_list(struct("field_path", "data_type")).alias("paths"),
        count_if(size("field_path") == 1).cast("int").alias("width"),
        bool_or((size("field_path") == 0) & (col("data_type") == "struct")).alias(
            "is_sound"
        ),
    )
    df = _lines_by_part(
        store,
        objects.join(schemas, "object_id", "left"),
        is_content_line(),
        "is_sound",
        layout=coalesce("paths", array()),
        column_count=coalesce("width", lit(0)),
    )
    text = col("text")
    all_lines_valid = col("is_sound")
    is_json_object = all_lines_valid | (
        col("document").isNotNull() & json.starts_with_bracket(text, "{")
    )
    content = when(is_json_object, text.cast("binary")).otherwise(
        concat(lit(SEPARATOR), text.cast("binary"))
    )
    df = json.with_parsed_json(df, when(~all_lines_valid, text)).select(
        "head", content.alias("content")
    )
    return map_partitions(
        df,
        partial(parts.write_lines, json_builder, processing_time),
        parts.WRITE_RESULT_SCHEMA,
    )


def write_parquet(store: ObjectStore, processing_time: datetime) -> DataFrame:
    """Read each object's bytes as a Parquet file and write it with its original schema."""
    files = with_lanes(
        store.objects.join(store.blobs.hint("merge"), "object_id", "left").fillna(
            {"lane_count": 1}
        )
    )
    files = repartition_for_work(
        files, "object_id", "lane", work_bytes=store.listed_bytes
    )
    files = files.select(
        _build_part_metadata(col("lane")), "raw_bytes", "uri", "lane", "lane_count"
    )
    return map_files(
        files,
        partial(parts.write_parquet_blob, processing_time),
        parts.WRITE_RESULT_SCHEMA,
    )


def read_completed_loads(objects: DataFrame) -> DataFrame:
    """Return the stored ``finalize_loads`` results for ``objects`` whose ``output_path`` contains a completed load."""
    folders = repartition_for_work(
        objects.select("object_id", *keys.LOCATION_COLUMNS, "output_path"), "object_id"
    )
    schema = f"{folders.schema.toDDL()}, row_count bigint, column_count int, filled_cells bigint, schema string"
    return checkpoint(map_files(folders, parts.read_summary, schema))


def finalize_loads(
    objects: DataFrame, write_results: DataFrame, keep_uploads: bool = True
) -> DataFrame:
    """Execute the writes, validate each folder against its write results, and return one load result per object.

    Each result has the object's ID and location, and either an ``error`` or the load's ``row_count``,
    ``column_count``, ``filled_cells``, ``schema`` and ``output_path``. Output storage failures raise instead.
    If ``keep_uploads`` is false, a successful load truncates the output of the object's other uploads.
    """
    totals = repartition_for_work(write_results, "object_id").groupBy("object_id")
    totals = totals.agg(
        *(F.sum(name).alias(name) for name in ("row_count", "filled_cells")),
        *(
            F.max(name).alias(name)
            for name in ("column_count", "schema", "output_path", "error")
        ),
        collect_list("part").alias("parts"),
    )
    source_cols = (
        ["source_uri", "size_bytes", "modified_at"]
        if "source_uri" in objects.columns
        else []
    )
    loads = totals.join(
        objects.select("object_id", *keys.LOCATION_COLUMNS, *source_cols), "object_id"
    )
    loads = map_files(
        loads, partial(parts.settle_folder, keep_uploads=keep_uploads), loads.schema
    )
    result_fields = (*parts.SUMMARY_FIELDS, "output_path")
    success_cols = (
        when(col("error").isNull(), col(name)).alias(name) for name in result_fields
    )
    return checkpoint(
        loads.select("object_id", *keys.LOCATION_COLUMNS, *success_cols, "error")
    )


def _with_parts(loads: DataFrame) -> DataFrame:
    return map_files(
        repartition_for_work(loads, "output_path"),
        parts.list_parts,
        f"{loads.schema.toDDL()}, part string",
    )


def copy_loads(copy_requests: DataFrame) -> None:
    """Copy the part files from each ``output_path`` to its ``copy_path``, parallelized by part file."""
    files = copy_requests.join(
        _with_parts(copy_requests.select("output_path").distinct()), "output_path"
    )
    copied_parts = map_files(
        repartition_for_work(files, "copy_path", "part"), parts.copy_part, "part string"
    )
    copied_parts.write.format("noop").mode("append").save()


def summarize_loads(loads: DataFrame, cells: bool = False) -> DataFrame:
    """Read back each ``output_path`` and compute statistics per ``object_id``.

    Returns ``row_count`` and the min and max processing time, ``first_written`` and ``last_written``. If ``cells`` is
    true, also reads all columns to compute ``filled_cells``, the non-null value count excluding lineage columns.
    """
    files = repartition_for_work(
        _with_parts(loads.select("object_id", "output_path")), "output_path", "part"
    )
    schema = "object_id bigint, row_count bigint, filled_cells bigint, first_written timestamp, last_written timestamp"
    return (
        map_files(files, partial(parts.measure_part, cells=cells), schema)
        .groupBy("object_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (("row_count", "filled_cells") if cells else ("row_count",))
            ),
            F.min("first_written").alias("first_written"),
            F.max("last_written").alias("last_written"),
        )
    )


def read_loads(loads: DataFrame, schema: str) -> DataFrame:
    """Read every ``output_path`` with a single DDL ``schema``, tagging each row with its ``object_id``."""
    files = _with_parts(loads.select("object_id", "output_path"))
    blobs = files.withColumns(
        {"uri": concat_ws("/", "output_path", "part"), "lane_count": lit(1)}
    )
    df, errors_df = read_blobs(blobs, schema)
    if failure := errors_df.first():
        raise OSError(
            f"the load of object {failure.object_id} cannot be read: {failure.error}"
        )
    return df
