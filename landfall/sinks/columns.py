"""Build an object's typed Arrow columns within a Spark task, using its inferred schema."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.json import ParseOptions, ReadOptions, read_json

from landfall.functions.lineage import PROCESSING_TIMESTAMP, SOURCE_FILE
from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

CORRUPT_RECORD = "_corrupt_record"
# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
_UTC_TIMESTAMP = pa.timestamp("us", "UTC")
_SCALAR_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": _UTC_TIMESTAMP,
    "boolean": pa.bool_(),
    "string": pa.string(),
}
_SCALAR_NAMES = {arrow_type: name for name, arrow_type in _SCALAR_TYPES.items()}

BatchBuilder = Callable[[pa.Array], pa.RecordBatch]


def type_name(arrow_type: pa.DataType) -> str:
    """Return the Spark SQL name for types the loaders can infer, falling back to the Arrow name for others."""
    if pa.types.is_struct(arrow_type):
        return (
            "struct<"
            + ",".join(f"{field.name}:{type_name(field.type)}" for field in arrow_type)
            + ">"
        )
    if pa.types.is_list(arrow_type):
        return f"array<{type_name(arrow_type.value_type)}>"
    if pa.types.is_decimal(arrow_type):
        return f"decimal({arrow_type.precision},{arrow_type.scale})"
    return _SCALAR_NAMES.get(arrow_type) or str(arrow_type)


def _parse_timestamps(cells: pa.Array) -> pa.Array:
    """Parse strings as UTC timestamps, normalizing them if a direct cast fails.

    Arrow accepts at most six fractional digits and cannot parse a mix of timezone-aware and naive values.
    """
    for timestamp_type in (_UTC_TIMESTAMP, pa.timestamp("us")):
        try:
            cells[:8].cast(timestamp_type)
            return cells.cast(timestamp_type).view(_UTC_TIMESTAMP)
        except pa.ArrowInvalid:
            continue
    for pattern, replacement in (
        (r"(\.\d{6})\d+", r"\1"),
        (r"^.{10}$", r"\0T00:00:00"),
        (r"^.{19}[.\d]*$", r"\0Z"),
    ):
        cells = pc.replace_substring_regex(cells, pattern, replacement)
    return cells.cast(_UTC_TIMESTAMP)


def _cast_cells(cells: pa.Array, data_type: str) -> pa.Array:
    """Cast string cells to ``data_type``. All values must be valid for that type."""
    if data_type == "string":
        return cells
    if data_type == "timestamp":
        return _parse_timestamps(cells)
    if data_type.startswith("decimal"):
        return cells.cast(
            pa.decimal128(int(data_type.removeprefix("decimal(").removesuffix(",0)")))
        )
    if data_type in ("int", "bigint"):
        cells = pc.ascii_ltrim(cells, "+")
    return cells.cast(_SCALAR_TYPES[data_type])


def csv_builder(layout: dict) -> BatchBuilder:
    """Return a builder that parses ``SEPARATOR``-delimited lines into a record batch.

    ``layout`` provides the ``columns`` and ``types``. Short rows are padded with nulls.
    """

    def build_batch(lines: pa.BinaryArray) -> pa.RecordBatch:
        rows = pc.split_pattern(lines, SEPARATOR)
        fields = rows.flatten().cast(pa.string())
        offsets = rows.offsets.to_numpy()
        offsets = offsets - offsets[0]
        is_empty = np.append(pc.binary_length(fields).to_numpy() == 0, True)
        indices = (
            offsets[:-1]
            + np.arange(len(layout["columns"]), dtype=offsets.dtype)[:, None]
        )
        indices[indices >= offsets[1:]] = len(fields)
        cells = fields.take(pa.array(indices.ravel(), mask=is_empty[indices.ravel()]))
        num_rows = len(rows)
        typed_columns = [
            _cast_cells(cells.slice(i * num_rows, num_rows), data_type)
            for i, data_type in enumerate(layout["types"])
        ]
        return pa.RecordBatch.from_arrays(typed_columns, layout["columns"])

    return build_batch


def _build_json_arrow_type(
    schema_tree: dict[tuple, dict], path: tuple, data_type: str
) -> pa.DataType:
    child_types = schema_tree.get(path, {})
    if data_type == "array":
        return pa.list_(
            _build_json_arrow_type(
                schema_tree, (*path, None), child_types.get(None, "string")
            )
        )
    if data_type == "struct" and (child_types or not path):
        return pa.struct(
            {
                name: _build_json_arrow_type(
                    schema_tree, (*path, name), child_types[name]
                )
                for name in sorted(child_types)
            }
        )
    return _SCALAR_TYPES.get(data_type, pa.string())


def _coerce_json_value(value: Any, target_type: pa.DataType) -> Any:
    """Coerce a value to ``target_type``. Non-string values in mixed-type columns are serialized as JSON."""
    if value is None:
        return None
    if pa.types.is_struct(target_type):
        return {
            field.name: _coerce_json_value(value.get(field.name), field.type)
            for field in target_type
        }
    if pa.types.is_list(target_type):
        return [
            _coerce_json_value(element, target_type.value_type) for element in value
        ]
    if pa.types.is_string(target_type):
        text = (
            value
            if isinstance(value, str)
            else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
        )
        return text.encode(errors="replace")
    return float(str(value)) if pa.types.is_floating(target_type) else value


def _deduplicate_field_names(arrow_type: pa.DataType) -> pa.DataType:
    """Recursively apply ``deduplicate_names`` to the struct fields of a JSON column's type."""
    if pa.types.is_struct(arrow_type):
        return pa.struct(
            zip(
                deduplicate_names(arrow_type.names),
                (_deduplicate_field_names(field.type) for field in arrow_type),
            )
        )
    return (
        pa.list_(_deduplicate_field_names(arrow_type.value_type))
        if pa.types.is_list(arrow_type)
        else arrow_type
    )


def _parse_json_with_arrow(
    json_lines: pa.Array, row_type: pa.StructType
) -> list[pa.Array]:
    """Parse lines with Arrow's JSON reader, which raises on mixed-type columns and duplicate keys."""
    buffer = pc.binary_join(
        pa.ListArray.from_arrays([0, len(json_lines)], json_lines.fill_null("{}")), "\n"
    )[0].as_buffer()
    read_options = ReadOptions(use_threads=False, block_size=buffer.size + 1)
    table = read_json(
        pa.BufferReader(buffer),
        read_options,
        ParseOptions(explicit_schema=pa.schema(row_type)),
    )
    table.validate(full=True)
    return [table[name].combine_chunks() for name in row_type.names]


def _null_where(mask: np.ndarray, values: pa.Array) -> pa.Array:
    """Return ``values`` with nulls where ``mask`` is true.

    Uses ``take`` because Arrow's ``if_else`` with a null corrupts sliced binary arrays.
    """
    return values.take(pa.array(np.arange(len(values)), mask=mask))


def json_builder(paths: list[dict]) -> BatchBuilder:
    """Return a builder that parses JSON lines into the nested columns described by ``paths``.

    Corrupt input lines must be prefixed with ``SEPARATOR``.
    """
    schema_tree: dict[tuple, dict] = {}
    has_corrupt_lines = False
    for entry in paths:
        if entry["field_path"]:
            *parent, name = entry["field_path"]
            schema_tree.setdefault(tuple(parent), {})[name] = entry["data_type"]
        else:
            has_corrupt_lines = entry["data_type"] != "struct"
    row_type = _build_json_arrow_type(schema_tree, (), "struct")

    def build_column(documents: list[dict], field: pa.Field) -> pa.Array:
        values = [document.get(field.name) for document in documents]
        try:
            return pa.array(values, field.type)
        except (pa.ArrowException, OverflowError, UnicodeEncodeError):
            return pa.array(
                [_coerce_json_value(value, field.type) for value in values], field.type
            )

    def build_batch(lines: pa.BinaryArray) -> pa.RecordBatch:
        is_corrupt = pc.starts_with(lines, SEPARATOR).to_numpy(zero_copy_only=False)
        valid_lines = _null_where(is_corrupt, lines).cast(pa.string())
        corrupt_lines = pc.binary_replace_slice(
            _null_where(~is_corrupt, lines), 0, 1, b""
        ).cast(pa.string())
        try:
            columns = _parse_json_with_arrow(valid_lines, row_type)
        except pa.ArrowException:
            documents = [json.loads(line or "{}") for line in valid_lines.to_pylist()]
            columns = [build_column(documents, field) for field in row_type]
        columns = [
            values.view(_deduplicate_field_names(values.type)) for values in columns
        ]
        batch = pa.RecordBatch.from_arrays(
            [*columns, corrupt_lines], [*row_type.names, CORRUPT_RECORD]
        )
        return batch if has_corrupt_lines else batch.remove_column(len(columns))

    return build_batch


def deduplicate_names(names: list[str]) -> list[str]:
    """Append underscores until names are unique, ignoring case. Spark cannot read files with duplicate column names."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


def add_lineage(
    batch: pa.RecordBatch, source_file: str, processing_time: datetime
) -> pa.RecordBatch:
    """Add the lineage columns. Existing columns with the same names (case-insensitive) are replaced in position."""
    lineage = {
        PROCESSING_TIMESTAMP: pa.scalar(processing_time, _UTC_TIMESTAMP),
        SOURCE_FILE: pa.scalar(source_file, pa.string()),
    }
    columns = {
        name.lower(): (name, values)
        for name, values in zip(deduplicate_names(batch.schema.names), batch.columns)
    }
    columns.update(
        {name: (name, pa.repeat(value, len(batch))) for name, value in lineage.items()}
    )
    names, arrays = zip(*columns.values())
    return pa.RecordBatch.from_arrays(list(arrays), list(names))
