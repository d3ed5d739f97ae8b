"""Brute-force reference implementations of the parsing rules, used to verify the Spark jobs."""

from __future__ import annotations

import csv
import gzip
import io
import json
import re
import zlib
from collections import Counter
from datetime import UTC, date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

INVALID = object()
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
_MILLIS_TIMESTAMP_PATTERN = r".{10}T.{8}\.\d{3}(Z|[+-].{5})"


def file_name(key):
    return key.rpartition("/")[2]


def file_format(key):
    return file_name(key).rpartition(".")[2].lower()


def is_visible(key):
    return file_name(key)[:1] not in ("", "_", ".")


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (ValueError, TypeError):
        return INVALID


def get_at_path(value, *path):
    """Return the nested value at ``path``, or INVALID if it is missing."""
    for name in path:
        if not isinstance(value, dict) or name not in value:
            return INVALID
        value = value[name]
    return value


def get_string_at_path(value, *path):
    result = get_at_path(value, *path)
    return result if isinstance(result, str) else None


def normalize_lines(lines):
    """Strip the byte-order mark from the first line and a trailing carriage return from each line."""
    return [
        (line if n else line.removeprefix(BOM)).removesuffix("\r")
        for n, line in enumerate(lines)
    ]


def get_non_blank_lines(lines):
    return [line for line in normalize_lines(lines) if line.strip(" ")]


def fields(text):
    values, start = [], 0
    while start <= len(text):
        if text.startswith('"', start):
            end = (text + ",").find('",', start + 1)
            if end < 0:
                return [*values, text[start:]]
            values.append(text[start + 1 : end] or None)
            start = end + 2
        else:
            end = (text + ",").index(",", start)
            values.append(text[start:end] or None)
            start = end + 1
    return values


def column_names(header_fields):
    counts = Counter(field.lower() for field in header_fields if field)
    return [
        f"_c{n}" if not field else f"{field}{n}" if counts[field.lower()] > 1 else field
        for n, field in enumerate(header_fields)
    ]


def value_as(text, data_type):
    """Cast ``text`` to ``data_type``, or return None if the cast fails. Timestamps are returned as naive UTC."""

    def matches(pattern):
        return re.fullmatch(pattern, text, re.ASCII)

    if text is None or data_type == "string":
        return text
    try:
        if data_type in ("int", "bigint"):
            limit = 2**31 if data_type == "int" else 2**63
            return (
                int(text)
                if matches(r"[+-]?\d+") and -limit <= int(text) < limit
                else None
            )
        if data_type.startswith("decimal"):
            precision, scale = map(int, re.findall(r"\d+", data_type))
            has_valid_format = (
                matches(r"[+-]?\d+(\.\d+)?") and len(text.partition(".")[2]) <= scale
            )
            return (
                Decimal(text)
                if has_valid_format
                and abs(int(Decimal(text))) < 10 ** (precision - scale)
                else None
            )
        if data_type == "double":
            return float(text) if matches(r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?") else None
        if data_type == "date":
            return date.fromisoformat(text) if matches(r"\d{4}-\d\d-\d\d") else None
        if data_type == "timestamp" and matches(_TIMESTAMP_PATTERN):
            timestamp = datetime.fromisoformat(text)
            return (
                timestamp.astimezone(UTC).replace(tzinfo=None)
                if timestamp.tzinfo
                else timestamp
            )
    except ValueError:
        return None
    return (
        {"true": True, "false": False}.get(text.lower())
        if data_type == "boolean"
        else None
    )


def infer_column_type(cells, legacy_times=False):
    cells = [cell for cell in cells if cell is not None]
    max_digits = max((len(cell.lstrip("+-")) for cell in cells), default=0)
    decimal_types = [f"decimal({max_digits},0)"] if max_digits <= 38 else []
    for data_type in (
        "int",
        "bigint",
        *decimal_types,
        "double",
        "date",
        "timestamp",
        "boolean",
    ):
        if cells and all(value_as(cell, data_type) is not None for cell in cells):
            is_temporal = data_type in ("date", "timestamp")
            keep_as_string = (
                legacy_times
                and is_temporal
                and not all(
                    re.fullmatch(_MILLIS_TIMESTAMP_PATTERN, cell) for cell in cells
                )
            )
            return "string" if keep_as_string else data_type
    return "string"


def build_table(records):
    """Return column names and rows padded or truncated to match, using the first record as the header."""
    names = column_names(records[0]) if records else []
    return names, [
        (record + [None] * len(names))[: len(names)] for record in records[1:]
    ]


def parse_csv(lines):
    return build_table([fields(line) for line in get_non_blank_lines(lines)])


def parse_multiline_csv(lines):
    """Parse CSV like ``parse_csv``, but with Python's RFC 4180 reader."""
    lines = normalize_lines(lines)
    # The reader treats an embedded CR as a line terminator, so replace it with a placeholder while parsing.
    reader = csv.reader(
        io.StringIO("\n".join(lines).replace("\r", "\x01"), newline="\n")
    )
    records, start = [], 0
    for record in reader:
        if lines[start].strip(" "):
            records.append([field.replace("\x01", "\r") or None for field in record])
        start = reader.line_num
    return build_table(records)


def parse_typed_csv(lines, legacy_times=False):
    """Return the column names, inferred types and typed rows of a CSV object."""
    names, rows = parse_csv(lines)
    types = [
        infer_column_type([row[n] for row in rows], legacy_times)
        for n in range(len(names))
    ]
    return names, types, [tuple(map(value_as, row, types)) for row in rows]


def align_to_schema(table, schema):
    names, rows = table
    lowercase_names = [name.lower() for name in names]
    return [
        tuple(
            (
                value_as(row[lowercase_names.index(name)], schema[name])
                if name in lowercase_names
                else None
            )
            for name in schema
        )
        for row in rows
    ]


def read_gzip_lines(content):
    """Return the decompressed lines, or None if the content is empty, corrupt or not valid UTF-8."""
    try:
        return gzip.decompress(content).decode().split("\n") if content else None
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def read_parquet_bytes(content):
    try:
        return pq.ParquetFile(io.BytesIO(content or b"")).read()
    except (pa.ArrowException, OSError):
        return None


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component, ignoring self-loops."""
    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
