"""Reads JSON Lines objects and infers the nested schema of each."""

from __future__ import annotations

from collections.abc import Iterator
from json import loads
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    coalesce,
    col,
    count,
    create_map,
    inline,
    lit,
    regexp_replace,
    try_element_at,
    when,
)

from landfall.functions import json
from landfall.session import pickle_module_by_value
from landfall.sources.lines import content_text, is_content_line, join_lines
from landfall.sources.store import ObjectStore

pickle_module_by_value(__name__)

# One bit flag per JSON value type. The bitwise OR of all flags at a path determines the path's data type.
_TYPE_FLAGS = {type(None): 0, dict: 1, list: 2, bool: 4, int: 8, float: 16, str: 32}
_TYPE_BY_FLAGS = {
    _TYPE_FLAGS[dict]: "struct",
    _TYPE_FLAGS[list]: "array",
    _TYPE_FLAGS[bool]: "boolean",
    _TYPE_FLAGS[int]: "bigint",
    _TYPE_FLAGS[float]: "double",
    _TYPE_FLAGS[int] | _TYPE_FLAGS[float]: "double",
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Matches valid JSON up to and including the next string value or number. Skips keys and integers of 19+ digits.
_NEXT_VALUE = (
    rf'\G((?:[^"0-9-]++|"{_STRING_BODY}"\s*+:|-?[0-9]{{19,}}+(?![.eE]))*+)'
    rf'(?:(?<quote>"){_STRING_BODY}"|-?[0-9]++(?:(?<point>[.eE])[-+0-9eE]++)?)'
)
# Every string becomes "11", every integer 11, and every other number 1.1 or 1e1.
_VALUE_PLACEHOLDER = "$1${quote}1${point}1${quote}"
_PATHS_DDL = "array<struct<field_path: array<string>, sort: int>>"
_PATHS_TYPE = pa.list_(
    pa.struct({"field_path": pa.list_(pa.string()), "sort": pa.int32()})
)


def read_documents(
    store: ObjectStore, outlines: DataFrame, are_shuffled: bool = False
) -> DataFrame:
    """Parse the non-blank lines of the objects in ``outlines`` into ``object_id``, ``text`` and ``document``.

    ``outlines`` comes from ``read_outlines``. ``document`` is null for corrupt lines, meaning any line that is not
    a single JSON object. Set ``are_shuffled`` if the lines are already partitioned by lane, to reuse that shuffle.
    """
    lines = join_lines(
        store.lines,
        outlines.select("object_id", "header_no", "header", "lanes"),
        are_shuffled,
    )
    # Without the coalesce, Spark pushes part of the predicate below the shuffle, which prevents exchange reuse.
    is_content = (
        coalesce(is_content_line(), lit(False)) if are_shuffled else is_content_line()
    )
    lines = lines.where(is_content).select("object_id", content_text().alias("text"))
    text = col("text")
    return json.with_parsed_json(lines, when(json.starts_with_bracket(text, "{"), text))


def _iter_field_paths(value: Any, path: tuple) -> Iterator[tuple[tuple, int]]:
    """Recursively yield the path and type flag of a value and all its nested values."""
    overflows_bigint = type(value) is int and not -(2**63) <= value < 2**63
    yield path, _TYPE_FLAGS[float if overflows_bigint else type(value)]
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_field_paths(child, (*path, name.encode(errors="replace")))
    elif isinstance(value, list):
        for element in value:
            yield from _iter_field_paths(element, (*path, None))


def _extract_skeleton_paths(skeletons: pa.Array) -> pa.Array:
    documents = (loads(text) if text else "" for text in skeletons.to_pylist())
    return pa.array(
        [list(set(_iter_field_paths(document, ()))) for document in documents],
        _PATHS_TYPE,
    )


def infer_paths(documents: DataFrame) -> DataFrame:
    """Return one row per object and ``field_path``, with its inferred ``data_type`` and ``value_count``.

    A null path segment represents array elements. The empty path is the document root, whose type is 'struct'
    unless the object has corrupt lines. Conflicting types fall back to 'string'. All lines are used, with no sampling.
    Lines that differ only in their values are deduplicated into one skeleton, which is parsed once.
    """
    skeleton = when(
        col("document").isNotNull(),
        regexp_replace("text", _NEXT_VALUE, _VALUE_PLACEHOLDER),
    )
    skeletons = documents.groupBy("object_id", skeleton.alias("skeleton")).agg(
        count("*").alias("line_count")
    )
    extract_paths_udf = arrow_udf(_extract_skeleton_paths, _PATHS_DDL)
    type_map = create_map(
        *(lit(item) for pair in _TYPE_BY_FLAGS.items() for item in pair)
    )
    return (
        skeletons.select(
            "object_id", "line_count", inline(extract_paths_udf("skeleton"))
        )
        .groupBy("object_id", "field_path")
        .agg(
            coalesce(try_element_at(type_map, bit_or("sort")), lit("string")).alias(
                "data_type"
            ),
            F.sum(when(col("sort") != 0, col("line_count")).otherwise(0)).alias(
                "value_count"
            ),
        )
    )
