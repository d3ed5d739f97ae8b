"""Strict JSON (RFC 8259) parsing into VARIANT values, which distinguish null fields from missing ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    concat,
    lit,
    schema_of_variant,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from landfall.functions.evaluation import evaluate_once
from landfall.session import configure


def with_parsed_json(df: DataFrame, text: Column | str) -> DataFrame:
    """Add a ``document`` column with the parsed ``text``, or null if it is not exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the text is
    wrapped in an array with its own hash appended as a sentinel. The text is a single complete value only
    if the sentinel is parsed as the second element.

    The parser has limits, as RFC 8259 allows: 1,000 digits in a number, just under 1,000 levels of nesting, and
    50,000 characters in a field name. Input that exceeds them is treated as invalid JSON.
    """
    configure(df.sparkSession)
    sentinel = xxhash64(text)
    parsed_array = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    document = when(
        try_variant_get("document", "$[1]", "bigint") == sentinel,
        get_value("document", "$[0]"),
    )
    return df.withColumn("document", evaluate_once(parsed_array)).withColumn(
        "document", evaluate_once(document)
    )


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the first non-whitespace character is ``bracket``. For valid JSON, this identifies the type."""
    return btrim(text, lit(" \t\r\n")).startswith(bracket)


def get_value(document: Column | str, path: str) -> Column:
    """Return the VARIANT at a path such as ``$.a.b``. JSON nulls are preserved; only a missing field is SQL null."""
    return try_variant_get(document, path, "variant")


def has_paths(document: Column | str, path: str, *other_paths: str) -> Column:
    """Check whether all the given paths exist, regardless of their values."""
    is_present = get_value(document, path).isNotNull()
    return is_present & has_paths(document, *other_paths) if other_paths else is_present


def get_type(document: Column | str, path: str) -> Column:
    """Return the Spark type name at ``path``, such as STRING, BIGINT, BOOLEAN, or VOID for a JSON null."""
    return schema_of_variant(get_value(document, path))


def get_string(document: Column | str, path: str) -> Column:
    """Return the string at ``path``, or null for any other type."""
    return when(
        get_type(document, path) == "STRING", try_variant_get(document, path, "string")
    )


def get_integer(document: Column | str, path: str) -> Column:
    """Return the 64-bit integer at ``path`` if it is written without a fraction or exponent, otherwise null."""
    return when(
        get_type(document, path) == "BIGINT", try_variant_get(document, path, "bigint")
    )


def get_number(document: Column | str, path: str) -> Column:
    """Return the number at ``path`` as a double, or null for any other type."""
    is_number = substring_index(get_type(document, path), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return when(is_number, try_variant_get(document, path, "double"))


def get_array(document: Column | str, path: str) -> Column:
    """Return the array at ``path``, or null for any other type."""
    return try_variant_get(document, path, "array<variant>")


def get_string_array(document: Column | str, path: str) -> Column:
    """Return the array at ``path``, replacing non-string elements with null."""
    return transform(
        get_array(document, path), lambda element: get_string(element, "$")
    )
