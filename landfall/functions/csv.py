"""Column expressions for parsing CSV lines, fields and headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    concat,
    get,
    left,
    length,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Matched against a line with a comma prepended. Captures the contents of a quoted field,
# the rest of the line from an unterminated quote, or an unquoted field.
_FIELD_PATTERN = r'(?s),(?:"(?=.*?"(?:,|\z)))?+((?<=").*?(?="(?:,|\z))|".*|[^,]*+)'
# Variant that supports backslash escapes. Here the capture group includes the enclosing quotes.
_ESCAPED_FIELD_PATTERN = r'(?s),("(?:[^"\\]++|\\.|"(?!,|\z))*+"|".*|[^,]*+)'
# Applied to those fields joined by newlines: match a segment of a quoted field up to its next escape or closing quote.
_OPENING_QUOTE_PATTERN = r'(?<![^\n])"(?=(?:[^"\\\n]++|\\[^\n]|"(?=[^\n]))*+")'
_QUOTED_SEGMENT_PATTERN = rf'(?:{_OPENING_QUOTE_PATTERN}|\G(?!\A))((?:[^"\\\n]++|\\[^"\\\n]|"(?=[^\n]))*+)(?:\\(["\\])|")'
_REGULAR_FIELD_PATTERN = r'(?:"[^"]*+"|[^",]*+)'


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte-order mark (BOM)."""
    return when(line.startswith(BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def is_blank(line: Column) -> Column:
    """Check whether a raw line contains only spaces and its line ending."""
    return ltrim(line).isin("", "\r")


def split_fields(text: Column) -> Column:
    """Split a CSV line into fields, returning '' for empty ones.

    A field that starts with a quote ends at the next quote followed by a comma or the end of the line.
    """
    parsed_fields = regexp_extract_all(concat(lit(","), text), lit(_FIELD_PATTERN), 1)
    return when(text.contains('"'), parsed_fields).otherwise(split(text, ","))


def split_escaped_fields(text: Column) -> Column:
    """Split like ``split_fields``, using Spark's CSV dialect: inside quotes, a backslash escapes a quote or backslash.

    Fields are joined and unquoted as one string, because a per-field lambda would disable whole-stage codegen.
    """
    joined_fields = array_join(
        regexp_extract_all(concat(lit(","), text), lit(_ESCAPED_FIELD_PATTERN), 1), "\n"
    )
    unquoted_fields = split(
        regexp_replace(joined_fields, _QUOTED_SEGMENT_PATTERN, "$1$2"), "\n"
    )
    return when(text.contains("\\"), unquoted_fields).otherwise(split_fields(text))


def get_field(fields: Column | str, index: Column | int) -> Column:
    """Return the field at ``index``, or null if it is empty or out of range."""
    return nullif(get(fields, index), lit(""))


def has_ambiguous_quoting(text: Column) -> Column:
    """Check for a backslash or a quote that does not enclose a field. CSV parsers disagree on such lines."""
    has_stray_quote = text.contains('"') & ~text.rlike(
        rf"\A{_REGULAR_FIELD_PATTERN}(?:,{_REGULAR_FIELD_PATTERN})*+\z"
    )
    return text.contains("\\") | has_stray_quote


def lowercase_names(names: Column | str) -> Column:
    """Lowercase every name in an array."""
    return transform(names, lambda name: lower(name))


def find_duplicate_names(lower_names: Column) -> Column:
    """Return the array elements that duplicate an earlier element."""
    return F.filter(
        lower_names, lambda name, index: array_position(lower_names, name) <= index
    )


def default_column_name(index: Column) -> Column:
    """Return the default name ``_c<index>`` for an unnamed column."""
    return concat(lit("_c"), index.cast("string"))


def column_names(header_fields: Column, duplicate_names: Column) -> Column:
    """Derive column names from a header. Empty fields become ``_c<index>``, and duplicates get an index suffix."""

    def resolve_name(field: Column, index: Column) -> Column:
        return (
            when(field == "", default_column_name(index))
            .when(
                array_contains(duplicate_names, lower(field)),
                concat(field, index.cast("string")),
            )
            .otherwise(field)
        )

    return transform(header_fields, resolve_name)


def find_column_index(lower_names: Column | str, name: Column) -> Column:
    """Return the index of the first column matching ``name`` (case-insensitive), or -1 if there is none."""
    return (array_position(lower_names, lower(name)) - 1).cast("int")
