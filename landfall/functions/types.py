"""Type inference and strict parsing for string columns.

Spark's built-in casts trim whitespace and accept '1d' as a number or '2025' as a date. Every conversion
here validates the format first, and returns null instead of raising.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    lower,
    octet_length,
    shiftright,
    substring,
    when,
)

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):[0-5][0-9]|18:00))"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": _NUMBER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp": rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}?)?",
    "boolean": "(?i:true|false)",
}
_DECIMAL_TYPE_PATTERN = re.compile(r"decimal\(([0-9]+), ?([0-9]+)\)")
MAX_PRECISION = 38

# One bit per type. A value's mask flags all its compatible types, and a column's mask is the AND of its values' masks.
INT, BIGINT, DECIMAL, DOUBLE, DATE, TIMESTAMP, MILLI_TIMESTAMP, BOOLEAN = (
    1 << bit for bit in range(8)
)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _get_type_pattern(data_type: str) -> str | None:
    """Return the regex for valid values of a type, or None if any string is accepted."""
    decimal_match = _DECIMAL_TYPE_PATTERN.fullmatch(data_type)
    if not decimal_match:
        return _TYPE_PATTERNS.get(data_type)
    precision, scale = map(int, decimal_match.groups())
    if not max(scale, 1) <= precision <= MAX_PRECISION:
        return None
    return _INTEGER_PATTERN + (rf"(?:\.[0-9]{{1,{scale}}})?" if scale else "")


def effective_type(data_type: str) -> str:
    """Return the type that ``parse_as`` produces for a type name."""
    return data_type if _get_type_pattern(data_type) else "string"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp string whose format is already validated, independent of the session time zone."""
    length = octet_length(text)
    text_with_offset = (
        when(length == len("yyyy-MM-dd"), concat(text, lit("T00:00:00Z")))
        .when(text.endswith("Z") | substring(text, -6, 1).isin("+", "-"), text)
        .otherwise(concat(text, lit("Z")))
    )
    return text_with_offset.try_cast("timestamp")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is not valid for that type.

    Supported types are int, bigint, decimal(p,s), double, date, timestamp and boolean. Any other name falls
    back to string. Timestamps default to UTC if they have no offset, and to midnight if they have no time.
    """
    pattern = _get_type_pattern(data_type)
    if pattern is None:
        return text
    return when(
        _matches_pattern(text, pattern),
        parse_timestamp(text) if data_type == "timestamp" else text.try_cast(data_type),
    )


def convert_type(value: Column, source_type: str, data_type: str) -> Column:
    """Convert a value from its inferred type to ``data_type`` via its string form, returning null if parsing fails."""
    if source_type == data_type:
        return value
    text = value.cast("string")
    if source_type == "double":
        text = when(
            value == value.try_cast("bigint"), value.try_cast("bigint").cast("string")
        ).otherwise(text)
    return parse_as(text, data_type)


def _integer_type_mask(text: Column) -> Column:
    wide_types = DECIMAL | DOUBLE
    length = octet_length(text)
    value = text.try_cast(f"decimal({MAX_PRECISION},0)")
    fits_int32 = shiftright(text.try_cast("bigint") + 2**31, 32) == 0
    return (
        when(length < 10, INT | BIGINT | wide_types)
        .when(
            length < 19,
            when(fits_int32, INT | BIGINT | wide_types).otherwise(BIGINT | wide_types),
        )
        .when(value.between(-(2**31), 2**31 - 1), INT | BIGINT | wide_types)
        .when(value.between(-(2**63), 2**63 - 1), BIGINT | wide_types)
        .otherwise(wide_types)
    )


def _temporal_type_mask(text: Column) -> Column:
    length = octet_length(text)
    return (
        when(
            (substring(text, 9, 2) > "28")
            & substring(text, 1, 10).try_cast("date").isNull(),
            0,
        )
        .when(length == len("yyyy-MM-dd"), DATE | TIMESTAMP)
        .when(length < len("yyyy-MM-ddTHH:mm:ss.SSSZ"), TIMESTAMP)
        .when(
            _matches_pattern(text, rf".{{10}}T.{{8}}\.[0-9]{{3}}{_UTC_OFFSET_PATTERN}"),
            TIMESTAMP | MILLI_TIMESTAMP,
        )
        .otherwise(TIMESTAMP)
    )


def infer_type_mask(text: Column) -> Column:
    """Return the bitmask of types compatible with a non-null string, or 0 if it can only be a string.

    This runs on every value, so cheap checks come first: a typical value needs at most one regex match and no cast.
    """
    is_boolean = (octet_length(text) <= len("false")) & lower(text).isin(
        "true", "false"
    )
    return (
        when(text >= "A", when(is_boolean, BOOLEAN).otherwise(0))
        .when(
            text.contains("-") & _matches_pattern(text, _TYPE_PATTERNS["timestamp"]),
            _temporal_type_mask(text),
        )
        .when(
            ~text.contains(".") & _matches_pattern(text, _INTEGER_PATTERN),
            _integer_type_mask(text),
        )
        .when(_matches_pattern(text, _NUMBER_PATTERN), DOUBLE)
        .otherwise(0)
    )


def digit_count(text: Column) -> Column:
    """Count the digits in an integer string. Relies on '+' and '-' sorting before '0' to exclude the sign."""
    return octet_length(text) - (text < "0").cast("int")


def has_type_bit(mask: Column, bit: int) -> Column:
    """Check whether a type's bit is set in ``mask``."""
    return mask.bitwiseAND(bit) != 0


def narrowest_type(
    mask: Column, max_digits: Column, legacy_times: bool = False
) -> Column:
    """Return the narrowest type name for a column's mask and maximum digit count, or 'string' if it has no values.

    With ``legacy_times``, only values like 2025-03-04T05:06:07.089Z are inferred as timestamps. Dates and all
    other timestamp formats remain strings.
    """
    type_name = (
        when(has_type_bit(mask, INT), "int")
        .when(has_type_bit(mask, BIGINT), "bigint")
        .when(
            has_type_bit(mask, DECIMAL) & (max_digits <= MAX_PRECISION),
            format_string("decimal(%d,0)", max_digits),
        )
        .when(has_type_bit(mask, DOUBLE), "double")
        .when(has_type_bit(mask, BOOLEAN), "boolean")
    )
    if legacy_times:
        return type_name.when(
            has_type_bit(mask, MILLI_TIMESTAMP), "timestamp"
        ).otherwise("string")
    return (
        type_name.when(has_type_bit(mask, DATE), "date")
        .when(has_type_bit(mask, TIMESTAMP), "timestamp")
        .otherwise("string")
    )
