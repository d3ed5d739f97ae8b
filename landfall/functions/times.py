"""Time arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    format_string,
    lit,
    pmod,
    unix_micros,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding toward negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def time_slot_index(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the number of whole intervals between the epoch and ``timestamp``."""
    return floor_div(unix_micros(timestamp), to_micros(interval))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(time_slot_index(timestamp, DAY).cast("int"))


def format_iso_millis(timestamp: Column | str) -> Column:
    """An instant written like 2025-03-04T05:06:07.089Z, cut to milliseconds."""
    units = (
        (HOUR, 24),
        (MINUTE, 60),
        (timedelta(seconds=1), 60),
        (timedelta(milliseconds=1), 1000),
    )
    time_parts = (
        pmod(time_slot_index(timestamp, unit), lit(modulus)) for unit, modulus in units
    )
    return format_string(
        "%sT%02d:%02d:%02d.%03dZ", utc_date(timestamp).cast("string"), *time_parts
    )


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded toward negative infinity."""
    return floor_div(unix_micros(end) - unix_micros(start), 1000)
