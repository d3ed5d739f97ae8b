"""File format detection based on an object's content rather than its name."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    element_at,
    endswith,
    lit,
    octet_length,
    replace,
    startswith,
    when,
)

GZIP_MAGIC = b"\x1f\x8b"
PARQUET_MAGIC = b"PAR1"
# The magic numbers of gzip, bzip2, zip, Zstandard, xz, PNG and JPEG.
BINARY_MAGIC_PATTERN = re.compile(
    rb"\x1f\x8b|BZh[1-9]1AY&SY|PK\x03\x04|\x28\xb5\x2f\xfd|\xfd7zXZ\x00|\x89PNG|\xff\xd8\xff"
)
# Field delimiters by name, in tie-breaking order.
DELIMITERS = {"comma": ",", "semicolon": ";", "tab": "\t", "pipe": "|"}


def detect_binary_format(content: Column | str) -> Column:
    """Classify content as 'gzip', 'parquet' or 'binary' from its leading and trailing magic bytes."""
    return (
        when(startswith(content, lit(GZIP_MAGIC)), "gzip")
        .when(
            startswith(content, lit(PARQUET_MAGIC))
            & endswith(content, lit(PARQUET_MAGIC)),
            "parquet",
        )
        .otherwise("binary")
    )


def detect_text_format(first_line: Column) -> Column:
    """Detect a text file's format from its first line.

    Returns 'empty' if the line is null, 'json' if it starts with '{', and otherwise the name of the most
    frequent delimiter, or 'plain' if there is none.
    """
    stripped_lengths = array(
        *(
            octet_length(replace(first_line, lit(delimiter)))
            for delimiter in DELIMITERS.values()
        )
    )
    min_length = array_min(stripped_lengths)
    return (
        when(first_line.isNull(), "empty")
        .when(first_line.startswith("{"), "json")
        .when(min_length == octet_length(first_line), "plain")
        .otherwise(
            element_at(
                lit(list(DELIMITERS)),
                array_position(stripped_lengths, min_length).cast("int"),
            )
        )
    )
