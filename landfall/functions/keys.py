"""Column expressions for object keys and URIs. Inputs are not trimmed or decoded, except by ``form_decode``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    size,
    split,
    startswith,
    substring_index,
    transform,
    try_url_decode,
    unix_seconds,
    when,
)

LOCATION_COLUMNS = ["bucket_name", "object_key"]


def has_bucket_and_key() -> Column:
    """Check whether the row's bucket and key are both non-null and non-empty. Never returns null."""
    return coalesce((col("bucket_name") != "") & (col("object_key") != ""), lit(False))


def file_name(key: Column | str) -> Column:
    """Return the file name, which is the part of the key after the last slash."""
    return substring_index(key, "/", -1)


def folder(key: Column | str) -> Column:
    """Return the prefix before the last slash, or '' if the key has no slash."""
    return regexp_extract(key, r"(?s)\A(.*)/", 1)


def feed(key: Column | str) -> Column:
    """Return the prefix before the first slash, or '' if the key has no slash."""
    return regexp_extract(key, r"\A([^/]*+)/", 1)


def file_format(key: Column | str) -> Column:
    """Return the extension, or the whole file name if it has no dot, in lowercase."""
    return lower(substring_index(file_name(key), ".", -1))


def stem(key: Column | str) -> Column:
    """Return the file name without its last extension. Leading dots are not extension separators."""
    return regexp_replace(file_name(key), r"(?s)\A(\.*+[^.].*)\.[^.]*+\z", "$1")


def file_stem(key: Column | str) -> Column:
    """Return the file name up to its first dot."""
    return substring_index(file_name(key), ".", 1)


def is_visible(key: Column | str) -> Column:
    """Return false for non-data objects: directory markers and file names that start with '_' or '.'."""
    return file_name(key).rlike(r"\A[^_.]")


def is_file(key: Column | str, extension: str) -> Column:
    """Check whether a key refers to a visible object with the given extension, ignoring the key's case."""
    return is_visible(key) & (file_format(key) == extension)


def is_in_feed(key: Column | str, feed_name: str) -> Column:
    """Check whether a key is under a top-level prefix. This predicate can be pushed down to a Parquet scan."""
    return startswith(key, lit(f"{feed_name}/"))


def enclosing_folders(path: Column | str) -> Column:
    """Return all ancestor folders of a path, outermost first: 'a/b/c' gives ['a', 'a/b']."""
    segments = split(path, "/")
    parent_segments = F.slice(segments, 1, size(segments) - 1)
    return transform(
        parent_segments,
        lambda _, depth: array_join(F.slice(segments, 1, depth + 1), "/"),
    )


def object_uri(bucket: Column | str, key: Column | str, scheme: str = "s3a") -> Column:
    """Build the URI used to read an object."""
    return concat(lit(f"{scheme}://"), bucket, lit("/"), key)


def split_uri(uri: Column | str) -> list[Column]:
    """Split a URI into ``bucket_name`` (the third segment) and ``object_key`` (the remainder) columns.

    The scheme is not validated. Both columns are null if there are fewer than three segments.
    """
    segments = split(uri, "/", 4)
    bucket = get(segments, 2)
    key = when(bucket.isNotNull(), coalesce(get(segments, 3), lit("")))
    return [bucket.alias("bucket_name"), key.alias("object_key")]


def timestamped_output_dir(
    root: str, key: Column | str, timestamp: Column | str
) -> Column:
    """Build the output directory for a single load: ``<root>/<stem>_<whole epoch seconds>``."""
    return concat(
        lit(f"{root}/"), stem(key), lit("_"), unix_seconds(timestamp).cast("string")
    )


def form_decode(key: Column) -> Column:
    """Decode one level of URL form encoding. Returns null for an incomplete escape or invalid UTF-8."""
    # The decoder replaces invalid bytes with U+FFFD, so mask any existing U+FFFD before checking for it.
    masked_decoded = try_url_decode(regexp_replace(key, "(?i)%EF%BF%BD|\ufffd", "x"))
    is_valid = ~key.rlike("%(?![0-9A-Fa-f]{2})") & ~masked_decoded.contains("\ufffd")
    return when(is_valid, try_url_decode(key))
