"""Reads text files with Spark's built-in file sources, using the session config and any codec or line ending.

A first pass scans each file in full to detect binary content, count lines and find the header. Only the first
non-blank line of each split is stored or shuffled in that pass.

The text source copies the Hadoop configuration for each file it opens, which takes longer than reading a small file.
When there are many small uncompressed files, ``binaryFile`` reads them whole and they are split into identical lines.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    dense_rank,
    is_valid_utf8,
    left,
    length,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    shiftleft,
    split,
    url_decode,
    when,
    xxhash64,
)

from landfall.functions import csv
from landfall.sources.lines import compute_lane_stats
from landfall.workspace import checkpoint_and_measure, escape_glob

PATHS_PER_SCAN = 10_000
# With this many files or fewer, separate scans by file size are not worthwhile.
FEW_FILES = 256
# Fixed overhead of loading a file, expressed as the equivalent number of bytes of line data.
_FILE_OPEN_COST_BYTES = 32 << 10
# Target cost per task when packing small files together.
_SHARED_TASK_BYTES = 32 << 20
# Size tier boundaries. Files in a tier have similar read cost, and those below the last boundary count as small.
_SIZE_THRESHOLDS = (64 << 10, 512 << 10, 4 << 20)
# File extensions not associated with any compression codec.
_PLAIN_TEXT_EXTENSIONS = (".csv", ".json", ".jsonl", ".tsv", ".txt")
# Unless this is set, Spark launches one listing task per input path.
_DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Split paths are broadcast to attach object IDs to the lines. Above this size, a shuffle join is used instead.
MAX_BROADCAST_BYTES = 64 << 20
# Maximum fraction of control characters in a text file. None are allowed if the file contains invalid UTF-8.
MAX_CONTROL_SHARE = 0.3
_CONTROL_CHARS = r"[\x00-\x08\x0E-\x19\x1C-\x1F]"
_PRINTABLE_ASCII = r"\A[ -~]*\z"
_LEADING_BLANKS = rf"\A{csv.BYTE_ORDER_MARK}?[ \n]*"
# Only Spark can decompress these formats, so corruption is not detected until the scan.
_UNCHECKED_EXTENSIONS = (".lz4", ".snappy", ".zst", ".zstd")
_FAILED_FILE = re.compile(r"Encountered error while reading file (\S+)\. ")
# Skip checksum file lookups on the local file system, since checksum file names cannot contain a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# A split's line numbers start at its byte offset times 2**22, which avoids overlap even for compressed splits.
_LINES_PER_BYTE_BITS = 22
_SPLIT_KEYS = ["file_path", "file_block_start"]
_ROW_INDEX_MASK = (1 << 33) - 1


class TextFiles(NamedTuple):
    """Scan result: the ``lines`` of text files, and the ``object_id`` and ``error`` of rejected files in ``others``.

    See ``ObjectStore`` for ``scanned_lanes`` and ``scanned_tallies``.
    """

    lines: DataFrame
    scanned_lanes: DataFrame | None
    scanned_tallies: DataFrame
    others: DataFrame


def file_id(uri: Column | str) -> Column:
    """Hash a URI into a file ID, ignoring the scheme and any slashes that directly follow it."""
    return xxhash64(regexp_replace(uri, r"\A[^:/]+:/+", ""))


def _is_unescapable_path(path: str) -> bool:
    """Return whether a path needs glob escaping but contains a colon, which Hadoop globs do not support."""
    return escape_glob(path) != path and ":" in re.sub(r"\A[^:/]+:(//[^/]*)?", "", path)


@contextmanager
def _limit_discovery_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism, unless the session already configures it.

    Paths are listed when a scan is created, so the setting is only needed until then.
    """
    if spark.conf.get(_DISCOVERY_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_DISCOVERY_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_DISCOVERY_PARALLELISM_KEY)


def _plan_scan_groups(
    file_sizes: Mapping[str, int], num_cores: int
) -> Iterator[tuple[list[str], int | None]]:
    """Yield the paths and target task count of each scan. The count is set only for small files among many files.

    Spark assumes a 4 MB open cost per file, so it launches a task for every 32 small files. It also sorts a scan's
    files by size, so coalescing only gives balanced partitions if the files are of similar size.
    """
    paths_by_tier = defaultdict(list)
    uncoalesced_tier = len(_SIZE_THRESHOLDS)
    for path, size in file_sizes.items():
        paths_by_tier[
            (
                bisect(_SIZE_THRESHOLDS, size)
                if len(file_sizes) > FEW_FILES
                else uncoalesced_tier
            )
        ].append(path)
    task_bytes = min(
        _SHARED_TASK_BYTES,
        sum(size + _FILE_OPEN_COST_BYTES for size in file_sizes.values()) / num_cores,
    )
    for tier, paths in sorted(paths_by_tier.items(), reverse=True):
        for start in range(0, len(paths), PATHS_PER_SCAN):
            scan_paths = paths[start : start + PATHS_PER_SCAN]
            cost_bytes = sum(
                file_sizes[path] + _FILE_OPEN_COST_BYTES for path in scan_paths
            )
            yield scan_paths, (
                None if tier == uncoalesced_tier else math.ceil(cost_bytes / task_bytes)
            )


def _scan(
    spark: SparkSession, source: str, file_sizes: Mapping[str, int], *columns: Column
) -> DataFrame:
    def load_paths(
        scan_paths: list[str], use_glob: bool, num_tasks: int | None = None
    ) -> DataFrame:
        # recursiveFileLookup uses the files as listed. Without it, Spark resolves each path again for every query plan.
        reader = spark.read.format(source).options(
            **_RAW_LOCAL_FS_OPTIONS, __globPaths__=use_glob, recursiveFileLookup=True
        )
        df = reader.load(scan_paths).select(*columns)
        return df.coalesce(num_tasks) if num_tasks else df

    literal_paths = set(filter(_is_unescapable_path, file_sizes))
    globbable_sizes = {
        path: size for path, size in file_sizes.items() if path not in literal_paths
    }
    groups = list(
        _plan_scan_groups(globbable_sizes, spark.sparkContext.defaultParallelism)
    ) or [([], None)]
    with _limit_discovery_parallelism(spark):
        scans = [
            load_paths(
                list(map(escape_glob, paths)), use_glob=True, num_tasks=num_tasks
            )
            for paths, num_tasks in groups
        ]
    # Load these individually: with globbing disabled, Spark reads all of a scan's paths once per glob-like path.
    scans += [load_paths([path], use_glob=False) for path in sorted(literal_paths)]
    return reduce(DataFrame.union, scans)


def _scan_splits(spark: SparkSession, file_sizes: Mapping[str, int]) -> DataFrame:
    first_no = shiftleft("_metadata.file_block_start", _LINES_PER_BYTE_BITS)
    line_no = first_no + monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) + 1
    split_cols = (col("_metadata")[name].alias(name) for name in _SPLIT_KEYS)
    return _scan(
        spark,
        "text",
        file_sizes,
        *split_cols,
        line_no.alias("line_no"),
        col("value").alias("line_text"),
    )


def _is_binary(
    control_char_count: Column, line_bytes: Column, is_utf8: Column
) -> Column:
    return control_char_count > when(is_utf8, MAX_CONTROL_SHARE * line_bytes).otherwise(
        0
    )


def _scan_whole_files(spark: SparkSession, file_sizes: Mapping[str, int]) -> DataFrame:
    """Read small files whole into valid UTF-8 lines, with each file's ``object_id``, ``header_no`` and ``is_binary``.

    As in the text source, one BOM is stripped, and CR, LF or CRLF ends a line. A file that has since been replaced
    by a large one yields no lines, so its load fails like that of any concurrently modified file.
    """
    raw, text = col("raw"), col("text")
    file_cols = (
        col("_metadata.file_path"),
        col("length"),
        col("content").cast("string").alias("raw"),
    )
    files = (
        _scan(spark, "binaryFile", file_sizes, *file_cols)
        .where(col("length") < _SIZE_THRESHOLDS[-1])
        .withColumn("text", make_valid_utf8(raw))
        .withColumn("text", csv.strip_byte_order_mark(text))
        .withColumn(
            "text",
            when(text.contains("\r"), regexp_replace(text, r"\r\n?", "\n")).otherwise(
                text
            ),
        )
    )
    line_bytes = octet_length(replace(text, lit("\n")))
    files = files.select(
        _scanned_file_id().alias("object_id"),
        _is_binary(
            regexp_count(text, lit(_CONTROL_CHARS)), line_bytes, is_valid_utf8(raw)
        ).alias("is_binary"),
        F.size(split(regexp_extract(text, _LEADING_BLANKS, 0), "\n")).alias(
            "header_no"
        ),
        when(text.endswith("\n"), left(text, length(text) - 1))
        .when(text != "", text)
        .alias("text"),
    )
    lines = files.select(
        "*", posexplode(split(text, "\n")).alias("offset", "line_text")
    )
    return lines.withColumn("line_no", col("offset").cast("bigint") + 1).drop(
        "text", "offset"
    )


def _scanned_file_id() -> Column:
    return file_id(url_decode(replace("file_path", lit("+"), lit("%2B"))))


def _compute_split_stats(lines: DataFrame) -> DataFrame:
    text = col("line_text")
    has_special_chars = ~text.rlike(_PRINTABLE_ASCII)
    splits = compute_lane_stats(
        lines,
        _SPLIT_KEYS,
        min_by(text, "filled_no").alias("line_text"),
        F.sum(
            when(has_special_chars, regexp_count(text, lit(_CONTROL_CHARS))).otherwise(
                0
            )
        ).alias("controls"),
        F.sum(octet_length(text)).alias("bytes"),
        # collect_set makes Spark use hash aggregation. The string aggregate would otherwise force a sort of all lines.
        F.size(collect_set(when(~is_valid_utf8(text), True))).alias("not_utf8"),
    )
    file_window = Window.partitionBy("file_path")
    ordered_window = file_window.orderBy("file_block_start")
    is_utf8 = F.max("not_utf8").over(file_window) == 0
    return splits.withColumns(
        {
            "lane": dense_rank().over(ordered_window) - 1,
            "opens": col("first_no")
            == F.min("first_no").over(Window.partitionBy(*_SPLIT_KEYS)),
            "object_id": _scanned_file_id(),
            "first": F.min("first_no").over(file_window),
            "is_binary": _is_binary(
                F.sum("controls").over(file_window),
                F.sum("bytes").over(file_window),
                is_utf8,
            ),
        }
    )


def _compute_whole_file_stats(lines: DataFrame) -> DataFrame:
    """Compute statistics treating each file as a single split.

    The header is a grouping key, since aggregating strings would sort the lines.
    """
    header = when(col("line_no") == col("header_no"), col("line_text")).alias(
        "line_text"
    )
    file_stats = compute_lane_stats(lines, ["object_id", "is_binary", header])
    return file_stats.withColumns(
        {"lane": lit(0), "opens": col("first_no") == 1, "first": lit(1)}
    )


def _inspect_splits(
    split_lines: DataFrame, whole_file_lines: DataFrame | None
) -> tuple[DataFrame, int]:
    """Return checkpointed ``compute_lane_stats`` output for each split, and the estimated broadcast size in bytes.

    Rows also have the split's ``lane`` and the file's ``object_id``, ``first`` line number and ``is_binary`` flag.
    A split can have several rows; ``opens`` marks the one that covers its first line.
    """
    splits = _compute_split_stats(split_lines)
    if whole_file_lines is not None:
        splits = splits.unionByName(
            _compute_whole_file_stats(whole_file_lines), allowMissingColumns=True
        )
    row_bytes = coalesce(octet_length("file_path"), lit(0)) + 48
    splits, metrics = checkpoint_and_measure(
        splits, bytes=F.sum(when(col("opens"), row_bytes))
    )
    return splits, metrics["bytes"] or 0


def _normalize_lines(df: DataFrame, *line_no_cols: str) -> DataFrame:
    """Replace invalid UTF-8 in ``line_text`` and renumber ``line_no_cols`` so that each file's ``first`` line is 1."""
    renumbered_cols = {name: col(name) - col("first") + 1 for name in line_no_cols}
    return df.withColumns(
        {**renumbered_cols, "line_text": make_valid_utf8("line_text")}
    )


def read_text_files(spark: SparkSession, file_sizes: Mapping[str, int]) -> TextFiles:
    """Read the files in ``file_sizes``, a mapping of path to size in bytes. Paths are literal, not globs.

    Invalid UTF-8 is replaced with U+FFFD. Line numbers start at 1 and have gaps at split boundaries.
    """
    plain_files = {
        path: size
        for path, size in file_sizes.items()
        if path.lower().endswith(_PLAIN_TEXT_EXTENSIONS)
    }
    small_files = {
        path: size for path, size in plain_files.items() if size < _SIZE_THRESHOLDS[-1]
    }
    whole_file_lines = (
        _scan_whole_files(spark, small_files) if len(small_files) > FEW_FILES else None
    )
    paths = [
        path
        for path in file_sizes
        if whole_file_lines is None or path not in small_files
    ]
    corrupt_paths: list[str] = []
    while True:
        lines = _scan_splits(
            spark,
            {path: file_sizes[path] for path in paths if path not in corrupt_paths},
        )
        try:
            splits, broadcast_bytes = _inspect_splits(lines, whole_file_lines)
            break
        except (PySparkException, Py4JJavaError) as error:
            error_paths = tuple(
                "/" + unquote(uri).partition(":")[2].lstrip("/")
                for uri in _FAILED_FILE.findall(str(error))
            )
            paths_to_skip = [
                path
                for path in paths
                if path.endswith(error_paths) and path.endswith(_UNCHECKED_EXTENSIONS)
            ]
            if not set(paths_to_skip) - set(corrupt_paths):
                raise
            corrupt_paths += paths_to_skip

    rejected = splits.where("is_binary AND opens AND lane = 0").selectExpr(
        "object_id", "'not a text object' AS error"
    )
    if corrupt_paths:
        corrupt_archives = spark.createDataFrame(pa.table({"uri": corrupt_paths}))
        rejected = rejected.union(
            corrupt_archives.select(file_id("uri"), lit("damaged archive"))
        )
    text_splits = splits.where("NOT is_binary")
    can_broadcast = broadcast_bytes <= MAX_BROADCAST_BYTES
    lanes = text_splits.where("opens").select(
        *_SPLIT_KEYS, "object_id", "lane", "first"
    )
    lanes = broadcast(lanes) if can_broadcast else lanes
    lines = _normalize_lines(lines.join(lanes, _SPLIT_KEYS), "line_no").select(
        "object_id", "line_no", "line_text", "lane"
    )
    if whole_file_lines is not None:
        lines = lines.union(
            whole_file_lines.join(lanes, "object_id").select(*lines.columns)
        )
    lane_stats = _normalize_lines(text_splits, "bare_mark_no", "first_no", "filled_no")
    return TextFiles(
        lines.drop("lane"), lines if can_broadcast else None, lane_stats, rejected
    )
