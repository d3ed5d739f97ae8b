"""An object store backed by files on S3, GCS, HDFS or a mounted file system.

Tasks look up files from a table of buckets and keys, so a listener never lists a bucket, and a missing or corrupt
file does not affect the others. Text files are then read with Spark's built-in file source.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    least,
    lit,
    pmod,
    substr,
    when,
)

from landfall.functions import csv, keys
from landfall.functions.content import (
    BINARY_MAGIC_PATTERN,
    PARQUET_MAGIC,
    detect_binary_format,
)
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.session import pickle_module_by_value
from landfall.sources.archives import CHECKED_CODECS, damage_in
from landfall.sources.lines import MAX_LANES
from landfall.sources.store import ObjectStore, folder_prefix
from landfall.sources.tables import stream_reader
from landfall.sources.text_files import file_id, read_text_files
from landfall.storage import Storage
from landfall.tasks import map_files, repartition_for_work
from landfall.workspace import (
    checkpoint_and_measure,
    escape_glob,
    qualify_path,
    new_run_folder,
)

pickle_module_by_value(__name__)

# Approximate number of bytes of a Parquet file to decode per task.
LANE_BYTES = 128 << 20
# Approximate maximum number of files per chunk. Only one chunk's paths are held in the planning process at a time.
PORTION_FILES = 100_000
_LISTING_SCHEMA = (
    "bucket_name string, object_key string, size_bytes bigint, modified_at timestamp"
)
# Prevent path traversal: an empty segment, '.' or '..' would resolve to another file, possibly outside the store.
_UNSAFE_SEGMENT_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)"


def is_path_safe_address() -> Column:
    """Check whether the row's bucket and key are safe to use directly as a file path."""
    return (
        keys.has_bucket_and_key()
        & ~col("bucket_name").contains("/")
        & ~concat_ws("/", *LOCATION_COLUMNS).rlike(_UNSAFE_SEGMENT_PATTERN)
    )


def _list_folder(storage: Storage, folder: dict) -> Iterator[dict]:
    for entry in storage.entries(folder["uri"]):
        key = folder["object_key"] + entry.base_name + ("" if entry.is_file else "/")
        yield {
            **folder,
            "object_key": key,
            "size_bytes": entry.size,
            "modified_at": entry.mtime,
        }


def _probe_file(storage: Storage, file: dict) -> Iterator[dict]:
    """Add the file's size, modification time and, for binary formats, its first and last four bytes as ``edges``."""
    uri = file["source_uri"]
    try:
        info = storage.info(uri)
        if not info.is_file:
            return
        file.update(size_bytes=info.size, modified_at=info.mtime)
        with storage.open(uri) as stream:
            if (extension := uri.rpartition(".")[2]) in CHECKED_CODECS:
                file["error"] = damage_in(stream, extension)
            else:
                header = stream.read(16)
                _ = stream.seek(-4, io.SEEK_END)
                footer = stream.read(4)
                if (
                    BINARY_MAGIC_PATTERN.match(header)
                    or header[:4] == footer == PARQUET_MAGIC
                    or extension.lower() == "parquet"
                ):
                    file["edges"] = header[:4] + footer
    except (OSError, pa.ArrowException) as error:
        file["error"] = str(error)
    yield file


class FileStore:
    """A store that maps the object ``(bucket, key)`` to the file ``<base>/<bucket>/<key>``.

    ``base`` is a folder with one subfolder per bucket, or a bare scheme such as ``s3a://``.
    """

    def __init__(self, spark: SparkSession, base: str) -> None:
        self.spark = spark
        self.base = (
            base
            if base.endswith("://")
            else qualify_path(spark, base).rstrip("/") + "/"
        )

    def listing(self, buckets: Sequence[str], folder: str = "") -> DataFrame:
        """List the location, ``size_bytes`` and ``modified_at`` of all files in ``buckets``, optionally under ``folder``.

        Tasks list the folders breadth-first. The result is written to Parquet so that Spark has size statistics;
        otherwise it would estimate the listing to be as small as the list of buckets and broadcast it.
        """
        is_folder = col("object_key").endswith("/")
        folders = self._addresses(
            [(bucket, folder_prefix(folder)) for bucket in set(buckets)]
        )
        files_by_depth = []
        while True:
            entries = map_files(
                repartition_for_work(folders.withColumn("uri", self._uri()), "uri"),
                _list_folder,
                _LISTING_SCHEMA,
            )
            entries, metrics = checkpoint_and_measure(
                entries, folders=count_if(is_folder)
            )
            files_by_depth.append(entries.where(~is_folder))
            if not metrics["folders"]:
                break
            folders = entries.where(is_folder)
        path = new_run_folder(self.spark, "listing")
        reduce(DataFrame.union, files_by_depth).write.parquet(path)
        return self.spark.read.schema(_LISTING_SCHEMA).parquet(escape_glob(path))

    def arrivals(self, bucket: str, folder: str = "") -> DataFrame:
        """Stream listing rows for files as they arrive in a bucket, optionally under ``folder``.

        Spark lists the folder on every micro-batch and skips empty and hidden files. This is suitable for a landing
        zone; for a large bucket, use notifications or ``listing``.
        """
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        reader = (
            stream_reader(self.spark, schema)
            .format("binaryFile")
            .option("recursiveFileLookup", True)
        )
        bucket_uri = qualify_path(self.spark, f"{self.base}{bucket}/").rstrip("/") + "/"
        return reader.load(escape_glob(bucket_uri + folder_prefix(folder))).select(
            lit(bucket).alias("bucket_name"),
            substr("path", lit(len(bucket_uri) + 1)).alias("object_key"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("modified_at"),
        )

    def fetch(self, requested_df: DataFrame) -> ObjectStore:
        """Fetch the visible objects in ``requested_df`` (one row per bucket and key), preserving its columns.

        Compressed text is treated as text, and a backslash escapes a quote, as in Spark's CSV source. An object's ID
        depends only on its location. Text file paths are collected into this process because Spark's readers
        take them as arguments, so use ``fetch_in_portions`` for a very large listing.
        """
        files, metrics = self._probed(requested_df)
        return self._opened(files, metrics["bytes"] or 0)

    def fetch_in_portions(self, requested_df: DataFrame) -> Iterator[ObjectStore]:
        """Yield the same objects as ``fetch``, split by ID into chunks of up to roughly ``PORTION_FILES`` files."""
        files, metrics = self._probed(requested_df)
        chunk_count = metrics["files"] // PORTION_FILES + 1
        for chunk_index in range(chunk_count):
            chunk_files = files.where(
                pmod("object_id", lit(chunk_count)) == chunk_index
            )
            yield self._opened(chunk_files, (metrics["bytes"] or 0) / chunk_count)

    def fetch_to_reread(self, requested_df: DataFrame) -> ObjectStore:
        """Delegate to ``fetch``. The lines need not be materialized, since each pass opens only the requested files."""
        return self.fetch(requested_df)

    def fetch_one(self, bucket: str, key: str) -> ObjectStore:
        """Fetch the object with this bucket and key, if it exists and is visible."""
        return self.fetch(self._addresses([(bucket, key)]))

    def _opened(self, files: DataFrame, listed_bytes: float) -> ObjectStore:
        is_readable = col("error").isNull()
        is_blob = col("edges").isNotNull()
        file_sizes = files.where(
            is_readable & ~is_blob & (col("size_bytes") > 0)
        ).select("source_uri", "size_bytes")
        text_scan = read_text_files(
            self.spark, dict(zip(*file_sizes.toArrow().to_pydict().values()))
        )
        errors = (
            files.where(~is_readable)
            .select("object_id", "error")
            .union(text_scan.others)
        )

        objects = files.drop("edges", "error")
        lane_count = least(floor(col("size_bytes") / LANE_BYTES) + 1, lit(MAX_LANES))
        blobs = files.where(is_blob).select(
            "object_id",
            lit(None).cast("binary").alias("raw_bytes"),
            detect_binary_format("edges").alias("binary_kind"),
            col("source_uri").alias("uri"),
            lane_count.alias("lane_count"),
        )
        return ObjectStore(
            objects=objects.join(errors, "object_id", "left_anti"),
            lines=text_scan.lines,
            blobs=blobs,
            listed_bytes=listed_bytes,
            unreadable=objects.join(errors, "object_id").select(
                *LOCATION_COLUMNS, "error"
            ),
            split_fields=csv.split_escaped_fields,
            scanned_lanes=text_scan.scanned_lanes,
            scanned_tallies=text_scan.scanned_tallies,
        )

    def _uri(self) -> Column:
        return concat(lit(self.base), "bucket_name", lit("/"), "object_key")

    def _addresses(self, locations: list[tuple[str, str]]) -> DataFrame:
        rows = [dict(zip(LOCATION_COLUMNS, location)) for location in locations]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(
                rows, pa.schema(dict.fromkeys(LOCATION_COLUMNS, "string"))
            )
        )

    def _probed(self, requested_df: DataFrame) -> tuple[DataFrame, dict]:
        """Return the requested files that exist, with ``object_id`` and ``source_uri``, plus their count and total size."""
        files = requested_df.drop("object_id", "size_bytes", "modified_at")
        files = files.where(is_path_safe_address() & keys.is_visible("object_key"))
        files = repartition_for_work(
            files.withColumn("source_uri", self._uri()), "source_uri"
        )
        schema = f"{files.schema.toDDL()}, size_bytes bigint, modified_at timestamp, edges binary, error string"
        has_format_mismatch = col("edges").isNotNull() & keys.file_format(
            "object_key"
        ).isin("csv", "json")
        files = map_files(files, _probe_file, schema).withColumns(
            {
                "object_id": file_id("source_uri"),
                "error": coalesce(
                    "error", when(has_format_mismatch, "not a text object")
                ),
            }
        )
        return checkpoint_and_measure(
            files, files=count("*"), bytes=F.sum("size_bytes")
        )
