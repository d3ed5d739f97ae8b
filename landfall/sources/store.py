"""Models an object store as three tables: the object listing, text lines and binary blobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit

from landfall.functions import csv, keys
from landfall.functions.content import detect_binary_format
from landfall.sources.tables import read_table
from landfall.workspace import checkpoint, checkpoint_and_measure, estimate_size_bytes

MAX_BROADCAST_IDS = 4_000_000
# A checkpoint costs one write and three reads but saves two scans, so it helps up to this fraction of the table size.
MAX_COPIED_SHARE = 0.5


class Store(Protocol):
    """Source of objects for the loaders: a table-backed ``ObjectStore`` or a file-backed ``FileStore``."""

    def listing(self, buckets: Sequence[str], folder: str = "") -> DataFrame:
        """List location, ``size_bytes`` and ``modified_at`` of objects in ``buckets``, optionally under ``folder``."""

    def fetch(self, requested: DataFrame) -> ObjectStore:
        """Return the visible objects in ``requested``, keeping its columns. Expects one row per location."""

    def fetch_in_portions(self, requested: DataFrame) -> Iterator[ObjectStore]:
        """Yield the result of ``fetch`` in one or more batches, each small enough for a single query plan."""

    def fetch_to_reread(self, requested: DataFrame) -> ObjectStore:
        """Like ``fetch``, but for readers that scan the lines multiple times."""

    def fetch_one(self, bucket: str, key: str) -> ObjectStore:
        """Return a store containing the visible object at this bucket and key, if any."""


@dataclass(frozen=True)
class ObjectStore:
    """A table-backed store. Readers ignore the lines and blobs of any object not listed in ``objects``.

    Each row of ``blobs`` has a ``binary_kind``, either inline ``raw_bytes`` or a ``uri``, and a ``lane_count``,
    the number of tasks that can read it in parallel. A fetched store records its total size in ``listed_bytes``,
    and may list the location and ``error`` of failed files in ``unreadable``. ``split_fields`` sets the CSV dialect.
    ``scanned_lanes`` holds the lines with a ``lane`` column, if each lane is produced in full and in order by one task.
    ``scanned_tallies`` then holds the lane statistics from the first scan, so finding the headers needs no rescan.
    """

    objects: DataFrame
    lines: DataFrame
    blobs: DataFrame
    listed_bytes: float = 0
    unreadable: DataFrame | None = None
    split_fields: Callable[[Column], Column] = csv.split_fields
    scanned_lanes: DataFrame | None = None
    scanned_tallies: DataFrame | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> ObjectStore:
        """Create a store from the tables in ``data_dir``."""
        table_names = ("stored_objects", "object_lines", "object_blobs")
        objects, lines, blobs = (
            read_table(spark, data_dir, name) for name in table_names
        )
        blob_cols = {
            "binary_kind": detect_binary_format("raw_bytes"),
            "uri": lit(None).cast("string"),
            "lane_count": lit(1),
        }
        return cls(objects, lines, blobs.withColumns(blob_cols))

    def where(self, condition: Column) -> ObjectStore:
        """Filter the object listing by ``condition``."""
        return replace(self, objects=self.objects.where(condition))

    def visible(self) -> ObjectStore:
        """Filter out non-data objects: markers, hidden files and folder placeholders."""
        return self.where(keys.is_visible("object_key"))

    def files(self, file_format: str) -> ObjectStore:
        """Filter to visible objects with the given file extension (case-insensitive)."""
        return self.where(keys.is_file("object_key", file_format))

    def feed(self, name: str) -> ObjectStore:
        """Filter to objects under the top-level folder ``name``, in any bucket."""
        return self.where(keys.is_in_feed("object_key", name))

    def listing(self, buckets: Sequence[str], folder: str = "") -> DataFrame:
        """List location, ``size_bytes`` and ``modified_at`` of objects in ``buckets``, optionally under ``folder``."""
        is_in_scope = col("bucket_name").isin(*buckets) & col("object_key").startswith(
            folder_prefix(folder)
        )
        return self.objects.where(is_in_scope).select(
            *keys.LOCATION_COLUMNS, "size_bytes", "modified_at"
        )

    def fetch(self, requested: DataFrame) -> ObjectStore:
        """Return the visible objects in ``requested``, keeping its columns. Expects one row per location."""
        return replace(
            self, objects=self.visible().objects.join(requested, keys.LOCATION_COLUMNS)
        ).narrowed()

    def fetch_in_portions(self, requested: DataFrame) -> Iterator[ObjectStore]:
        """Yield the result of ``fetch`` as a single batch, since one query plan can read tables of any size."""
        yield self.fetch(requested)

    def fetch_to_reread(self, requested: DataFrame) -> ObjectStore:
        """Like ``fetch``, but checkpoint the lines if they are a small fraction of the table.

        Counting the lines, finding the headers and reading the rows then share a single table scan.
        """
        fetched = self.fetch(requested)
        if fetched.listed_bytes > MAX_COPIED_SHARE * estimate_size_bytes(self.lines):
            return fetched
        return replace(fetched, lines=checkpoint(fetched.lines))

    def fetch_one(self, bucket: str, key: str) -> ObjectStore:
        """Return a store containing the visible object at this bucket and key, if any."""
        return (
            self.visible()
            .where((col("bucket_name") == bucket) & (col("object_key") == key))
            .narrowed()
        )

    def narrowed(self) -> ObjectStore:
        """Return an equivalent store that prunes the content of unlisted objects as early as possible.

        This helps when the objects are a small fraction of the tables. Their ID range is always pushed down to the
        scans, and up to ``MAX_BROADCAST_IDS`` IDs are broadcast. Above that, the readers' own joins drop the rest.
        """
        total_bytes = F.sum(col("size_bytes").cast("double"))
        objects, metrics = checkpoint_and_measure(
            self.objects,
            count=count("*"),
            low=F.min("object_id"),
            high=F.max("object_id"),
            size=total_bytes,
        )

        def prune(df: DataFrame) -> DataFrame:
            df = df.where(col("object_id").between(metrics["low"], metrics["high"]))
            if metrics["count"] > MAX_BROADCAST_IDS:
                return df
            return df.join(
                select_object_ids(objects, metrics["count"]), "object_id", "left_semi"
            )

        return replace(
            self,
            objects=objects,
            lines=prune(self.lines),
            blobs=prune(self.blobs),
            listed_bytes=metrics["size"] or 0,
            scanned_lanes=(
                None if self.scanned_lanes is None else prune(self.scanned_lanes)
            ),
        )


def folder_prefix(folder: str) -> str:
    """Return the key prefix for a folder. An empty string matches the whole bucket."""
    return folder.removesuffix("/") + "/" if folder else ""


def select_object_ids(objects: DataFrame, row_count: int) -> DataFrame:
    """Select ``object_id`` for a join, with a broadcast hint if the measured ``row_count`` is within the limit."""
    ids = objects.select("object_id")
    return broadcast(ids) if row_count <= MAX_BROADCAST_IDS else ids
