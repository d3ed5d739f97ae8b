"""Streaming jobs that update per-feed tables and the schema registry as files arrive."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from landfall.functions import keys
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.functions.lineage import PROCESSING_TIMESTAMP, SOURCE_FILE
from landfall.functions.names import column
from landfall.operators import messages
from landfall.operators.deliveries import UPLOAD_ORDER
from landfall.operators.feeds import consolidate, source_file
from landfall.operators.reconcile import summarize_notifications
from landfall.operators.skew import running_sum, with_running_aggregates
from landfall.sinks.tables import BATCH_COLUMN
from landfall.sources.csv import read_layouts, read_by_name, schema_ddl
from landfall.sources.store import ObjectStore
from landfall.streaming.job import LISTING_COLUMNS, StreamJob
from landfall.streaming.listeners import StoreOpener
from landfall.workspace import checkpoint


def _extract_csv_references(queue: DataFrame) -> DataFrame:
    """Extract CSV file references, including redeliveries. Consumers are idempotent, so no state is needed here."""
    references = messages.explode_references(messages.parse_messages(queue))
    return references.where(keys.is_file("object_key", "csv")).select(
        *LOCATION_COLUMNS, "sent_at"
    )


class FeedUpsert(StreamJob):
    """Upserts a feed's CSV files from queue notifications into one table, keeping the latest row per ``key``.

    The highest ``version`` wins, with ties broken by latest upload and then by highest line number. Rows with a
    null key or version are skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        open_store: StoreOpener,
        feed: str,
        schema: Mapping[str, str],
        key: str,
        version: str,
    ) -> None:
        super().__init__(spark, root)
        self.open_store = open_store
        self.feed = feed
        self.schema = schema
        self.key = key
        self.version = version
        lineage_ddl = f"object_id bigint, {SOURCE_FILE} string, modified_at timestamp, line_no bigint"
        order_by = [version, *UPLOAD_ORDER, "line_no"]
        self.table = self.keyed_table(
            "table", f"{schema_ddl(schema)}, {lineage_ddl}", [key], order_by
        )

    def writer(self, queue: DataFrame) -> DataStreamWriter:
        feed_references = _extract_csv_references(queue).where(
            keys.is_in_feed("object_key", self.feed)
        )
        return feed_references.writeStream.foreachBatch(self.process)

    def process(self, references: DataFrame, batch_id: int) -> None:
        """Upsert the rows of the files referenced in one micro-batch."""
        store = self.open_store().fetch(
            self.take_in(references.select(*LOCATION_COLUMNS).distinct())
        )
        rows = read_by_name(store, self.schema, source_file(), "modified_at")
        sort_columns = dict.fromkeys([*self.table.newest_by, *rows.columns])
        latest_rows = (
            rows.where(column(self.key).isNotNull() & column(self.version).isNotNull())
            .groupBy(column(self.key))
            .agg(F.max(struct(*map(column, sort_columns))).alias("newest"))
        )
        self.table.add(latest_rows.select("newest.*"), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().drop("modified_at", "line_no")


class FolderIngest(StreamJob):
    """Appends each newly listed CSV file of a feed to one typed table. Consumes the store's listing as a stream."""

    inputs = (LISTING_COLUMNS,)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        open_store: StoreOpener,
        feed: str,
        schema: Mapping[str, str],
    ) -> None:
        super().__init__(spark, root)
        self.open_store = open_store
        self.feed = feed
        self.schema = schema
        lineage_ddl = f"{SOURCE_FILE} string, {PROCESSING_TIMESTAMP} timestamp"
        location_ddl = "bucket_name string, object_key string"
        self.table = self.batch_table(
            "table", f"{location_ddl}, {schema_ddl(schema)}, {lineage_ddl}"
        )

    def writer(self, listing: DataFrame) -> DataStreamWriter:
        feed_files = listing.where(
            keys.is_file("object_key", "csv") & keys.is_in_feed("object_key", self.feed)
        )
        return feed_files.distinct().writeStream.foreachBatch(self.process)

    def process(self, objects: DataFrame, batch_id: int) -> None:
        """Append the rows of the files listed in one micro-batch."""
        store = self.open_store().fetch_to_reread(self.take_in(objects))
        self.table.write(
            consolidate(store, self.schema, datetime.now(UTC), *LOCATION_COLUMNS),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read().drop(BATCH_COLUMN)


class SchemaRegistry(StreamJob):
    """Tracks each feed's CSV header layouts from queue notifications, versioned in order of first notification.

    A layout is the ordered list of column names, lowercased and comma-separated.
    """

    _LAYOUT = ["feed", "layout"]

    def __init__(self, spark: SparkSession, root: str, open_store: StoreOpener) -> None:
        super().__init__(spark, root)
        self.open_store = open_store
        layout_ddl = (
            "feed string, layout string, first_seen timestamp, last_seen timestamp"
        )
        self.counted = self.history_table(
            "objects", "bucket_name string, object_key string, layout string"
        )
        self.table = self.keyed_table(
            "registry", f"{layout_ddl}, object_count bigint", self._LAYOUT
        )

    def writer(self, queue: DataFrame) -> DataStreamWriter:
        return _extract_csv_references(queue).writeStream.foreachBatch(self.process)

    def process(self, references: DataFrame, batch_id: int) -> None:
        """Upsert the layouts of the files referenced in one micro-batch."""
        layouts = self._sightings(
            self.open_store().fetch(self.take_in(summarize_notifications(references)))
        )
        # Count an object only in the first batch where it appears with this layout.
        counted = self.counted.read(before=batch_id).withColumn("object_count", lit(0))
        layouts = checkpoint(
            layouts.join(counted, [*LOCATION_COLUMNS, "layout"], "left").fillna(
                {"object_count": 1}
            )
        )
        self.counted.add(layouts.where(col("object_count") == 1), batch_id)

        existing = self.table.read(before=batch_id).join(
            layouts.select(*self._LAYOUT).distinct(), self._LAYOUT, "left_semi"
        )
        merged = (
            existing.unionByName(layouts.drop(*LOCATION_COLUMNS))
            .groupBy(*self._LAYOUT)
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("object_count").alias("object_count"),
            )
        )
        self.table.add(merged, batch_id)

    @staticmethod
    def _sightings(store: ObjectStore) -> DataFrame:
        return (
            read_layouts(store)
            .where(col("header").isNotNull())
            .select(
                *LOCATION_COLUMNS,
                "feed",
                array_join("names", ",").alias("layout"),
                "first_sent_at",
                "last_sent_at",
            )
            .withColumnsRenamed(
                {"first_sent_at": "first_seen", "last_sent_at": "last_seen"}
            )
        )

    def result(self) -> DataFrame:
        """Return the registry. Version numbers are assigned on read, since a late message can reorder layouts."""
        ranked = with_running_aggregates(
            self.table.read(),
            ["feed"],
            ["first_seen", "layout"],
            older=running_sum(lit(1)),
        )
        version_no = (col("older") + 1).cast("int").alias("version_no")
        return ranked.select(
            *self._LAYOUT, version_no, "first_seen", "last_seen", "object_count"
        )
