"""Loads each feed with its declared schema and quarantines the lines that fail validation.

All feeds are validated in a single pass, regardless of their number. To allow this, their columns are mapped to
shared *slots*: for example, the second date column of every feed maps to the second date slot. Each slot is then
a single typed expression, and only the field index it reads varies between objects.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    get,
    lit,
    size,
    when,
)

from landfall.functions import csv, keys, types
from landfall.functions.lineage import with_lineage
from landfall.sinks.columns import deduplicate_names
from landfall.sinks.tables import save
from landfall.sources.csv import read_data_lines, read_layouts
from landfall.sources.store import ObjectStore
from landfall.workspace import scratch_folder

MAX_DECLARED_COLUMNS = 100_000
_CONCURRENT_WRITES = 8
_QUARANTINE_DESTINATION = -1


class DeclaredSchemas:
    """Declared column configuration, collected to the driver. Columns are indexed by feed, then position."""

    def __init__(self, feed_columns: DataFrame) -> None:
        self.columns: list[Row] = feed_columns.orderBy(
            "feed", "col_pos", "col_name"
        ).take(MAX_DECLARED_COLUMNS + 1)
        if len(self.columns) > MAX_DECLARED_COLUMNS:
            raise ValueError(f"more than {MAX_DECLARED_COLUMNS} columns are declared")
        self.feeds = list(dict.fromkeys(column.feed for column in self.columns))
        self.slot_of: list[str] = []
        self.slot_types: dict[str, str] = {}
        slot_counts = Counter()
        for column in self.columns:
            data_type = types.effective_type(column.col_type)
            slot_counts[column.feed, data_type] += 1
            self.slot_of.append(f"{data_type} {slot_counts[column.feed, data_type]}")
            self.slot_types[self.slot_of[-1]] = data_type

    def number_in(self, slot: str, only_required: bool = False) -> Column:
        """Return the index of the column mapped to ``slot`` for the row's ``feed_no``, or null if there is none."""
        index_by_feed = {
            column.feed: index
            for index, column in enumerate(self.columns)
            if self.slot_of[index] == slot and (column.is_required or not only_required)
        }
        return get(
            lit([index_by_feed.get(feed) for feed in self.feeds]).cast("array<int>"),
            "feed_no",
        )

    def name_of(self, index: Column) -> Column:
        """Return the name of the declared column at ``index``."""
        return get(
            lit([column.col_name for column in self.columns]).cast("array<string>"),
            index,
        )


def _validate_lines(store: ObjectStore, schemas: DeclaredSchemas) -> DataFrame:
    """Route each data line to a ``destination``: its feed index with typed slots, or quarantine with a reason."""
    slots = schemas.slot_types
    feed_no = array_position(lit(schemas.feeds).cast("array<string>"), col("feed")) - 1
    objects = read_layouts(store.where(keys.feed("object_key").isin(schemas.feeds)))
    lines = read_data_lines(
        store,
        objects.withColumn("feed_no", feed_no.cast("int")),
        "feed_no",
        keys.file_name("object_key").alias("_file_name"),
        size("columns").alias("width"),
        *(
            csv.find_column_index(
                "names", schemas.name_of(schemas.number_in(slot))
            ).alias(slot)
            for slot in slots
        ),
    )
    lines = lines.withColumns(
        {f"{slot} cell": csv.get_field("fields", col(slot)) for slot in slots}
    )
    cells = {slot: col(f"{slot} cell") for slot in slots}
    lines = lines.withColumns(
        {slot: types.parse_as(cells[slot], slots[slot]) for slot in slots}
    )

    invalid_cols = (
        when(cells[slot].isNotNull() & col(slot).isNull(), schemas.number_in(slot))
        for slot in slots
    )
    missing_cols = (
        when(cells[slot].isNull(), schemas.number_in(slot, only_required=True))
        for slot in slots
    )
    reason = (
        when(csv.has_ambiguous_quoting(col("text")), "quoting")
        .when(size("fields") != col("width"), "field_count")
        .when(col("misfit").isNotNull(), "bad_value")
        .when(col("gap").isNotNull(), "missing_value")
    )
    is_invalid = col("reason").isNotNull()
    column_no = when(
        col("reason").isin("bad_value", "missing_value"),
        coalesce("misfit", "gap").cast("int"),
    )
    return (
        lines.withColumns(
            {
                "misfit": array_min(array(*invalid_cols)),
                "gap": array_min(array(*missing_cols)),
            }
        )
        .withColumn("reason", reason)
        .select(
            when(is_invalid, _QUARANTINE_DESTINATION)
            .otherwise(col("feed_no"))
            .alias("destination"),
            *slots,
            "_file_name",
            *(
                when(is_invalid, col(name)).alias(name)
                for name in ("object_id", "line_no", "feed_no", "line_text")
            ),
            "reason",
            column_no.alias("column_no"),
        )
    )


def feed_table_path(root: str, feed: str) -> str:
    """Return the path where ``load_declared_feeds`` writes a feed's table."""
    return f"{root}/tables/feed={quote(feed, safe='')}"


def load_declared_feeds(
    store: ObjectStore, feed_columns: DataFrame, root: str, clock: datetime
) -> DataFrame:
    """Write each declared feed as one typed table, and its invalid lines to ``<root>/quarantine``.

    Every data line is written to exactly one of the two. Validated lines are staged in a table partitioned by
    destination, so each write scans only its own partition. Returns the quarantined lines.
    """
    spark = feed_columns.sparkSession
    schemas = DeclaredSchemas(feed_columns)
    with scratch_folder(spark, "checked-lines") as staging_dir:
        return _write_tables(
            save(_validate_lines(store, schemas), staging_dir, ["destination"]),
            schemas,
            root,
            clock,
        )


def _write_tables(
    staged: DataFrame, schemas: DeclaredSchemas, root: str, clock: datetime
) -> DataFrame:
    def write_feed(feed_no: int, feed: str) -> None:
        names = {
            slot: column.col_name
            for slot, column in zip(schemas.slot_of, schemas.columns)
            if column.feed == feed
        }
        columns = (
            col(slot).alias(name)
            for slot, name in zip(names, deduplicate_names(list(names.values())))
        )
        rows = staged.where(col("destination") == feed_no).select(
            *columns, staged["_file_name"]
        )
        save(
            with_lineage(rows, staged["_file_name"], clock).drop(staged["_file_name"]),
            feed_table_path(root, feed),
        )

    invalid_lines = staged.where(col("destination") == _QUARANTINE_DESTINATION).select(
        "object_id",
        "line_no",
        get(lit(schemas.feeds).cast("array<string>"), "feed_no").alias("feed"),
        "reason",
        schemas.name_of(col("column_no")).alias("col_name"),
        "line_text",
    )
    with ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        wrap_target = inheritable_thread_target(staged.sparkSession)
        futures = [
            pool.submit(wrap_target(write_feed), *feed)
            for feed in enumerate(schemas.feeds)
        ]
        quarantine = save(invalid_lines, f"{root}/quarantine")
        for future in futures:
            future.result()
    return quarantine
