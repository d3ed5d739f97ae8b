"""Helpers for building a folder of input tables and reading it from Spark, DuckDB and plain Python."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import UTC, datetime, timedelta
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from landfall.operators import components
from landfall.plans.sql import build_job_sql
from landfall.sources import files, lines, parquet, store, tables
from tests.support import brute

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BASE_TIME = datetime(2025, 3, 1)


def make_timestamp(**offset) -> datetime:
    """Return a naive UTC timestamp at the given offset from 2025-03-01."""
    return BASE_TIME + timedelta(**offset)


def make_flat_message(key, bucket="b", **extra_fields) -> str:
    """Build the JSON body of a flat message."""
    return json.dumps({"bucket": bucket, "key": key, **extra_fields})


def make_storage_event(*object_keys, bucket="b") -> str:
    """Build a storage event with one record per key."""
    s3_entities = (
        {"bucket": {"name": bucket}, "object": {"key": key}} for key in object_keys
    )
    return json.dumps(
        {
            "Records": [
                {"eventTime": BASE_TIME.isoformat(), "s3": s3} for s3 in s3_entities
            ]
        }
    )


def plain(value):
    """Normalize a value to a hashable, engine-independent form. Floats are rounded to 12 significant digits."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, list | tuple):
        return tuple(map(plain, value))
    return plain(list(value.values())) if isinstance(value, dict) else value


def rows_of(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as normalized row tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    selected = table.select(columns) if columns else table
    return [
        plain(row) for row in zip(*(column.to_pylist() for column in selected.columns))
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = Counter(map(plain, actual))
    expected = Counter(map(plain, expected))
    surplus = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}\n{len(missing)} missing: {missing[:3]}"


def append_rows(folder: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to an input table as a new Parquet part file."""
    columns = (column.split() for column in tables.SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def add_objects(
    folder: Path, contents: dict[str, list[str] | bytes], first_id: int = 1
) -> str:
    """Add text or binary objects to bucket 'b', timestamped a minute apart. Return the folder as a string."""
    objects = [
        (object_id, *item) for object_id, item in enumerate(contents.items(), first_id)
    ]
    text_objects = [
        (object_id, content)
        for object_id, _, content in objects
        if isinstance(content, list)
    ]
    append_rows(
        folder,
        "stored_objects",
        [
            (object_id, "b", key, 1, make_timestamp(minutes=object_id))
            for object_id, key, _ in objects
        ],
    )
    append_rows(
        folder,
        "object_lines",
        [
            (object_id, *line)
            for object_id, text in text_objects
            for line in enumerate(text, 1)
        ],
    )
    append_rows(
        folder,
        "object_blobs",
        [
            (object_id, blob)
            for object_id, _, blob in objects
            if isinstance(blob, bytes)
        ],
    )
    return str(folder)


def write_store_files(base_dir: Path, contents: dict[str, str | bytes]) -> str:
    """Write files to bucket 'b' of an on-disk file store. Return its base directory as a string."""
    for key, content in contents.items():
        path = base_dir / "b" / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(base_dir)


def read_output_folder(path: str) -> pa.Table:
    """Read all Parquet files under an output folder into one table."""
    return pq.read_table(path.removeprefix("file:"), partitioning=None)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class CachedJobRunner:
    """Runs each job at most once and caches the result for reuse across tests."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        context_factory: Callable[[], AbstractContextManager] = nullcontext,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.conditions = context_factory
        self._results: dict[Callable, pa.Table] = {}

    def run(self, job: Callable) -> pa.Table:
        if job not in self._results:
            with self.conditions():
                self._results[job] = job(self.spark, str(self.folder)).toArrow()
        return self._results[job]

    @cached_property
    def tables(self) -> dict[str, pa.Table]:
        return {
            name: pq.read_table(self.folder / f"{name}.parquet")
            for name in tables.SCHEMAS
        }

    def sql(self, job: Callable) -> pa.Table:
        """Run a job's SQL in DuckDB and return the result."""
        with duckdb.connect() as connection:
            for name, table in self.tables.items():
                connection.register(name, table)
            return pa.table(connection.sql(build_job_sql(job)))

    def assert_matches_sql(
        self, job: Callable, reference_job: Callable | None = None
    ) -> None:
        expected = self.sql(reference_job or job)
        assert_same_rows(
            rows_of(self.run(job), *expected.column_names), rows_of(expected)
        )

    @cached_property
    def objects(self) -> dict[tuple[str, str], int]:
        """Mapping of (bucket, key) to object ID."""
        listing = rows_of(
            self.tables["stored_objects"], "bucket_name", "object_key", "object_id"
        )
        return {(bucket, key): object_id for bucket, key, object_id in listing}

    @cached_property
    def lines(self) -> dict[int, list[str]]:
        lines_by_object = defaultdict(list)
        for object_id, _, text in sorted(rows_of(self.tables["object_lines"])):
            lines_by_object[object_id].append(text)
        return lines_by_object

    @cached_property
    def blobs(self) -> dict[int, bytes]:
        return dict(rows_of(self.tables["object_blobs"]))

    def files(self, prefix: str, file_format: str) -> list[tuple[int, str]]:
        """Return the ID and key of each visible object with the given prefix and extension."""
        return [
            (object_id, key)
            for (_, key), object_id in self.objects.items()
            if key.startswith(prefix)
            and brute.is_visible(key)
            and brute.file_format(key) == file_format
        ]

    def loadable_lines(self, bucket: str, key: str) -> list[str] | None:
        """Return the lines of a visible text object or valid gzip file, otherwise None."""
        object_id = self.objects.get((bucket, key))
        if object_id is None or not brute.is_visible(key):
            return None
        if object_id not in self.blobs:
            return self.lines[object_id]
        return (
            brute.read_gzip_lines(self.blobs[object_id])
            if key.endswith(".gz")
            else None
        )
