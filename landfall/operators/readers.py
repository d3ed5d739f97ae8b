"""Pluggable readers for the loader. Each defines which file extensions it accepts and how it parses the content."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from landfall.sinks import loads
from landfall.sources.archives import as_text
from landfall.sources.store import ObjectStore


class Reader(Protocol):
    """A strategy for reading objects."""

    def accepts(self, file_format: Column) -> Column:
        """Return whether this reader supports the file extension."""

    def write(self, store: ObjectStore, clock: datetime) -> DataFrame:
        """Write every object in ``store`` to its ``output_path`` and return the write results."""


@dataclass(frozen=True)
class CsvReader:
    """Read ``.csv`` objects, each with its own header and inferred types.

    With ``legacy_times``, dates and timestamps remain strings unless they include milliseconds and a time zone.
    """

    legacy_times: bool = False

    def accepts(self, file_format: Column) -> Column:
        return file_format == "csv"

    def write(self, store: ObjectStore, clock: datetime) -> DataFrame:
        return loads.write_csv(store, clock, self.legacy_times)


@dataclass(frozen=True)
class ForcedCsvReader:
    """Read every text object as CSV, regardless of extension. Objects named ``*.gz`` are decompressed first."""

    def accepts(self, file_format: Column) -> Column:
        return lit(True)

    def write(self, store: ObjectStore, clock: datetime) -> DataFrame:
        text_store, non_text_results = as_text(store)
        return loads.write_csv(text_store, clock).unionByName(
            non_text_results, allowMissingColumns=True
        )


@dataclass(frozen=True)
class ExtensionDispatchReader:
    """Select the reader by extension: CSV without a header or type inference, JSON Lines, or Parquet."""

    def accepts(self, file_format: Column) -> Column:
        return file_format.isin("csv", "json", "parquet")

    def write(self, store: ObjectStore, clock: datetime) -> DataFrame:
        store = loads.with_counted_lanes(store)
        return (
            loads.write_raw_csv(store.files("csv"), clock)
            .union(loads.write_json(store.files("json").narrowed(), clock))
            .union(loads.write_parquet(store.files("parquet"), clock))
        )
