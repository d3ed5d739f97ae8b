"""Plain Parquet tables, either overwritten in full or appended to in numbered batches.

Each batch has its own folder, so retrying a batch after a crash overwrites only the previous
attempt. A batch becomes visible to readers only once it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lit, row_number
from pyspark.sql.types import StructType

from landfall.functions.names import column
from landfall.workspace import escape_glob, list_names

BATCH_COLUMN = "batch_no"
FAN_IN = 16
_SUCCESS_MARKER = "_SUCCESS"


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored rows."""
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    df.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by batch number, to which each batch appends rows. ``schema`` is a DDL string."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Conform ``df`` to the table schema, write it as one batch, and return the stored rows."""
        return save(df.to(StructType.fromDDL(self.schema)), self._folder(batch_no))

    def batches(self) -> list[int]:
        """Return the completed batch numbers in ascending order. Only the latest batch can be incomplete."""
        partition_specs = (
            name.partition("=") for name in list_names(self.spark, self.path)
        )
        batch_numbers = sorted(
            int(value) for key, _, value in partition_specs if key == BATCH_COLUMN
        )
        if batch_numbers and _SUCCESS_MARKER not in list_names(
            self.spark, self._folder(batch_numbers[-1])
        ):
            batch_numbers.pop()
        return batch_numbers

    def read(self) -> DataFrame:
        """Read all completed batches, including the ``batch_no`` column."""
        return self.read_batches(self.batches())

    def read_batches(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_no`` column."""
        reader = self.spark.read.schema(f"{self.schema}, {BATCH_COLUMN} bigint")
        if not batch_numbers:
            return reader.parquet().limit(0)
        return reader.option("basePath", self.path).parquet(
            *(escape_glob(self._folder(n)) for n in batch_numbers)
        )

    def _folder(self, batch_no: int) -> str:
        return f"{self.path}/{BATCH_COLUMN}={batch_no}"


def _batch_span(batch_no: int) -> int:
    """Return the number of batches compacted into this batch's folder, including the batch itself."""
    span = 1
    while (batch_no + 1) % (span * FAN_IN) == 0:
        span *= FAN_IN
    return span


def _find_covering_batches(first: int, last: int) -> list[int]:
    """Return the batches whose folders together cover batches ``first`` through ``last``."""
    return (
        []
        if last < first
        else [*_find_covering_batches(first, last - _batch_span(last)), last]
    )


@dataclass(frozen=True)
class HistoryTable:
    """A table with tiered compaction that every batch, numbered from 0, both appends to and reads.

    Every ``FAN_IN``-th folder compacts the last ``FAN_IN`` batches, every ``FAN_IN ** 2``-th the last ``FAN_IN ** 2``,
    and so on. Even in a long-running stream, a row is rewritten only a few times and a reader opens few folders.
    """

    log: BatchTable

    def add(self, df: DataFrame, batch_no: int) -> None:
        """Write a batch, compacting earlier batches into it when due."""
        if batches_to_compact := _find_covering_batches(
            batch_no + 1 - _batch_span(batch_no), batch_no - 1
        ):
            existing_df = self.log.read_batches(batches_to_compact)
            df = self._merged(
                existing_df.union(
                    df.withColumn(BATCH_COLUMN, lit(batch_no)).to(existing_df.schema)
                )
            )
        self.log.write(df, batch_no)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding batch ``before``."""
        batch_numbers = self.live_batches(before)
        df = self.log.read_batches(batch_numbers)
        return (self._merged(df) if len(batch_numbers) > 1 else df).drop(BATCH_COLUMN)

    def live_batches(self, before: int | None = None) -> list[int]:
        """Return the batch numbers that ``read`` scans."""
        return _find_covering_batches(
            0, max(self.log.batches(), default=-1) if before is None else before - 1
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class KeyedTable(HistoryTable):
    """A ``HistoryTable`` where ``add`` performs an upsert. Each batch must have at most one row per key.

    Keeps the latest row per key, ordered by the ``newest_by`` columns, if any, and then by batch number.
    """

    keys: Sequence[str]
    newest_by: Sequence[str] = ()

    def _merged(self, df: DataFrame) -> DataFrame:
        newest_first = (column(name).desc() for name in (*self.newest_by, BATCH_COLUMN))
        window = Window.partitionBy(*map(column, self.keys)).orderBy(*newest_first)
        return (
            df.withColumn("_rank", row_number().over(window))
            .where("_rank = 1")
            .drop("_rank")
        )
