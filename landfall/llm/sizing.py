"""Coalesces and broadcasts intermediate tables based on their measured size. Most are tiny, but any can be huge."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from landfall.workspace import checkpoint_and_measure

MAX_BROADCAST_BYTES = 32 << 20
TASK_BYTES = 8 << 20
# Estimated size of a row with a few numeric columns.
_NARROW_ROW_BYTES = 32


def checkpoint_and_coalesce(
    rows: DataFrame, row_bytes: Column | int = _NARROW_ROW_BYTES, **metric_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``checkpoint_and_measure``, then coalesce to the number of partitions the core count or data size requires."""
    rows, metrics = checkpoint_and_measure(
        rows, bytes=F.sum(lit(row_bytes)), **metric_exprs
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(2, cores, (metrics["bytes"] or 0) // TASK_BYTES)), metrics


def store(rows: DataFrame, row_bytes: Column | int = _NARROW_ROW_BYTES) -> DataFrame:
    """Run ``checkpoint_and_coalesce`` and return the DataFrame without metrics."""
    return checkpoint_and_coalesce(rows, row_bytes)[0]


def broadcast_if_small(df: DataFrame, row_bytes: int = _NARROW_ROW_BYTES) -> DataFrame:
    """Add a broadcast hint to a checkpointed DataFrame if its row count allows; otherwise leave it to a shuffle join."""
    return broadcast(df) if df.count() * row_bytes <= MAX_BROADCAST_BYTES else df
