"""Joins and running aggregates that preserve parallelism when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from landfall.session import configure
from landfall.workspace import checkpoint


def skew_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``join_keys``, splitting a hot key's rows across many tasks.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which is
    not true of a lookup just grouped by the join keys. Packing the keys into one struct forces that shuffle.
    The join is null-safe: null keys are equal, as in ``groupBy``.
    """
    configure(rows.sparkSession)
    key_struct = struct(*join_keys)
    lookup = lookup.withColumn("_keys", key_struct).drop(*join_keys)
    return rows.join(lookup, key_struct == col("_keys"), how).drop("_keys")


class RunningAggregate(NamedTuple):
    """An aggregate of ``value``, with a ``merge`` function that combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Build a running sum of ``value``, which is 0 for an empty window frame."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value``. For a struct that starts with the sort key, this is the previous row."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum of ``value``. For a struct that starts with the sort key, this is the next row."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
    following: bool = False,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over the rows of the same key that come earlier in ``order_by``, or later if ``following``.

    A window partitioned by the key alone would sort a hot key in one task. Instead, each window covers one block,
    and only the block totals are combined per key. Blocks default to evenly sized range partitions, so ``order_by``
    should break all ties. A ``block`` of bounded size that is non-decreasing along ``order_by`` avoids that shuffle.
    ``rows`` is read twice, so checkpoint it first if it is expensive to compute.
    """
    direction = desc if following else asc

    def build_window(partition_cols: Sequence[str], sort_cols: Sequence[str]):
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    block_keys = [*keys, "_block"]
    preceding_blocks = build_window(keys, ["_block"])
    preceding_rows = build_window(block_keys, order_by)
    if block is None:
        rows = checkpoint(
            rows.repartitionByRange(*keys, *order_by).withColumn(
                "_block", spark_partition_id()
            )
        )
    else:
        rows = rows.withColumn("_block", block)
    block_totals = []
    prefix_cols = []
    merged_cols = {}
    for name, (value, aggregate, merge) in aggregates.items():
        block_totals.append(aggregate(value).alias(name))
        prefix_cols.append(aggregate(col(name)).over(preceding_blocks).alias(name))
        merged_cols[name] = merge(col(name), aggregate(value).over(preceding_rows))
    prefix_aggregates = (
        rows.groupBy(*block_keys).agg(*block_totals).select(*block_keys, *prefix_cols)
    )
    return (
        rows.join(prefix_aggregates.hint("shuffle_hash"), block_keys)
        .withColumns(merged_cols)
        .drop("_block")
    )
