"""Helpers for Arrow stages in a Spark plan. Stage functions produce column dicts, which are cast to the output schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.arrays import binary_to_ragged, iter_row_ranges
from landfall.session import pickle_module_by_value
from landfall.tasks import Batches

pickle_module_by_value(__name__)

ResultBatches = Iterator[dict]
Schema = StructType | str
Built = TypeVar("Built")

# A text batch is copied several times during transfer to Python, so it should be far smaller than Spark's default.
ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
# Spark's minimum file split size. With less input than this per core, some cores sit idle.
_MIN_SPLIT_BYTES = 4 << 20


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Apply ``ARROW_BATCH_CONF`` without overriding values already set on the session."""
    for name, value in ARROW_BATCH_CONF.items():
        spark.conf.set(name, spark.conf.get(name, value))


def release_memory() -> None:
    """Release unused memory to the OS. Otherwise the worker stays at its peak usage through all later stages."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _resolve_schemas(df: DataFrame, schema: Schema) -> tuple[StructType, pa.Schema]:
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return schema, to_arrow_schema(schema, prefers_large_types=use_large_types)


def _to_record_batches(results: ResultBatches, schema: pa.Schema) -> Batches:
    """Convert column dicts to batches with ``schema``. An integer becomes a constant column; missing columns are null."""
    for columns in results:
        num_rows = max(
            len(values) for values in columns.values() if not isinstance(values, int)
        )
        arrays = []
        for field in schema:
            values = columns.get(field.name)
            if values is None or isinstance(values, int):
                values = pa.repeat(pa.scalar(values, field.type), num_rows)
            elif isinstance(values, pa.ChunkedArray):
                values = values.combine_chunks()
            arrays.append(
                values.cast(field.type)
                if isinstance(values, pa.Array)
                else pa.array(values, field.type)
            )
        yield pa.record_batch(arrays, schema=schema)
    release_memory()


def map_batches(
    df: DataFrame, func: Callable[[Batches], ResultBatches], schema: Schema
) -> DataFrame:
    """Apply ``func`` to the batches of each partition."""
    configure_arrow_batch_size(df.sparkSession)
    schema, arrow_schema = _resolve_schemas(df, schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: Schema,
    slice_bytes: int = 1 << 19,
) -> DataFrame:
    """Apply ``func`` to row-aligned slices with about ``slice_bytes`` of ``text`` each, to bound its memory use."""

    def process_partition(batches: Batches) -> ResultBatches:
        for batch in batches:
            for start, stop in iter_row_ranges(
                binary_to_ragged(batch["text"])[1], slice_bytes
            ):
                yield func(batch.slice(start, stop - start))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], ResultBatches],
    schema: Schema,
) -> DataFrame:
    """Apply ``func`` to each group of rows. The caller is responsible for bounding group sizes."""
    schema, arrow_schema = _resolve_schemas(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_batches(
            _to_record_batches(func(group), arrow_schema), arrow_schema
        ),
        schema,
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], ResultBatches],
    schema: Schema,
) -> DataFrame:
    """Cogroup both DataFrames by ``keys`` and apply ``func`` to each pair of groups. Either side may be empty."""
    schema, arrow_schema = _resolve_schemas(left_df, schema)
    cogrouped = left_df.groupBy(*keys).cogroup(right_df.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left, right: pa.Table.from_batches(
            _to_record_batches(func(left, right), arrow_schema), arrow_schema
        ),
        schema,
    )


def map_small_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], dict], schema: Schema
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``key``, to avoid one call per group."""

    def process_partition(batches: Batches) -> ResultBatches:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = int(np.searchsorted(keys, keys[-1]))
            if last_group_start or (buffer and buffer[-1][key][-1].as_py() != keys[0]):
                yield func(
                    pa.Table.from_batches([*buffer, batch.slice(0, last_group_start)])
                )
                buffer = []
            buffer.append(batch.slice(last_group_start))
        if buffer:
            yield func(pa.Table.from_batches(buffer))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key), process_partition, schema
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to have one split per core. Larger inputs are returned unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return df.repartition(cores) if size_bytes < cores * _MIN_SPLIT_BYTES else df


def cache_per_worker(
    spark: SparkSession, source: bytes, build: Callable[[bytes], Built]
) -> Callable[[], Built]:
    """Return a getter that evaluates ``build(source)`` once per Python worker and caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build
