"""Runs small Python functions on a DataFrame's partitions to process the files that its rows reference.

Spark's built-in sources and sinks take paths as arguments, so they cannot be driven by a DataFrame of paths.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.session import pickle_module_by_value
from landfall.storage import Storage, get_storage_settings

pickle_module_by_value(__name__)

TASK_BYTES = 128 << 20
_MAX_TASKS_PER_CORE = 64
_RESULT_ROWS = 4096
_RESULT_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def map_partitions(
    df: DataFrame,
    func: Callable[[Storage, Batches], Iterator[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each partition of ``df``. It must yield its output rows as dictionaries."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)
    settings = get_storage_settings(df.sparkSession)

    def process_batches(batches: Batches) -> Batches:
        buffered_rows, buffered_bytes = [], 0
        for row in func(Storage(settings), batches):
            buffered_rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row.values() if isinstance(value, str | bytes)
            )
            if len(buffered_rows) == _RESULT_ROWS or buffered_bytes >= _RESULT_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_files(
    files: DataFrame,
    func: Callable[[Storage, dict], Iterator[dict]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each row of ``files``, where a row describes a file, a folder or a byte range."""

    def process_partition(storage: Storage, batches: Batches) -> Iterator[dict]:
        return chain.from_iterable(
            func(storage, file) for batch in batches for file in batch.to_pylist()
        )

    return map_partitions(files, process_partition, schema)


def repartition_for_work(
    df: DataFrame, *cols: Column | str, work_bytes: float = 0, at_least: int = 1
) -> DataFrame:
    """Repartition ``df`` across all cores, since AQE would underestimate the workload from the size of its rows.

    Given ``work_bytes``, the size of the data that the rows reference, each partition targets at most about
    ``TASK_BYTES``. ``at_least`` is the minimum number of partitions.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    max_partitions = max(
        cores * _MAX_TASKS_PER_CORE, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartition(
        max(cores, at_least, min(int(work_bytes // TASK_BYTES), max_partitions)), *cols
    )


def get_join_partition_count(spark: SparkSession) -> int:
    """Return the partition count that Spark plans for a join. Spark replaces an input's shuffle if it has fewer."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(
        int(shuffle_partitions),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                shuffle_partitions,
            )
        ),
    )
