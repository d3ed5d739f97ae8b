"""Reads Parquet objects with differing schemas, rejecting corrupt files in their entirety."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.session import pickle_module_by_value
from landfall.sources.store import ObjectStore, select_object_ids
from landfall.storage import Storage, get_storage_settings
from landfall.tasks import Batches, repartition_for_work
from landfall.workspace import checkpoint_and_measure

pickle_module_by_value(__name__)

BATCH_ROWS = 65_536


class CorruptFileError(ValueError):
    """Raised when the content is not a valid Parquet file."""


def with_lanes(blobs: DataFrame) -> DataFrame:
    """Explode a store's ``blobs`` into one row per ``lane``, a range of row groups decoded by one task."""
    return blobs.withColumn("lane", explode(sequence(lit(0), col("lane_count") - 1)))


def _with_utc_timestamps(field: pa.Field, physical_types: Iterator[str]) -> pa.Field:
    """Retype INT96 leaf fields as UTC timestamps. Spark writes INT96, which Arrow reads as timezone-naive."""
    children = [
        _with_utc_timestamps(field.type.field(index), physical_types)
        for index in range(field.type.num_fields)
    ]
    if not children:
        return (
            field.with_type(pa.timestamp("us", "UTC"))
            if next(physical_types, None) == "INT96"
            else field
        )
    if pa.types.is_map(field.type):
        return field.with_type(pa.map_(*children[0].type))
    if pa.types.is_list(field.type):
        return field.with_type(pa.list_(children[0]))
    return (
        field.with_type(pa.struct(children))
        if pa.types.is_struct(field.type)
        else field
    )


def decode(storage: Storage, blob: dict) -> Batches:
    """Yield one lane of a file as one or more record batches. Raises ``CorruptFileError`` on reaching corrupt data."""
    try:
        with storage.open_blob(blob) as content:
            file = pq.ParquetFile(
                content,
                coerce_int96_timestamp_unit="us",
                page_checksum_verification=True,
            )
            start, end = (
                file.num_row_groups * (blob["lane"] + offset) // blob["lane_count"]
                for offset in (0, 1)
            )
            batches = file.iter_batches(
                BATCH_ROWS, range(start, end), use_threads=False
            )
            physical_types = (leaf.physical_type for leaf in file.schema)
            schema = pa.schema(
                [
                    _with_utc_timestamps(field, physical_types)
                    for field in file.schema_arrow
                ]
            )
            for batch in chain(
                [next(batches, None) or pa.RecordBatch.from_pylist([], schema)], batches
            ):
                batch.validate(full=True)
                yield batch if batch.schema.equals(schema) else batch.cast(schema)
    except (pa.ArrowException, OSError, UnicodeDecodeError) as error:
        raise CorruptFileError(f"damaged Parquet file: {error}") from error


def _conform_to_type(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Cast ``values`` to ``target_type``, matching struct fields by name. Missing or uncastable values become null."""
    if pa.types.is_struct(target_type) and pa.types.is_struct(values.type):
        columns = {
            field.name: child for field, child in zip(values.type, values.flatten())
        }
        children = [
            _conform_to_type(columns.get(field.name, pa.nulls(len(values))), field.type)
            for field in target_type
        ]
        return pa.StructArray.from_arrays(
            children, fields=list(target_type), mask=values.is_null()
        )
    try:
        return values.cast(
            options=pc.CastOptions(target_type, allow_time_truncate=True)
        )
    except pa.ArrowInvalid:
        if middle := len(values) // 2:
            # Copy each half, because casting a sliced list array would still cast the elements of all rows.
            halves = (
                pa.concat_arrays([half]) for half in (values[:middle], values[middle:])
            )
            return pa.concat_arrays(
                [_conform_to_type(half, target_type) for half in halves]
            )
        return pa.nulls(len(values), target_type)
    except (pa.ArrowNotImplementedError, pa.ArrowTypeError):
        return pa.nulls(len(values), target_type)


def _read_file(schema: pa.Schema, storage: Storage, blob: dict) -> Batches:
    object_id = pa.scalar(blob["object_id"], pa.int64())
    try:
        for batch in decode(storage, blob):
            rows = _conform_to_type(batch.to_struct_array(), schema.field("row").type)
            null_errors = pa.nulls(len(rows), pa.string())
            yield pa.record_batch(
                [pa.repeat(object_id, len(rows)), rows, null_errors], schema=schema
            )
    except CorruptFileError as error:
        yield pa.RecordBatch.from_pylist(
            [{"object_id": object_id, "error": str(error)}], schema
        )


def _read_files(
    schema: pa.Schema, settings: dict[str, str], batches: Batches
) -> Batches:
    storage = Storage(settings)
    buffer = []
    buffered_rows = 0
    for batch in batches:
        for blob in batch.to_pylist():
            for decoded_batch in _read_file(schema, storage, blob):
                buffer.append(decoded_batch)
                buffered_rows += len(decoded_batch)
                if buffered_rows >= BATCH_ROWS:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def read_parquet(store: ObjectStore, schema: str) -> tuple[DataFrame, DataFrame]:
    """Read the store's blobs as Parquet and conform them to ``schema``, a DDL string.

    Returns two DataFrames: the rows with their ``object_id``, and the ``object_id`` and ``error`` of corrupt files.
    """
    return read_blobs(
        store.blobs.join(store.objects, "object_id", "left_semi"),
        schema,
        store.listed_bytes,
    )


def read_blobs(
    blobs: DataFrame, schema: str, total_bytes: float = 0
) -> tuple[DataFrame, DataFrame]:
    """Like ``read_parquet``, but for any DataFrame with the same schema as a store's ``blobs``."""
    output_schema = StructType.fromDDL(
        f"object_id bigint, row struct<{schema}>, error string"
    )
    blobs = repartition_for_work(
        with_lanes(blobs), "object_id", "uri", "lane", work_bytes=total_bytes
    )
    read_partition = partial(
        _read_files,
        to_arrow_schema(output_schema),
        get_storage_settings(blobs.sparkSession),
    )
    decoded = blobs.mapInArrow(read_partition, output_schema)
    decoded, metrics = checkpoint_and_measure(decoded, errors=count("error"))
    errors = decoded.where(col("error").isNotNull())
    rows = decoded.join(
        select_object_ids(errors, metrics["errors"]), "object_id", "left_anti"
    ).select("object_id", "row.*")
    return rows, errors.groupBy("object_id").agg(F.min("error").alias("error"))
