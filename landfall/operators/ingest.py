"""Loads objects into Parquet and reports an outcome for each. Failures are isolated per object."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, count, lit, when

from landfall.functions import keys
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.functions.lineage import with_lineage
from landfall.operators.readers import CsvReader, Reader
from landfall.sinks import loads
from landfall.sinks.columns import deduplicate_names
from landfall.sinks.tables import BatchTable, save
from landfall.sources.archives import as_text
from landfall.sources.csv import read_inferred
from landfall.sources.store import ObjectStore, Store
from landfall.workspace import (
    checkpoint,
    checkpoint_and_measure,
    list_names,
    qualify_path,
)

log = logging.getLogger(__name__)

LOADED = "loaded"
REJECTED = "rejected"
FAILED = "failed"
NOT_FOUND_ERROR = "no visible object has this bucket and key"
# The columns that ``ingest`` adds to a request.
OUTCOME_SCHEMA = (
    "bucket_name string, object_key string, status string, error string, object_id bigint, row_count bigint, "
    "column_count int, filled_cells bigint, schema string, source_file string, output_path string, "
    "processed_at timestamp"
)


def _load_objects(
    store: ObjectStore,
    reader: Reader,
    clock: datetime,
    keep_uploads: bool,
    skip_loaded: bool,
) -> DataFrame:
    """Write the objects in a fetched store and return the outcome for each."""
    uploads = store.objects.withColumn(
        "output_path", concat_ws("/", "output_path", loads.upload_folder_name())
    )
    known_outcomes = [] if store.unreadable is None else [store.unreadable]
    if skip_loaded:
        known_outcomes.append(loads.read_completed_loads(uploads))
        store = replace(
            store, objects=uploads.join(known_outcomes[-1], "object_id", "left_anti")
        ).narrowed()
    else:
        store = replace(store, objects=uploads)
    outcomes = loads.finalize_loads(
        store.objects, reader.write(store, clock), keep_uploads
    )
    for known_df in known_outcomes:
        outcomes = outcomes.unionByName(known_df, allowMissingColumns=True)
    return outcomes


def ingest(
    requests: DataFrame,
    store: Store,
    root: str,
    reader: Reader = CsvReader(),
    clock: datetime | None = None,
    separate_by: Sequence[str] = (),
    trusted: bool = False,
    keep_uploads: bool = False,
) -> DataFrame:
    """Load each object referenced by ``bucket_name`` and ``object_key`` in ``requests`` into its own folder.

    Writes the data eagerly and returns ``requests`` with the ``OUTCOME_SCHEMA`` columns. ``status`` is 'rejected'
    if ``reader`` does not support the extension, 'failed' if the object is missing or unreadable, and 'loaded'
    otherwise. An empty bucket or key is also rejected, unless the locations are ``trusted`` because they come
    from the store itself or from earlier loads.

    Each object is read once, even if several requests reference it. Each upload, identified by its time and size,
    has a folder under ``root``. A successful load overwrites the object's existing rows; a failed load leaves them
    unchanged. With ``keep_uploads``, rows from earlier uploads are retained and already loaded uploads are skipped.
    Requests that differ in the ``separate_by`` columns get separate folders.
    ``requests`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    clock = (clock or datetime.now(UTC)).astimezone(UTC)
    output_dir = loads.object_output_path(
        qualify_path(requests.sparkSession, root), *separate_by
    )
    file_format = keys.file_format("object_key")
    rejection_reason = when(
        ~(keys.has_bucket_and_key() | trusted), "bucket or key is missing or empty"
    ).when(
        ~reader.accepts(file_format), concat(lit("unsupported format: "), file_format)
    )

    requested_objects = (
        requests.where(rejection_reason.isNull())
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.min(output_dir).alias("output_path"))
    )
    skip_loaded = keep_uploads and bool(list_names(requests.sparkSession, root))
    batch_outcomes = (
        _load_objects(batch, reader, clock, keep_uploads, skip_loaded)
        for batch in store.fetch_in_portions(requested_objects)
    )
    outcomes = reduce(DataFrame.unionByName, batch_outcomes)

    is_loaded = col("output_path").isNotNull()
    ledger = requests.join(outcomes, LOCATION_COLUMNS, "left")
    if separate_by:
        ledger = checkpoint(
            ledger.withColumn(
                "copy_path", concat(output_dir, lit("/"), keys.file_name("output_path"))
            )
        )
        loads.copy_loads(
            ledger.where("copy_path <> output_path").select("output_path", "copy_path")
        )
        ledger = ledger.drop("output_path").withColumnRenamed(
            "copy_path", "output_path"
        )
    return ledger.withColumns(
        {
            "status": when(is_loaded, LOADED)
            .when(rejection_reason.isNull(), FAILED)
            .otherwise(REJECTED),
            "error": when(
                ~is_loaded, coalesce(rejection_reason, "error", lit(NOT_FOUND_ERROR))
            ),
            "source_file": when(is_loaded, keys.file_name("object_key")),
            "processed_at": lit(clock),
        }
    )


def ingest_and_record(
    requests: DataFrame,
    store: Store,
    root: str,
    reader: Reader = CsvReader(),
    trusted: bool = False,
) -> DataFrame:
    """Run ``ingest`` into ``<root>/data``, write the outcomes to ``<root>/ledger`` and return that ledger.

    Rerunning overwrites both without creating duplicates.
    """
    return save(
        ingest(requests, store, f"{root}/data", reader, trusted=trusted),
        f"{root}/ledger",
    )


def get_run_ledger(spark: SparkSession, root: str) -> BatchTable:
    """Return the ``ingest_new`` ledger, which has one batch per run, numbered from 1."""
    return BatchTable(spark, f"{root}/ledger", OUTCOME_SCHEMA)


def ingest_new(
    listing: DataFrame, store: Store, root: str, reader: Reader = CsvReader()
) -> DataFrame:
    """Incrementally load the files in ``listing`` that ``reader`` supports, skipping those already loaded.

    Returns this run's outcomes. They are appended to the ledger under ``root`` only after the data is written,
    so the next scheduled run retries both interrupted runs and failed files.
    """
    ledger = get_run_ledger(listing.sparkSession, root)
    previous_runs = ledger.batches()
    loaded_files = ledger.read_batches(previous_runs).where(col("status") == LOADED)
    supported_files = listing.where(
        keys.is_visible("object_key") & reader.accepts(keys.file_format("object_key"))
    )
    new_files, metrics = checkpoint_and_measure(
        supported_files.select(*LOCATION_COLUMNS).join(
            loaded_files, LOCATION_COLUMNS, "left_anti"
        ),
        files=count("*"),
    )
    outcomes = (
        ingest(new_files, store, f"{root}/data", reader, trusted=True)
        if metrics["files"]
        else ledger.read_batches([])
    )
    return ledger.write(outcomes, max(previous_runs, default=0) + 1)


@dataclass(frozen=True)
class LoadOutcome:
    """The result of loading a single object."""

    status: str
    output_path: str | None = None
    row_count: int | None = None
    schema: str | None = None
    error: str | None = None


def ingest_object(
    store: Store, bucket: str, key: str, root: str, clock: datetime | None = None
) -> LoadOutcome:
    """Load one text or gzip object as CSV into ``<root>/<stem>_<clock in epoch seconds>``, overwriting that folder.

    A single object has a single schema, so this uses Spark's built-in writer and avoids shuffling lines.
    Errors are reported in the outcome rather than raised.
    """
    try:
        return _load_one(store, bucket, key, root, clock or datetime.now(UTC))
    except (PySparkException, Py4JJavaError) as error:
        log.exception("loading %s from %s failed", key, bucket)
        return LoadOutcome(FAILED, error=str(error))


def _load_one(
    store: Store, bucket: str, key: str, root: str, clock: datetime
) -> LoadOutcome:
    text_store, non_text_objects = as_text(store.fetch_one(bucket, key))
    object_row = text_store.objects.select(
        keys.timestamped_output_dir(root, "object_key", lit(clock)).alias("output_path")
    ).first()
    if object_row is None:
        error_row = non_text_objects.first() or (
            text_store.unreadable.first() if text_store.unreadable is not None else None
        )
        return LoadOutcome(
            FAILED, error=error_row.error if error_row else NOT_FOUND_ERROR
        )

    df = read_inferred(text_store)
    df = df.toDF(*deduplicate_names(df.columns))
    written_df = save(
        with_lineage(df, keys.file_name(lit(key)), clock), object_row.output_path
    )
    return LoadOutcome(
        LOADED, object_row.output_path, written_df.count(), df.schema.simpleString()
    )
