"""Batch ingestion jobs that write each source file to its own Parquet directory."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, when

from landfall.functions import keys
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.functions.lineage import PROCESSING_TIMESTAMP, SOURCE_FILE
from landfall.operators import deliveries, ingest, manifests, messages, reconcile
from landfall.operators.readers import ForcedCsvReader, ExtensionDispatchReader
from landfall.plans.defaults import PROCESSING_TIME, METERS_SCHEMA
from landfall.sinks.loads import summarize_loads
from landfall.sinks.tables import BATCH_COLUMN, save
from landfall.sources.csv import read_outlines, schema_ddl, select_by_name
from landfall.sources.store import ObjectStore
from landfall.sources.tables import read_table
from landfall.workspace import checkpoint, escape_glob, new_run_folder

log = logging.getLogger(__name__)

_WEEKLY_RUN_CUTOFFS = (
    *(datetime(2025, 3, day, tzinfo=UTC) for day in (8, 15, 22)),
    None,
    None,
)


def ingest_object(
    spark: SparkSession,
    data_dir: str,
    bucket: str = "example-landing",
    key: str = "meters/archive/readings_history.csv",
    root: str | None = None,
    clock: datetime = PROCESSING_TIME,
) -> DataFrame:
    """Load one meter file of any size into ``<root>/<stem>_<epoch seconds>``, and return the rows written.

    If the load fails, log a warning and return an empty DataFrame.
    """
    store = ObjectStore.from_tables(spark, data_dir)
    root = root or new_run_folder(spark, "ingest_object")
    outcome = ingest.ingest_object(store, bucket, key, root, clock)
    schema = {**METERS_SCHEMA, PROCESSING_TIMESTAMP: "timestamp", SOURCE_FILE: "string"}
    if outcome.status != ingest.LOADED:
        log.warning("%s in %s was not loaded: %s", key, bucket, outcome.error)
        return spark.createDataFrame([], f"{schema_ddl(schema)}, output_name string")
    output_df = select_by_name(
        spark.read.parquet(escape_glob(outcome.output_path)), schema
    )
    return output_df.withColumn("output_name", keys.file_name(lit(outcome.output_path)))


def ingest_on_request(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate each load request, ingest the requested object as CSV, and return one response per request.

    ``outcome`` is 'invalid', 'empty', 'success' or 'failed'. Errors are recorded in ``<root>/ledger``.
    """
    store = ObjectStore.from_tables(spark, data_dir)
    root = root or new_run_folder(spark, "ingest_on_request")
    requests_df = checkpoint(
        messages.parse_requests(read_table(spark, data_dir, "load_requests"))
    )
    ledger_df = ingest.ingest_and_record(requests_df, store, root, ForcedCsvReader())
    is_loaded = col("status") == ingest.LOADED
    outcome = (
        when(col("object_key").isNull(), "invalid")
        .when(col("status") == ingest.REJECTED, "empty")
        .when(is_loaded, "success")
        .otherwise("failed")
    )
    reply = when(
        is_loaded, format_string("File %s processed successfully", "object_key")
    ).alias("reply")
    return ledger_df.select(
        "request_id",
        *LOCATION_COLUMNS,
        outcome.alias("outcome"),
        reply,
        "row_count",
        "output_path",
    )


def ingest_manifest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest every CSV file listed in the manifests and return one ledger row per URI. Schemas may differ by file."""
    store = ObjectStore.from_tables(spark, data_dir)
    root = root or new_run_folder(spark, "ingest_manifest")
    manifest_df = manifests.parse_manifest_uris(
        read_table(spark, data_dir, "manifest_entries")
    )
    ledger_df = ingest.ingest_and_record(manifest_df, store, root)
    return ledger_df.select(
        "uri",
        *LOCATION_COLUMNS,
        "status",
        "row_count",
        "column_count",
        "filled_cells",
        "output_path",
        "error",
    )


def ingest_by_format(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest all objects, selecting the CSV, JSON or Parquet reader by extension and rejecting other formats."""
    store = ObjectStore.from_tables(spark, data_dir)
    root = root or new_run_folder(spark, "ingest_by_format")
    objects_df = store.objects.select(
        col("object_id").alias("listed_id"), *LOCATION_COLUMNS
    )
    return ingest.ingest_and_record(
        objects_df, store, root, ExtensionDispatchReader(), trusted=True
    ).select(
        col("listed_id").alias("object_id"),
        keys.file_format("object_key").alias("file_format"),
        "status",
        "row_count",
        "column_count",
        "output_path",
    )


def backfill_unannounced(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Backfill CSV files that have no matching notification."""
    store = ObjectStore.from_tables(spark, data_dir)
    root = root or new_run_folder(spark, "backfill_unannounced")
    references_df = messages.extract_references(
        read_table(spark, data_dir, "queue_messages")
    )
    unnotified_df = checkpoint(
        reconcile.find_unnotified_objects(
            store.files("csv").objects, references_df
        ).select(*LOCATION_COLUMNS)
    )
    ledger_df = ingest.ingest_and_record(unnotified_df, store, root, trusted=True)
    return ledger_df.select("object_id", *LOCATION_COLUMNS, "row_count", "output_path")


def parquet_sink(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    clock: datetime = PROCESSING_TIME,
    reload_since: datetime = datetime(2025, 3, 15, tzinfo=UTC),
    reload_clock: datetime = datetime(2025, 4, 2, tzinfo=UTC),
) -> DataFrame:
    """Load all CSV files, reload those modified since ``reload_since``, and summarize the final output.

    A reload overwrites only that object's rows. Both runs are recorded in ``<root>/ledger``.
    Files that could not be written are returned with null summary columns.
    """
    store = ObjectStore.from_tables(spark, data_dir).files("csv")
    root = root or new_run_folder(spark, "parquet_sink")
    ledger = ingest.get_run_ledger(spark, root)
    modified_df = store.objects.where(col("modified_at") >= reload_since)
    for run_no, (objects_df, processing_time) in enumerate(
        [(store.objects, clock), (modified_df, reload_clock)], 1
    ):
        ledger.write(
            ingest.ingest(
                objects_df.select(*LOCATION_COLUMNS),
                store,
                f"{root}/data",
                clock=processing_time,
                trusted=True,
            ),
            run_no,
        )
    output_paths_df = (
        ledger.read()
        .groupBy("object_id")
        .agg(F.max("output_path").alias("output_path"))
    )
    summary_df = summarize_loads(output_paths_df.dropna()).where(col("row_count") > 0)
    return summary_df.unionByName(
        output_paths_df.where("output_path IS NULL").select("object_id"),
        allowMissingColumns=True,
    )


def delivery_volume_gate(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    history: int = 7,
    factor: int = 4,
) -> DataFrame:
    """Publish each CSV file unless its row count is anomalous compared with the sender's recent deliveries.

    Quarantined files are listed in ``<root>/held``. The result includes the published row count for each file.
    """
    store = ObjectStore.from_tables(spark, data_dir)
    root = root or new_run_folder(spark, "delivery_volume_gate")
    files_df = checkpoint(
        read_outlines(store.files("csv")).select(
            "object_id", *LOCATION_COLUMNS, "modified_at", "row_count"
        )
    )
    volume_checks_df = checkpoint(
        deliveries.detect_volume_anomalies(files_df, history, factor)
    )
    is_anomalous = col("verdict").isin(deliveries.TOO_SMALL, deliveries.TOO_LARGE)
    save(volume_checks_df.where(is_anomalous), f"{root}/held")
    ledger_df = ingest.ingest_and_record(
        volume_checks_df.where(~is_anomalous).select(*LOCATION_COLUMNS),
        store,
        root,
        trusted=True,
    )
    published_df = summarize_loads(ledger_df.where(col("status") == ingest.LOADED))
    published_df = published_df.select(
        "object_id", col("row_count").alias("published_rows")
    )
    verdicts_df = volume_checks_df.select(
        "object_id", "row_count", "usual_rows", "verdict"
    )
    return verdicts_df.join(published_df, "object_id", "left").fillna(
        {"published_rows": 0}
    )


def incremental_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoffs: Sequence[datetime | None] = _WEEKLY_RUN_CUTOFFS,
) -> DataFrame:
    """Run one incremental load per cutoff, ingesting CSV files uploaded before it that are not yet in the ledger.

    A cutoff of None disables the time filter. Returns the ledger aggregated per file, with its output row count.
    Files that never loaded successfully have a null run number and row count.
    """
    store = ObjectStore.from_tables(spark, data_dir)
    root = root or new_run_folder(spark, "incremental_ingest")
    for cutoff in cutoffs:
        objects_df = (
            store.objects.where(col("modified_at") < cutoff)
            if cutoff
            else store.objects
        )
        ingest.ingest_new(objects_df, store, root)
    ledger_df = ingest.get_run_ledger(spark, root).read()
    is_loaded = col("status") == ingest.LOADED
    run_no = F.min(when(is_loaded, col(BATCH_COLUMN))).cast("int").alias("run_no")
    runs_df = ledger_df.groupBy("object_id").agg(
        run_no, F.max("source_file").alias("source_file")
    )
    return runs_df.join(
        summarize_loads(ledger_df.where(is_loaded)).select("object_id", "row_count"),
        "object_id",
        "left",
    )
