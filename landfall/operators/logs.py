"""Reconstructs load attempts from listener logs, reports on them and retries the failed ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    overlay,
    regexp_extract,
    struct,
    substr,
    substring,
    when,
)

from landfall.functions import keys, times
from landfall.functions.evaluation import evaluate_once
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.functions.types import parse_as
from landfall.operators.ingest import LOADED, ingest
from landfall.operators.quantiles import exact_percentiles
from landfall.operators.readers import ForcedCsvReader
from landfall.operators.skew import running_min, with_running_aggregates
from landfall.sinks.tables import BatchTable, KeyedTable
from landfall.sources.lines import line_block_id
from landfall.sources.store import ObjectStore
from landfall.workspace import checkpoint

SAVED = "saved"
FAILED = "failed"
INTERRUPTED = "interrupted"

# Log message prefixes that mark the start, success and failure of a load.
START_PREFIX = "Reading from "
SAVED_PREFIX = "File processed and saved at: "
FAILED_PREFIX = "Error processing file "

# A log entry has a timestamp, level, source line, source file and function before its message.
_LOG_ENTRY_PATTERN = (
    r"\A\[[0-9-]{10} [0-9:]{8},[0-9]{3}\] \t(?:[^\t]* \t){3}[^\t]*\(\) \t"
)

_RETRY_LEDGER_SCHEMA = (
    "bucket_name string, object_key string, last_outcome string, status string, attempt_count bigint, "
    "row_count bigint, output_path string, error string"
)


def parse_log_entries(log_lines: DataFrame) -> DataFrame:
    """Add each line's ``logged_at`` and ``message``. Both are null for stack traces and truncated lines."""
    line = col("line_text")
    entry_prefix = col("entry_start")
    logged_at = parse_as(
        overlay(substring(entry_prefix, 2, 23), lit("."), 20), "timestamp"
    )
    return (
        log_lines.withColumn(
            "entry_start", evaluate_once(regexp_extract(line, _LOG_ENTRY_PATTERN, 0))
        )
        .withColumn("logged_at", evaluate_once(logged_at))
        .withColumn(
            "message",
            when(col("logged_at").isNotNull(), substr(line, length(entry_prefix) + 1)),
        )
        .drop("entry_start")
    )


def extract_load_attempts(log_lines: DataFrame) -> DataFrame:
    """Return one row per load attempt, keyed by the ``run_id`` and ``line_no`` of its start marker.

    The next start, success or failure marker in the same run determines the ``outcome``. ``end_no`` is the line
    number of the success or failure marker.
    """
    line = col("line_text")
    prefixes = "|".join((START_PREFIX, SAVED_PREFIX, FAILED_PREFIX))
    may_be_marker = (
        line.contains(START_PREFIX)
        | line.contains(SAVED_PREFIX)
        | line.contains(FAILED_PREFIX)
    )
    markers = parse_log_entries(log_lines.where(may_be_marker)).where(
        col("message").rlike(rf"\A(?:{prefixes})")
    )
    markers = checkpoint(markers.drop("line_text"))
    next_marker = running_min(struct("line_no", "logged_at", "message"))
    markers = with_running_aggregates(
        markers,
        ["run_id"],
        ["line_no"],
        line_block_id("line_no"),
        following=True,
        end=next_marker,
    )

    def strip_prefix(prefix: str, message: Column) -> Column:
        return substr(message, lit(len(prefix) + 1))

    end_message = col("end.message")
    is_saved = end_message.startswith(SAVED_PREFIX)
    is_failed = end_message.startswith(FAILED_PREFIX)
    return markers.where(col("message").startswith(START_PREFIX)).select(
        "run_id",
        "line_no",
        *keys.split_uri(strip_prefix(START_PREFIX, col("message"))),
        col("logged_at").alias("started_at"),
        when(is_saved, SAVED)
        .when(is_failed, FAILED)
        .otherwise(INTERRUPTED)
        .alias("outcome"),
        when(
            is_saved | is_failed, times.millis_between("logged_at", "end.logged_at")
        ).alias("duration_ms"),
        when(is_saved, strip_prefix(SAVED_PREFIX, end_message)).alias("output_path"),
        when(is_failed, end_message).alias("error_message"),
        when(is_saved | is_failed, col("end.line_no")).alias("end_no"),
    )


def last_attempt(*columns: str) -> Column:
    """Return an aggregate expression for a struct with the given columns of the latest attempt."""
    return F.max(struct("started_at", "run_id", "line_no", *columns))


def compute_daily_throughput(attempts: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute attempt counts by outcome, bytes saved and p50/p95 duration of saved loads per bucket and day."""
    group_keys = ["bucket_name", "load_day"]
    attempts = attempts.where(col("bucket_name").isNotNull())
    attempts = checkpoint(
        attempts.select(
            *LOCATION_COLUMNS,
            times.utc_date("started_at").alias("load_day"),
            "outcome",
            "duration_ms",
        )
    )
    is_saved = col("outcome") == SAVED
    daily_totals = (
        attempts.join(objects, LOCATION_COLUMNS, "left")
        .groupBy(*group_keys)
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in (SAVED, FAILED, INTERRUPTED)
            ),
            coalesce(F.sum(when(is_saved, col("size_bytes"))), lit(0)).alias(
                "saved_bytes"
            ),
        )
    )
    return daily_totals.join(
        exact_percentiles(
            attempts.where(is_saved), group_keys, "duration_ms", p50_ms=50, p95_ms=95
        ),
        group_keys,
        "left",
    )


def compute_freshness(attempts: DataFrame, objects: DataFrame) -> DataFrame:
    """Report whether each object's current content has been loaded, and the upload-to-output lag in milliseconds.

    ``state`` is 'fresh' if a load that began after the last upload was saved, 'stale' if only earlier ones were,
    'failing' if none was, and 'untried' if there are no attempts. ``redundant_loads`` counts duplicate loads of
    the current content.
    """
    is_saved = col("outcome") == SAVED
    is_current = is_saved & (col("started_at") >= col("modified_at"))
    state = (
        when(bool_or(is_current), "fresh")
        .when(bool_or(is_saved), "stale")
        .when(count("outcome") > 0, "failing")
        .otherwise("untried")
    )
    lag_ms = times.millis_between("modified_at", "started_at") + col("duration_ms")
    # An outer join could not split a hot key's skewed partition, so objects without attempts are unioned in afterwards.
    matched_attempts = attempts.join(objects, LOCATION_COLUMNS).select(
        *objects.columns, "outcome", "started_at", "duration_ms"
    )
    return (
        matched_attempts.unionByName(objects, allowMissingColumns=True)
        .groupBy("object_id", *LOCATION_COLUMNS)
        .agg(
            state.alias("state"),
            F.min(when(is_current, lag_ms)).alias("lag_ms"),
            greatest(count_if(is_current) - 1, lit(0)).alias("redundant_loads"),
        )
    )


def retry_unsaved(
    attempts: DataFrame, store: ObjectStore, root: str, clock: datetime | None = None
) -> DataFrame:
    """Retry every object whose latest attempt was not saved, and return the updated ledger.

    The ledger under ``root`` is initialized with one row per object from ``attempts``. The retry outcomes,
    'recovered' or 'failed', are then upserted without rewriting the other rows.
    """
    ledger = KeyedTable(
        BatchTable(attempts.sparkSession, f"{root}/ledger", _RETRY_LEDGER_SCHEMA),
        LOCATION_COLUMNS,
    )
    latest_attempts = (
        attempts.where(col("bucket_name").isNotNull())
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            last_attempt("outcome", "output_path", "error_message").alias("last"),
            count("*").alias("attempt_count"),
        )
    )
    outcome = col("last.outcome")
    initial_state = {
        "output_path": col("last.output_path"),
        "error": col("last.error_message"),
    }
    initial_state = ledger.log.write(
        latest_attempts.withColumns(
            {"last_outcome": outcome, "status": outcome, **initial_state}
        ),
        0,
    )

    retry_requests = initial_state.where(col("status") != SAVED).select(
        *LOCATION_COLUMNS, "last_outcome", "attempt_count"
    )
    retry_outcomes = ingest(
        retry_requests, store, f"{root}/data", ForcedCsvReader(), clock, trusted=True
    )
    status = when(col("status") == LOADED, "recovered").otherwise(FAILED)
    ledger.add(
        retry_outcomes.withColumns(
            {"status": status, "attempt_count": col("attempt_count") + 1}
        ),
        1,
    )
    return ledger.read()
