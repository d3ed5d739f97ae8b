"""Streaming jobs that monitor storage events. Events update the affected results however late they arrive."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import DataStreamWriter

from landfall.functions import times
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators import changes, messages, reconcile
from landfall.operators.deliveries import SENDER_KEY
from landfall.operators.events import explode_event_records
from landfall.operators.skew import skew_join
from landfall.streaming.job import EVENT_COLUMNS, QUEUE_COLUMNS, StreamJob
from landfall.workspace import checkpoint, checkpoint_and_measure


def _lookup_history(
    history: DataFrame, lookup_keys: DataFrame, time_key: str
) -> DataFrame:
    """Return the ``history`` rows matching ``lookup_keys``. A range filter on ``time_key`` enables data skipping."""
    lookup_keys, bounds = checkpoint_and_measure(
        lookup_keys.distinct(), first=F.min(time_key), last=F.max(time_key)
    )
    rows_in_range = history.where(
        col(time_key).between(bounds["first"], bounds["last"])
    )
    return checkpoint(
        skew_join(rows_in_range, lookup_keys, lookup_keys.columns, "left_semi")
    )


class ArrivalMonitor(StreamJob):
    """Aggregates creations, removals and incoming bytes per bucket and event-time hour."""

    inputs = (EVENT_COLUMNS,)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "bucket_name string, window_start timestamp, creations bigint, removals bigint, created_bytes bigint"
        self.table = self.keyed_table("hours", schema, ["bucket_name", "window_start"])

    def writer(self, events: DataFrame) -> DataStreamWriter:
        hourly_changes = changes.aggregate_hourly_changes(explode_event_records(events))
        return hourly_changes.writeStream.outputMode("update").foreachBatch(
            self.table.add
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ObjectCatalog(StreamJob):
    """Maintains the latest state of every object referenced by an event."""

    inputs = (EVENT_COLUMNS,)

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        state_ddl = "changed_at timestamp, is_deleted boolean, size_bytes bigint, change_count bigint"
        self.table = self.keyed_table(
            "catalog",
            f"bucket_name string, object_key string, {state_ddl}",
            LOCATION_COLUMNS,
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        states = changes.get_latest_states(explode_event_records(events))
        return states.writeStream.outputMode("update").foreachBatch(self.table.add)

    def result(self) -> DataFrame:
        return self.table.read()


class BurstTracker(StreamJob):
    """Sessionizes each folder's uploads into bursts, which end after more than ``session_gap`` of inactivity.

    A late upload can merge two bursts, but a session window cannot retract rows it has already emitted. The
    table therefore has one row per folder and time slot, holding the burst that the slot belongs to. Each
    micro-batch recomputes only the bursts adjacent to its uploads and upserts the rows for their slots.
    """

    inputs = (EVENT_COLUMNS,)

    def __init__(self, spark: SparkSession, root: str, session_gap: timedelta) -> None:
        super().__init__(spark, root)
        self.pause = session_gap
        slot_ddl = "bucket_name string, folder string, slot bigint"
        uploads_ddl = (
            "object_key string, first_at timestamp, last_at timestamp, uploads bigint"
        )
        burst_ddl = "burst_start timestamp, burst_end timestamp, uploads bigint, distinct_keys bigint"
        self.uploads = self.history_table("uploads", f"{slot_ddl}, {uploads_ddl}")
        self.table = self.keyed_table(
            "bursts", f"{slot_ddl}, {burst_ddl}", [*SENDER_KEY, "slot"]
        )

    def writer(self, events: DataFrame) -> DataStreamWriter:
        return changes.uploads(explode_event_records(events)).writeStream.foreachBatch(
            self.process
        )

    def process(self, uploads: DataFrame, batch_id: int) -> None:
        """Update the bursts with one micro-batch of uploads."""
        slots = self.take_in(changes.aggregate_upload_slots(uploads, self.pause))
        self.uploads.add(slots, batch_id)
        if batch_id > 0:
            slots = slots.unionByName(self._uploads_of_adjacent_bursts(slots, batch_id))
        self.table.add(
            changes.explode_session_slots(
                changes.sessionize_uploads(slots, self.pause), self.pause
            ),
            batch_id,
        )

    def _uploads_of_adjacent_bursts(self, slots: DataFrame, batch_id: int) -> DataFrame:
        nearby_slots = slots.select(
            *SENDER_KEY,
            explode(sequence(col("slot") - 1, col("slot") + 1)).alias("slot"),
        )
        adjacent_bursts = (
            _lookup_history(self.table.read(before=batch_id), nearby_slots, "slot")
            .drop("slot")
            .distinct()
        )
        burst_slots = changes.explode_session_slots(adjacent_bursts, self.pause).select(
            *SENDER_KEY, "slot"
        )
        return _lookup_history(self.uploads.read(before=batch_id), burst_slots, "slot")

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .where(col("slot") == times.time_slot_index("burst_start", self.pause))
            .drop("slot")
        )


class ForwardAuditor(StreamJob):
    """Counts the notifications that reached the queue within ``max_delay`` for each forwarded record.

    Consumes the event stream and the queue stream. A stream-stream join would pair all duplicates of a change and
    need a watermark to emit unmatched records. Instead, a record is 'missing' until its notification arrives.
    """

    inputs = (EVENT_COLUMNS, QUEUE_COLUMNS)

    def __init__(self, spark: SparkSession, root: str, max_delay: timedelta) -> None:
        super().__init__(spark, root)
        self.patience = max_delay
        record_ddl = "event_id bigint, record_pos int"
        change_ddl = "bucket_name string, object_key string, event_time timestamp, event_hour bigint"
        self.sightings = self.history_table(
            "sightings", f"{change_ddl}, seen_at timestamp, {record_ddl}"
        )
        audit_ddl = f"{record_ddl}, match_count bigint, verdict string, delay_ms bigint"
        self.table = self.keyed_table("verdicts", audit_ddl, ["event_id", "record_pos"])

    def writer(self, events: DataFrame, queue: DataFrame) -> DataStreamWriter:
        observations = reconcile.sightings(
            explode_event_records(events), messages.extract_references(queue)
        )
        return observations.writeStream.foreachBatch(self.process)

    def process(self, observations: DataFrame, batch_id: int) -> None:
        """Recompute the matches for all records of the changes observed in one micro-batch."""
        observations = self.take_in(
            observations.withColumn(
                "event_hour", times.time_slot_index("event_time", times.HOUR)
            )
        )
        self.sightings.add(observations, batch_id)
        if batch_id > 0:
            affected_keys = observations.select(*reconcile.CHANGE_KEYS, "event_hour")
            observations = observations.unionByName(
                _lookup_history(
                    self.sightings.read(before=batch_id), affected_keys, "event_hour"
                )
            )
        self.table.add(reconcile.match_forwarded(observations, self.patience), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()
