"""Tests for restarting streaming jobs after a clean stop or a worst-case crash."""

from __future__ import annotations
from itertools import count

import pytest

from landfall.plans import streams
from landfall.sinks.tables import BatchTable
from tests.support.datasets import (
    append_rows,
    add_objects,
    assert_same_rows,
    make_timestamp,
    make_storage_event,
    make_flat_message,
    rows_of,
)


class SimulatedCrash(Exception):
    pass


def inject_crash_on_write(
    monkeypatch, table: str, crash_batch_no: int, after_write: bool
) -> None:
    """Raise ``SimulatedCrash`` just before or after the first write of the given batch to ``table``."""
    original_write = BatchTable.write
    attempts = count()

    def write_with_crash(self, df, batch_no):
        if not (
            self.path.endswith(f"/{table}")
            and batch_no == crash_batch_no
            and next(attempts) == 0
        ):
            return original_write(self, df, batch_no)
        if after_write:
            original_write(self, df, batch_no)
        raise SimulatedCrash

    monkeypatch.setattr(BatchTable, "write", write_with_crash)


def test_stream_forward_deduplicates_events_across_restarts(spark, tmp_path):
    for event_ids in ([1], [1, 2], []):
        append_rows(
            tmp_path,
            "storage_events",
            [
                (event_id, make_timestamp(), make_storage_event(f"{event_id}.csv"))
                for event_id in event_ids
            ],
        )
        statuses_df = streams.stream_forward(spark, str(tmp_path), f"{tmp_path}/out")
    assert_same_rows(
        rows_of(statuses_df), [(1, 200, 1, ["1.csv"]), (2, 200, 1, ["2.csv"])]
    )


def test_deduplicates_notification_redelivered_a_year_later(spark, tmp_path):
    for days, event_time in (
        (0, "2025-03-01T00:00:00Z"),
        (365, "2025-03-01T02:00:00+02:00"),
    ):
        append_rows(
            tmp_path,
            "queue_messages",
            [
                (
                    f"m{days}",
                    make_timestamp(days=days),
                    make_flat_message("a.csv", eventTime=event_time),
                )
            ],
        )
        notifications_df = streams.stream_dedupe_notifications(
            spark, str(tmp_path), f"{tmp_path}/out"
        )
    assert rows_of(notifications_df) == [("b", "a.csv", make_timestamp(), None, None)]


@pytest.mark.parametrize("job", [streams.stream_dedupe_notifications])
def test_empty_input_produces_empty_result(spark, tmp_path, job):
    for table_name in ("queue_messages", "storage_events"):
        (tmp_path / f"{table_name}.parquet").mkdir()
    assert job(spark, add_objects(tmp_path, {}), f"{tmp_path}/out [1]").count() == 0


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(2), 0)
    (tmp_path / "batch_no=1" / "_temporary").mkdir(parents=True)
    assert table.batches() == [0]
    assert_same_rows(rows_of(table.read()), [(0, 0), (1, 0)])
