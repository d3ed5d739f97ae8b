"""Small test cases with hand-computed expected results. All messages and logs are synthetic."""

from __future__ import annotations

import json
from datetime import date

from landfall.plans import history, loads, notifications, streams
from tests.support.brute import BOM
from tests.support.datasets import (
    append_rows,
    add_objects,
    assert_same_rows,
    make_timestamp,
    make_flat_message,
    rows_of,
)

VALID_RECORD = {
    "eventTime": "2025-03-01T00:00:00Z",
    "s3": {"bucket": {"name": "b"}, "object": {"key": "a+b.csv"}},
}
RECORD_WITHOUT_TIME = {"s3": VALID_RECORD["s3"]}
RECORD_WITHOUT_KEY = {**VALID_RECORD, "s3": {"bucket": {"name": "b"}, "object": {}}}
RECORD_WITH_NULL_KEY = {
    **VALID_RECORD,
    "s3": {"bucket": {"name": "b"}, "object": {"key": None}},
}


def make_records_message(*records) -> str:
    return json.dumps({"Records": records})


def test_message_disposition_reports_acknowledgement_per_listener(spark, tmp_path):
    # Message body -> (documented listener acks, modular listener acks, standalone listener acks, reference count).
    expected_by_body = {
        make_flat_message("a.csv"): (True, True, True, 1),
        make_flat_message("a.txt"): (True, True, True, 1),
        make_flat_message(None): (True, True, True, 1),
        make_flat_message(""): (True, True, True, 1),
        make_flat_message("a.csv", Records=[VALID_RECORD, RECORD_WITHOUT_KEY]): (
            True,
            True,
            True,
            1,
        ),
        make_records_message(VALID_RECORD, RECORD_WITHOUT_TIME, RECORD_WITH_NULL_KEY): (
            True,
            True,
            True,
            3,
        ),
        make_records_message(): (True, True, True, 0),
        make_records_message(VALID_RECORD, RECORD_WITHOUT_KEY, VALID_RECORD): (
            False,
            True,
            True,
            1,
        ),
        '{"Records": null}': (False, True, True, 0),
        '{"bucket": "b"}': (False, True, True, 0),
        "[]": (False, False, True, 0),
        '["bucket", "key"]': (False, False, False, 0),
        '"a bucket"': (False, False, True, 0),
        '"a bucket of keys"': (False, False, False, 0),
        "null": (False, False, False, 0),
        "17": (False, False, False, 0),
        '{"bucket": "b", "key":': (False, False, False, 0),
    }
    append_rows(
        tmp_path,
        "queue_messages",
        [(body, make_timestamp(), body) for body in expected_by_body] * 2,
    )
    actual = rows_of(notifications.message_disposition(spark, str(tmp_path)))
    assert_same_rows(
        actual, [(body, *disposition) for body, disposition in expected_by_body.items()]
    )


def test_forwarder_stops_at_first_incomplete_record(spark, tmp_path):
    cases = [
        (
            make_records_message(VALID_RECORD, RECORD_WITH_NULL_KEY, VALID_RECORD),
            200,
            ["a+b.csv", None, "a+b.csv"],
        ),
        (make_records_message(), 200, []),
        (
            make_records_message(VALID_RECORD, RECORD_WITHOUT_TIME, VALID_RECORD),
            500,
            ["a+b.csv"],
        ),
        (make_records_message(RECORD_WITHOUT_KEY, VALID_RECORD), 500, []),
        ('{"Event": "s3:TestEvent"}', 500, []),
        (make_records_message(VALID_RECORD)[:-1], 500, []),
    ]
    append_rows(
        tmp_path,
        "storage_events",
        [(event_id, make_timestamp(), case[0]) for event_id, case in enumerate(cases)]
        * 2,
    )
    expected = [
        (event_id, status, len(keys), keys)
        for event_id, (_, status, keys) in enumerate(cases)
    ]
    assert_same_rows(rows_of(streams.stream_forward(spark, str(tmp_path))), expected)


def test_reports_load_attempts_output_folders_and_throughput(spark, tmp_path):
    def make_log_line(second: int, message: str) -> str:
        return " \t".join(
            [
                f"[2025-03-01 00:00:{second:02d},000]",
                "INFO",
                "7",
                "loader.py",
                "load()",
                message,
            ]
        )

    first_run_lines = [
        make_log_line(0, "Reading from s3a://b/a b.csv"),
        make_log_line(2, "File processed and saved at: lake/n/a_1"),
        make_log_line(3, "Error processing file late.csv: too late to count"),
        make_log_line(4, "Reading from s3a://b/bad.csv"),
        "Traceback: File processed and saved at: nowhere",
        make_log_line(5, "Error processing file bad.csv: timed out"),
        make_log_line(6, "Reading from s3a://b/gone.csv"),
        make_log_line(13, "File processed and saved at: lake/n/gone_1"),
        make_log_line(20, "Reading from s3a://b/a b.csv"),
    ]
    log_rows = [(1, *line) for line in enumerate(first_run_lines)] + [
        (2, 0, make_log_line(21, "File processed and saved at: lake/n/x"))
    ]
    output_paths = [
        "a_1/part-0.parquet",
        "a_1/_SUCCESS",
        "a_1/.p.parquet",
        "a_1/t/part-1.parquet",
        "a_10/part-0.parquet",
    ]
    data_dir = add_objects(tmp_path, {"a b.csv": []})
    append_rows(tmp_path, "listener_log", reversed(log_rows))
    append_rows(
        tmp_path,
        "output_files",
        [(f"lake/n/{path}", 10, make_timestamp()) for path in output_paths],
    )

    expected_attempts = [
        (1, 0, "b", "a b.csv", make_timestamp(), "saved", 2000, "lake/n/a_1", None),
        (
            1,
            3,
            "b",
            "bad.csv",
            make_timestamp(seconds=4),
            "failed",
            1000,
            None,
            "Error processing file bad.csv: timed out",
        ),
        (
            1,
            6,
            "b",
            "gone.csv",
            make_timestamp(seconds=6),
            "saved",
            7000,
            "lake/n/gone_1",
            None,
        ),
        (
            1,
            8,
            "b",
            "a b.csv",
            make_timestamp(seconds=20),
            "interrupted",
            None,
            None,
            None,
        ),
    ]
    assert_same_rows(rows_of(history.log_attempts(spark, data_dir)), expected_attempts)
    expected_folders = [
        (1, 0, "lake/n/a_1", 4, True, 1, 10, True),
        (1, 6, "lake/n/gone_1", 0, False, 0, 0, False),
    ]
    assert_same_rows(rows_of(history.output_verify(spark, data_dir)), expected_folders)
    assert rows_of(history.load_throughput(spark, data_dir)) == [
        ("b", date(2025, 3, 1), 2, 1, 1, 1, 2000, 7000)
    ]


def test_quarantines_deliveries_with_anomalous_row_counts(spark, tmp_path):
    row_counts = [8, 20, 4, 2, 17, 32, 1]
    data_dir = add_objects(
        tmp_path,
        {f"s/{n}.csv": ["n", *["1"] * count] for n, count in enumerate(row_counts)},
    )
    expected = [
        *(
            (n, count, None, "unjudged", count)
            for n, count in enumerate(row_counts[:3], 1)
        ),
        (4, 2, 8, "normal", 2),
        (5, 17, 4, "too_large", 0),
        (6, 32, 8, "normal", 32),
        (7, 1, 8, "too_small", 0),
    ]
    assert_same_rows(
        rows_of(loads.delivery_volume_gate(spark, data_dir, f"{tmp_path}/out")),
        expected,
    )
    assert sorted(rows_of(spark.read.parquet(f"{tmp_path}/out/held"), "object_id")) == [
        (5,),
        (7,),
    ]
