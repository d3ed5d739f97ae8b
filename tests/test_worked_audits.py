"""Tests for audits and monitors with hand-computed expected results. All files and events are synthetic."""

from __future__ import annotations

import json
from datetime import date

from landfall.plans import history, listings, notifications, quality
from tests.support.brute import BOM
from tests.support.datasets import (
    append_rows,
    add_objects,
    assert_same_rows,
    make_timestamp,
    make_storage_event,
    make_flat_message,
    rows_of,
)

CREATED = "ObjectCreated:Put"
REMOVED = "ObjectRemoved:Delete"


def record(key: str, minute: int, event_name: str = CREATED, size: object = 1) -> dict:
    s3_entity = {"bucket": {"name": "b"}, "object": {"key": key, "size": size}}
    return {
        "eventName": event_name,
        "eventTime": make_timestamp(minutes=minute).isoformat(),
        "s3": s3_entity,
    }


def add_events(data_dir, *batches: list[dict]) -> str:
    """Write each batch of records as one event in its own file, duplicated to simulate redelivery."""
    for event_id, records in enumerate(batches):
        append_rows(
            data_dir,
            "storage_events",
            [
                (
                    event_id,
                    make_timestamp(days=event_id),
                    json.dumps({"Records": records}),
                )
            ]
            * 2,
        )
    return str(data_dir)


def test_header_check_returns_first_matching_status(spark, tmp_path):
    headers = ["ID,Note", "note,id", "id,z,note,a", "id,z", " id,note"]
    contents = {
        **{f"f/{n}.csv": [header] for n, header in enumerate(headers)},
        "f/none.csv": [],
        "g/x.csv": ["id"],
    }
    append_rows(
        tmp_path,
        "feed_columns",
        [("f", "id", 0, "int", True), ("f", "note", 1, "string", False)],
    )
    expected = [
        (1, "f", "match", [], []),
        (2, "f", "reordered", [], []),
        (3, "f", "extended", [], ["z", "a"]),
        (4, "f", "incomplete", ["note"], ["z"]),
        (5, "f", "unusable", ["id"], [" id"]),
        (6, "f", "unusable", ["id", "note"], []),
    ]
    assert_same_rows(
        rows_of(quality.header_check(spark, add_objects(tmp_path, contents))), expected
    )


def test_detects_schema_drift_and_unifies_schemas(spark, tmp_path):
    contents = {
        "f/s/1.csv": ["id,n,day,old", "1,2,2025-03-01,x"],
        "f/s/2.csv": ["id,unused"],
        "f/s/3.csv": ["ID,day,n,new", "2,2025-03-02,2.5,true"],
        "f/t/1.csv": ["id,day", "abc,2025-03-02 10:00:00"],
    }
    data_dir = add_objects(tmp_path, contents)
    expected_drift = [
        (3, "n", 1, "retyped", "int", "double", 1, 2),
        (3, "day", 1, "moved", "date", "date", 2, 1),
        (3, "old", 1, "removed", "string", None, 3, None),
        (3, "new", 1, "added", None, "boolean", None, 3),
    ]
    assert_same_rows(rows_of(quality.schema_drift(spark, data_dir)), expected_drift)
    expected_schema = [
        ("f", "id", "string", ["int", "string"], 4, True),
        ("f", "n", "double", ["double", "int"], 2, False),
        ("f", "day", "timestamp", ["date", "timestamp"], 3, False),
        ("f", "old", "string", ["string"], 1, False),
        ("f", "new", "boolean", ["boolean"], 1, False),
        ("f", "unused", "string", [], 1, False),
    ]
    assert_same_rows(rows_of(quality.schema_unify(spark, data_dir)), expected_schema)


def test_audits_and_profiles_malformed_csv(spark, tmp_path):
    lines = [
        BOM,
        "a,B,c\r",
        "007,é",
        "7,éé,",
        "7,é,,lost,",
        "  ",
        '"open,x',
        "007,éé,,",
        "back\\slash",
    ]
    data_dir = add_objects(tmp_path, {"f/ragged.csv": lines, "f/empty.csv": []})
    expected_audit = [
        (1, 6, 2, 2, 1, 2, 1, True, True),
        (2, 0, 0, 0, 0, 0, 0, False, False),
    ]
    assert_same_rows(rows_of(quality.csv_damage_audit(spark, data_dir)), expected_audit)
    expected_profile = [
        ("f", "a", 4, 0, 2, 3, "007", 2),
        ("f", "b", 4, 0, 2, 2, "é", 2),
        ("f", "c", 4, 4, 0, None, None, None),
    ]
    assert_same_rows(rows_of(quality.column_profile(spark, data_dir)), expected_profile)


def test_duplicate_detection_ignores_only_bom_line_endings_and_blank_lines(
    spark, tmp_path
):
    contents = [
        ["n", "1", "2"],
        [f"{BOM}n\r", "", "1\r", "2\r", " "],
        ["n", "2", "1"],
        ["N", "1", "2"],
        ["n", "1", '"2"'],
        ["n", "1", "2", "2"],
        ["n"],
        ["n"],
    ]
    data_dir = add_objects(
        tmp_path, {f"{n}.csv": lines for n, lines in enumerate(contents)}
    )
    assert_same_rows(
        rows_of(quality.duplicate_objects(spark, data_dir)),
        [(1, 1, 2, 2), (2, 1, 2, 2)],
    )


def test_delivery_gaps_use_per_sender_cadence(spark, tmp_path):
    days_by_prefix = {
        "daily/": [20, 21, 21, 22, 26],
        "daily/_": [24],
        "weekly/": [8, 15, 22],
        "rare/": [1, 2, 29],
    }
    uploads = [
        (prefix, make_timestamp(days=day - 1))
        for prefix, days in days_by_prefix.items()
        for day in days
    ]
    listing = [
        (object_id, "b", f"{prefix}{object_id}.csv", 1, uploaded_at)
        for object_id, (prefix, uploaded_at) in enumerate(uploads)
    ]
    append_rows(tmp_path, "stored_objects", listing)
    expected_gaps = [
        ("b", "daily", date(2025, 3, 22), date(2025, 3, 26), 4, 1),
        ("b", "daily", date(2025, 3, 26), None, 3, 1),
    ]
    assert_same_rows(
        rows_of(listings.delivery_gaps(spark, add_objects(tmp_path, {}))), expected_gaps
    )


def test_reconciles_stored_objects_and_unforwarded_records_with_queue(spark, tmp_path):
    data_dir = add_objects(tmp_path, {"a.csv": [], "a b.csv": []})
    bodies = [
        make_storage_event("a.csv", "a.csv"),
        make_flat_message("a.csv"),
        make_flat_message("a+b.csv"),
        make_flat_message(""),
    ]
    append_rows(
        tmp_path,
        "queue_messages",
        [(str(n), make_timestamp(minutes=n), body) for n, body in enumerate(bodies)]
        * 2,
    )
    expected_findings = [
        ("b", "a.csv", "matched", 1, 3, make_timestamp(), make_timestamp(minutes=1)),
        ("b", "a b.csv", "unannounced", 2, 0, None, None),
        (
            "b",
            "a+b.csv",
            "missing",
            None,
            1,
            make_timestamp(minutes=2),
            make_timestamp(minutes=2),
        ),
    ]
    assert_same_rows(
        rows_of(notifications.store_reconcile(spark, data_dir)), expected_findings
    )

    add_events(
        tmp_path,
        [
            record("sent", 0),
            {"s3": record("timeless", 0)["s3"]},
            record("", 0),
            record("a.csv", 0),
        ],
    )
    expected_unforwarded = [
        (0, 1, 1, "b", "timeless", False),
        (0, 3, 1, "b", "a.csv", True),
    ]
    assert_same_rows(
        rows_of(notifications.stranded_records(spark, data_dir)), expected_unforwarded
    )


def test_lateness_is_measured_against_strictly_earlier_messages(spark, tmp_path):
    # Message ID -> (sent minute, object key, event minute).
    messages = dict(
        new=(1, "a", 60),
        tied=(1, "x", 0),
        just=(2, "x", 50),
        stale=(3, "a", 49),
        late=(3, "y", 0),
    )
    rows = [
        (
            message_id,
            make_timestamp(minutes=sent_minute),
            make_flat_message(
                key, eventTime=make_timestamp(minutes=event_minute).isoformat()
            ),
        )
        for message_id, (sent_minute, key, event_minute) in messages.items()
    ]
    append_rows(tmp_path, "queue_messages", rows * 2)
    expected = [
        (
            "stale",
            0,
            "b",
            make_timestamp(minutes=49),
            make_timestamp(hours=1),
            660_000,
            True,
        ),
        ("late", 0, "b", make_timestamp(), make_timestamp(hours=1), 3_600_000, False),
    ]
    assert_same_rows(
        rows_of(notifications.late_notifications(spark, str(tmp_path))), expected
    )


def test_superseded_folder_has_replacement_only_if_newer_folder_has_files(
    spark, tmp_path
):
    messages = []
    for folder in ("a_1", "a_2", "b_1", "b_2"):
        messages += [
            f"Reading from s3a://b/{folder[0]}.csv",
            f"File processed and saved at: lake/n/{folder}",
        ]
    messages += ["Reading from s3a://b/a.csv", "Error processing file a.csv: timed out"]
    log_rows = [
        (
            1,
            second,
            " \t".join(
                [
                    f"[2025-03-01 00:00:{second:02d},000]",
                    "INFO",
                    "7",
                    "loader.py",
                    "load()",
                    message,
                ]
            ),
        )
        for second, message in enumerate(messages)
    ]
    append_rows(tmp_path, "listener_log", log_rows)
    output_paths = [
        "a_1/p",
        "a_1/_temporary/0/p",
        "a_2/p",
        "b_1/p",
        "c_1/_SUCCESS",
        "stray",
    ]
    append_rows(
        tmp_path,
        "output_files",
        [(f"lake/n/{path}", 10, make_timestamp()) for path in output_paths],
    )
    expected = [
        ("lake/n/a_1", "superseded", True, 2, 20),
        ("lake/n/a_2", "current", False, 1, 10),
        ("lake/n/b_1", "superseded", False, 1, 10),
        ("lake/n/c_1", "unlogged", False, 1, 10),
    ]
    assert_same_rows(
        rows_of(history.output_cleanup_plan(spark, str(tmp_path))), expected
    )
