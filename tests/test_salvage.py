"""Tests for redriving dead-letter messages. The malformed message bodies are synthetic."""

from __future__ import annotations

import json

from landfall.plans import notifications
from tests.support.datasets import (
    append_rows,
    add_objects,
    assert_same_rows,
    make_timestamp,
    make_storage_event,
    make_flat_message,
    rows_of,
)

RECORD = json.loads(make_storage_event("a.csv"))["Records"][0]
# Maps each message body to its expected (ref_pos, object_key, object_id) references.
CASES = {
    json.dumps(
        {"Type": "Notification", "Message": make_storage_event("a.csv", "x+y.csv")}
    ): [(0, "a.csv", 1), (1, "x+y.csv", 2)],
    json.dumps({"detail": {"bucket": {"name": "b"}, "object": {"key": "1+1.csv"}}}): [
        (0, "1+1.csv", 3)
    ],
    json.dumps({"Records": [RECORD, None, RECORD]}): [(2, "a.csv", 1)],
    json.dumps({"Records": RECORD}): [(0, "a.csv", 1)],
    json.dumps({"records": [RECORD]}): [(0, "a.csv", 1)],
    json.dumps({"Bucket": "b", "Key": "_hidden.csv"}): [(0, "_hidden.csv", None)],
    f"[7, {make_flat_message('gone.csv')}, {make_flat_message('')}]": [
        (1, "gone.csv", None)
    ],
    "{'bucket': 'b', 'key': 'a.csv'}": [(0, "a.csv", 1)],
    "s3://b/x y.csv": [(0, "x y.csv", 2)],
    **dict.fromkeys(
        [
            make_flat_message("a.csv"),
            make_storage_event("a.csv"),
            make_flat_message("a.csv")[:-3],
            "",
            "null",
            '{"Bucket": "b"}',
            "s3://b",
        ],
        [],
    ),
}


def test_redrives_wrapped_and_malformed_messages(spark, tmp_path):
    data_dir = add_objects(
        tmp_path,
        dict.fromkeys(["a.csv", "x y.csv", "1+1.csv", "1 1.csv", "_hidden.csv"], []),
    )
    append_rows(
        tmp_path,
        "queue_messages",
        [(body, make_timestamp(), body) for body in CASES] * 2,
    )

    recovered_df = notifications.redrive_dead_letters(
        spark, data_dir, f"{tmp_path}/out"
    )
    expected = [
        (body, *reference)
        for body, references in CASES.items()
        for reference in references
    ]
    assert_same_rows(
        rows_of(recovered_df, "message_id", "ref_pos", "object_key", "object_id"),
        expected,
    )
    redriven_df = notifications.manifest_filter(spark, f"{tmp_path}/out")
    assert_same_rows(
        rows_of(redriven_df, "object_key"), [("a.csv",), ("x y.csv",), ("1+1.csv",)]
    )


def test_most_sample_dead_letter_references_resolve_to_stored_objects(sample):
    recovered = sample.run(notifications.redrive_dead_letters)
    assert recovered["object_id"].null_count < recovered.num_rows / 2
