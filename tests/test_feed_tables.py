"""Tests for the tables and reports that jobs write in addition to their returned result."""

from __future__ import annotations
from datetime import date
from decimal import Decimal

from landfall.operators.quarantine import feed_table_path
from landfall.plans import feeds
from tests.support.datasets import (
    append_rows,
    add_objects,
    assert_same_rows,
    read_output_folder,
    rows_of,
)


def test_feed_table_uses_declared_types_regardless_of_column_names(spark, tmp_path):
    declared_schema = {
        "a.b": "decimal(4,1)",
        "A.B": "string",
        "_file_name": "date",
        "_Source_File": "int",
    }
    append_rows(
        tmp_path,
        "feed_columns",
        [
            ("..", name, n, declared_schema[name], False)
            for n, name in enumerate(declared_schema)
        ],
    )
    data_dir = add_objects(
        tmp_path, {"../x.csv": ["_file_name,a.b", "2025-03-01,07.5", "soon,1"]}
    )

    quarantine_df = feeds.typed_load_quarantine(spark, data_dir, f"{tmp_path}/out")
    assert rows_of(quarantine_df, "reason", "col_name") == [("bad_value", "_file_name")]
    table = read_output_folder(feed_table_path(f"{tmp_path}/out", "..")).drop_columns(
        "_processing_timestamp"
    )
    assert table.to_pylist() == [
        {
            "a.b": Decimal("7.5"),
            "A.B_": "07.5",
            "_file_name": date(2025, 3, 1),
            "_source_file": "x.csv",
        }
    ]


def test_compaction_is_idempotent_and_writes_one_file_per_day(spark, tmp_path):
    readings = [
        "reading_id,read_at",
        "1,2025-03-01 23:59:59",
        "2,2025-03-02T00:30:00+01:00",
        "3,",
    ]
    data_dir = add_objects(
        tmp_path, {"meters/first.csv": readings[:3], "meters/resent.csv": readings}
    )
    for _ in range(2):
        daily_summary_df = feeds.compact_loads(spark, data_dir, f"{tmp_path}/out")
    assert_same_rows(
        rows_of(daily_summary_df, "read_day", "rows_dropped", "file_count"),
        [("2025-03-01", 2, 1), ("unknown", 0, 1)],
    )
    compacted_rows = rows_of(
        read_output_folder(f"{tmp_path}/out/meters"), "reading_id", "_source_file"
    )
    assert_same_rows(
        compacted_rows, [(1, "first.csv"), (2, "first.csv"), (3, "resent.csv")]
    )
