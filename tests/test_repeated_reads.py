"""Tests for how often loaders scan the lines table and how they handle edge-case rows. All rows are synthetic."""

from __future__ import annotations

import pytest

from landfall.functions.keys import LOCATION_COLUMNS
from landfall.plans import loads
from landfall.sources.store import ObjectStore
from tests.support.datasets import (
    append_rows,
    add_objects,
    assert_same_rows,
    make_timestamp,
    read_output_folder,
    rows_of,
    settings,
)


def get_scan_row_counts(plan, column: str = "line_text") -> list[int]:
    """Return the row count of each scan of ``column`` in an executed plan. Reused exchanges add no scans."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_scan_row_counts(plan.executedPlan(), column)
    if plan.nodeName().endswith("QueryStage"):
        return get_scan_row_counts(plan.plan(), column)
    if (
        plan.nodeName().startswith("Scan parquet")
        and column in plan.schema().fieldNames()
    ):
        return [plan.metrics().apply("numOutputRows").value()]
    children = map(plan.children().apply, range(plan.children().size()))
    return [
        row_count
        for child in children
        for row_count in get_scan_row_counts(child, column)
    ]


@pytest.fixture
def lines_read(spark, monkeypatch):
    """Return a function that sums the rows scanned for a column across all checkpointed DataFrames."""
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def count_scanned_rows(column: str = "line_text") -> int:
        return sum(
            sum(get_scan_row_counts(df._jdf.queryExecution().executedPlan(), column))
            for df in checkpointed_dfs
        )

    return count_scanned_rows


def add_edge_case_lines(data_dir, object_id: int, text: str) -> None:
    """Append a duplicated line, a line with null text and a line with a null object ID."""
    duplicates = [(object_id, 20, text)] * 2
    append_rows(
        data_dir, "object_lines", [*duplicates, (object_id, 21, None), (None, 22, text)]
    )


@pytest.mark.parametrize(
    "setting",
    [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    ],
)
def test_incremental_ingest_scans_text_once_with_more_partitions_than_cores(
    spark, tmp_path, lines_read, setting
):
    data_dir = add_objects(tmp_path, {"a.csv": ["n", "1", "2"], "b.csv": ["m", "x"]})
    with settings(spark, {setting: str(spark.sparkContext.defaultParallelism + 1)}):
        ledger_df = loads.incremental_ingest(spark, data_dir, cutoffs=[None, None])
    assert_same_rows(rows_of(ledger_df), [(1, 1, "a.csv", 2), (2, 1, "b.csv", 1)])
    assert lines_read() == 5


def test_incremental_ingest_handles_null_duplicate_and_blank_lines(spark, tmp_path):
    data_dir = add_objects(
        tmp_path,
        {"a.csv": ["", "n", "1", " "], "empty.csv": [], "blank.csv": ["", "\r"]},
    )
    add_edge_case_lines(tmp_path, 1, "2")
    append_rows(tmp_path, "stored_objects", [(4, "b", None, 1, make_timestamp())])
    ledger_df = loads.incremental_ingest(
        spark, data_dir, cutoffs=[make_timestamp(), make_timestamp(minutes=2), None]
    )
    assert_same_rows(
        rows_of(ledger_df),
        [(1, 2, "a.csv", 3), (2, 3, "empty.csv", 0), (3, 3, "blank.csv", 0)],
    )


def test_ingest_by_format_counts_lanes_once_and_scans_text_once_per_format(
    spark, tmp_path, lines_read
):
    contents = {
        "a.json": ['{"n": 1}'],
        "b.csv": ["n,m", "1,2"],
        "c.json": ['{"n": 1}', '{"m": [2]}'],
    }
    ledger_df = loads.ingest_by_format(spark, add_objects(tmp_path, contents))
    assert_same_rows(
        rows_of(ledger_df, "object_id", "row_count", "column_count"),
        [(1, 1, 1), (2, 2, 2), (3, 2, 2)],
    )
    assert (lines_read(), lines_read("line_no")) == (2 * 5, 3 * 5)


def test_ingest_by_format_handles_null_duplicate_blank_and_corrupt_lines(
    spark, tmp_path
):
    # The last line of a.json is deliberately truncated.
    contents = {
        "a.json": ["\ufeff", '{"n": 1}\r', " ", '{"n":'],
        "empty.json": [],
        "blank.json": [""],
        "b.csv": ["n"],
    }
    data_dir = add_objects(tmp_path, contents)
    add_edge_case_lines(tmp_path, 1, '{"m": "x"}')
    add_edge_case_lines(tmp_path, 4, "1")
    ledger_df = loads.ingest_by_format(spark, data_dir)
    expected_counts = [(1, 4, 2), (2, 0, 0), (3, 0, 0), (4, 3, 1)]
    assert_same_rows(
        rows_of(ledger_df, "object_id", "row_count", "column_count"), expected_counts
    )
    output_table = read_output_folder(
        ledger_df.where("object_id = 1").first().output_path
    )
    expected_rows = [
        (1, None, None),
        (None, None, '{"n":'),
        (None, "x", None),
        (None, "x", None),
    ]
    assert rows_of(output_table, "n", "m", "_corrupt_record") == expected_rows


@pytest.mark.parametrize(("key", "scans"), [("small.csv", 0), ("large.csv", 1)])
def test_fetch_to_reread_materializes_only_small_subsets(spark, tmp_path, key, scans):
    data_dir = add_objects(tmp_path, {"small.csv": ["small.csv"]})
    append_rows(
        tmp_path, "stored_objects", [(2, "b", "large.csv", 1 << 20, make_timestamp())]
    )
    append_rows(tmp_path, "object_lines", [(2, 1, "large.csv")])
    store = ObjectStore.from_tables(spark, data_dir)
    lines_df = store.fetch_to_reread(
        store.objects.where(f"object_key = '{key}'").select(*LOCATION_COLUMNS)
    ).lines
    assert [line.line_text for line in lines_df.collect()] == [key]
    assert (
        len(get_scan_row_counts(lines_df._jdf.queryExecution().executedPlan())) == scans
    )
