"""Tests for ingesting files from disk. All file contents, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from landfall.functions.lineage import LINEAGE_COLUMNS
from landfall.operators.ingest import NOT_FOUND_ERROR, ingest, ingest_new, ingest_object
from landfall.operators.readers import ForcedCsvReader, CsvReader
from landfall.sinks.parts import settle_folder
from landfall.sources.files import FileStore
from landfall.sources.text_files import read_text_files
from landfall.storage import Storage
from tests.support import brute
from tests.support.datasets import write_store_files, read_output_folder, rows_of

FIXED_TIME = datetime(2024, 1, 1, tzinfo=UTC)
# The loaders must match Spark's built-in CSV source exactly on these files.
SAMPLE_FILES = {
    "names.csv": "a,A,,b c\n1,2,3,4",
    "ragged.csv": "a,b\n1\n\n2,3,4\n5,6\n",
    "header only.csv": "a,b",
    "windows.csv": f"{brute.BOM}a,b\r\n1,2\r\n",
    "quoted.csv": 'id,text\n1,"x, y"\n2,""\n3, padded \n',
    "escaped.csv": 'text,n\n"say \\"hi\\", ok",2\n"back\\\\",3\n"a\\b",4\nun\\quoted,5\n"\\"",6\n',
    "old mac.csv": "a,b\r1,2\r3,4\r",
    "marked.csv": f'{brute.BOM}"name,",a,b\n1,2\n',
    "numbers.csv": "i,z,l,w,d,b,e\n1,007,3000000000,123456789012345678901,1.5,true,\n-2,010,4,5,2,FALSE,\n",
    "times.csv": "d,t,z,s\n2024-01-02,2024-01-02 03:04:05,2024-01-02T03:04:05.123+01:00,1/2/2024\n",
}


def load(spark, base_dir: Path, object_keys, reader=CsvReader()) -> dict[str, dict]:
    """Ingest keys from bucket 'b' in ``<base_dir>/store`` and return the outcomes by key."""
    requests_df = spark.createDataFrame(
        pa.table({"object_key": list(object_keys)})
    ).withColumn("bucket_name", lit("b"))
    outcomes_df = ingest(
        requests_df,
        FileStore(spark, str(base_dir / "store")),
        str(base_dir / "out"),
        reader,
        FIXED_TIME,
    )
    return {
        outcome["object_key"]: outcome for outcome in outcomes_df.toArrow().to_pylist()
    }


def read_payload_rows(outcome: dict) -> list[tuple]:
    return rows_of(
        read_output_folder(outcome["output_path"]).drop_columns(list(LINEAGE_COLUMNS))
    )


def test_bulk_ingest_matches_spark_csv_reader(spark, tmp_path):
    write_store_files(tmp_path / "store", SAMPLE_FILES)
    for key, outcome in load(spark, tmp_path, SAMPLE_FILES).items():
        expected_df = spark.read.csv(
            str(tmp_path / "store" / "b" / key), header=True, inferSchema=True
        )
        expected_df = expected_df.withColumns(
            dict(zip(LINEAGE_COLUMNS, (lit(FIXED_TIME), lit(key))))
        )
        actual_df = spark.read.parquet(outcome["output_path"])
        assert actual_df.dtypes == expected_df.dtypes
        assert rows_of(actual_df) == rows_of(expected_df)


def test_keys_are_literal_and_path_traversal_is_rejected(spark, tmp_path):
    special_keys = [
        "a+b 100%.csv",
        "{x}*[y]?#=:.csv",
        "half%20coded.csv",
        "ミルケ/x.csv",
        "[1].csv",
        "a=1/1:2.csv",
    ]
    write_store_files(
        tmp_path / "store",
        dict.fromkeys(
            [*special_keys, "_hidden.csv", "../outside.csv", "dir.csv/x.csv"], "a\n1"
        ),
    )
    not_found_keys = [
        "*.csv",
        "half coded.csv",
        "_hidden.csv",
        "../outside.csv",
        "dir.csv",
        "dir.csv//x.csv",
        "gone.csv",
    ]
    outcomes = load(spark, tmp_path, [*special_keys, *not_found_keys])
    assert [outcomes[key]["source_file"] for key in special_keys] == list(
        map(brute.file_name, special_keys)
    )
    assert all(read_payload_rows(outcomes[key]) == [(1,)] for key in special_keys)
    assert {outcomes[key]["error"] for key in not_found_keys} == {NOT_FOUND_ERROR}


def test_bad_file_does_not_fail_other_files(spark, tmp_path):
    compressed = gzip.compress(b"a\n1\n2\n")
    files = {
        "a.txt": "a\n1",
        "latin.csv": b"a\n\xe9",
        "a.gz": compressed,
        "cut.gz": compressed[:-3],
        "a.bin": b"\0\1",
        "e": "",
    }
    write_store_files(tmp_path / "store", files)
    outcomes = load(spark, tmp_path, [*files, "x" * 400, "nul\0"], ForcedCsvReader())
    row_counts = {
        key: outcome["row_count"]
        for key, outcome in outcomes.items()
        if outcome["status"] == "loaded"
    }
    assert row_counts == {"a.txt": 1, "latin.csv": 1, "a.gz": 2, "e": 0}
    assert read_payload_rows(outcomes["latin.csv"]) == [("\N{REPLACEMENT CHARACTER}",)]
    assert outcomes["cut.gz"]["error"].startswith("damaged archive")


def test_missing_output_is_reported_as_error(tmp_path):
    outcome = {
        "output_path": str(tmp_path),
        "parts": ["part-00000.parquet"],
        "error": None,
    }
    assert next(settle_folder(Storage(), outcome))["error"].startswith(
        "output is missing"
    )


def test_interrupted_write_preserves_existing_file(tmp_path):
    (tmp_path / "part").write_bytes(b"earlier")
    with pytest.raises(KeyboardInterrupt), Storage().create(
        str(tmp_path / "part")
    ) as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"earlier"]


def test_ingest_object_overwrites_timestamped_folder_and_reports_errors(
    spark, tmp_path
):
    store = FileStore(
        spark,
        write_store_files(
            tmp_path / "store", {"in/sales.v2.csv": "n\n1\n2", "empty.csv": ""}
        ),
    )
    for _ in range(2):
        outcome = ingest_object(
            store, "b", "in/sales.v2.csv", str(tmp_path), FIXED_TIME
        )
    assert (outcome.status, outcome.row_count, outcome.schema) == (
        "loaded",
        2,
        "struct<n:int>",
    )
    assert outcome.output_path == f"{tmp_path}/sales.v2_1704067200"
    assert read_output_folder(outcome.output_path).num_rows == 2
    assert (
        ingest_object(store, "b", "empty.csv", str(tmp_path), FIXED_TIME).row_count == 0
    )
    assert (
        ingest_object(store, "b", "gone.csv", str(tmp_path), FIXED_TIME).error
        == NOT_FOUND_ERROR
    )
    assert (
        ingest_object(
            store, "b", "in/sales.v2.csv", f"{tmp_path}/store/b/empty.csv", FIXED_TIME
        ).status
        == "failed"
    )


def test_incremental_ingest_loads_only_new_files(spark, tmp_path):
    def run_ingest(files):
        store = FileStore(
            spark, write_store_files(tmp_path / "store", dict.fromkeys(files, "a\n1"))
        )
        return sorted(
            rows_of(
                ingest_new(
                    store.listing(["b", "none"], "in"), store, f"{tmp_path}/out"
                ),
                "object_key",
            )
        )

    assert run_ingest(["in/a.csv", "in/x/y/a.csv", "in/a.txt", "inbox/a.csv"]) == [
        ("in/a.csv",),
        ("in/x/y/a.csv",),
    ]
    assert run_ingest(["in/b.csv"]) == [("in/b.csv",)]
    assert run_ingest([]) == []


def test_large_listing_is_loaded_in_batches(spark, tmp_path, monkeypatch):
    batch_sizes = []

    def read_spy(session, paths):
        batch_sizes.append(len(paths))
        return read_text_files(session, paths)

    monkeypatch.setattr("landfall.sources.files.PORTION_FILES", 12)
    monkeypatch.setattr("landfall.sources.files.read_text_files", read_spy)
    text_files = {f"{number}.csv": f"n\n{number}" for number in range(30)}
    write_store_files(
        tmp_path / "store", {**text_files, "packed.csv": gzip.compress(b"n\n1")}
    )
    outcomes = load(spark, tmp_path, [*text_files, "packed.csv", "absent.csv"])
    assert [read_payload_rows(outcomes[key]) for key in text_files] == [
        [(number,)] for number in range(30)
    ]
    assert (outcomes["packed.csv"]["error"], outcomes["absent.csv"]["error"]) == (
        "not a text object",
        NOT_FOUND_ERROR,
    )
    assert len(batch_sizes) == 3 and max(batch_sizes) < sum(batch_sizes) == 30
