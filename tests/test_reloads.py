"""Tests that loads never lose or alter data. All file contents and failures are synthetic."""

from __future__ import annotations

import bz2
import gzip
import shutil
import zlib
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from pyarrow import fs
from landfall.functions.lineage import LINEAGE_COLUMNS
from landfall.operators.ingest import ingest
from landfall.operators.readers import ForcedCsvReader, ExtensionDispatchReader
from landfall.plans import loads
from landfall.sinks.parts import settle_folder
from landfall.sources.files import FileStore
from landfall.sources.parquet import decode, read_parquet
from landfall.sources.store import ObjectStore
from landfall.storage import Storage, build_s3_options, get_storage_settings
from tests.support.datasets import (
    append_rows,
    add_objects,
    make_timestamp,
    write_store_files,
    read_output_folder,
    rows_of,
    settings,
)
from tests.support.oddities import to_parquet_bytes
from tests.test_file_store import load, read_payload_rows


def read_output_with_spark(spark, outcome: dict):
    return spark.read.parquet(outcome["output_path"]).drop(*LINEAGE_COLUMNS)


def test_reload_preserves_unmanaged_folders(spark, tmp_path):
    write_store_files(tmp_path / "store", {"a.csv": "n\n1"})
    first_outcome = load(spark, tmp_path, ["a.csv"])["a.csv"]
    backup_dir = shutil.copytree(
        output_dir := first_outcome["output_path"].removeprefix("file:"),
        f"{output_dir}.backup",
    )
    write_store_files(tmp_path / "store", {"a.csv": "n\n22"})
    assert read_payload_rows(load(spark, tmp_path, ["a.csv"])["a.csv"]) == [(22,)]
    assert (
        read_payload_rows(first_outcome),
        read_payload_rows({"output_path": backup_dir}),
    ) == ([], [(1,)])


def test_load_fails_if_source_changes_during_read(spark, tmp_path):
    write_store_files(
        tmp_path,
        {
            "a.csv": "n\n1",
            "out/part-00000.parquet": to_parquet_bytes(pa.table({"n": [1]})),
        },
    )
    source_metadata = {
        "source_uri": f"{tmp_path}/b/a.csv",
        "size_bytes": 3,
        "modified_at": make_timestamp(),
    }
    write_result = {
        "output_path": f"{tmp_path}/b/out",
        "parts": ["part-00000.parquet"],
        "error": None,
    }
    assert (
        "changed"
        in next(settle_folder(Storage(), source_metadata | write_result))["error"]
    )
    assert read_output_folder(write_result["output_path"]).num_rows == 0


def test_nested_value_overflow_does_not_affect_other_rows(spark, tmp_path):
    seats = [*range(500), 2**40, *range(500)]
    trips = pa.table(
        {
            "vehicle": [{"seats": count} for count in seats],
            "counts": [[count] for count in seats],
        }
    )
    store = ObjectStore.from_tables(
        spark, add_objects(tmp_path, {"a.parquet": to_parquet_bytes(trips, 10_000)})
    )
    result_df, _ = read_parquet(store, "vehicle struct<seats: int>, counts array<int>")
    assert rows_of(result_df, "vehicle", "counts") == [
        ((n,), (n,)) if n < 500 else ((None,), None) for n in seats
    ]


def test_each_format_round_trips_with_all_fields_and_spark_types(spark, tmp_path):
    timestamp_literal = "TIMESTAMP '2024-01-02 03:04:05.678901'"
    original_df = spark.sql(
        f"SELECT {timestamp_literal} t, array(struct(t)) a, map(1, t) m, t::timestamp_ntz n"
    )
    original_df.coalesce(1).write.parquet(f"{tmp_path}/original")
    lines = [
        '{"x":[{"a":1}],"g":{"a":"-1 \\"q\\": 2","A":-2e0}}',
        '{"x":[{"a":1},{"A":2}],"g":{"a":"","A":0.5}}',
    ]
    files = {
        "spark.parquet": next((tmp_path / "original").glob("*.parquet")).read_bytes(),
        "forwards.json": "\n".join(lines),
        "backwards.json": "\n".join(reversed(lines)),
        "raw.csv": "a,A\n1,",
    }
    write_store_files(tmp_path / "store", files)
    outcomes = load(spark, tmp_path, files, ExtensionDispatchReader())
    outputs = {
        key: read_output_with_spark(spark, outcome) for key, outcome in outcomes.items()
    }
    assert (outputs["spark.parquet"].dtypes, rows_of(outputs["spark.parquet"])) == (
        original_df.dtypes,
        rows_of(original_df),
    )
    expected = [
        ((-2.0, '-1 "q": 2'), ((None, 1),)),
        ((0.5, ""), ((None, 1), (2, None))),
    ]
    assert (
        rows_of(outputs["forwards.json"])
        == rows_of(outputs["backwards.json"])[::-1]
        == expected
    )
    assert outputs["forwards.json"].dtypes[0] == ("g", "struct<A:double,a_:string>")
    assert rows_of(outputs["raw.csv"]) == [("a", "A"), ("1", None)]


def test_binary_detection_uses_entire_file_content(spark, tmp_path):
    lines = b"1\n" * 5000
    noise = Random(1).randbytes(300).replace(b"\0", b"")
    text_files = {
        "early.txt": b"n\n\0\n" + lines,
        "late.txt": b"n\n" + lines + b"\0\n",
        "PAR1.csv": b"PAR1\n1",
    }
    binary_files = {
        "early.bin": noise + lines,
        "late.bin": lines + noise,
        "noise.csv": noise,
        "a.csv": gzip.compress(lines),
    }
    write_store_files(tmp_path / "store", text_files | binary_files)
    errors = {
        key: outcome["error"]
        for key, outcome in load(
            spark, tmp_path, text_files | binary_files, ForcedCsvReader()
        ).items()
    }
    assert errors == dict.fromkeys(text_files) | dict.fromkeys(
        binary_files, "not a text object"
    )


def test_reads_all_codecs_and_isolates_corrupt_archives(spark, tmp_path):
    text = b"n\n" + b"".join(b"%d\n" % n for n in range(3000))
    spark.range(1).selectExpr(f"'{text.decode()}'").coalesce(1).write.text(
        f"{tmp_path}/lz4", compression="lz4"
    )
    compressed = {
        "a.csv.gz": gzip.compress(text),
        "a.csv.bz2": bz2.compress(text),
        "a.csv.deflate": zlib.compress(text),
    }
    corrupt = {f"cut {key}": content[:-9] for key, content in compressed.items()} | {
        "plain.gz": text,
        "empty.gz": b"",
    }
    compressed["a.csv.lz4"] = next((tmp_path / "lz4").glob("*.lz4")).read_bytes()
    corrupt["bad 100%.lz4"] = compressed["a.csv.lz4"][:8] + b"\xff" * (
        len(compressed["a.csv.lz4"]) - 8
    )
    write_store_files(tmp_path / "store", compressed | corrupt)
    outcomes = load(spark, tmp_path, compressed | corrupt, ForcedCsvReader())
    assert all(
        read_payload_rows(outcomes[key]) == [(n,) for n in range(3000)]
        for key in compressed
    )
    assert all(outcomes[key]["error"].startswith("damaged archive") for key in corrupt)


def test_sparse_line_numbers_produce_single_part_file(spark, tmp_path):
    data_dir = add_objects(tmp_path, {"a.csv": ["n"]})
    append_rows(
        tmp_path, "object_lines", [(1, 200_000 * n, str(n)) for n in range(1, 501)]
    )
    loads.parquet_sink(spark, data_dir, f"{tmp_path}/out")
    (part_file,) = (tmp_path / "out" / "data").rglob("*.parquet")
    assert read_output_folder(str(part_file))["n"].to_pylist() == list(range(1, 501))


def test_session_storage_settings_apply_to_reads_and_writes(spark, tmp_path):
    write_store_files(tmp_path / "store", {"a.csv": "n\n1\n2"})
    with settings(spark, {"fs.viewfs.mounttable.lake.link./mount": tmp_path.as_uri()}):
        mount = "viewfs://lake/mount"
        store = FileStore(spark, f"{mount}/store")
        outcome = ingest(store.listing(["b"]), store, f"{mount}/out").first()
        assert outcome.output_path.startswith(mount)
        assert rows_of(read_output_with_spark(spark, outcome)) == [(1,), (2,)]


def test_s3a_settings_map_to_arrow_options(spark):
    # These are dummy credentials.
    global_conf = {
        "access.key": "id",
        "secret.key": "secret",
        "endpoint": "store.example",
        "path.style.access": "true",
    }
    bucket_conf = {
        "bucket.b.access.key": "other",
        "bucket.b.connection.ssl.enabled": "false",
    }
    with settings(
        spark,
        {
            f"fs.s3a.{name}": value
            for name, value in (global_conf | bucket_conf).items()
        },
    ):
        storage_settings = get_storage_settings(spark)
    expected = {
        "secret_key": "secret",
        "endpoint_override": "store.example",
        "force_virtual_addressing": False,
    }
    assert build_s3_options(storage_settings, "a") == expected | {"access_key": "id"}
    assert build_s3_options(storage_settings, "b") == expected | {
        "access_key": "other",
        "scheme": "http",
    }


class FlakyStorage(Storage):
    """Local storage whose first ``timeouts`` reads raise ``TimeoutError``."""

    def __init__(self, timeouts: int) -> None:
        super().__init__()
        self.timeouts = timeouts

    def locate(self, uri):
        return self, uri

    def open_input_file(self, path):
        self.file = fs.LocalFileSystem().open_input_file(path)
        self.size, self.close = self.file.size, self.file.close
        return self

    def read_at(self, size, offset):
        self.timeouts -= 1
        if self.timeouts >= 0:
            raise TimeoutError("timed out")
        return self.file.read_at(size, offset)
