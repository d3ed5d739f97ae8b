"""Tests for loading many small files. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import gzip
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import length

from landfall.operators.readers import ForcedCsvReader, ExtensionDispatchReader
from landfall.sources.lines import outline_from_lane_stats
from landfall.sources.text_files import read_text_files
from landfall.workspace import scratch_folder
from tests.support import brute
from tests.support.datasets import (
    assert_same_rows,
    write_store_files,
    rows_of,
    settings,
)
from tests.test_file_store import SAMPLE_FILES, load, read_payload_rows

DISCOVERY_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
FEW_FILES = "landfall.sources.text_files.FEW_FILES"


def write_files_and_get_sizes(
    base_dir: Path, contents: dict[str, bytes]
) -> dict[str, int]:
    """Write the files and return their sizes in bytes, keyed by path."""
    write_store_files(base_dir, contents)
    return {
        f"file:{base_dir}/b/{key}": len(content) for key, content in contents.items()
    }


@pytest.mark.parametrize(
    "ending, pack, source",
    [("csv", bytes, "binaryFile"), ("csv.gz", gzip.compress, "text")],
)
def test_small_files_share_listing_and_read_tasks(
    spark, tmp_path, capsys, ending, pack, source
):
    sc = spark.sparkContext
    file_count = 100 * spark.sparkContext.defaultParallelism
    sizes = write_files_and_get_sizes(
        tmp_path, {f"{n}.{ending}": pack(b"n\n%d" % n) for n in range(file_count)}
    )
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    lines_df = read_text_files(spark, sizes).lines
    assert lines_df.count() == 2 * file_count

    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) <= 2 * max(sc.defaultParallelism, 8)
    lines_df.explain()
    assert f"FileScan {source}" in capsys.readouterr().out


def test_read_text_files_preserves_session_config(spark, tmp_path):
    sizes = write_files_and_get_sizes(tmp_path, {"a.csv": b"n\n1"})
    read_text_files(spark, sizes)
    assert spark.conf.get(DISCOVERY_PARALLELISM_KEY, None) is None
    with settings(spark, {DISCOVERY_PARALLELISM_KEY: "3"}):
        read_text_files(spark, sizes)
        assert spark.conf.get(DISCOVERY_PARALLELISM_KEY) == "3"


def test_whole_file_reads_match_text_source_lines_headers_and_rejections(
    spark, tmp_path, monkeypatch
):
    rng, bom = Random(6), brute.BOM.encode()
    blank_tokens = [b"\n", b"\r", b"\r\n", b" ", bom]
    content_tokens = [
        b"a,b",
        b"\t",
        b"\0",
        b"\xff",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        *(char.encode() for char in "é\x85 😀"),
    ]
    samples = [
        rng.choices(blank_tokens + content_tokens[: n % 11], k=rng.randint(1, 9))
        for n in range(1500)
    ]
    files = {f"{n}.csv": b"".join(tokens) for n, tokens in enumerate(samples)}
    files |= dict.fromkeys(
        ["a+b 100%.csv", "{x}*[y]?#=:.csv", "[1].CSV", "a=1/1:2.csv", "ミルケ/x.json"],
        b"a\n1",
    )
    sizes = write_files_and_get_sizes(
        tmp_path, {**files, "mark.csv": bom, "packed.csv.gz": gzip.compress(b"a\n1")}
    )

    def read_with_threshold(file_threshold: int) -> list[list[tuple]]:
        monkeypatch.setattr(FEW_FILES, file_threshold)
        result = read_text_files(spark, sizes)
        return list(
            map(
                rows_of,
                (
                    result.scanned_lanes,
                    outline_from_lane_stats(result.scanned_tallies),
                    result.others,
                ),
            )
        )

    for whole_file_rows, text_source_rows in zip(
        read_with_threshold(0), read_with_threshold(len(sizes))
    ):
        assert text_source_rows
        assert_same_rows(whole_file_rows, text_source_rows)


@pytest.mark.parametrize(
    "reader, without_broadcast",
    [
        (ForcedCsvReader(), None),
        (ForcedCsvReader(), "sources.text_files"),
        (ExtensionDispatchReader(), None),
    ],
)
def test_load_results_are_independent_of_file_count_threshold(
    spark, tmp_path, monkeypatch, reader, without_broadcast
):
    if without_broadcast:
        monkeypatch.setattr(f"landfall.{without_broadcast}.MAX_BROADCAST_BYTES", 0)
    files = {
        **SAMPLE_FILES,
        "a.json": '{"b":1}\n{',
        "a.gz": gzip.compress(b"a\n1"),
        "0.csv": b"\0",
        "blank.csv": " \n",
    }

    def load_with_threshold(file_threshold: int) -> dict[str, tuple]:
        monkeypatch.setattr(FEW_FILES, file_threshold)
        write_store_files(tmp_path / str(file_threshold) / "store", files)
        outcomes = load(spark, tmp_path / str(file_threshold), files, reader)
        return {
            key: (
                outcome["error"],
                outcome["schema"],
                outcome["row_count"] and read_payload_rows(outcome),
            )
            for key, outcome in outcomes.items()
        }

    assert load_with_threshold(0) == load_with_threshold(len(files))


def test_whole_file_read_skips_small_file_replaced_by_large_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(FEW_FILES, 0)
    sizes = write_files_and_get_sizes(
        tmp_path, {"kept.csv": b"kept", "replaced.csv": b"old"}
    )
    write_store_files(tmp_path, {"replaced.csv": b"x" * (5 << 20)})
    assert rows_of(read_text_files(spark, sizes).lines.select(length("line_text"))) == [
        (len("kept"),)
    ]


def test_scratch_folder_cleanup_is_recursive_and_does_not_follow_symlinks(
    spark, tmp_path
):
    write_store_files(tmp_path, {"kept.csv": "n"})
    with scratch_folder(spark, "trial") as path:
        scratch_dir = Path(path.removeprefix("file:"))
        write_store_files(
            scratch_dir, dict.fromkeys(["x/a.csv", "../c/a.csv", "../a.csv"], "n")
        )
        (scratch_dir / "link").symlink_to(tmp_path)
    assert not scratch_dir.exists() and (tmp_path / "b" / "kept.csv").exists()
