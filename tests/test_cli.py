from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from landfall.cli import main
from landfall.plans.catalog import get_all_jobs
from landfall.sources.tables import SCHEMAS
from tests.support.datasets import (
    append_rows,
    add_objects,
    make_timestamp,
    make_storage_event,
    make_flat_message,
    write_store_files,
    read_output_folder,
    rows_of,
)


@pytest.fixture
def command(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and parsed JSON output."""

    def run(*arguments):
        return main(list(map(str, arguments))), json.loads(
            capsys.readouterr().out or "null"
        )

    return run


@pytest.fixture
def places(tmp_path):
    store_dir = write_store_files(
        tmp_path / "store", {"a.csv": "n\n1\n2", "a.txt": "n\n3"}
    )
    return "--files", store_dir, "--output", tmp_path / "out"


def test_listen_consumes_text_messages_from_folder(command, places, tmp_path):
    (tmp_path / "queue").mkdir()
    (tmp_path / "queue" / "1").write_text(
        "\n".join(
            [
                make_flat_message("a.csv"),
                make_storage_event("a.txt", "gone.csv"),
                "{cut",
                make_flat_message("a.csv"),
            ]
        )
    )
    result = command(
        "listen", "--queue", tmp_path / "queue", "--queue-format", "text", *places
    )
    assert result == (0, {"loaded": 1, "rejected": 1, "failed": 1})
    assert read_output_folder(f"{tmp_path}/out/rejects")["body"].to_pylist() == ["{cut"]


def test_watch_processes_each_file_once(command, places, tmp_path):
    assert command("watch", *places, "b") == (0, {"loaded": 1, "rejected": 1})
    write_store_files(tmp_path / "store", {"day=1/a+b 100% {x}.csv": "n\n1"})
    assert command("watch", *places, "b") == (0, {"loaded": 2, "rejected": 1})


def test_flat_listener_consumes_forwarded_events(command, places, tmp_path):
    append_rows(
        tmp_path,
        "storage_events",
        [
            (1, make_timestamp(), make_storage_event("a.csv", "a.txt")),
            (2, make_timestamp(), "{}"),
        ],
    )
    events_path = tmp_path / "storage_events.parquet"
    forwarder_dir = tmp_path / "forwarder"
    assert command("forward", "--events", events_path, "--output", forwarder_dir) == (
        0,
        {"200": 1, "500": 1},
    )
    assert command("listen-flat", "--queue", forwarder_dir / "outbox", *places) == (
        0,
        {"loaded": 2},
    )


def test_load_exit_code_reports_success_or_failure(command, places):
    exit_code, result = command("load", *places, "b", "a.csv")
    assert (exit_code, result["row_count"]) == (0, 2)
    assert command("load", *places, "b", "gone.csv")[0] == 1


def test_bulk_and_sweep_commands_load_files(command, places, tmp_path):
    (tmp_path / "list").write_text("s3://b/a.csv\ns3://b/a.txt\n")
    assert command("bulk", *places, tmp_path / "list") == (
        0,
        {"loaded": 1, "rejected": 1},
    )
    assert command("sweep", *places[:3], tmp_path / "swept", "b") == (0, {"loaded": 1})


def test_run_executes_built_in_job(command, sample, tmp_path):
    assert command(
        "run", "key_parts", sample.folder, "--save", tmp_path / "result"
    ) == (0, None)
    assert read_output_folder(f"{tmp_path}/result").num_rows == len(sample.objects)


def test_run_accepts_job_parameter_overrides(command, tmp_path):
    data_dir = add_objects(tmp_path, {"own/a.csv": ["fields,text", "7,x"]})
    overrides = (
        "--set=feed=own",
        '--set=schema={"text": "string", "fields": "int"}',
        "--set=clock=2025-03-01",
    )
    assert command(
        "run", "feed_union_by_name", data_dir, *overrides, "--save", tmp_path / "result"
    ) == (0, None)
    assert rows_of(read_output_folder(f"{tmp_path}/result")) == [
        (1, "x", 7, make_timestamp(), "a.csv")
    ]


def test_jobs_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    assert list(
        dict(line.split(None, 1) for line in capsys.readouterr().out.splitlines())
    ) == list(get_all_jobs())


@pytest.mark.parametrize(
    "arguments",
    [
        ["listen", "--queue", "q", "--output", "out"],
        ["load", "--files", "store", "--output", " ", "b", "a.csv"],
        ["run", "key_parts", "data", "--conf", "no value"],
        ["run", "key_parts", "data", "--root", "out"],
        ["run", "key_parts", "data", "--set", "feed=meters"],
        ["run", "delivery_gaps", "data", "--set", "today=soon"],
    ],
)
def test_invalid_arguments_exit_before_command_runs(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code
