"""Executor-side helpers that write, validate, copy and read back the part files in output folders.

A part's name and content depend only on its object's lines, so writes are idempotent. A retried or duplicate
task rewrites the same file, and losing an executor neither drops nor duplicates rows.

Each upload of an object has its own folder, so writing one never affects the output of another. The summary
file is written only after all parts are present.
"""

from __future__ import annotations

import json
import re
import shutil
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from landfall.functions.lineage import PROCESSING_TIMESTAMP, SOURCE_FILE
from landfall.session import pickle_module_by_value
from landfall.sinks.columns import BatchBuilder, add_lineage, type_name
from landfall.sources.parquet import decode
from landfall.storage import Storage
from landfall.tasks import Batches

pickle_module_by_value(__name__)

ROW_GROUP_BYTES = 64 << 20
WRITE_RESULT_SCHEMA = (
    "object_id bigint, output_path string, part string, row_count bigint, column_count int, filled_cells bigint, "
    "schema string, error string"
)
UPLOAD_PREFIX = "upload"
SUMMARY_FILE = "_LOADED.json"
SUMMARY_FIELDS = ("row_count", "column_count", "filled_cells", "schema")
# These errors fail only the affected object. An OSError indicates an output storage failure and fails the task.
_CONTENT_ERRORS = (ValueError, NotImplementedError, RecursionError)
_PART_NAME = re.compile(r"part-[0-9]{5,}\.parquet")
_UPLOAD_NAME = re.compile(rf"{UPLOAD_PREFIX}(--?[0-9]+){{0,2}}")


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending_bytes += pending[-1].nbytes if pending else 0
        if pending_bytes >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
        pending.append(batch)
    yield pa.Table.from_batches(pending)


def _write_part(
    storage: Storage, metadata: dict, batches: Batches, clock: datetime
) -> dict:
    """Add lineage columns to one or more batches, write them as one part file, and return the write result."""
    result = {
        **metadata,
        "part": f"part-{metadata['lane']:05d}.parquet",
        "row_count": 0,
        "filled_cells": 0,
    }

    def record_stats_and_add_lineage(batch: pa.RecordBatch) -> pa.RecordBatch:
        result["row_count"] += len(batch)
        result["filled_cells"] += sum(
            len(values) - values.null_count for values in batch.columns
        )
        result["schema"] = result.get("schema") or type_name(pa.struct(batch.schema))
        return add_lineage(batch, metadata["source_file"], clock)

    row_groups = _iter_row_groups(map(record_stats_and_add_lineage, batches))
    first_group = next(row_groups)
    with (
        storage.create(f"{metadata['output_path']}/{result['part']}") as stream,
        pq.ParquetWriter(stream, first_group.schema, store_schema=False) as writer,
    ):
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group)
    return result


def write_lines(
    make_builder: Callable[..., BatchBuilder],
    clock: datetime,
    storage: Storage,
    batches: Batches,
) -> Iterator[dict]:
    """Write sorted rows to part files. A non-null ``head`` starts a new part, and null ``content`` is skipped."""

    def iter_part_chunks() -> Iterator[tuple[dict, pa.Array]]:
        metadata = None
        for batch in batches:
            part_starts = pc.indices_nonzero(batch["head"].is_valid())
            chunk_metadata = [
                metadata,
                *map(json.loads, batch["head"].take(part_starts).to_pylist()),
            ]
            bounds = [0, *part_starts.to_pylist(), len(batch)]
            content = batch["content"]
            for metadata, start, end in zip(chunk_metadata, bounds, bounds[1:]):
                if start < end:
                    yield metadata, content[start:end].drop_null()

    for metadata, chunks in groupby(iter_part_chunks(), key=itemgetter(0)):
        try:
            build_batch = make_builder(metadata["layout"])
            yield _write_part(
                storage,
                metadata,
                (build_batch(content) for _, content in chunks),
                clock,
            )
        except _CONTENT_ERRORS as error:
            yield {
                "object_id": metadata["object_id"],
                "error": f"cannot be written as Parquet: {error}",
            }


def write_parquet_blob(clock: datetime, storage: Storage, blob: dict) -> Iterator[dict]:
    """Write one lane of a Parquet object to the part file described by its ``head``, preserving the schema."""
    metadata = json.loads(blob["head"])
    try:
        batches = decode(storage, blob)
        first_batch = next(batches)
        yield _write_part(
            storage,
            {**metadata, "column_count": first_batch.num_columns},
            chain([first_batch], batches),
            clock,
        )
    except _CONTENT_ERRORS as error:
        yield {"object_id": metadata["object_id"], "error": str(error)}


def _list_part_names(storage: Storage, folder: str) -> set[str]:
    return {
        file.base_name
        for file in storage.entries(folder)
        if file.size and _PART_NAME.fullmatch(file.base_name)
    }


def read_summary(storage: Storage, load: dict) -> Iterator[dict]:
    """Yield ``load`` merged with its stored summary if its ``output_path`` already contains a completed load."""
    path = f"{load['output_path']}/{SUMMARY_FILE}"
    if storage.info(path).size:
        with storage.open(path) as summary:
            yield {**load, **json.load(summary)}


def _write_summary(storage: Storage, folder: str, content: str) -> None:
    with storage.create(f"{folder}/{SUMMARY_FILE}") as summary:
        summary.write(content.encode())


def _truncate_parts(storage: Storage, folder: str, part_names: set[str]) -> None:
    """Overwrite parts with empty tables, so readers that already listed them do not hit a missing file."""
    for name in part_names:
        with storage.open(f"{folder}/{name}") as source:
            parquet_file = pq.ParquetFile(source)
        if parquet_file.metadata.num_rows:
            with storage.create(f"{folder}/{name}") as target:
                pq.write_table(parquet_file.schema_arrow.empty_table(), target)


def _source_has_changed(storage: Storage, load: dict) -> bool:
    info = load.get("source_uri") and storage.info(load["source_uri"])
    return bool(info) and (info.size, info.mtime) != (
        load["size_bytes"],
        load["modified_at"],
    )


def settle_folder(
    storage: Storage, load: dict, keep_uploads: bool = True
) -> Iterator[dict]:
    """Commit or roll back a load so that its folder contains either all of the upload's rows or none.

    A load fails if any of its ``parts`` is missing or its source file was replaced while being read. A failed load
    truncates the parts it wrote, unless an earlier load of the same upload had already completed.
    """
    if not (written_parts := set(load["parts"])):
        yield load
        return
    folder = load["output_path"]
    existing_parts = _list_part_names(storage, folder)
    if not written_parts <= existing_parts:
        load["error"] = f"output is missing: {min(written_parts - existing_parts)}"
    elif _source_has_changed(storage, load):
        load["error"] = "the file changed while it was being read"

    if not load["error"]:
        _truncate_parts(storage, folder, existing_parts - written_parts)
        _write_summary(
            storage, folder, json.dumps({name: load[name] for name in SUMMARY_FIELDS})
        )
        parent, _, current_upload = folder.rpartition("/")
        for upload in [] if keep_uploads else storage.entries(parent):
            if upload.base_name != current_upload and _UPLOAD_NAME.fullmatch(
                upload.base_name
            ):
                other_folder = f"{parent}/{upload.base_name}"
                _write_summary(storage, other_folder, "")
                _truncate_parts(
                    storage, other_folder, _list_part_names(storage, other_folder)
                )
    elif not any(read_summary(storage, load)):
        _truncate_parts(storage, folder, existing_parts)
    yield load


def list_parts(storage: Storage, load: dict) -> Iterator[dict]:
    """Yield a copy of ``load`` for each ``part`` in its ``output_path``."""
    for part in _list_part_names(storage, load["output_path"]):
        yield {**load, "part": part}


def copy_part(storage: Storage, copy: dict) -> Iterator[dict]:
    """Copy a ``part`` from ``output_path`` to ``copy_path``."""
    with (
        storage.open(f"{copy['output_path']}/{copy['part']}") as source,
        storage.create(f"{copy['copy_path']}/{copy['part']}") as target,
    ):
        shutil.copyfileobj(source, target, 1 << 23)
    yield copy


def measure_part(storage: Storage, load: dict, cells: bool) -> Iterator[dict]:
    """Yield statistics for each row group of a ``part``. Non-null values are counted only if ``cells`` is true."""
    lineage_cols = [PROCESSING_TIMESTAMP, SOURCE_FILE]
    with storage.open(f"{load['output_path']}/{load['part']}") as stream:
        parquet_file = pq.ParquetFile(stream)
        for index in range(parquet_file.num_row_groups or 1):
            group_indices = range(parquet_file.num_row_groups)[index : index + 1]
            table = parquet_file.read_row_groups(
                group_indices, None if cells else lineage_cols, use_threads=False
            )
            time_range = pc.min_max(table[PROCESSING_TIMESTAMP])
            yield {
                **load,
                "row_count": len(table),
                "filled_cells": sum(
                    len(values) - values.null_count
                    for values in table.drop_columns(lineage_cols).columns
                ),
                "first_written": time_range["min"].value,
                "last_written": time_range["max"].value,
            }
