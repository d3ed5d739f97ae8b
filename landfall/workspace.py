"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="landfall-"))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path in the shared folder for the output of one job run."""
    return f"{get_shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    path = new_run_folder(spark, purpose)
    filesystem, jvm_path = _hadoop_path(spark, path)
    filesystem.mkdirs(jvm_path)
    try:
        yield path
    finally:
        # A recursive delete on a mounted file system removes one file at a time, so delete subfolders in parallel.
        entries = filesystem.listStatus(jvm_path) if filesystem.exists(jvm_path) else []
        subfolders = [entry.getPath() for entry in entries if entry.isDirectory()]
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda subfolder: filesystem.delete(subfolder, True), subfolders
                )
            )
        filesystem.delete(jvm_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with Spark's default scheme and working directory, so that tasks resolve it consistently."""
    filesystem, jvm_path = _hadoop_path(spark, path)
    return filesystem.makeQualified(jvm_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children. Return an empty list if it does not exist."""
    filesystem, jvm_path = _hadoop_path(spark, folder)
    if not filesystem.exists(jvm_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(jvm_path)]


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without running a job. For a table, this is its file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared folder and return a DataFrame with truncated lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregates in ``metrics`` in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed, observation.get
