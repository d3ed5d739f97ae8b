"""Required and recommended Spark session settings."""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Allow duplicate JSON keys, keeping the last value. Spark rejects such documents by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Casting a dozen columns generates a whole-stage codegen method too large to JIT-compile. Make Spark split it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# These settings do not affect results. Most can only be set at session startup.
RECOMMENDED_SETTINGS = {
    "spark.app.name": "landfall",
    # Every micro-batch checkpoints a few small tables, which would otherwise accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let all streams and micro-batches share their generated code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS``. Called automatically by the readers and operators that depend on them."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def get_missing_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the ``defaults`` not set on the session. Local mode also defaults to one shuffle partition per core."""
    if spark.sparkContext.master.startswith("local"):
        defaults = {
            **defaults,
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with ``RECOMMENDED_SETTINGS``, overridden by ``settings``. Custom sessions are also supported."""
    spark = SparkSession.builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    for name, value in get_missing_settings(spark, {}).items():
        spark.conf.set(name, value)
    return configure(spark)


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
