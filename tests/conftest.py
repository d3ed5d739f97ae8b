from __future__ import annotations

import os
from pathlib import Path

import pytest

from landfall.session import start_session
from tests.support.datasets import CachedJobRunner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.explainMode": "simple",
            # As on a cluster, tasks cannot import the library from the working directory.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark, data_root) -> CachedJobRunner:
    """A sample dataset with one month of typical traffic."""
    return CachedJobRunner(spark, data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(spark, data_root) -> CachedJobRunner:
    """A sample dataset large enough for model training."""
    return CachedJobRunner(spark, data_root / "sf0.1")


@pytest.fixture(scope="session", params=["sample", "oddities"])
def dataset(request) -> CachedJobRunner:
    return request.getfixturevalue(request.param)
