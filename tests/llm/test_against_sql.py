from __future__ import annotations

import duckdb
import pytest

from landfall.llm import jobs
from landfall.plans.sql import build_job_sql
from tests.llm.support import sort_rows, collect_sorted_rows


@pytest.mark.parametrize(
    "job", [jobs.near_duplicate_embeddings, jobs.best_inner_products]
)
def test_job_matches_duckdb_sql_on_sample(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert collect_sorted_rows(job(spark, corpus_dir)) == sort_rows(
            connection.sql(build_job_sql(job)).fetchall()
        )
