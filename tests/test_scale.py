"""Scalability tests covering physical plan shape and the handling of skewed keys."""

from __future__ import annotations

import math
import re
from dataclasses import replace
from itertools import combinations
from random import Random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id

from landfall import tasks
from landfall.operators import families
from landfall.operators.quantiles import exact_percentiles
from landfall.operators.skew import skew_join, running_sum, with_running_aggregates
from landfall.plans import history, listings, notifications, quality, scans
from landfall.plans.defaults import PROCESSING_TIME, METERS_SCHEMA
from landfall.sinks import loads
from landfall.sources.csv import read_by_name
from landfall.sources.files import FileStore
from landfall.sources.store import ObjectStore
from tests.support import brute
from tests.support.datasets import add_objects, write_store_files, rows_of, settings

TINY_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def get_plan_children(plan) -> list:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return [plan.executedPlan()]
    if plan.nodeName().endswith("QueryStage"):
        return [plan.plan()]
    return [plan.children().apply(index) for index in range(plan.children().size())]


def rows_from(plan) -> int:
    metric = plan.metrics().get("numOutputRows")
    return (
        metric.get().value()
        if metric.isDefined()
        else sum(map(rows_from, get_plan_children(plan)))
    )


def largest_sort(plan) -> int:
    """Return the largest input row count of any Sort node in an executed plan."""
    return max(
        [
            rows_from(plan) if plan.nodeName() == "Sort" else 0,
            *map(largest_sort, get_plan_children(plan)),
        ]
    )


def get_max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@pytest.mark.parametrize(
    "job",
    [
        scans.schema_report,
        scans.json_scan,
        quality.column_profile,
        listings.manifest_expand,
        notifications.stranded_records,
        history.output_verify,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample, plan_of, job
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        plan_of(job(spark, str(sample.folder))),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, plan_of):
    data_dir = str(sample.folder)
    assert "ReadSchema: struct<object_id:bigint,object_key:string>" in plan_of(
        listings.key_parts(spark, data_dir)
    )
    meters_store = ObjectStore.from_tables(spark, data_dir).feed("meters")
    assert "StringStartsWith(object_key,meters/)" in plan_of(meters_store.objects)
    assert "GreaterThanOrEqual(object_id," in plan_of(meters_store.narrowed().lines)


def test_header_join_broadcasts_or_falls_back_to_shuffle_by_lane(
    spark, sample, plan_of, monkeypatch
):
    store = ObjectStore.from_tables(spark, str(sample.folder))
    assert "Exchange hashpartitioning" not in plan_of(
        read_by_name(store, METERS_SCHEMA)
    )
    monkeypatch.setattr("landfall.sources.lines.MAX_BROADCAST_BYTES", 1000)
    plan = plan_of(read_by_name(store, METERS_SCHEMA))
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(object_id#\w+, lane#", plan
    )


def test_file_load_writes_from_scan_without_shuffle_or_materialization(
    spark, tmp_path, plan_of
):
    store = FileStore(spark, write_store_files(tmp_path, {"a.csv": "n\n1"})).fetch_one(
        "b", "a.csv"
    )
    store = replace(
        store, objects=store.objects.withColumn("output_path", lit(f"{tmp_path}/out"))
    )
    plan = plan_of(loads.write_csv(store, PROCESSING_TIME))
    assert "FileScan text" in plan and not re.search(
        "Exchange hashpartitioning|Sort ", plan
    )


def test_file_load_scans_three_times_without_sort_aggregate(
    spark, tmp_path, monkeypatch
):
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    store = FileStore(
        spark,
        write_store_files(
            tmp_path, {"a.csv": f'\n \nn,m\n1,"é,"\n{brute.BOM}\n{brute.BOM} \n2,\n'}
        ),
    )
    store = store.fetch_one("b", "a.csv")
    store = replace(
        store, objects=store.objects.withColumn("output_path", lit(f"{tmp_path}/out"))
    )
    outcomes_df = loads.finalize_loads(
        store.objects, loads.write_csv(store, PROCESSING_TIME)
    )
    assert rows_of(outcomes_df, "row_count", "filled_cells", "schema") == [
        (4, 5, "struct<n:string,m:string>")
    ]
    assert sum(plan.count("FileScan text") for plan in plans) == 3
    assert "SortAggregate" not in next(
        plan for plan in plans if "FileScan text" in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        scans.schema_report,
        scans.csv_scan_inferred,
        scans.csv_scan_legacy_time,
        quality.inference_loss_audit,
    ],
)
def test_scan_jobs_never_sort_all_lines_or_cells(spark, tmp_path, monkeypatch, job):
    lines = [
        "day,code",
        "1999-01-01,007",
        *(f"{year}-01-01,{year}" for year in range(2000, 3000)),
    ]
    checkpointed_dfs = []
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    result_df = job(spark, add_objects(tmp_path, {"a.csv": lines}))
    assert result_df.collect()
    assert (
        0
        < max(
            largest_sort(df._jdf.queryExecution().executedPlan())
            for df in [*checkpointed_dfs, result_df]
        )
        < 10
    )


def test_log_attempts_uses_materialized_markers_without_rescanning_log(
    spark, sample, plan_of
):
    assert "FileScan" not in plan_of(history.log_attempts(spark, str(sample.folder)))


def test_partition_count_scales_with_work_size(spark):
    assert (
        tasks.repartition_for_work(
            spark.range(1), "id", work_bytes=60 * tasks.TASK_BYTES
        ).rdd.getNumPartitions()
        >= 60
    )


def test_skew_join_splits_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 50_000, 1, 8).withColumn(
        "key", greatest(col("id") - 49_000, lit(0))
    )
    with settings(spark, TINY_PARTITIONS_CONF):
        assert (
            get_max_partition_fraction(
                skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            )
            < 0.2
        )


def test_running_sum_splits_hot_key_with_identical_timestamps(spark):
    skewed_df = spark.range(50_000).withColumns({"key": lit("hot"), "time": lit(0)})
    with settings(
        spark, {**TINY_PARTITIONS_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        assert (
            get_max_partition_fraction(
                with_running_aggregates(
                    skewed_df, ["key"], ["time", "id"], rank=running_sum(lit(1))
                )
            )
            < 0.25
        )


def test_percentiles_are_exact(spark):
    rng = Random(5)
    values = [rng.choice([7, rng.randint(-(10**7), 10**7)]) for _ in range(501)]
    df = spark.createDataFrame(pa.table({"value": [*values, None]})).withColumn(
        "key", lit(1)
    )
    result_df = exact_percentiles(
        df, ["key"], "value", low=1, middle=50, high=95, top=100
    ).drop("key")
    assert list(result_df.first()) == [
        sorted(values)[math.ceil(percent * 501 / 100) - 1]
        for percent in (1, 50, 95, 100)
    ]


@pytest.mark.parametrize("max_strangers", [5, 10_000])
def test_schema_families_are_exact_with_few_distinct_column_names(
    spark, tmp_path, monkeypatch, max_strangers
):
    monkeypatch.setattr("landfall.operators.families.MAX_STRANGERS", max_strangers)
    rng = Random(2)
    headers = {
        n: set(rng.sample(ascii_lowercase, rng.randint(1, 9))) for n in range(1, 400)
    }
    data_dir = add_objects(
        tmp_path, {f"{n}.csv": [",".join(names)] for n, names in headers.items()}
    )
    pairs = combinations(headers.items(), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if 5 * len(left & right) >= 3 * len(left | right)
    ]
    components = brute.find_connected_components(edges)
    assert len(set(components.values())) > 20
    actual = dict(
        rows_of(quality.schema_families(spark, data_dir), "object_id", "family_id")
    )
    assert actual == {n: components.get(n, n) for n in headers}


def test_schema_families_prune_candidate_pairs_without_rare_column_names(
    spark, tmp_path, monkeypatch
):
    rng = Random(4)
    names = [f"name{n}" for n in range(80)]
    headers = {n: rng.sample(names, 30) for n in range(1, 961)}
    # Two headers meet the Jaccard similarity threshold with 23 shared column names, but not with 22.
    for n in range(1, 41):
        headers[960 + n] = headers[n][: 22 + n % 2] + rng.sample(
            sorted({*names} - {*headers[n]}), 8 - n % 2
        )
    comparison_counts = []
    original_compare = families._stranger_links

    def compare_spy(candidates_df, *args):
        comparison_counts.append(candidates_df.agg(F.sum("strangers")).first()[0] // 2)
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(families, "_stranger_links", compare_spy)
    data_dir = add_objects(
        tmp_path, {f"{n}.csv": [",".join(header)] for n, header in headers.items()}
    )
    actual = dict(
        rows_of(quality.schema_families(spark, data_dir), "object_id", "family_id")
    )
    expected = brute.find_connected_components(
        [
            (a, b)
            for a, b in combinations(headers, 2)
            if len({*headers[a], *headers[b]}) <= 37
        ]
    )
    assert actual == {n: expected.get(n, n) for n in headers}
    assert 0 < sum(comparison_counts) < math.comb(len(headers), 2)
