from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from landfall.llm import jobs
from landfall.llm.ring_sharding import MAX_LAPS, HashRing, assign_shards
from tests.llm.support import (
    get_final_plan,
    sort_rows,
    table,
    collect_sorted_rows,
    with_conflicting_columns,
)


def test_balances_sample_across_sixteen_shards_without_python_udfs(
    spark, corpus_dir, corpus
):
    result_df = jobs.balanced_shards(spark, corpus_dir)
    expected = (
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in corpus.items()
    )
    assert collect_sorted_rows(result_df, "doc_id", "size", "text_crc32") == sort_rows(
        expected
    )
    loads = [len(corpus) // 16 + (shard < len(corpus) % 16) for shard in range(16)]
    expected_assignments = (
        (shard, slot, "rows", None)
        for shard in range(16)
        for slot in range(loads[shard])
    )
    assert collect_sorted_rows(
        result_df, "shard", "slot", "law", "grown_shard"
    ) == sort_rows(expected_assignments)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))


@pytest.mark.parametrize(
    "ring",
    [HashRing(7, 5), HashRing(4, 8, slack=0.2), HashRing(1, 1), HashRing(700, 2)],
)
def test_assignments_match_sequential_bounded_load_hashing(spark, ring):
    texts = (
        ["hot"] * 200
        + [None, None, "", "x" * 100_000]
        + [f"text {i}" for i in range(400)]
    )
    docs_df = table(spark, [*enumerate(texts), (0, "hot"), (None, "no id")])
    key_hash = xxhash64("text")
    ordered_rows = (
        docs_df.orderBy(pmod(xxhash64(key_hash), lit(MAX_LAPS)), key_hash, "doc_id")
        .select("doc_id", key_hash)
        .collect()
    )
    nodes = ring.nodes()
    capacities = ring.capacities(len(ordered_rows))
    loads = Counter()
    expected = []
    for doc_id, position in ordered_rows:
        start = bisect_left(nodes, (position, 0))
        shard = next(
            shard
            for _, shard in nodes[start:] + nodes[:start]
            if loads[shard] < capacities[shard]
        )
        expected.append((doc_id, shard, loads[shard], "rank"))
        loads[shard] += 1
    sharded_df = assign_shards(
        with_conflicting_columns(docs_df), ring, "text", "doc_id"
    )
    assert collect_sorted_rows(
        sharded_df, "doc_id", "shard", "slot", "rank"
    ) == sort_rows(expected)


def test_adding_shard_reassigns_few_rows(spark):
    sharded_dfs = (
        assign_shards(spark.range(20_000), HashRing(num_shards), "id", "id")
        for num_shards in (16, 17)
    )
    before, after = (dict(collect_sorted_rows(df, "id", "shard")) for df in sharded_dfs)
    assert sum(before[key] != after[key] for key in before) < 2.5 * len(before) / 17


def test_empty_input_returns_no_assignments(spark):
    assert (
        collect_sorted_rows(
            assign_shards(table(spark, []), HashRing(16), "text", "doc_id")
        )
        == []
    )
