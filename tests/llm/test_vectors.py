"""Tests for near-duplicate embedding clustering and top-k search."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from landfall.llm import ball_tree, collision_counting
from landfall.llm.ball_tree import TopKSearch, quantise, top_k
from landfall.llm.collision_counting import cluster_near_duplicate_vectors
from tests.llm.support import (
    sort_rows,
    find_connected_components,
    table,
    collect_sorted_rows,
    with_conflicting_columns,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
VECTORS_SCHEMA = "vec_id long, vector array<long>"


def make_vector_with_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    """Return a vector of random magnitude with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return (
        cosine * unit
        + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(orthogonal)
    ) * rng.uniform(0.1, 10)


@pytest.mark.parametrize(
    ("undivided", "part"), [(1 << 15, 2048), (1 << 15, 100), (50, 100)]
)
def test_counts_threshold_cluster_and_chain_edges_exactly_once(
    spark, monkeypatch, undivided, part
):
    monkeypatch.setattr(collision_counting, "UNDIVIDED_VECTORS", undivided)
    monkeypatch.setattr(collision_counting, "PART_VECTORS", part)
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(150, 32)))
    vectors += [
        make_vector_with_cosine(rng, vector, cosine)
        for vector in vectors[:100]
        for cosine in (0.98001, 0.97999)
    ]
    vectors += [vectors[0]] * 150 + [
        make_vector_with_cosine(rng, vectors[0], 0.99) for _ in range(150)
    ]
    for _ in range(40):
        vectors.append(make_vector_with_cosine(rng, vectors[-1], 0.985))
    labels = rng.choice([0, 0, 0, 0, 0, 1], len(vectors)).tolist()
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = range(len(vectors))
    cosines = unit_vectors @ unit_vectors.T
    edges = [
        pair
        for pair in combinations(ids, 2)
        if cosines[pair] >= 0.98 and labels[pair[0]] == labels[pair[1]]
    ]
    degree = Counter(node for edge in edges for node in edge)
    component_ids = find_connected_components(ids, edges)
    result_df = cluster_near_duplicate_vectors(
        table(spark, zip(ids, vectors, labels), EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (vec_id, degree[vec_id], component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id in ids
    )


@pytest.mark.parametrize("undivided", [1 << 15, 50])
def test_dense_near_duplicate_cores_are_counted_exactly_without_self_comparison(
    spark, monkeypatch, undivided
):
    monkeypatch.setattr(collision_counting, "UNDIVIDED_VECTORS", undivided)
    monkeypatch.setattr(collision_counting, "PART_VECTORS", 200)
    make_tiles, tiles = collision_counting._tiles, []
    monkeypatch.setattr(
        collision_counting,
        "_tiles",
        lambda df: tiles.append(make_tiles(df)) or tiles[0],
    )
    rng = np.random.default_rng(2)
    vectors = list(rng.normal(size=(60, 32)))
    vectors += [
        make_vector_with_cosine(rng, vectors[0], cosine)
        for cosine in rng.uniform(0.975, 0.996, 100)
    ]
    vectors += [make_vector_with_cosine(rng, vectors[1], 0.999) for _ in range(150)]
    non_core_count = len(vectors)
    vectors += [make_vector_with_cosine(rng, vectors[0], 0.998) for _ in range(1500)]
    vectors += [vectors[-1]] * 20
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = range(len(vectors))
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    degree = adjacency.sum(axis=1) - 1
    component_ids = find_connected_components(
        ids, np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    result_df = cluster_near_duplicate_vectors(
        table(spark, zip(ids, vectors, [0] * len(ids)), EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (vec_id, degree[vec_id], component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id in ids
    )
    tiles_per_trial = (
        tiles[0].where(col("first") >= non_core_count).groupBy("first", "trial").count()
    )
    assert tiles_per_trial.agg(F.max("count")).first()[0] <= math.ceil(
        non_core_count / 200
    )


def test_invalid_or_incomparable_vectors_have_no_near_duplicates(spark):
    edge_case_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2 + [[1.0, 2.0, 0.0]]
    singletons = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(edge_case_vectors, 10)
    ] + [(8, [1, 2], None), (9, [1, 2], None)]
    duplicates = [
        (1, [1e-300, 2e-300], 1),
        (2, [1e300, 2e300], 1),
        (3, [1, 2], 1),
        (3, [1, 2], 1),
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, [*singletons, *duplicates, (None, [1, 2], 1)], EMBEDDINGS_SCHEMA)
    )
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 2, 1, row[0] == 1) for row in duplicates
    ]
    assert collect_sorted_rows(
        cluster_near_duplicate_vectors(embeddings_df)
    ) == sort_rows([*expected, (None, 0, None, True)])
    assert (
        collect_sorted_rows(
            cluster_near_duplicate_vectors(table(spark, [], EMBEDDINGS_SCHEMA))
        )
        == []
    )


def brute_force_top_k(
    queries: dict[int, list[int]], vectors: dict[int, list[int]], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries.items():
        scores = (
            (-sum(map(int.__mul__, query, vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sort_rows(results)


@pytest.mark.parametrize("largest", [1, 1000, 2**30])
def test_sharded_top_k_is_exact_and_breaks_ties_by_smallest_id(
    spark, monkeypatch, largest
):
    monkeypatch.setattr(ball_tree, "SHARD_COMPONENTS", 16 * 40)
    monkeypatch.setattr(ball_tree, "LEAF_VECTORS", 4)
    components = (
        np.random.default_rng(largest)
        .integers(-largest, largest + 1, (400, 5))
        .tolist()
    )
    vectors = dict(
        enumerate(
            [*components, *[components[0]] * 200, [0] * 5, [], [largest, 1]], -300
        )
    )
    queries = {
        vec_id: vector
        for vec_id, vector in vectors.items()
        if vec_id % 6 == 0 or len(vector) < 5
    }
    queries_df = table(spark, queries.items(), "query_id long, vector array<long>")
    result_df = top_k(
        with_conflicting_columns(queries_df),
        with_conflicting_columns(table(spark, vectors.items(), VECTORS_SCHEMA)),
        7,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, vectors, 7)


def test_top_k_ignores_invalid_vectors(spark):
    embeddings = [
        [0.5, -0.0004],
        [1.0, 1.0],
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 0.0],
    ]
    embeddings_df = table(
        spark,
        [*enumerate(embeddings), (1, [1.0, 1.0]), (None, [9.0, 9.0])],
        EMBEDDINGS_SCHEMA,
    )
    vectors_df = embeddings_df.select(
        "vec_id", quantise(col("embedding"), 1024).alias("vector")
    )
    queries_df = vectors_df.withColumnRenamed("vec_id", "query_id")
    score = 512 * 1024 - 1024
    assert collect_sorted_rows(top_k(queries_df, vectors_df)) == [
        (0, 1, 1, score),
        (1, 1, 0, score),
    ]
    assert (
        collect_sorted_rows(top_k(queries_df, vectors_df.limit(0)))
        == collect_sorted_rows(top_k(queries_df.limit(0), vectors_df))
        == []
    )


def test_bounds_prune_clustered_vectors_and_score_floor_prunes_more():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.integers(-1000, 1000, (32, 8)), 256, axis=0) + rng.integers(
        -20, 20, (8192, 8)
    )
    shard = pa.table({"vec_id": np.arange(8192), "vector": points.tolist()})

    def count_dot_products(score_floor: int | None) -> int:
        queries = {
            "query_id": [0, 1],
            "vector": points[:2].tolist(),
            "floor": pa.array([score_floor] * 2, pa.int64()),
        }
        search = TopKSearch(shard, pa.table(queries), 10, exclude_self=True)
        search.run()
        return search.products

    assert 0 == count_dot_products(10**9) < count_dot_products(None) < 2 * 8192 / 3


@pytest.mark.parametrize("exclude_self", [True, False])
def test_skips_scoring_duplicates_that_lose_the_tie_break(exclude_self):
    shard = pa.table({"vec_id": np.arange(6000), "vector": [[3, 4], [1, 1]] * 3000})
    queries = pa.table(
        {"query_id": [2], "vector": [[3, 4]], "floor": pa.array([None], pa.int64())}
    )
    search = TopKSearch(shard, queries, 3, exclude_self)
    assert search.run()["vec_id"].tolist() == ([0, 4, 6] if exclude_self else [0, 2, 4])
    assert search.products <= 8
