"""Exact top-k inner-product search by branch and bound on ball trees (Ram and Gray, KDD 2012).

Candidates are hash-partitioned into shards and queries into blocks, and each task searches one shard for one block.
Scores within a node are bounded above by ``query . centre + |query| * radius``. Nodes are visited in descending order
of that bound, and pruned for queries whose current kth score exceeds it. Among duplicate vectors, only the few with the
smallest ids are indexed, since the others lose every tie-break.

Shards are searched in rounds, each eight times as large as the last. After each round, every query's current kth score
is passed to later tasks as a lower bound, so they prune from the start and return only potential top-k results.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from landfall.llm.arrays import ArrowArray, list_to_ragged, mix64
from landfall.llm.stages import ResultBatches, map_cogroups
from landfall.llm.vectors import is_finite, deduplicate_by_key
from landfall.session import pickle_module_by_value
from landfall.workspace import checkpoint, checkpoint_and_measure

pickle_module_by_value(__name__)

# Target number of vector components per shard or query block (16 MB).
SHARD_COMPONENTS = 1 << 21
_MIN_SHARD_VECTORS = 1024
LEAF_VECTORS = 64
# Nearby queries traverse the tree as one batch.
_QUERY_BATCH_SIZE = 512
_ROUND_GROWTH_FACTOR = 8
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max


class BallTreeNode:
    """A bounding ball centred on the mean of the given ``rows`` of ``points``. Child nodes are built lazily."""

    def __init__(self, points: np.ndarray, rows: np.ndarray) -> None:
        self._points, self.rows = points, rows
        node_points = points[rows]
        self.centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - self.centre, axis=1)
        self._outermost = rows[distances.argmax()]
        # Pad the radius well beyond any floating-point rounding error in a bound.
        self.radius = distances.max() * (1 + 1e-9) + np.linalg.norm(self.centre) * 1e-9
        self._halves: list[BallTreeNode] = []

    def halves(self) -> list[BallTreeNode]:
        """Return the two child nodes, split at the median along the axis between two distant points."""
        if not self._halves:
            displacements = self._points[self.rows] - self._points[self._outermost]
            axis = displacements[np.linalg.norm(displacements, axis=1).argmax()]
            sorted_rows = self.rows[np.argsort(displacements @ axis, kind="stable")]
            self._halves = [
                BallTreeNode(self._points, rows)
                for rows in np.array_split(sorted_rows, 2)
            ]
        return self._halves

    def parts(self, size: int) -> Iterator[np.ndarray]:
        """Yield the row indices of the largest subtrees that have at most ``size`` rows."""
        if len(self.rows) <= size:
            yield self.rows
        else:
            for child in self.halves():
                yield from child.parts(size)


class TopKSearch:
    """Finds each query's top ``k`` candidates in one shard, among those scoring at least the query's ``floor``."""

    def __init__(
        self, shard: pa.Table, queries: pa.Table, k: int, exclude_self: bool
    ) -> None:
        width = max(
            np.diff(list_to_ragged(table["vector"])[1]).max()
            for table in (shard, queries)
        )
        vectors = _to_matrix(shard["vector"], width)
        candidate_rows = _limit_duplicates(vectors, k + exclude_self)
        self._vectors = vectors[candidate_rows]
        self._queries = _to_matrix(queries["vector"], width)
        self._points, self._targets = self._vectors.astype(
            np.float64
        ), self._queries.astype(np.float64)
        self._ids = shard["vec_id"].to_numpy()[candidate_rows]
        self._query_ids = queries["query_id"].to_numpy()
        self._exclude_self = exclude_self
        self._kth = queries["floor"].fill_null(_LOWEST).to_numpy().copy()
        # Each query's current top-k rows. The shard is sorted by id, so the out-of-range sentinel loses every tie.
        self._rows = np.full((len(queries), k), len(candidate_rows))
        self._scores = np.full((len(queries), k), _LOWEST)
        self.products = 0

    @cached_property
    def _doubles_are_exact(self) -> bool:
        return (
            np.abs(self._targets).sum(axis=1).max()
            * np.abs(self._points).max(initial=0)
            < 2**52
        )

    def _inner_products(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.products += len(queries) * len(rows)
        if self._doubles_are_exact:
            return (self._targets[queries] @ self._points[rows].T).astype(np.int64)
        exact_scores = self._queries[queries].astype(object) @ self._vectors[
            rows
        ].T.astype(object)
        return np.clip(exact_scores, _LOWEST, _HIGHEST).astype(np.int64)

    def _scan(self, queries: np.ndarray, rows: np.ndarray) -> None:
        scores = self._inner_products(queries, rows)
        is_eligible = scores >= self._kth[queries, None]
        if self._exclude_self:
            is_eligible &= self._query_ids[queries, None] != self._ids[rows]
        needs_update = is_eligible.any(axis=1)
        queries = queries[needs_update]
        is_eligible = is_eligible[needs_update]
        scores = np.hstack(
            [
                self._scores[queries],
                np.where(is_eligible, scores[needs_update], _LOWEST),
            ]
        )
        rows = np.hstack(
            [self._rows[queries], np.where(is_eligible, rows, len(self._ids))]
        )
        top_idx = np.lexsort((rows, ~scores))[:, : self._rows.shape[1]]
        self._scores[queries], self._rows[queries] = (
            np.take_along_axis(arr, top_idx, 1) for arr in (scores, rows)
        )
        self._kth[queries] = np.maximum(self._kth[queries], self._scores[queries, -1])

    def _descend(
        self, root: BallTreeNode, batch: np.ndarray, norms: np.ndarray
    ) -> None:
        tiebreaker = count()
        heap = [(0.0, next(tiebreaker), root, batch, np.full(len(batch), np.inf))]
        while heap:
            _, _, node, queries, bounds = heapq.heappop(heap)
            queries = queries[np.maximum(bounds, _LOWEST) >= self._kth[queries]]
            if len(queries) and len(node.rows) <= LEAF_VECTORS:
                self._scan(queries, node.rows)
            elif len(queries):
                for child in node.halves():
                    bounds = (
                        self._targets[queries] @ child.centre
                        + norms[queries] * child.radius
                    )
                    heapq.heappush(
                        heap, (-bounds.max(), next(tiebreaker), child, queries, bounds)
                    )

    def run(self) -> dict:
        """Run the search and return the ``query_id``, ``vec_id`` and ``score`` columns."""
        root = BallTreeNode(self._points, np.arange(len(self._points)))
        norms = np.linalg.norm(self._targets, axis=1)
        for batch in BallTreeNode(self._targets, np.arange(len(self._targets))).parts(
            _QUERY_BATCH_SIZE
        ):
            self._descend(root, batch, norms)
        query_idx, rank_idx = np.nonzero(self._rows < len(self._ids))
        vec_ids = self._ids[self._rows[query_idx, rank_idx]]
        return {
            "query_id": self._query_ids[query_idx],
            "vec_id": vec_ids,
            "score": self._scores[query_idx, rank_idx],
        }


def _to_matrix(vectors: ArrowArray, width: int) -> np.ndarray:
    components, offsets = list_to_ragged(vectors)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = components
    return matrix


def _limit_duplicates(vectors: np.ndarray, limit: int) -> np.ndarray:
    """Return row indices in order, dropping copies of a vector after the first ``limit``. Rows are grouped by hash."""
    hash_weights = mix64(np.arange(1, vectors.shape[1] + 1, dtype=np.uint64)).view(
        np.int64
    )
    order = np.argsort(vectors @ hash_weights, kind="stable")
    run_ids = np.cumulative_sum(
        (vectors[order[1:]] != vectors[order[:-1]]).any(axis=1), include_initial=True
    )
    return np.delete(
        np.arange(len(vectors)), order[limit:][run_ids[limit:] == run_ids[:-limit]]
    )


def _search_shard(
    shard: pa.Table, queries: pa.Table, k: int, exclude_self: bool
) -> ResultBatches:
    if len(shard) and len(queries):
        yield TopKSearch(shard.sort_by("vec_id"), queries, k, exclude_self).run()


def quantise(embedding: Column, scale: int) -> Column:
    """Quantise each component to the 64-bit integer ``floor(scale * x)``. Return null if any is null or non-finite."""
    return when(
        is_finite(embedding),
        transform(embedding, lambda x: floor(x.cast("double") * scale)),
    )


def _checkpoint_vectors(rows: DataFrame, key: str) -> tuple[DataFrame, dict]:
    rows = rows.select(col(key).cast("long"), col("vector").cast("array<long>"))
    rows = deduplicate_by_key(rows.where(is_finite(rows["vector"])), key)
    return checkpoint_and_measure(
        rows, count=F.count("*"), width=F.max(F.size("vector"))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 10, exclude_self: bool = True
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have a ``query_id``, candidates a ``vec_id``, and both an integer ``vector``. The score is the exact inner
    product, clamped to the 64-bit range, with ties broken by the smaller id. ``exclude_self`` skips the candidate with
    the query's own id. Shorter vectors are zero-padded. Rows with a null id, vector or component are dropped.
    Rows are deduplicated by id, keeping the vector that sorts first. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (queries, query_stats), (candidates, candidate_stats) = _checkpoint_vectors(
        queries, "query_id"
    ), _checkpoint_vectors(candidates, "vec_id")
    capacity = max(
        1,
        SHARD_COMPONENTS
        // max(query_stats["width"] or 0, candidate_stats["width"] or 0, k, 16),
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        candidate_stats["count"] // capacity + 1,
        min(candidate_stats["count"] // _MIN_SHARD_VECTORS, parallelism + 1),
    )
    num_blocks = query_stats["count"] // capacity + 1
    queries = queries.withColumn(
        "block", pmod(xxhash64("query_id"), lit(num_blocks)).cast("int")
    )
    candidates = candidates.withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards)).cast("int")
    )
    candidates = candidates.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    search = partial(_search_shard, k=k, exclude_self=exclude_self)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )

    top_matches = None
    first_shard = 0
    round_queries = queries.withColumn("floor", lit(None).cast("long"))
    while True:
        last_shard = min(first_shard * _ROUND_GROWTH_FACTOR, num_shards - 1)
        round_candidates = candidates.where(
            col("shard").between(first_shard, last_shard)
        )
        round_queries = round_queries.withColumn(
            "shard", explode(sequence(lit(first_shard), lit(last_shard)))
        )
        matches = map_cogroups(
            round_candidates,
            round_queries,
            ["shard", "block"],
            search,
            "query_id long, vec_id long, score long",
        )
        matches = (
            matches if top_matches is None else matches.union(top_matches.drop("rank"))
        )
        top_matches = matches.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)
        if last_shard == num_shards - 1:
            return top_matches
        top_matches = checkpoint(top_matches)
        first_shard = last_shard + 1
        kth_scores = top_matches.where(col("rank") == k).select(
            "query_id", col("score").alias("floor")
        )
        round_queries = queries.join(kth_scores, "query_id", "left")
