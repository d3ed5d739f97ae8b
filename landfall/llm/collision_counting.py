"""Near-duplicate embedding detection with collision-counting LSH (Huang, Feng, Zhang, Fang and Ng, VLDB 2015).

Unit vectors are sorted along each of many random projections. A vector collides with those inside a window centred
on it. Similar vectors collide on most projections and others on few, so cosine similarity is computed only for pairs
that reach a collision threshold. That threshold is derived from the target recall.

The work is reduced and distributed across tasks in four ways:

- Identical vectors are deduplicated into one representative, weighted by their count.
- Vectors within half the threshold angle of a dense cluster's centre form a *core*. A core is a clique, so its edge
  counts follow from its total weight, and its members are only compared with vectors outside it.
- Large labels are partitioned into cells by random hyperplanes, in as many independent trials as the recall requires.
  A pair is counted only in the first trial in which it shares a cell.
- Cells too large for one task are hash-partitioned into parts, and each task processes a pair of parts (a *tile*).

Each task emits one count and one edge per vector, never the individual pairs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    first,
    greatest,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from landfall.llm.arrays import (
    ArrowArray,
    ragged_to_list,
    union_components,
    list_to_ragged,
    concat_ranges,
)
from landfall.llm.chance import binomial_lower_bound
from landfall.llm.stages import ResultBatches, map_batches, map_groups
from landfall.llm.vectors import is_finite, deduplicate_by_key
from landfall.operators.components import connected_components, with_component
from landfall.operators.skew import skew_join
from landfall.session import pickle_module_by_value
from landfall.tasks import Batches
from landfall.workspace import checkpoint

pickle_module_by_value(__name__)

NUM_PROJECTIONS = 32
# Half-width of a collision window, as a multiple of the maximum distance between linked vectors.
WINDOW_RADIUS = 1.5
# Up to this many distinct vectors, processing a label whole is cheaper than the trials needed to partition it.
UNDIVIDED_VECTORS = 1 << 15
# Average number of vectors per part of a cell.
PART_VECTORS = 2048
# Approximate sample size for finding dense clusters in labels larger than one part. A dense cluster needs at least
# _DENSE_SAMPLES sampled vectors. The clusters found affect only performance, never the resulting edges.
SAMPLE_VECTORS = 512
_DENSE_SAMPLES = 16
_QUERY_BATCH_SIZE = 64


def _to_scaled_matrix(vectors: ArrowArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so its squared norm cannot overflow or underflow."""
    matrix = list_to_ragged(vectors)[0].reshape(len(vectors), -1).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class CosineConfig:
    """Settings for linking vectors whose cosine similarity is at least ``cosine``.

    ``miss`` bounds the false-negative rate for pairs exactly at the threshold. The rate drops quickly for closer pairs.
    """

    cosine: float = 0.98
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.cosine < 1 or not 0 < self.miss < 1:
            raise ValueError("cosine and miss must lie between 0 and 1")

    @property
    def least_collisions(self) -> int:
        """The minimum number of collisions for a candidate pair. Uses half of the ``miss`` error budget."""
        return binomial_lower_bound(
            NUM_PROJECTIONS, math.erf(WINDOW_RADIUS / math.sqrt(2)), self.miss / 2
        )

    def trials(self, num_planes: int) -> int:
        """Return the trials needed with ``num_planes`` hyperplanes to stay within the other half of ``miss``."""
        same_cell_prob = (1 - math.acos(self.cosine) / math.pi) ** num_planes
        return (
            math.ceil(math.log(self.miss / 2) / math.log1p(-same_cell_prob))
            if num_planes
            else 1
        )

    def _directions(self, stream_id: int, dimension: int, count: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream_id]).standard_normal(
            (dimension, count)
        )

    def find_centres(self, sample: pa.Table) -> ResultBatches:
        """Yield the flattened ``centres`` of the dense clusters in a sample of one ``group``, largest cluster last."""
        unit_vectors = _l2_normalise(
            _to_scaled_matrix(sample.sort_by("first")["vector"])
        )
        adjacency = unit_vectors @ unit_vectors.T >= self.cosine
        centres = []
        while (
            len(cluster := np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()]))
            >= _DENSE_SAMPLES
        ):
            centres.insert(0, unit_vectors[cluster].mean(axis=0))
            adjacency[:, cluster] = False
        if centres:
            yield {
                "group": sample["group"][:1],
                "centres": [_l2_normalise(np.array(centres)).ravel()],
            }

    def _cores(self, vectors: np.ndarray, centres: ArrowArray) -> np.ndarray:
        """Return, for each vector, the 1-based index of the last of its ``centres`` whose core contains it, or 0."""
        components, offsets = list_to_ragged(centres)
        counts = np.diff(offsets) // vectors.shape[1]
        cores = np.zeros(len(vectors), np.int64)
        row_idx = np.repeat(np.arange(len(vectors)), counts)
        cosines = np.einsum(
            "ij,ij->i",
            _l2_normalise(vectors)[row_idx],
            components.reshape(-1, vectors.shape[1]),
        )
        # The margin is well above any floating-point rounding error in a cosine.
        in_core = cosines >= math.sqrt((1 + self.cosine) / 2) + 1e-9
        np.maximum.at(cores, row_idx[in_core], concat_ranges(1, counts)[in_core])
        return cores

    def assign_cells(self, batches: Batches) -> ResultBatches:
        """Add each vector's ``core`` and ``cells`` (its random-hyperplane hash for each trial)."""
        for batch in batches:
            group_keys = np.column_stack(
                [batch["planes"].to_numpy(), batch["dimension"].to_numpy()]
            )
            for num_planes, dimension in np.unique(group_keys, axis=0).tolist():
                rows = batch.filter((group_keys == (num_planes, dimension)).all(axis=1))
                num_trials = self.trials(num_planes)
                vectors = _to_scaled_matrix(rows["vector"])
                sign_bits = (
                    vectors @ self._directions(0, dimension, num_trials * num_planes)
                    > 0
                )
                cells = sign_bits.reshape(len(rows), num_trials, num_planes) @ (
                    1 << np.arange(num_planes)
                )
                columns = dict(
                    zip(rows.column_names, rows.columns),
                    core=self._cores(vectors, rows["centres"]),
                )
                yield {
                    **columns,
                    "cells": ragged_to_list(
                        cells.ravel(), np.arange(len(rows) + 1) * num_trials
                    ),
                }

    def _windows(
        self, queries: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the target ranks and each query's window start and size, per projection. Expects unit vectors."""
        directions = self._directions(1, queries.shape[1], NUM_PROJECTIONS)
        radius = WINDOW_RADIUS * math.sqrt(2 - 2 * self.cosine)
        rank_type = np.min_scalar_type(2 * len(targets))
        ranks = np.empty((NUM_PROJECTIONS, len(targets)), rank_type)
        starts, stops = np.empty((2, NUM_PROJECTIONS, len(queries)), rank_type)
        for i, (centres, points) in enumerate(
            zip((queries @ directions).T, (targets @ directions).T)
        ):
            order = np.argsort(points)
            ranks[i, order] = np.arange(len(order))
            starts[i], stops[i] = np.searchsorted(
                points[order], [centres - radius, centres + radius]
            )
        return ranks, starts, stops - starts

    def link_tile(self, tile: pa.Table) -> ResultBatches:
        """Yield the weighted edge count (``links``) and component ``root`` of each vector with edges in the tile."""
        vectors = _to_scaled_matrix(tile["vector"])
        weights = tile["weight"].to_numpy()
        part = tile["part"].to_numpy()
        low, high, trial = (tile[name][0].as_py() for name in ("low", "high", "trial"))
        queries = np.flatnonzero(part == low)
        targets = np.flatnonzero(part == high)
        earlier_cells = (
            list_to_ragged(tile["cells"])[0].reshape(len(tile), -1).T[:trial]
        )
        cores = tile["core"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        ranks, window_starts, sizes = self._windows(
            unit_vectors[queries], unit_vectors[targets]
        )

        min_collisions = self.least_collisions
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = slice(start, start + _QUERY_BATCH_SIZE)
            offset = start if low == high else 0
            collisions = np.zeros(
                (len(queries[batch]), len(targets) - offset), np.uint8
            )
            for rank, window_start, size in zip(
                ranks[:, offset:], window_starts[:, batch, None], sizes[:, batch, None]
            ):
                # Unsigned subtraction wraps ranks below the window around to large values.
                collisions += (rank - window_start < size).view(np.uint8)
            is_candidate = (
                np.triu(collisions >= min_collisions, 1)
                if low == high
                else collisions >= min_collisions
            )
            rows = np.flatnonzero(is_candidate.any(axis=1))
            columns = np.flatnonzero(is_candidate.any(axis=0))
            left = queries[batch][rows]
            right = targets[offset:][columns]
            cosines = (
                vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            )
            adjacency = is_candidate[np.ix_(rows, columns)] & (cosines >= self.cosine)
            adjacency &= (cores[left, None] != cores[right]) | (cores[right] == 0)
            for cells in earlier_cells:
                adjacency &= cells[left, None] != cells[right]
            degrees[left] += adjacency @ weights[right]
            degrees[right] += weights[left] @ adjacency
            left_idx, right_idx = np.nonzero(adjacency)
            roots = union_components(roots, left[left_idx], right[right_idx])
        ids = tile["first"].to_numpy()
        matched_rows = np.flatnonzero(degrees)
        yield {
            "first": ids[matched_rows],
            "links": degrees[matched_rows],
            "root": ids[roots[matched_rows]],
        }


def _assign_cores_and_cells(
    representatives: DataFrame, config: CosineConfig
) -> DataFrame:
    """Assign each vector a ``group`` by label and dimension, then its ``core`` and ``cells`` within that group."""
    size = col("size")
    group_cols = ["label", "dimension"]
    num_planes = when(
        size > UNDIVIDED_VECTORS, ceil(log2(size / PART_VECTORS))
    ).otherwise(0)
    groups = representatives.groupBy(*group_cols).agg(
        F.min("first").alias("group"), F.count("*").alias("size")
    )
    sample = skew_join(
        representatives, groups.where(size > PART_VECTORS), group_cols, "inner"
    )
    sample = sample.where(pmod(xxhash64("first"), size) < SAMPLE_VECTORS).select(
        "group", "first", "vector"
    )
    centres = map_groups(
        sample, ["group"], config.find_centres, "group long, centres array<double>"
    )
    groups = groups.withColumn("planes", num_planes).join(centres, "group", "left")
    grouped = skew_join(representatives, groups, group_cols).drop("label")
    placeholder_cols = lit(0).alias("core"), array("first").alias("cells")
    schema = grouped.select(
        "first", "weight", "vector", "group", *placeholder_cols
    ).schema
    return checkpoint(map_batches(grouped, config.assign_cells, schema))


def _tiles(placed: DataFrame) -> DataFrame:
    """Replicate each vector to all of its tiles. A tile pairs two parts, ``low`` and ``high``, of a cell in a trial.

    A cell's largest core gets dedicated parts, numbered after the ``loose`` ones and never paired with each other.
    """
    cell_cols = ["group", "trial", "cell"]
    core = col("core")
    placed = placed.select("*", posexplode("cells").alias("trial", "cell"))
    largest_core = F.max(when(core > 0, struct("count", "core"))).alias("largest")
    cells = (
        placed.groupBy(*cell_cols, "core")
        .count()
        .groupBy(*cell_cols)
        .agg(F.sum("count").alias("size"), largest_core)
    )
    core_size = coalesce("largest.count", lit(0))
    part_counts = cells.where(col("size") > greatest(core_size, lit(1))).select(
        *cell_cols,
        col("largest.core").alias("largest"),
        ceil((col("size") - core_size) / PART_VECTORS).alias("loose"),
        ceil(core_size / PART_VECTORS).alias("dense"),
    )
    is_dense = core == col("largest")
    id_hash = xxhash64("first")
    num_loose_parts = col("loose")
    part = when(is_dense, num_loose_parts + pmod(id_hash, "dense")).otherwise(
        pmod(id_hash, num_loose_parts)
    )
    num_tiles = when(is_dense, num_loose_parts).otherwise(
        num_loose_parts + col("dense")
    )
    placed = skew_join(placed, part_counts, cell_cols, "inner").withColumn("part", part)
    placed = placed.withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
    return placed.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )


def _count_intra_core_edges(placed: DataFrame) -> DataFrame:
    members = placed.where("core > 0").select("group", "core", "first", "weight")
    cores = members.groupBy("group", "core").agg(
        F.sum("weight").alias("total"), F.min("first").alias("root")
    )
    return skew_join(members, cores, ["group", "core"]).selectExpr(
        "first", "total - weight AS links", "root"
    )


def cluster_near_duplicate_vectors(
    embeddings: DataFrame, config: CosineConfig = CosineConfig()
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Vectors with the same ``label`` and dimension are compared by cosine similarity in double precision. ``n_links``
    counts the other ids that match directly. ``component_id`` is the smallest id in the connected component, and that
    vector is marked ``kept``. A row matches nothing if its id, label or vector is null, or if the vector is zero or
    has a null or non-finite element; a null id also gives a null component. Rows that share an id are treated as one
    vector: the first valid row when sorted by label and vector. Other columns are ignored.
    """
    rows = embeddings.select(
        col("vec_id").cast("long"), "label", col("embedding").alias("vector")
    )
    is_valid = (
        rows["label"].isNotNull()
        & is_finite(rows["vector"])
        & exists("vector", lambda value: value != 0)
    )
    # Identify duplicates by a 128-bit digest, so results can be joined back to their ids without shuffling vectors.
    digest_cols = {
        f"digest_{seed}": xxhash64(lit(seed), "label", "vector") for seed in range(2)
    }
    vectors = checkpoint(
        deduplicate_by_key(rows.where(is_valid), "vec_id").withColumns(digest_cols)
    )
    first_values = (first(name).alias(name) for name in ("label", "vector"))
    representatives = vectors.groupBy(*digest_cols).agg(
        F.min("vec_id").alias("first"), F.count("*").alias("weight"), *first_values
    )
    representatives = checkpoint(
        representatives.withColumn("dimension", F.size("vector"))
    )

    assignments = _assign_cores_and_cells(representatives, config)
    tile_cols = ["group", "trial", "cell", "low", "high"]
    edges = map_groups(
        _tiles(assignments),
        tile_cols,
        config.link_tile,
        "first long, links long, root long",
    )
    edges = checkpoint(edges.union(_count_intra_core_edges(assignments)))
    components = connected_components(edges.select("first", "root").toDF("a", "b"))
    degrees = edges.groupBy("first").agg(F.sum("links").alias("links"))
    results = with_component(
        representatives.drop("label", "vector").join(degrees, "first", "left"),
        "first",
        components,
    )
    results = skew_join(vectors, results, list(digest_cols)).select(
        "vec_id", "weight", "links", "component"
    )

    component = coalesce("component", "vec_id")
    return skew_join(rows.select("vec_id"), results, ["vec_id"]).select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("weight", lit(1)) - 1).alias("n_links"),
        component.alias("component_id"),
        col("vec_id").eqNullSafe(component).alias("kept"),
    )
