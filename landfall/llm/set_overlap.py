"""Verifies each family (a group of near-duplicate candidates) by exact Jaccard similarity on full shingle sets.

A family that fits in one task is compared in a single pass. Larger families take three steps, with an exact result:

1. Prune members that have too many shingles unique to them to reach the similarity threshold.
2. Hash-partition the rest. Compare the members of each partition with each other and with the family's representative
   (its most typical member), so a cluster of near-duplicates becomes one connected component in linear time.
3. Compare only the members not yet connected to the representative against the other partitions, one tile per task.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from landfall.llm.arrays import union_components, group_offsets, list_to_ragged
from landfall.llm.sizing import broadcast_if_small, store, checkpoint_and_coalesce
from landfall.llm.stages import map_small_groups
from landfall.operators.components import connected_components, with_component
from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Target size of a family partition, in members or in shingles, whichever is reached first.
PART_MEMBERS = 1024
SHINGLES_PER_PARTITION = 1 << 20
_MATRIX_CELLS = 1 << 22


def pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Given concatenated sets, return a matrix with the intersection size of sets ``i < j`` at ``[i, j]``."""
    num_sets = len(sizes)
    order = np.argsort(shingles, kind="stable")
    set_ids = np.repeat(np.arange(num_sets, dtype=np.int32), sizes)[order]
    offsets = group_offsets(shingles[order])
    doc_freqs = np.diff(offsets)
    intersections = np.zeros((num_sets, num_sets))

    # Count frequent shingles with a matrix product, and rare ones pair by pair.
    is_frequent = doc_freqs > max(1, num_sets // 32)
    rows = set_ids[np.repeat(is_frequent, doc_freqs)]
    columns = np.repeat(np.arange(is_frequent.sum()), doc_freqs[is_frequent])
    width = _MATRIX_CELLS // num_sets
    for start, stop in pairwise(group_offsets(columns // width).tolist()):
        incidence = np.zeros((num_sets, columns[stop - 1] % width + 1), np.float32)
        incidence[rows[start:stop], columns[start:stop] % width] = 1
        intersections += incidence @ incidence.T
    is_rare = ~is_frequent & (doc_freqs > 1)
    indices = np.flatnonzero(np.repeat(is_rare, doc_freqs))
    ends = np.repeat(offsets[1:][is_rare], doc_freqs[is_rare])
    for gap in range(1, doc_freqs[is_rare].max(initial=0)):
        in_bounds = indices + gap < ends
        indices = indices[in_bounds]
        ends = ends[in_bounds]
        np.add.at(
            intersections.reshape(-1),
            set_ids[indices] * num_sets + set_ids[indices + gap],
            1.0,
        )
    return intersections


def _find_tile_edges(tiles: pa.Table, percent: int) -> dict:
    """Return edges that span the connected components of each tile's similarity graph."""
    doc_ids, (shingles, offsets) = tiles["doc_id"].to_numpy(), list_to_ragged(
        tiles["shingles"]
    )
    roots = np.arange(len(doc_ids))
    for start, stop in pairwise(group_offsets(tiles["tile"].to_numpy()).tolist()):
        sizes = np.diff(offsets[start : stop + 1])
        intersections = pairwise_intersection_sizes(
            shingles[offsets[start] : offsets[stop]], sizes
        )
        intersections *= 100 + percent
        adjacency = np.triu(
            intersections >= np.add.outer(percent * sizes, percent * sizes), 1
        )
        roots[start:stop] = start + union_components(
            np.arange(stop - start), *np.nonzero(adjacency)
        )
    is_non_root = doc_ids[roots] != doc_ids
    return {"a": doc_ids[roots[is_non_root]], "b": doc_ids[is_non_root]}


def _compare_in_tiles(
    members_df: DataFrame, percent: int, *tile_cols: str
) -> DataFrame:
    tiles_df = members_df.select(
        xxhash64(*tile_cols).alias("tile"), "doc_id", "shingles"
    )
    return map_small_groups(
        tiles_df, "tile", partial(_find_tile_edges, percent=percent), "a long, b long"
    )


def _count_partitions(members_df: DataFrame, name: str = "parts") -> DataFrame:
    partition_fraction = greatest(
        size("shingles") / SHINGLES_PER_PARTITION, lit(1 / PART_MEMBERS)
    )
    return members_df.groupBy("family").agg(
        ceil(F.sum(partition_fraction)).cast("int").alias(name)
    )


def _estimate_row_bytes() -> Column:
    return 8 * size("shingles").cast("long") + 64


def _assign_partition(parts: str) -> Column:
    return pmod("member", parts).cast("int")


def _explode_partitions(parts: str) -> Column:
    return explode(sequence(lit(0), col(parts) - 1))


def _prune_unmatchable(members_df: DataFrame, percent: int) -> DataFrame:
    """Drop members that cannot reach the threshold, and add ``private``, the fraction of shingles unique to a member."""
    exploded_df = members_df.select(
        "family", "member", explode("shingles").alias("shingle")
    )
    doc_freqs_df = exploded_df.groupBy("family", "shingle").agg(
        F.min("member").alias("member"), count("*").alias("holders")
    )
    unique_counts_df = (
        doc_freqs_df.where("holders = 1").groupBy("family", "member").count()
    )
    members_df = members_df.join(unique_counts_df, ["family", "member"], "left").fillna(
        0, "count"
    )
    can_match = 100 * col("count") <= (100 - percent) * size("shingles").cast("long")
    return (
        members_df.where(can_match)
        .withColumn("private", col("count") / size("shingles"))
        .drop("count")
    )


def _verify_edges_partitioned(members_df: DataFrame, percent: int) -> DataFrame:
    members_df = members_df.withColumn(
        "member", xxhash64("doc_id", "shingles")
    ).dropDuplicates(["doc_id", "member"])
    members_df = store(_prune_unmatchable(members_df, percent), _estimate_row_bytes())
    rep_ids_df = members_df.groupBy("family").agg(
        min_by("member", struct("private", "member")).alias("typical")
    )
    families_df = store(_count_partitions(members_df).join(rep_ids_df, "family"))
    members_df = members_df.join(broadcast_if_small(families_df), "family").withColumn(
        "part", _assign_partition("parts")
    )
    reps_df = members_df.where("member = typical")
    with_reps_df = members_df.union(
        reps_df.withColumn("part", _explode_partitions("parts"))
    )
    edges_df = store(_compare_in_tiles(with_reps_df, percent, "family", "part"))

    components_df = connected_components(edges_df)
    rep_components_df = store(
        with_component(reps_df.select("doc_id"), "doc_id", components_df).select(
            "component"
        )
    )
    unmatched_df = with_component(members_df, "doc_id", components_df).join(
        broadcast_if_small(rep_components_df), "component", "left_anti"
    )
    unmatched_df, metrics = checkpoint_and_coalesce(
        unmatched_df.where("parts > 1").drop("component"),
        _estimate_row_bytes(),
        strays=count("*"),
    )
    if not metrics["strays"]:
        return edges_df
    part_counts_df = broadcast_if_small(
        store(_count_partitions(unmatched_df, "stray_parts"))
    )
    unmatched_df = unmatched_df.join(part_counts_df, "family").withColumn(
        "stray_part", _assign_partition("stray_parts")
    )
    unmatched_df = unmatched_df.withColumn("part", _explode_partitions("parts"))
    replicated_df = members_df.join(part_counts_df, "family").withColumn(
        "stray_part", _explode_partitions("stray_parts")
    )
    return edges_df.union(
        _compare_in_tiles(
            unmatched_df.unionByName(replicated_df),
            percent,
            "family",
            "part",
            "stray_part",
        )
    )


def verify_edges(members_df: DataFrame, percent: int) -> DataFrame:
    """Return ``doc_id`` edges ``(a, b)`` with exactly the connected components of each ``family``'s similarity graph.

    Two members are adjacent in that graph if their ``shingles`` have a Jaccard similarity of at least ``percent``.
    """
    members_df = store(members_df.where(size("shingles") > 0), _estimate_row_bytes())
    large_families_df = (
        _count_partitions(members_df).where("parts > 1").select("family")
    )
    large_families_df, metrics = checkpoint_and_coalesce(
        large_families_df, families=count("*")
    )
    if not metrics["families"]:
        return _compare_in_tiles(members_df, percent, "family")
    large_families_df = broadcast_if_small(large_families_df)
    small_edges_df = _compare_in_tiles(
        members_df.join(large_families_df, "family", "left_anti"), percent, "family"
    )
    return small_edges_df.union(
        _verify_edges_partitioned(
            members_df.join(large_families_df, "family", "left_semi"), percent
        )
    )
