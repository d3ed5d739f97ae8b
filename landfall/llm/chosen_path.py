"""Near-duplicate document detection with a chosen-path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018).

1. A single pass computes a digest and a MinHash sketch of each text's shingle set. Documents are deduplicated by
   digest, so a group of exact duplicates costs no more than a single document.
2. Independent trees recursively partition the sketches. Each node selects sketch positions from its own hash and
   splits on the tokens there. Similar documents tend to share a node, and the target recall sets the number of trees.
3. Small nodes compare their sketches pairwise. Large nodes split again, unless most members are similar to a pivot:
   no token would separate those, so they are linked to the pivot and pruned from the tree.
4. Documents connected by similar sketches form a candidate cluster (``family``), which is verified on the full sets.

Candidate pairs are never shuffled. Each step emits at most one edge per input document.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    explode,
    first,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from landfall.llm.arrays import (
    GOLDEN_RATIO_64,
    ArrowArray,
    ragged_to_binary,
    ragged_to_list,
    binary_to_ragged,
    union_components,
    group_offsets,
    mix64,
)
from landfall.llm.chance import binomial_pmf, binomial_lower_bound
from landfall.llm.set_overlap import verify_edges
from landfall.llm.sizing import broadcast_if_small, store, checkpoint_and_coalesce
from landfall.llm.stages import (
    ResultBatches,
    map_batches,
    map_small_groups,
    map_texts,
    repartition_if_small,
)
from landfall.llm.words import shingle_sets
from landfall.operators.components import connected_components, with_component
from landfall.operators.skew import skew_join
from landfall.session import pickle_module_by_value
from landfall.tasks import Batches
from landfall.workspace import checkpoint

pickle_module_by_value(__name__)

# Number of 16-bit MinHash tokens per sketch.
SKETCH_SIZE = 128
_SKETCHED_ROW_BYTES = 2 * SKETCH_SIZE + 32
# Number of tokens hashed into a path from the root before node sizes are first counted.
ROOT_STEPS = 4
# Nodes larger than LEAF_SIZE are split, and each branch extends the path by BRANCH_STEPS tokens.
LEAF_SIZE = 1024
BRANCH_STEPS = 2


@dataclass(frozen=True)
class JaccardConfig:
    """Settings for linking documents whose ``words``-word shingle sets have a Jaccard similarity >= ``percent``.

    ``miss`` bounds the false-negative rate for pairs exactly at the threshold. The rate drops quickly for closer pairs.
    """

    words: int = 5
    percent: int = 80
    miss: float = 1e-5

    def __post_init__(self) -> None:
        if self.words < 1 or not 60 <= self.percent <= 100 or not 0 < self.miss < 1:
            raise ValueError(
                "expected words >= 1, percent from 60 to 100, and miss between 0 and 1"
            )

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching tokens for a candidate pair. Uses half of the ``miss`` error budget."""
        return binomial_lower_bound(SKETCH_SIZE, self.percent / 100, self.miss / 2)

    @property
    def branches(self) -> int:
        """The branching factor for large nodes, set so a pair at the threshold shares over one child on average."""
        return math.ceil(1.25 / (self.percent / 100) ** BRANCH_STEPS)

    @property
    def trees(self) -> int:
        """The number of trees needed to stay within the other half of the ``miss`` error budget.

        Accounts for random variation in the number of matching tokens, and for the fraction of pairs at the threshold
        that unbounded splitting would separate.
        """
        min_matches = self.least_agreement
        survival_prob = 1.0
        for _ in range(64):
            survival_prob = (
                1
                - (1 - (self.percent / 100) ** BRANCH_STEPS * survival_prob)
                ** self.branches
            )
        match_pmf = np.array(binomial_pmf(SKETCH_SIZE, self.percent / 100))[
            min_matches:
        ]
        miss_probs = (
            1
            - (np.arange(min_matches, SKETCH_SIZE + 1) / SKETCH_SIZE) ** ROOT_STEPS
            * survival_prob
        )
        return next(
            num_trees
            for num_trees in count(1)
            if match_pmf @ miss_probs**num_trees <= self.miss / 2
        )


def _compute_sketches(docs: pa.RecordBatch, words: int) -> dict:
    shingles, offsets = shingle_sets(docs["text"], words)
    sizes = np.diff(offsets)
    nonempty_rows = np.flatnonzero(sizes)
    starts = offsets[nonempty_rows]
    digests = np.zeros((2, len(sizes)), np.int64)
    tokens = np.zeros((len(sizes), SKETCH_SIZE), np.uint16)
    if len(nonempty_rows):
        digests[0, nonempty_rows] = np.add.reduceat(shingles, starts).view(np.int64)
        digests[1, nonempty_rows] = np.add.reduceat(
            mix64(shingles + GOLDEN_RATIO_64), starts
        ).view(np.int64)
        shingles32 = shingles.astype(np.uint32)
        for i, multiplier in enumerate(
            mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
        ):
            tokens[nonempty_rows, i] = np.minimum.reduceat(
                shingles32 * multiplier, starts
            )
    return {
        "doc_id": docs["doc_id"],
        "n_shingles": sizes,
        "digest_high": digests[0],
        "digest_low": digests[1],
        "sketch": ragged_to_binary(
            tokens.ravel(), np.arange(len(sizes) + 1) * SKETCH_SIZE
        ),
    }


def _sketches_to_matrix(sketches: ArrowArray) -> np.ndarray:
    return binary_to_ragged(sketches)[0].view(np.uint16).reshape(-1, SKETCH_SIZE)


def _branch_nodes(members: DataFrame, num_branches: int, steps: int) -> DataFrame:
    """Replicate each member of a ``node`` to every branch. At each step, the path hash selects the next token."""
    members = members.select(
        "*", explode(sequence(lit(1), lit(num_branches))).alias("branch")
    )
    members = members.withColumn("node", xxhash64("node", "branch"))
    for _ in range(steps):
        token = substring(
            "sketch", (pmod("node", lit(SKETCH_SIZE)) * 2 + 1).cast("int"), 2
        )
        members = members.withColumn("node", xxhash64("node", token))
    return members.select("node", "doc_id")


def _compare_leaves(leaves: pa.Table, least_agreement: int) -> dict:
    """Return a spanning forest of the similar sketches in each leaf, skipping pairs that are already connected."""
    ids, doc_idx = np.unique(leaves["doc_id"].to_numpy(), return_inverse=True)
    tokens = _sketches_to_matrix(leaves["sketch"])
    offsets = group_offsets(leaves["node"].to_numpy())
    node_end = np.repeat(offsets[1:], np.diff(offsets))
    roots = np.arange(len(ids))
    rows = np.arange(len(doc_idx))
    for gap in range(1, np.diff(offsets).max()):
        rows = rows[rows + gap < node_end[rows]]
        unlinked = rows[roots[doc_idx[rows]] != roots[doc_idx[rows + gap]]]
        similar = unlinked[
            np.count_nonzero(tokens[unlinked] == tokens[unlinked + gap], axis=1)
            >= least_agreement
        ]
        roots = union_components(roots, doc_idx[similar], doc_idx[similar + gap])
    linked = np.flatnonzero(roots != np.arange(len(ids)))
    return {"a": ids[roots[linked]], "b": ids[linked]}


def _distances_to_pivots(batches: Batches) -> ResultBatches:
    for batch in batches:
        distance = np.count_nonzero(
            _sketches_to_matrix(batch["sketch"])
            != _sketches_to_matrix(batch["pivot_sketch"]),
            axis=1,
        )
        yield {
            **{name: batch[name] for name in ("node", "doc_id", "pivot")},
            "distance": distance,
        }


def _prune_dense_nodes(
    members: DataFrame, sketches: DataFrame, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return the edges to the pivots of dense nodes, and the remaining members to split further.

    By the triangle inequality for Hamming distance, any sketch within ``radius`` of a pruned member is within
    ``2 * radius`` of the pivot. Linking all of those to the pivot therefore loses no candidate pair.
    """
    members = store(members.join(sketches, "doc_id"), _SKETCHED_ROW_BYTES)
    pivot = min_by(struct("doc_id", "sketch"), xxhash64("doc_id", "node")).alias(
        "pivot"
    )
    pivots = (
        members.groupBy("node")
        .agg(pivot)
        .select("node", "pivot.*")
        .toDF("node", "pivot", "pivot_sketch")
    )
    members = members.join(
        broadcast_if_small(store(pivots, _SKETCHED_ROW_BYTES), _SKETCHED_ROW_BYTES),
        "node",
    )
    members = store(
        map_batches(
            members,
            _distances_to_pivots,
            "node long, doc_id long, pivot long, distance int",
        )
    )
    is_near_pivot = col("distance") <= radius
    nodes = store(
        members.groupBy("node").agg(
            (avg(is_near_pivot.cast("int")) > 0.5).alias("dense")
        )
    )
    members = members.join(broadcast_if_small(nodes), "node")
    pivot_neighbours = members.where(col("dense") & (col("distance") <= 2 * radius))
    return pivot_neighbours.select("pivot", "doc_id").toDF("a", "b"), members.where(
        ~(col("dense") & is_near_pivot)
    )


def _find_candidate_edges(sketches: DataFrame, config: JaccardConfig) -> DataFrame:
    """Return edges ``(a, b)`` that connect all documents with similar sketches that collide in at least one tree."""
    compare = partial(_compare_leaves, least_agreement=config.least_agreement)
    members = _branch_nodes(
        sketches.withColumn("node", lit(0)), config.trees, ROOT_STEPS
    )
    is_leaf = col("size") <= LEAF_SIZE
    leaves, edges = [], []
    while True:
        # Most nodes are singletons. Filter them out by count before shuffling any sketches.
        sizes = (
            members.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        )
        members, stats = checkpoint_and_coalesce(
            skew_join(members, sizes, ["node"], "inner"), large=count_if(~is_leaf)
        )
        leaves.append(members.where(is_leaf).drop("size"))
        if not stats["large"]:
            break
        pivot_edges, remaining = _prune_dense_nodes(
            members.where(~is_leaf), sketches, SKETCH_SIZE - config.least_agreement
        )
        edges.append(pivot_edges)
        remaining = store(
            remaining.select("node", "doc_id").join(sketches, "doc_id"),
            _SKETCHED_ROW_BYTES,
        )
        members = _branch_nodes(remaining, config.branches, BRANCH_STEPS)
    leaf_sketches = reduce(DataFrame.union, leaves).join(sketches, "doc_id")
    return store(
        reduce(
            DataFrame.union,
            edges,
            map_small_groups(leaf_sketches, "node", compare, "a long, b long"),
        )
    )


def _with_shingles(docs: pa.RecordBatch, words: int) -> dict:
    shingles, offsets = shingle_sets(docs["text"], words)
    return {
        "doc_id": docs["doc_id"],
        "family": docs["family"],
        "shingles": ragged_to_list(shingles.view(np.int64), offsets),
    }


def cluster_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``. Every edge is
    verified on the full sets of 64-bit shingle hashes. Null texts and texts without words match nothing. Rows with a
    null id also match nothing; they are kept and have a null component. Rows that share an id are treated as one
    document, with the edges of all their texts. Other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = (
        "doc_id long, n_shingles long, digest_high long, digest_low long, sketch binary"
    )
    sketches = checkpoint(
        map_texts(
            repartition_if_small(texts),
            partial(_compute_sketches, words=config.words),
            schema,
        )
    )

    digest_cols = ["digest_high", "digest_low"]
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = valid_sketches.groupBy(*digest_cols).agg(
        F.min("doc_id").alias("first"), first("sketch").alias("sketch")
    )
    representatives = store(representatives, _SKETCHED_ROW_BYTES + 16 * config.trees)
    duplicate_edges = skew_join(
        valid_sketches.select("doc_id", *digest_cols),
        representatives.drop("sketch"),
        digest_cols,
    ).select("first", "doc_id")

    candidate_clusters = connected_components(
        _find_candidate_edges(
            representatives.selectExpr("first AS doc_id", "sketch"), config
        )
    )
    candidates = texts.join(
        broadcast_if_small(candidate_clusters.toDF("doc_id", "family")), "doc_id"
    )
    schema = "doc_id long, family long, shingles array<long>"
    candidates = map_texts(
        candidates, partial(_with_shingles, words=config.words), schema
    )
    components = connected_components(
        verify_edges(candidates, config.percent).union(duplicate_edges)
    )

    labelled = with_component(
        sketches.select("doc_id", "n_shingles"), "doc_id", components
    )
    is_canonical = col("doc_id").eqNullSafe(col("component"))
    return labelled.select(
        "doc_id",
        "n_shingles",
        col("component").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` marks as ``kept``, with all their columns.

    Rows that share an id are deduplicated, keeping the one whose text sorts last.
    """
    clusters = cluster_near_duplicates(docs, config).where("doc_id IS NOT NULL")
    duplicates = (
        clusters.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    duplicates, stats = checkpoint_and_coalesce(duplicates, repeated=count_if("kept"))

    def filter_docs(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids.select("doc_id"))
        return docs.join(ids, docs["doc_id"] == ids["doc_id"], how)

    unique_docs = filter_docs(duplicates, "left_anti")
    if not stats["repeated"]:
        return unique_docs
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    return unique_docs.union(
        filter_docs(duplicates.where("kept"), "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
