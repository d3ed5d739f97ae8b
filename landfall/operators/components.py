"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from landfall.operators.skew import skew_join
from landfall.session import pickle_module_by_value
from landfall.workspace import checkpoint, checkpoint_and_measure

pickle_module_by_value(__name__)

# Contraction stops once at most this many edges (16 MB) remain; a single task then labels the remaining graph.
MAX_FINAL_EDGES = 1_000_000


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    edges, metrics = checkpoint_and_measure(
        canonical_edges.where("a < b").distinct(), edges=count("*")
    )
    return edges, metrics["edges"]


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its merge target ``into``: the first of itself and its neighbours in a random order."""

    def random_rank(node_column: str) -> Column:
        return struct(
            xxhash64(node_column, lit(seed)).alias("draw"),
            col(node_column).alias("node"),
        )

    endpoints = edges.select(
        explode(array("a", "b")).alias("node"),
        least(random_rank("a"), random_rank("b")).alias("first"),
    )
    return endpoints.groupBy("node").agg(
        min_by("first.node", "first.draw").alias("into")
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label a small graph by union-find: attach each edge's larger root to the smaller, compress paths, and repeat."""
    edges = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.concatenate(edges, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes[root]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in edges ``(a, b)`` with its ``component``: the smallest node connected to it.

    Every iteration contracts a constant fraction of the nodes, so paths of any length take a logarithmic number of
    iterations. Each iteration is checkpointed.
    """
    edges, edge_count = _deduplicate_edges(edges)
    if edge_count == 0:
        return edges.toDF("node", "component")
    merge_history = []
    while edge_count > MAX_FINAL_EDGES:
        merge_targets = checkpoint(
            _choose_merge_targets(edges, seed=len(merge_history))
        )
        merge_history.append(merge_targets)
        for endpoint in ("a", "b"):
            edges = (
                skew_join(edges, merge_targets.toDF(endpoint, "into"), [endpoint])
                .drop(endpoint)
                .withColumnRenamed("into", endpoint)
            )
        edges, edge_count = _deduplicate_edges(edges)

    labels = checkpoint(
        edges.coalesce(1).mapInArrow(_label_components, "node bigint, component bigint")
    )
    if not merge_history:
        return labels
    for merge_targets in reversed(merge_history):
        merged = skew_join(
            merge_targets, labels.withColumnRenamed("node", "into"), ["into"]
        )
        labels = checkpoint(
            merged.select("node", coalesce("component", "into").alias("component"))
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("least"))
    return skew_join(labels, min_nodes, ["component"]).select(
        "node", col("least").alias("component")
    )


def with_component(df: DataFrame, node_column: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_column``. An isolated node is its own component."""
    labelled = df.join(
        labels.withColumnRenamed("node", node_column), node_column, "left"
    )
    return labelled.withColumn("component", coalesce("component", node_column))
