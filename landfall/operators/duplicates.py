"""Detects fully and partially duplicated files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from landfall.operators.components import connected_components, with_component
from landfall.operators.deliveries import UPLOAD_ORDER
from landfall.operators.skew import skew_join, running_sum, with_running_aggregates
from landfall.sources.csv import read_data_lines, read_outlines
from landfall.sources.lines import (
    line_block_id,
    content_text,
    is_content_line,
    join_lines,
)
from landfall.sources.store import ObjectStore
from landfall.workspace import checkpoint


def find_duplicate_objects(store: ObjectStore) -> DataFrame:
    """Return objects with identical non-blank lines, each with the earliest upload in its duplicate group.

    An object's fingerprint is the XOR of a 128-bit hash of each line's rank and digest. It is sensitive to line
    order but can be aggregated in any order, so no task needs a whole object. Only objects that share their
    header and row count with another are fingerprinted.
    """
    objects = read_outlines(store).where(col("row_count") > 0)
    objects = checkpoint(
        objects.select(*UPLOAD_ORDER, "header_no", "header", "row_count", "lanes")
    )
    candidate_groups = objects.groupBy("header", "row_count").count().where("count > 1")
    candidates = skew_join(
        objects, candidate_groups, ["header", "row_count"], "left_semi"
    )

    lines = join_lines(
        store.lines, candidates.select("object_id", "header_no", "header", "lanes")
    )
    digest = unhex(sha2(content_text(), 256)).alias("digest")
    lines = lines.where(is_content_line()).select("object_id", "line_no", digest)
    ranked_lines = with_running_aggregates(
        lines,
        ["object_id"],
        ["line_no"],
        line_block_id("line_no"),
        rank=running_sum(lit(1)),
    )
    hash_halves = (bit_xor(xxhash64(lit(seed), "rank", "digest")) for seed in range(2))
    fingerprints = ranked_lines.groupBy("object_id").agg(
        array(*hash_halves).alias("fingerprint")
    )

    fingerprinted_objects = checkpoint(
        objects.select(*UPLOAD_ORDER, "row_count").join(fingerprints, "object_id")
    )
    groups = fingerprinted_objects.groupBy("fingerprint").agg(
        F.min(struct(*UPLOAD_ORDER))["object_id"].alias("original_id"),
        count("*").alias("group_size"),
    )
    return skew_join(
        fingerprinted_objects, groups.where("group_size > 1"), ["fingerprint"], "inner"
    ).select("object_id", "original_id", "group_size", "row_count")


def group_overlapping_objects(store: ObjectStore) -> DataFrame:
    """Group each feed's non-empty objects into connected components (chains), linked by shared data lines.

    Each object containing a shared line is linked only to the lowest object id with that line. This yields the same
    components as linking all pairs, with just one edge per object for each line.
    """
    objects = read_outlines(store).where(col("row_count") > 0)
    objects = checkpoint(objects.select("object_id", "feed", "header_no", "lanes"))
    lines = read_data_lines(store, objects, "feed").select("feed", "text", "object_id")
    shared_lines = (
        lines.groupBy("feed", "text")
        .agg(
            F.min("object_id").alias("first_holder"),
            F.max("object_id").alias("last_holder"),
        )
        .where("first_holder < last_holder")
    )
    occurrences = skew_join(lines, shared_lines, ["feed", "text"], "inner")
    edges = checkpoint(
        occurrences.groupBy("object_id", "first_holder").agg(
            count_distinct("text").alias("lines")
        )
    )

    labels = connected_components(
        edges.select(col("object_id").alias("a"), col("first_holder").alias("b"))
    )
    component_sizes = labels.groupBy("component").agg(count("*").alias("chain_size"))
    return (
        skew_join(
            with_component(objects.select("object_id"), "object_id", labels),
            component_sizes,
            ["component"],
        )
        .join(
            edges.groupBy("object_id").agg(F.sum("lines").alias("shared_lines")),
            "object_id",
            "left",
        )
        .fillna({"chain_size": 1, "shared_lines": 0})
        .select(
            "object_id",
            col("component").alias("chain_id"),
            "chain_size",
            "shared_lines",
        )
    )
