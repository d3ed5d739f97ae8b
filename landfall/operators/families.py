"""Clusters files whose headers are similar, directly or transitively.

Two sets of column names match if their Jaccard similarity reaches a threshold. The result is exact, but only a few
candidate pairs are compared:

1. Objects with equal name sets are deduplicated into one layout.
2. Layouts are blocked by signature: matching layouts must share a name that is among the rarest of both (positional
   prefix filtering; Xiao, Wang, Lin and Yu, WWW 2008).
3. Within a block, each layout is compared with a single leader. This connects large groups of similar layouts.
4. While blocks still hold many cross-component candidates (counted in ``strangers``), signatures are extended with
   the next rarest shared name. This splits the blocks, and step 3 is repeated.
5. Headers with a small vocabulary have no rare names. Their names are partitioned into one more group than two matching
   layouts can differ in, so that they must agree on a whole group (Arasu, Ganti and Kaushik, VLDB 2006).
6. The signature scheme with the fewest cross-component candidates is used. Candidates are verified within their
   block, so only matches are shuffled.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from landfall.operators.components import connected_components, with_component
from landfall.operators.skew import skew_join, running_sum, with_running_aggregates
from landfall.sources.csv import read_layouts
from landfall.sources.store import ObjectStore
from landfall.tasks import repartition_for_work
from landfall.workspace import checkpoint, checkpoint_and_measure

# Blocks are split until no layout exceeds this many cross-component candidates per block, or splitting stops helping.
MAX_STRANGERS = 250
_NUM_SALTS = 16
_SIGNATURE_JOIN_KEYS = ["signature", "size", "partner_size"]


def _meets_overlap_threshold(
    shared_count: Column, total_size: Column, overlap: Fraction
) -> Column:
    """Check whether two sets with sizes summing to ``total_size`` and ``shared_count`` names in common match."""
    return (
        shared_count * overlap.denominator
        >= (total_size - shared_count) * overlap.numerator
    )


def _rank_names_by_frequency(name_sets: DataFrame) -> DataFrame:
    """Return each ``name`` a ``layout`` shares with others, with its ``rank`` in that layout (1 is most frequent)."""
    names = name_sets.select(
        "layout", size("names").alias("size"), explode("names").alias("name")
    )
    name_stats = names.groupBy("name").agg(
        count("*").alias("holders"), collect_set("size").alias("sizes")
    )
    rank = row_number().over(
        Window.partitionBy("layout").orderBy(desc("holders"), "name")
    )
    return skew_join(
        names, name_stats.where("holders > 1"), ["name"], "inner"
    ).withColumn("rank", rank)


def _can_reach_threshold(rarer_shared_count: int, overlap: Fraction) -> Column:
    """Check whether a match is possible if the name at ``rank`` and only ``rarer_shared_count`` rarer ones are shared."""
    max_shared_count = least(col("rank") + rarer_shared_count, "partner_size")
    return _meets_overlap_threshold(
        max_shared_count, col("size") + col("partner_size"), overlap
    )


def _build_prefix_signatures(ranked_names: DataFrame, overlap: Fraction) -> DataFrame:
    """Build a ``signature`` for each name that could be the rarest a layout shares with one of ``partner_size``."""
    candidates = ranked_names.withColumn("partner_size", explode("sizes")).where(
        _can_reach_threshold(0, overlap)
    )
    return candidates.withColumn("signature", xxhash64("name")).select(
        *_SIGNATURE_JOIN_KEYS, "layout", "rank"
    )


def _extend_prefix_signatures(
    offers: DataFrame, ranked_names: DataFrame, signed: int, overlap: Fraction
) -> DataFrame:
    """Extend the signatures in ``offers``, which cover ``signed`` names, with each possible next rarest shared name."""
    return (
        offers.where("rank > 1")
        .withColumn("rank", explode(sequence(lit(1), col("rank") - 1)))
        .where(_can_reach_threshold(signed, overlap))
        .join(ranked_names.select("layout", "rank", "name"), ["layout", "rank"])
        .withColumn("signature", xxhash64("signature", "name"))
        .select(*_SIGNATURE_JOIN_KEYS, "layout", "rank")
    )


def _build_group_signatures(
    offers: DataFrame, name_sets: DataFrame, overlap: Fraction
) -> DataFrame:
    """Build one ``signature`` per group of names for each layout and partner size in ``offers``."""
    sizes = offers.select("layout", "size", "partner_size").distinct()
    names = name_sets.join(sizes, "layout", "left_semi").select(
        "layout", explode("names").alias("name")
    )
    # Assign names to groups round-robin in frequency order, so that the groups are equally selective.
    name_ids = with_running_aggregates(
        names.groupBy("name").count(), [], ["count", "name"], number=running_sum(lit(1))
    )
    sorted_ids = sort_array(collect_list("number")).alias("own")
    encoded_layouts = (
        skew_join(names, name_ids, ["name"]).groupBy("layout").agg(sorted_ids)
    )
    scaled_max_distance = (col("size") + col("partner_size")) * (
        overlap.denominator - overlap.numerator
    )
    num_groups = (
        floor(scaled_max_distance / (overlap.denominator + overlap.numerator)) + 1
    )
    offers = sizes.join(encoded_layouts, "layout").withColumn(
        "group", explode(sequence(lit(0), num_groups - 1))
    )
    signature = xxhash64(
        "group", F.filter("own", lambda name_id: name_id % num_groups == col("group"))
    )
    return offers.withColumn("signature", signature).select(
        *_SIGNATURE_JOIN_KEYS, "layout"
    )


def _swap_join_side(offers: DataFrame) -> DataFrame:
    """Swap ``size`` and ``partner_size`` to form the other side of the signature self-join."""
    return offers.withColumns(
        {"size": col("partner_size"), "partner_size": col("size")}
    )


def _verify_candidate_pairs(
    pairs: DataFrame, name_sets: DataFrame, overlap: Fraction
) -> DataFrame:
    """Return an edge for each ``layout`` and ``partner`` pair that meets the similarity threshold."""
    pairs = (
        pairs.select(col("layout").alias("a"), col("partner").alias("b"))
        .where("a <> b")
        .distinct()
    )
    for endpoint in ("a", "b"):
        pairs = skew_join(
            pairs,
            name_sets.select("layout", "names").toDF(endpoint, f"{endpoint}_names"),
            [endpoint],
        )
    shared_count = size(array_intersect("a_names", "b_names"))
    return pairs.where(
        _meets_overlap_threshold(
            shared_count, size("a_names") + size("b_names"), overlap
        )
    ).select("a", "b")


def _pair_with_leaders(offers: DataFrame) -> DataFrame:
    leaders = (
        _swap_join_side(offers)
        .groupBy(*_SIGNATURE_JOIN_KEYS)
        .agg(F.min("layout").alias("partner"))
    )
    return skew_join(offers, leaders, _SIGNATURE_JOIN_KEYS, "inner")


def _filter_cross_component_signatures(
    offers: DataFrame, labels: DataFrame
) -> DataFrame:
    """Keep signatures that have candidates in another ``component``, and count those candidates in ``strangers``."""
    offers = with_component(offers, "layout", labels)
    component_counts = (
        _swap_join_side(offers)
        .groupBy(*_SIGNATURE_JOIN_KEYS, "component")
        .agg(count("*").alias("relatives"))
    )
    block_counts = component_counts.groupBy(*_SIGNATURE_JOIN_KEYS).agg(
        F.sum("relatives").alias("partners")
    )
    return (
        skew_join(
            skew_join(offers, block_counts, _SIGNATURE_JOIN_KEYS, "inner"),
            component_counts,
            [*_SIGNATURE_JOIN_KEYS, "component"],
        )
        .select(
            *offers.columns,
            (col("partners") - coalesce("relatives", lit(0))).alias("strangers"),
        )
        .where("strangers > 0")
    )


def _stranger_links(
    offers: DataFrame, name_sets: DataFrame, overlap: Fraction
) -> DataFrame:
    """Return an edge between components for each cross-component candidate pair that meets the threshold."""
    offers = offers.join(name_sets.select("layout", "names"), "layout")
    partners = (
        _swap_join_side(offers)
        .select(*_SIGNATURE_JOIN_KEYS, "component", "names")
        .toDF(*_SIGNATURE_JOIN_KEYS, "other", "other_names")
    )
    salted_keys = [*_SIGNATURE_JOIN_KEYS, "salt"]
    partners = partners.withColumn("salt", explode(lit(list(range(_NUM_SALTS)))))
    # Pairs within a component need no comparison, so each block's largest component is left off the probe side.
    largest_components = (
        offers.groupBy("signature", "component").count().groupBy("signature")
    )
    largest_components = largest_components.agg(
        max_by("component", struct("count", "component")).alias("host")
    )
    probes = skew_join(offers, largest_components, ["signature"]).where(
        "component <> host"
    )
    probes = repartition_for_work(
        probes.withColumn("salt", pmod(F.hash("layout"), lit(_NUM_SALTS))), *salted_keys
    )
    shared_count = size(array_intersect("names", "other_names"))
    return (
        probes.join(partners, salted_keys)
        .where("other = host OR component < other")
        .where(
            _meets_overlap_threshold(
                shared_count, col("size") + col("partner_size"), overlap
            )
        )
        .select(col("component").alias("a"), col("other").alias("b"))
    )


def _checkpoint_candidates(
    offers: DataFrame, labels: DataFrame
) -> tuple[DataFrame, dict]:
    offers = _filter_cross_component_signatures(offers, labels)
    return checkpoint_and_measure(
        offers, most=F.max("strangers"), total=coalesce(F.sum("strangers"), lit(0))
    )


def _cluster_layouts(name_sets: DataFrame, overlap: Fraction) -> DataFrame:
    """Label each layout that has at least one match with its ``component``."""
    ranked_names = _rank_names_by_frequency(name_sets)
    signatures = checkpoint(_build_prefix_signatures(ranked_names, overlap))
    labels = connected_components(
        _verify_candidate_pairs(_pair_with_leaders(signatures), name_sets, overlap)
    )
    (signatures, candidate_stats), prefix_length = (
        _checkpoint_candidates(signatures, labels),
        1,
    )
    while candidate_stats["total"] and candidate_stats["most"] > MAX_STRANGERS:
        extended_signatures = checkpoint(
            _extend_prefix_signatures(signatures, ranked_names, prefix_length, overlap)
        )
        labels = connected_components(
            _verify_candidate_pairs(
                _pair_with_leaders(extended_signatures), name_sets, overlap
            ).union(labels)
        )
        extended_signatures, new_stats = _checkpoint_candidates(
            extended_signatures, labels
        )
        if new_stats["total"] >= candidate_stats["total"]:
            break
        signatures = extended_signatures
        candidate_stats = new_stats
        prefix_length = prefix_length + 1
    if not candidate_stats["total"]:
        return labels
    if candidate_stats["total"] > MAX_STRANGERS * name_sets.count():
        group_signatures, new_stats = _checkpoint_candidates(
            checkpoint(_build_group_signatures(signatures, name_sets, overlap)), labels
        )
        signatures = (
            group_signatures
            if new_stats["total"] < candidate_stats["total"]
            else signatures
        )
    return connected_components(
        _stranger_links(signatures, name_sets, overlap).union(labels)
    )


def cluster_headers(store: ObjectStore, overlap: Fraction) -> DataFrame:
    """Return ``family_id`` (the lowest object id), ``family_size`` and ``layout_count`` per object with a header."""
    objects = read_layouts(store).where(col("header").isNotNull())
    objects = checkpoint(
        objects.select("object_id", sort_array(array_distinct("names")).alias("names"))
    )
    name_sets = checkpoint(
        objects.groupBy("names").agg(
            F.min("object_id").alias("layout"), count("*").alias("objects")
        )
    )
    name_sets = with_component(
        name_sets, "layout", _cluster_layouts(name_sets, overlap)
    )
    component_sizes = name_sets.groupBy("component").agg(
        F.sum("objects").alias("family_size"), count("*").alias("layout_count")
    )
    return skew_join(
        objects, skew_join(name_sets, component_sizes, ["component"]), ["names"]
    ).select(
        "object_id", col("component").alias("family_id"), "family_size", "layout_count"
    )
