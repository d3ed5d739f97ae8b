"""Shards rows by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Every shard has many virtual nodes on a ring. Rows are assigned in a fixed pseudo-random order. Each starts at the hash
of its key and probes clockwise for the first node whose shard is not full. No shard exceeds its capacity, and adding
shards or rows reassigns only a few existing rows.

All rows between two adjacent nodes (an *arc*) have the same probe sequence. Spark therefore counts the rows per arc,
the driver allocates those counts to shards, and each row looks up its shard by its rank within the arc. The sizes of
the count and allocation tables are bounded by the ring size. Rows are processed with built-in functions only.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from landfall.operators.skew import running_sum, with_running_aggregates
from landfall.workspace import checkpoint

# Maximum number of passes over the ring. Each pass assigns a fraction of every arc's keys, so no arc is always last.
# Large rings use fewer passes, since the arcs of all passes are counted and broadcast together.
MAX_LAPS = 16
MAX_ARCS = 1 << 18


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring of ``shards`` shards with ``virtual_nodes`` nodes each.

    A shard holds at most ``1 + slack`` times the mean row count. With zero slack, shard sizes differ by at most one.
    With more slack, fewer rows overflow and fewer are reassigned when the ring changes.
    """

    shards: int
    virtual_nodes: int = 64
    slack: float = 0.0

    def __post_init__(self) -> None:
        if (
            min(self.shards, self.virtual_nodes) < 1
            or self.size > MAX_ARCS
            or self.slack < 0
        ):
            raise ValueError(
                f"a ring needs from 1 to {MAX_ARCS} nodes in all, and a slack of zero or more"
            )

    @property
    def size(self) -> int:
        """The number of nodes. There is one more arc, since the arc that wraps around counts as two."""
        return self.shards * self.virtual_nodes

    @property
    def laps(self) -> int:
        """The number of passes over the ring."""
        return min(MAX_LAPS, MAX_ARCS // self.size)

    def nodes(self) -> list[tuple[int, int]]:
        """Return each node's signed 64-bit position and shard, in ring order. Positions do not depend on other shards."""

        def hash_node(shard: int, node: int) -> int:
            return int.from_bytes(
                hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
                signed=True,
            )

        nodes = range(self.virtual_nodes)
        return sorted(
            (hash_node(shard, node), shard)
            for shard in range(self.shards)
            for node in nodes
        )

    def capacities(self, num_rows: int) -> list[int]:
        """Return the capacity of each shard for a total of ``num_rows`` rows."""
        total = num_rows + math.floor(num_rows * self.slack)
        return [
            total // self.shards + (shard < total % self.shards)
            for shard in range(self.shards)
        ]

    def settle(self, arc_counts: Sequence[tuple[int, int]]) -> Iterator[list[int]]:
        """Allocate each ``(arc_index, count)`` to shards in order, yielding ``[arc_index, first, stop, shard, first_slot]``."""
        node_shards = [shard for _, shard in self.nodes()]
        capacities = self.capacities(sum(count for _, count in arc_counts))
        loads = [0] * self.shards
        for arc_index, count in arc_counts:
            node, assigned = arc_index % (self.size + 1), 0
            while assigned < count:
                shard = node_shards[node % self.size]
                if to_assign := min(count - assigned, capacities[shard] - loads[shard]):
                    yield [
                        arc_index,
                        assigned,
                        assigned + to_assign,
                        shard,
                        loads[shard],
                    ]
                loads[shard], assigned, node = (
                    loads[shard] + to_assign,
                    assigned + to_assign,
                    node + 1,
                )


def _array_literal(values: Iterable, element_type: str) -> Column:
    """Build a large array column from a single JSON literal."""
    return from_json(
        lit(json.dumps(list(values), separators=(",", ":"))), f"array<{element_type}>"
    )


def _with_arc_index(df: DataFrame, ring: HashRing) -> DataFrame:
    """Add ``turn``, the arc index across all passes, using binary search to find the arc that contains ``point``."""
    df = df.withColumns(
        {
            "arc": lit(0),
            "ring": _array_literal((position for position, _ in ring.nodes()), "long"),
        }
    )
    for bit in reversed(range(ring.size.bit_length())):
        candidate_arc = col("arc") + (1 << bit)
        should_advance = get("ring", candidate_arc - 1) < col("point")
        df = df.withColumn(
            "arc", when(should_advance, candidate_arc).otherwise(col("arc"))
        )
    pass_index = pmod(xxhash64("point"), lit(MAX_LAPS)) * ring.laps / MAX_LAPS
    return df.withColumn("turn", floor(pass_index) * (ring.size + 1) + col("arc")).drop(
        "arc", "ring"
    )


def assign_shards(
    df: DataFrame, ring: HashRing, key: Column | str, tie_break: Column | str
) -> DataFrame:
    """Add ``shard`` and ``slot`` (a contiguous 0-based index within the shard), replacing columns with those names.

    Rows with the same ``key`` are assigned consecutively in ``tie_break`` order, so they share a shard unless it fills
    up partway through. A skewed key is therefore distributed like any other, and no single task gets all of its rows.
    Null is treated as a regular key, and duplicate rows each get their own slot. The rows are checkpointed and sorted,
    so omit wide columns that can be joined back later.
    """
    packed_df = df.select(
        struct("*").alias("row"),
        xxhash64(key).alias("point"),
        struct(tie_break).alias("tie"),
    )
    # Checkpoint with a unique id to break sort ties between identical rows.
    indexed_df = checkpoint(
        _with_arc_index(packed_df, ring).withColumn(
            "number", monotonically_increasing_id()
        )
    )
    arc_counts = sorted(map(tuple, indexed_df.groupBy("turn").count().collect()))
    names = ["turn", "first", "stop", "shard", "first_slot"]
    ranges_df = df.sparkSession.range(1).select(
        explode(_array_literal(ring.settle(arc_counts), "array<long>")).alias("share")
    )
    ranges_df = checkpoint(
        ranges_df.select(*(col("share")[i].alias(name) for i, name in enumerate(names)))
    )

    ranked_df = with_running_aggregates(
        indexed_df, ["turn"], ["point", "tie", "number"], rank=running_sum(lit(1))
    )
    assigned_df = ranked_df.join(broadcast(ranges_df), "turn").where(
        "first <= rank AND rank < stop"
    )
    columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned_df.select(
        *columns,
        col("shard").cast("int"),
        expr("first_slot + rank - first").alias("slot"),
    )
