"""Relates the lines of text objects to what is known about each object as a whole.

One object may hold a third of all lines, so lines are never shuffled by object alone. They are cut into
blocks of consecutive line numbers, and an object's blocks are dealt out over a bounded number of lanes. Readers
give each block a lane of its own. Writers first count the blocks' lines, and let sparse blocks share one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    posexplode,
    shiftright,
    split,
    struct,
    substr,
    to_json,
    when,
)

from landfall.functions import csv
from landfall.workspace import checkpoint_and_measure

BLOCK_BITS = 17
# A prime, so that blocks at regular distances still use all lanes.
MAX_LANES = 65_521
MAX_BROADCAST_BYTES = 64 << 20
# What a row of numbers about a block or lane takes of a broadcast.
_ROW_BYTES = 32
# What a task gives for an object that it reads: chunks of its text, or an error.
CHUNK_SCHEMA = "object_id bigint, first_no bigint, chunk string, error string"


def line_block_id(line_no: Column | str) -> Column:
    """The block of a line. It never decreases with the line number and has at most 2**BLOCK_BITS lines."""
    return shiftright(line_no, BLOCK_BITS)


def line_lane_id(line_no: Column | str) -> Column:
    """The lane of a line, from 0 up to ``MAX_LANES``. It cannot be null, so joining on it adds no filter."""
    return coalesce(pmod(line_block_id(line_no), lit(MAX_LANES)).cast("int"), lit(0))


def _resolve_lane(lines: DataFrame) -> Column:
    """The ``lane`` that the lines bring along, or else the one that their numbers give."""
    return (
        col("lane")
        if "lane" in lines.columns
        else line_lane_id("line_no").alias("lane")
    )


def with_dense_lanes(lines: DataFrame) -> DataFrame:
    """Add a ``lane`` to ``lines``. An object gets one for every 2**BLOCK_BITS lines, whatever their numbers."""
    lines = lines.withColumn("block", line_block_id("line_no"))
    block = ["object_id", "block"]
    last_place = (
        F.sum("count").over(Window.partitionBy("object_id").orderBy("block")) - 1
    )
    later_lanes = (
        lines.groupBy(*block)
        .count()
        .select(*block, line_lane_id(last_place).alias("lane"))
        .where("lane > 0")
    )
    later_lanes, size = checkpoint_and_measure(later_lanes, blocks=count("*"))
    is_small = size["blocks"] * _ROW_BYTES <= MAX_BROADCAST_BYTES
    lines = lines.join(
        later_lanes.hint("broadcast" if is_small else "shuffle_hash"), block, "left"
    )
    return lines.withColumn("lane", coalesce("lane", lit(0))).drop("block")


def _with_first_line_text(
    lanes: DataFrame, lines: DataFrame, are_shuffled: bool
) -> DataFrame:
    """Add the ``line_text`` of each lane's line ``filled_no``. An aggregate of texts would sort all lines."""
    if are_shuffled:
        # A plain equality would become a key of the join, and the lines would be shuffled again.
        is_first = col("line_no").bitwiseXOR(col("filled_no")).eqNullSafe(0)
        texts = lines.withColumnsRenamed({"object_id": "text_id", "lane": "text_lane"})
        same_lane = (col("object_id") == col("text_id")) & (
            col("lane") == col("text_lane")
        )
        return texts.join(
            lanes.hint("shuffle_hash"), same_lane & is_first, "right"
        ).select(*lanes.columns, "line_text")
    lanes, size = checkpoint_and_measure(lanes, lanes=count("*"))
    wanted = lanes.hint(
        "broadcast"
        if size["lanes"] * _ROW_BYTES <= MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )
    found = (
        lines.drop("lane")
        .withColumnRenamed("line_no", "filled_no")
        .join(wanted, ["object_id", "filled_no"])
    )
    return lanes.where("filled_no IS NULL").unionByName(
        found.distinct(), allowMissingColumns=True
    )


def split_chunks(chunks: DataFrame) -> DataFrame:
    """The lines of rows of ``object_id``, a ``chunk`` of whole lines, and the ``first_no`` to count them from."""
    lines = chunks.select(
        "object_id",
        "first_no",
        posexplode(split("chunk", "\n")).alias("offset", "line_text"),
    )
    return lines.select(
        "object_id", (col("first_no") + col("offset")).alias("line_no"), "line_text"
    )


def compute_outline(lines: DataFrame, are_shuffled: bool = False) -> DataFrame:
    """One row per object that has lines. Only a row per lane is shuffled or sorted.

    ``header`` is the first non-blank line, without byte-order mark and CR, and ``header_no`` its number; both
    are null if all lines are blank. ``row_count`` counts the later non-blank lines. ``lanes`` lists each
    ``lane`` in use with the number of its first line, ``lane_start``. The lines may bring a ``lane`` along; if they
    ``are_shuffled`` by it, their headers are fetched without a job of their own.
    """
    return outline_from_lane_stats(
        _with_first_line_text(
            compute_lane_stats(lines, ["object_id", _resolve_lane(lines)]),
            lines,
            are_shuffled,
        )
    )


def compute_lane_stats(
    lines: DataFrame, lane: Sequence[Column | str], *measures: Column
) -> DataFrame:
    """Per lane: its ``first_no``, the first ``filled_no`` and the count of ``filled`` lines, and ``measures``.

    A line with only a byte-order mark is blank if it is the object's first, which is not yet known. So it has a row
    of its own, with its ``bare_mark_no``.
    """
    line_no = col("line_no")
    line_text = col("line_text")
    is_bare_mark = line_text.startswith(csv.BYTE_ORDER_MARK) & csv.is_blank(
        substr(line_text, lit(2))
    )
    lines = lines.withColumn("filled_no", when(~csv.is_blank(line_text), line_no))
    return lines.groupBy(*lane, when(is_bare_mark, line_no).alias("bare_mark_no")).agg(
        F.min(line_no).alias("first_no"),
        F.min("filled_no").alias("filled_no"),
        count("filled_no").alias("filled"),
        *measures,
    )


def outline_from_lane_stats(tallies: DataFrame) -> DataFrame:
    """The ``outline`` from a ``tally`` by ``object_id`` and ``lane``, with the ``line_text`` of each ``filled_no``."""
    by_lane = Window.partitionBy("object_id").orderBy("lane")
    first_no = F.min("first_no")
    line_text = col("line_text")
    lanes = tallies.select(
        "*",
        first_no.over(
            by_lane.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ).alias("start"),
        first_no.over(by_lane.rangeBetween(Window.currentRow, Window.currentRow)).alias(
            "lane_start"
        ),
    )
    start = col("start")
    filled_no = when(~start.eqNullSafe(col("bare_mark_no")), col("filled_no"))
    text = when(filled_no == start, csv.strip_byte_order_mark(line_text)).otherwise(
        line_text
    )
    return lanes.groupBy("object_id").agg(
        F.min(filled_no).alias("header_no"),
        min_by(csv.strip_carriage_return(text), filled_no).alias("header"),
        coalesce(F.sum(when(filled_no.isNotNull(), col("filled"))) - 1, lit(0)).alias(
            "row_count"
        ),
        collect_set(struct("lane", "lane_start")).alias("lanes"),
    )


def join_lines(
    lines: DataFrame, facts: DataFrame, are_shuffled: bool = False
) -> DataFrame:
    """The lines of the objects in ``facts``, each with its object's columns.

    ``facts`` has one row per object, with the ``lanes`` of its outline. It is measured, and broadcast if it is
    small, so that no line moves. Otherwise the two sides meet by object and lane. If the lines ``are_shuffled`` by
    their lanes already, the facts always go to them, without a job of their own.
    """
    if not are_shuffled:
        width = octet_length(
            to_json(struct(*(name for name in facts.columns if name != "lanes")))
        )
        facts, size = checkpoint_and_measure(facts, bytes=F.sum(width))
        if (size["bytes"] or 0) <= MAX_BROADCAST_BYTES:
            return lines.join(broadcast(facts.drop("lanes")), "object_id")
    by_lane = (
        facts.withColumn("lane", explode("lanes.lane"))
        .drop("lanes")
        .hint("shuffle_hash")
    )
    return (
        lines.withColumn("lane", _resolve_lane(lines))
        .join(by_lane, ["object_id", "lane"])
        .drop("lane")
    )


def is_content_line() -> Column:
    """Whether a line that was joined with its outline is the header or a later non-blank line."""
    return (col("line_no") >= col("header_no")) & ~csv.is_blank(col("line_text"))


def is_data_line() -> Column:
    """Whether a line that was joined with its outline is a non-blank line after the header."""
    return (col("line_no") > col("header_no")) & ~csv.is_blank(col("line_text"))


def content_text() -> Column:
    """The text, as read, of a line that was joined with its outline."""
    later_text = csv.strip_carriage_return(col("line_text"))
    return when(col("line_no") == col("header_no"), col("header")).otherwise(later_text)
