"""Reads CSV with multiline quoted values (RFC 4180), without processing a whole object in one task.

Whether a line starts inside a quoted value depends on all preceding lines. However, each line is a transition
on the quote state, and transitions compose, which allows a parallel prefix scan. Each block computes its lines'
states for both possible initial states, and a pass over the block summaries then resolves the actual one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    last,
    lead,
    lit,
    ltrim,
    max_by,
    min_by,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from landfall.sources.csv import (
    read_outlines,
    column_positions,
    with_column_names,
    with_typed_cells,
)
from landfall.sources.lines import line_block_id, content_text, join_lines
from landfall.sources.store import ObjectStore
from landfall.workspace import checkpoint

_OPEN_QUOTE = r'"(?:[^"]++|"")*+'
_CLOSED_FIELD = rf'(?:{_OPEN_QUOTE}"|(?!"))[^,]*+'
_ENDS_OPEN = rf"\A(?:{_CLOSED_FIELD},)*+{_OPEN_QUOTE}\z"


def split_record(text: Column) -> Column:
    """Split a CSV record into fields, using '' for empty ones. Doubled quotes in quoted fields are unescaped."""

    def unquote(field: Column) -> Column:
        quoted_text = regexp_extract(field, r'\A"((?:[^"]++|"")*+)', 1)
        suffix = regexp_extract(field, rf'(?s)\A{_OPEN_QUOTE}"(.*)', 1)
        unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)

    raw_fields = regexp_extract_all(
        concat(lit(","), text), lit(rf",((?:{_OPEN_QUOTE})?+[^,]*+)"), 1
    )
    return when(text.contains('"'), transform(raw_fields, unquote)).otherwise(
        split(text, ",")
    )


def _compose_quote_states(
    transitions: DataFrame, partition_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Replace each row's state transition with the cumulative transition of its partition through that row.

    ``from_closed`` and ``from_open`` indicate whether a quote is left open for each initial state. A transition
    preserves, flips or resets the state, so the result is the last reset value with all subsequent flips applied.
    """
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    from_closed = col("from_closed")
    from_open = col("from_open")
    flipped = col("flipped")
    reset_state = when(from_closed == from_open, from_closed != flipped)
    resolved_state = last(reset_state, ignorenulls=True).over(running_window) != flipped
    return (
        transitions.withColumn(
            "flipped",
            count(when(from_closed & ~from_open, 1)).over(running_window) % 2 == 1,
        )
        .withColumn("settled", resolved_state)
        .withColumns(
            {
                "from_closed": coalesce("settled", flipped),
                "from_open": coalesce("settled", ~flipped),
            }
        )
        .drop("flipped", "settled")
    )


def _records(lines: DataFrame) -> DataFrame:
    """Concatenate the ``text`` of lines into records, each keyed by the ``line_no`` of its last line.

    A record with an unterminated quote gets the object's last line number.
    """
    text, line_no = col("text"), col("line_no")
    has_quote = text.contains('"')
    block_keys = ["object_id", "block"]
    transitions = lines.withColumns(
        {
            "block": line_block_id(line_no),
            "from_closed": has_quote & text.rlike(_ENDS_OPEN),
            "from_open": ~has_quote | concat(lit('"'), text).rlike(_ENDS_OPEN),
        }
    )
    transitions = checkpoint(_compose_quote_states(transitions, block_keys, "line_no"))

    blocks = transitions.groupBy(*block_keys).agg(
        max_by("from_closed", line_no).alias("from_closed"),
        max_by("from_open", line_no).alias("from_open"),
        F.min(when(~col("from_closed"), line_no)).alias("first_end_from_closed"),
        F.min(when(~col("from_open"), line_no)).alias("first_end_from_open"),
        F.max(line_no).alias("last_no"),
    )
    desc_window = Window.partitionBy("object_id").orderBy(desc("block"))
    enters_open = col("enters_open")
    first_end = when(enters_open, col("first_end_from_open")).otherwise(
        col("first_end_from_closed")
    )
    next_end = F.min(first_end).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        _compose_quote_states(blocks, ["object_id"], "block")
        .withColumn("enters_open", lead("from_closed", 1, False).over(desc_window))
        .select(
            *block_keys,
            enters_open,
            coalesce(next_end, F.max("last_no").over(desc_window)).alias("next_end"),
        )
    )

    is_quote_open = when(enters_open, col("from_open")).otherwise(col("from_closed"))
    end_in_block = F.min(when(~is_quote_open, line_no)).over(
        Window.partitionBy(*block_keys).orderBy(line_no.desc())
    )
    return (
        transitions.join(blocks.hint("shuffle_hash"), block_keys)
        .withColumn("end_no", coalesce(end_in_block, "next_end"))
        .groupBy("object_id", "end_no")
        .agg(
            array_join(
                sort_array(collect_list(struct(line_no, text)))["text"], "\n"
            ).alias("text")
        )
        .withColumnRenamed("end_no", "line_no")
        .where(ltrim(text) != "")
    )


def read_multiline(store: ObjectStore, schema: Mapping[str, str]) -> DataFrame:
    """Return one row per record after the header, with ``object_id`` and the ``schema`` columns matched by name.

    Blank lines are preserved only inside quotes. An unterminated quote extends to the end of its own object.
    """
    outlines = checkpoint(
        read_outlines(store).select("object_id", "header_no", "header", "lanes")
    )
    lines = join_lines(store.lines, outlines).where(col("line_no") >= col("header_no"))
    records = checkpoint(
        _records(lines.select("object_id", "line_no", content_text().alias("text")))
    )

    headers = records.groupBy("object_id").agg(
        F.min("line_no").alias("header_no"), min_by("text", "line_no").alias("header")
    )
    headers = with_column_names(headers, split_record(col("header")))
    headers = headers.select("object_id", "header_no", column_positions(schema))
    rows = join_lines(
        records, headers.join(outlines.select("object_id", "lanes"), "object_id")
    )
    rows = rows.where(col("line_no") > col("header_no"))
    return with_typed_cells(
        rows.select(
            "object_id", "positions", split_record(col("text")).alias("fields")
        ),
        schema,
    )
