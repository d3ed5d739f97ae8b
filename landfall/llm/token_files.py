"""Writes and reads a corpus's token ids as range-coded blocks.

Each segment of the token stream becomes one block (see ``range_coder``) and each range partition one file, so both file
names and the blocks within them are ordered by ``doc_id``. The files are Parquet with one row per block. As a result,
Spark's commit protocol protects against executor loss, any Hadoop file system can store them, and the index columns can
be read without loading the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from landfall.llm.arrays import ragged_to_binary, ragged_to_list, lengths_to_offsets
from landfall.llm.range_coder import CorruptBlockError, decode_block, encode_block
from landfall.llm.stages import ResultBatches, map_batches
from landfall.llm.token_stream import Segment, TokenStream
from landfall.session import pickle_module_by_value
from landfall.tasks import Batches
from landfall.workspace import escape_glob

pickle_module_by_value(__name__)

# ``start`` is the block's token offset within its range, and ``lengths`` holds the token count of each document.
BLOCK_SCHEMA = "range int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"

# Rows are megabytes in size and already compressed, so Parquet must check the page size after every row.
_WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size.row.check.min": "1",
}


def _encode_range(segments: Iterator[Segment], vocabulary: int) -> ResultBatches:
    for segment in segments:
        row_offsets = np.array([0, len(segment.doc_ids)])
        yield {
            "range": segment.range,
            "start": segment.start,
            "n_tokens": len(segment.ids),
            "doc_ids": ragged_to_list(segment.doc_ids, row_offsets),
            "lengths": ragged_to_list(np.diff(segment.offsets), row_offsets),
            "block": [encode_block(segment.ids, vocabulary)],
        }


def write_tokens(stream: TokenStream, path: str) -> None:
    """Write the stream to the directory ``path``, which must not exist. See ``TokenStream`` for edge-case handling."""
    blocks = stream.map_ranges(
        partial(_encode_range, vocabulary=stream.vocabulary_size), BLOCK_SCHEMA
    )
    blocks.write.options(**_WRITER_OPTIONS).parquet(path)


def _decode_blocks(batches: Batches) -> ResultBatches:
    for batch in batches:
        for start, doc_ids, lengths, block in zip(*batch.columns):
            ids = decode_block(block.as_py())
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise CorruptBlockError(
                    "a token block does not hold as many ids as its index says"
                )
            yield {
                "doc_id": doc_ids.values,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": ragged_to_binary(ids, offsets),
            }


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, its global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers and include the end id. A corrupt block fails the read.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(escape_glob(path))
    # The number of ranges is bounded, so their totals are small enough for an unpartitioned window and a broadcast.
    totals = blocks.groupBy("range").agg(F.sum("n_tokens").alias("total"))
    range_offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - col("total")).alias("before"),
    )
    with_offsets = blocks.join(broadcast(range_offsets), "range").selectExpr(
        "before + start", "doc_ids", "lengths", "block"
    )
    return map_batches(
        with_offsets,
        _decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )
