"""Synthetic text data and reference implementations of several operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "nul\x00inside and a bell\x07",
    "ÉCOLE école İstanbul ß ǅ",
    "日本語のテキスト。二つ目の文。",
    "👩‍👩‍👧 emoji 🏳️‍🌈 and no-break space",
    "it's  <|endoftext|>\n\n<|endoftext|> <s> </s> <unk> <0x41> ▁ ▁▁x",
    "trailing blanks \n\n ",
    "a" * 3000,
    "ab " * 1500,
]
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "n_shingles component_id kept block bucket scores rejected range key ids start length offset sequence_id n_bytes "
    "removed shard slot row rank count family node first license lines digest vector column_0 n_links score"
).split()


def generate_random_text(rng: random.Random, words: int) -> str:
    """Generate sentences of random words that rarely repeat."""

    def generate_word() -> str:
        return "".join(rng.choices("abcdeéfghiklmnoprstuü", k=rng.randint(2, 8)))

    return " ".join(
        generate_word() + rng.choice(["."] + [""] * 9) for _ in range(words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_random_text(rng, 1)
    return " ".join(words)


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from ``rows``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b c"]
            if name not in df.columns
        ),
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    arrow_table = df.toArrow()
    return sort_rows(
        zip(
            *(
                arrow_table[name].to_pylist()
                for name in columns or arrow_table.column_names
            )
        )
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=repr)


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
