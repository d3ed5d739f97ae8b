"""Tests for the column functions, mostly exhaustive over short strings of edge-case characters."""

from __future__ import annotations

import posixpath
import re
from datetime import UTC, datetime
from itertools import chain, product
from urllib.parse import unquote_plus

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, current_timestamp, lit

from landfall.functions import csv, json, keys, types
from landfall.functions.lineage import column_names_with_lineage, with_lineage
from landfall.operators import events, messages
from tests.support import brute
from tests.support.datasets import plain, rows_of
from tests.support.oddities import CELLS_BY_TYPE, EDGE_CASE_BODIES, EDGE_CASE_CELLS

BOUNDARY_CELLS = [
    *(
        f"{sign}{2**bits + offset}"
        for sign in ("", "+", "-", "-0")
        for bits in (31, 63)
        for offset in (-1, 0, 1)
    ),
    *(digit * length for digit in "019" for length in (9, 10, 18, 19, 20, 38, 39)),
    *(
        f"{year}-{month}-{day}"
        for year in (1900, 2000, 2025)
        for month in ("00", "02", "04", 13)
        for day in (29, 31)
    ),
    *(
        f"2025-03-04{sep}23:59:{second}{zone}"
        for sep in " T_"
        for second in (59, 60)
        for zone in ("", "Z", "+01:00")
    ),
    *(
        "+",
        "-",
        "1e",
        "1e-5",
        "1234-",
        "0000-01-01",
        "2025-03-04Z",
        "truer",
        "ſ",
        "1\n",
    ),
]
ALL_CELLS = sorted(
    {*chain(*CELLS_BY_TYPE.values()), *EDGE_CASE_CELLS, *BOUNDARY_CELLS} - {""}
)


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def assert_matches_reference(spark, texts, column_fn, reference_fn):
    result_df = spark.createDataFrame(pa.table({"text": texts})).select(
        "text", column_fn(col("text"))
    )
    assert dict(rows_of(result_df)) == {
        text: plain(reference_fn(text)) for text in texts
    }


@pytest.mark.parametrize(
    ("function", "plain_version"),
    [
        (keys.file_name, brute.file_name),
        (keys.file_format, brute.file_format),
        (keys.is_visible, brute.is_visible),
        (keys.stem, lambda key: posixpath.splitext(posixpath.basename(key))[0]),
        (keys.folder, lambda key: key.rpartition("/")[0]),
        (keys.feed, lambda key: key[: max(key.find("/"), 0)]),
        (
            keys.enclosing_folders,
            lambda key: [key[:end] for end, char in enumerate(key) if char == "/"],
        ),
    ],
)
def test_key_parsing_matches_reference(spark, function, plain_version):
    assert_matches_reference(
        spark, generate_all_strings("A./_\n", 5), function, plain_version
    )


def test_form_decode_returns_null_for_invalid_escapes(spark):
    def reference_decode(key):
        try:
            return (
                None
                if re.search("%(?![0-9A-Fa-f]{2})", key)
                else unquote_plus(key, errors="strict")
            )
        except UnicodeDecodeError:
            return None

    tokens = ["+", "%", "2B", "%25", "%c3", "%A9", "%EF%BF%BD", "é", "-1"]
    assert_matches_reference(
        spark, generate_all_strings(tokens, 3), keys.form_decode, reference_decode
    )


def test_split_fields_matches_reference(spark):
    assert_matches_reference(
        spark,
        generate_all_strings('a,"', 7),
        csv.split_fields,
        lambda line: [field or "" for field in brute.fields(line)],
    )


@pytest.mark.parametrize("legacy_times", [False, True])
def test_infers_narrowest_type_for_each_cell(spark, legacy_times):
    def infer_type(cell):
        return types.narrowest_type(
            types.infer_type_mask(cell), types.digit_count(cell), legacy_times
        )

    assert_matches_reference(
        spark,
        ALL_CELLS,
        infer_type,
        lambda cell: brute.infer_column_type([cell], legacy_times),
    )


@pytest.mark.parametrize(
    "name", ["text", "decimal(0,0)", "decimal(39,0)", "decimal(2,3)", "array<int>", ""]
)
def test_unknown_type_names_fall_back_to_string(name):
    assert types.effective_type(name) == "string"


def test_parser_accepts_only_strict_json(spark):
    texts = [
        *EDGE_CASE_BODIES,
        *generate_all_strings(["[", "]", ",", "1", " ", '"', "{}"], 4),
        "NaN",
        "01",
        "+1",
        '"\t"',
        "/**/1",
    ]
    parsed_df = json.with_parsed_json(
        spark.createDataFrame(pa.table({"text": texts})), "text"
    )
    actual = dict(rows_of(parsed_df.select("text", col("document").isNotNull())))
    assert actual == {
        text: brute.parse_json(text) is not brute.INVALID for text in texts
    }


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(strategies.lists(strategies.text(), min_size=50, unique=True))
def test_keys_round_trip_through_notification_and_uri(spark, object_keys):
    objects_df = spark.createDataFrame(pa.table({"object_key": object_keys}))
    objects_df = objects_df.withColumns(
        {"bucket_name": lit("b"), "modified_at": current_timestamp()}
    )
    references_df = messages.extract_references(
        events.build_upload_notifications(objects_df)
    )
    locations_df = references_df.select(
        *keys.split_uri(keys.object_uri(*keys.LOCATION_COLUMNS))
    )
    assert sorted(rows_of(locations_df)) == [("b", key) for key in sorted(object_keys)]


def test_lineage_replaces_same_named_column_in_place(spark):
    input_df = spark.range(1).select(lit(1).alias("_Source_FILE"), "id")
    result_df = with_lineage(input_df, lit("a.csv"), datetime(2025, 4, 1, tzinfo=UTC))
    assert result_df.columns == ["_source_file", "id", "_processing_timestamp"]
    assert rows_of(result_df) == [("a.csv", 0, datetime(2025, 4, 1))]
    assert (
        input_df.select(column_names_with_lineage(lit(input_df.columns))).first()[0]
        == result_df.columns
    )
