"""Recovers object references from rejected messages.

Most dead-letter messages are valid notifications in the wrong envelope. Lenient parsing is heuristic, so a
candidate reference is accepted only if the object exists in the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    replace,
    struct,
    to_json,
    when,
)

from landfall.functions import json, keys
from landfall.functions.keys import LOCATION_COLUMNS
from landfall.operators import events

# JSON paths to the bucket and key in flat bodies, handwritten bodies, event-bus details and storage records.
_BUCKET_PATHS = ("$.bucket", "$.Bucket", "$.bucket.name", events.BUCKET_PATH)
_KEY_PATHS = ("$.key", "$.Key", "$.object.key", events.KEY_JSON_PATH)
_URI = r"\A[a-z][a-z0-9]*://"


def _unwrap_body() -> Column:
    """Extract the JSON payload from a topic or event-bus envelope, or convert a malformed body to JSON."""
    body = col("body")
    bucket, key = keys.split_uri(body)
    payloads = (
        json.get_string("document", "$.Message"),
        to_json(json.get_value("document", "$.detail")),
    )
    return (
        when(col("document").isNotNull(), coalesce(*payloads, body))
        .when(
            body.rlike(_URI), to_json(struct(bucket.alias("bucket"), key.alias("key")))
        )
        .otherwise(replace(body, lit("'"), lit('"')))
    )


def recover_references(rejected: DataFrame) -> DataFrame:
    """Extract locations with ``ref_pos`` from ``messages.filter_rejected_messages``, except those a listener tried."""
    arrays = (
        json.get_array("document", path)
        for path in ("$", events.RECORDS_PATH, "$.records")
    )
    items = coalesce(
        *arrays,
        array(coalesce(json.get_value("document", events.RECORDS_PATH), "document")),
    )
    location_cols = (
        coalesce(*(json.get_string("item", path) for path in paths)).alias(name)
        for name, paths in zip(LOCATION_COLUMNS, (_BUCKET_PATHS, _KEY_PATHS))
    )
    return (
        json.with_parsed_json(rejected.withColumn("body", _unwrap_body()), "body")
        .select(
            "message_id",
            "reason",
            "reference_count",
            posexplode(items).alias("ref_pos", "item"),
        )
        .where(col("ref_pos") >= col("reference_count"))
        .select("message_id", "ref_pos", "reason", *location_cols)
        .where(keys.has_bucket_and_key())
    )


def resolve_object_ids(candidates: DataFrame, objects: DataFrame) -> DataFrame:
    """Add each location's ``object_id``, matching on the exact key, then the form-decoded key; null if unmatched."""
    exact_lookup = objects.select(*LOCATION_COLUMNS, "object_id")
    decoded_lookup = exact_lookup.toDF("bucket_name", "decoded_key", "decoded_id")
    return (
        candidates.join(exact_lookup, LOCATION_COLUMNS, "left")
        .withColumn("decoded_key", keys.form_decode(col("object_key")))
        .join(decoded_lookup, ["bucket_name", "decoded_key"], "left")
        .select(
            *candidates.columns, coalesce("object_id", "decoded_id").alias("object_id")
        )
    )
