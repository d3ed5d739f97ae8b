"""Parses queue messages and load requests, extracts object references and applies acknowledgement policies.

The message operators support both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    coalesce,
    col,
    lit,
    posexplode_outer,
    struct,
    transform,
    when,
)

from landfall.functions import json
from landfall.functions.types import parse_as
from landfall.operators import events

FLAT = "flat"
RECORDS = "records"
UNRECOGNIZED = "unrecognized"
MALFORMED = "malformed"
_BUCKET, _KEY = "$.bucket", "$.key"


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``, since delivery is at-least-once. Streaming queries keep every id in state."""
    return messages.dropDuplicates(["message_id"])


def _reference_list() -> Column:
    def build_reference(
        document: Column | str, bucket_path: str, key_path: str
    ) -> Column:
        paths = {
            "bucket_name": bucket_path,
            "object_key": key_path,
            "event_time": events.EVENT_TIME_JSON_PATH,
        }
        return struct(
            *(
                json.get_string(document, path).alias(name)
                for name, path in paths.items()
            )
        )

    complete_records = F.slice("records", 1, col("reference_count"))
    record_references = transform(
        complete_records,
        lambda record: build_reference(
            record, events.BUCKET_PATH, events.KEY_JSON_PATH
        ),
    )
    return when(
        col("kind") == FLAT, array(build_reference("document", _BUCKET, _KEY))
    ).otherwise(record_references)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse and classify each message ``body`` and extract its object references.

    ``kind`` is 'flat' for an object with ``bucket`` and ``key``, else 'records' for one with ``Records``, else
    'unrecognized', or 'malformed' if it is not JSON. ``references`` lists the referenced objects, stopping at the first
    record missing a bucket or key, and ``reference_count`` counts them. ``reason`` is null unless the message can
    never be fully processed; if an incomplete record is the cause, ``bad_pos`` is its position.
    """
    kind = col("kind")
    records = col("records")
    reference_count = col("reference_count")
    kind_expr = (
        when(col("document").isNull(), MALFORMED)
        .when(json.has_paths("document", _BUCKET, _KEY), FLAT)
        .when(json.has_paths("document", events.RECORDS_PATH), RECORDS)
        .otherwise(UNRECOGNIZED)
    )
    reference_count_expr = coalesce(
        events.count_leading_complete_records(
            records, events.BUCKET_PATH, events.KEY_JSON_PATH
        ),
        (kind == FLAT).cast("int"),
    )
    has_incomplete_record = reference_count < array_size(records)
    reason = (
        when(kind.isin(MALFORMED, UNRECOGNIZED), kind)
        .when((kind == RECORDS) & records.isNull(), "not_a_list")
        .when(has_incomplete_record, "incomplete_record")
    )
    is_object = (kind != MALFORMED) & json.starts_with_bracket(col("body"), "{")
    return (
        json.with_parsed_json(messages, "body")
        .withColumn("kind", kind_expr)
        .withColumn(
            "records",
            when(kind == RECORDS, json.get_array("document", events.RECORDS_PATH)),
        )
        .withColumn("reference_count", reference_count_expr)
        .withColumns(
            {
                "reason": reason,
                "bad_pos": when(has_incomplete_record, reference_count),
                "is_object": is_object,
            }
        )
        .withColumn("references", _reference_list())
    )


def with_flat_fields(parsed_df: DataFrame) -> DataFrame:
    """Add the top-level ``bucket_name``, ``object_key``, ``event_time_text`` and ``event_time`` of each document."""
    field_paths = {
        "bucket_name": _BUCKET,
        "object_key": _KEY,
        "event_time_text": events.EVENT_TIME_JSON_PATH,
    }
    flat_df = parsed_df.withColumns(
        {name: json.get_string("document", path) for name, path in field_paths.items()}
    )
    return flat_df.withColumn(
        "event_time", parse_as(col("event_time_text"), "timestamp")
    )


def explode_references(parsed_df: DataFrame) -> DataFrame:
    """Return one row per object reference, with its position in ``ref_pos``. Bucket and key may be null or empty."""
    # With an inner explode, Spark would evaluate each array two more times to check whether it is empty.
    return (
        parsed_df.select(
            "message_id",
            "sent_at",
            posexplode_outer("references").alias("ref_pos", "reference"),
        )
        .where(col("ref_pos").isNotNull())
        .select("message_id", "sent_at", "ref_pos", "reference.*")
        .withColumn("event_time", parse_as(col("event_time"), "timestamp"))
    )


def extract_references(messages: DataFrame) -> DataFrame:
    """Return the object references from all messages, ignoring redeliveries."""
    return explode_references(parse_messages(deduplicate_messages(messages)))


def filter_rejected_messages(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed messages that can never be fully processed."""
    return parsed_df.where(col("reason").isNotNull())


def with_dispositions(parsed_df: DataFrame) -> DataFrame:
    """Add a flag for each of three acknowledgement policies, true if it removes the message from the queue.

    ``ack``: a load could be attempted for every referenced object. ``ack_modular``: the body is a JSON object.
    ``ack_standalone``: the body is an object, or an array or string that does not contain both 'bucket' and 'key'.
    None of the policies depends on whether the loads succeed.
    """
    elements = json.get_string_array("document", "$")
    text = json.get_string("document", "$")
    contains_bucket_and_key = coalesce(
        array_size(array_intersect(elements, lit(["bucket", "key"]))) == 2,
        text.contains("bucket") & text.contains("key"),
    )
    return parsed_df.withColumns(
        {
            "ack": col("reason").isNull(),
            "ack_modular": col("is_object"),
            "ack_standalone": col("is_object")
            | contains_bucket_and_key.eqNullSafe(False),
        }
    )


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``bucket_name`` and ``object_key`` per load request; the last two are null if invalid.

    A valid body has string ``bucket`` and ``key`` fields, and ``process_immediately`` is boolean, null or absent.
    """
    flat_df = with_flat_fields(json.with_parsed_json(requests, "body"))
    flag_type = coalesce(
        json.get_type("document", "$.process_immediately"), lit("VOID")
    )
    bucket = col("bucket_name")
    key = col("object_key")
    is_valid = bucket.isNotNull() & key.isNotNull() & flag_type.isin("BOOLEAN", "VOID")
    return flat_df.select(
        "request_id",
        when(is_valid, bucket).alias("bucket_name"),
        when(is_valid, key).alias("object_key"),
    )
