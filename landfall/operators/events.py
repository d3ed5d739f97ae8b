"""Parses object store events, ``{"Records": [...]}``, and builds flat notifications from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    posexplode,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from landfall.functions import json, times
from landfall.functions.types import parse_as

# JSON paths of the records array and of the fields within a record.
RECORDS_PATH = "$.Records"
BUCKET_PATH = "$.s3.bucket.name"
KEY_JSON_PATH = "$.s3.object.key"
SIZE_JSON_PATH = "$.s3.object.size"
EVENT_TIME_JSON_PATH = "$.eventTime"
EVENT_NAME_JSON_PATH = "$.eventName"


def count_leading_complete_records(records: Column | str, *paths: str) -> Column:
    """Count the records before the first one missing any of ``paths``. Return null if there is no array."""
    completeness = transform(records, lambda record: json.has_paths(record, *paths))
    return (array_position(array_append(completeness, False), False) - 1).cast("int")


def _with_records(events: DataFrame) -> DataFrame:
    """Add the event's ``records`` and their ``forwarded_count``. Forwarding stops at the first incomplete record."""
    return (
        json.with_parsed_json(events, "payload")
        .withColumn("records", json.get_array("document", RECORDS_PATH))
        .withColumn(
            "forwarded_count",
            count_leading_complete_records(
                "records", BUCKET_PATH, KEY_JSON_PATH, EVENT_TIME_JSON_PATH
            ),
        )
    )


def explode_event_records(events: DataFrame) -> DataFrame:
    """Deduplicate events and explode them into one row per record, complete or not. Supports batch and streaming.

    ``forwarded_count`` is the number of the event's records that the forwarder publishes.
    """
    events = _with_records(events.dropDuplicates(["event_id"]))
    event_name = col("event_name")
    exploded_records = posexplode("records").alias("record_pos", "record")
    return (
        events.select("event_id", "received_at", "forwarded_count", exploded_records)
        .withColumns(
            {
                "bucket_name": json.get_string("record", BUCKET_PATH),
                "object_key": json.get_string("record", KEY_JSON_PATH),
                "event_time_text": json.get_string("record", EVENT_TIME_JSON_PATH),
                "event_name": json.get_string("record", EVENT_NAME_JSON_PATH),
                "size_bytes": json.get_integer("record", SIZE_JSON_PATH),
                "is_complete": json.has_paths(
                    "record", BUCKET_PATH, KEY_JSON_PATH, EVENT_TIME_JSON_PATH
                ),
            }
        )
        .withColumns(
            {
                "event_time": parse_as(col("event_time_text"), "timestamp"),
                "is_creation": event_name.startswith("ObjectCreated:"),
                "is_removal": event_name.startswith("ObjectRemoved:"),
                "is_forwarded": col("record_pos") < col("forwarded_count"),
            }
        )
        .drop("record")
    )


def build_flat_body(bucket: Column, key: Column, event_time: Column) -> Column:
    """Build the JSON body of a flat notification. All three fields are always present, even when null."""
    fields = struct(
        bucket.alias("bucket"), key.alias("key"), event_time.alias("eventTime")
    )
    return to_json(fields, {"ignoreNullFields": "false"})


def build_forwarded_messages(events: DataFrame) -> DataFrame:
    """Return one row per distinct event with the flat ``bodies`` to publish for it. Supports batch and streaming.

    Fields are copied unchanged, regardless of JSON type. ``status_code`` is 200 if every record of the
    event is forwarded and 500 otherwise; records before the first incomplete one are still forwarded.
    """

    def build_body(record: Column) -> Column:
        return build_flat_body(
            *(
                json.get_value(record, path)
                for path in (BUCKET_PATH, KEY_JSON_PATH, EVENT_TIME_JSON_PATH)
            )
        )

    forwarded_records = coalesce(F.slice("records", 1, col("forwarded_count")), array())
    return (
        _with_records(events.dropDuplicates(["event_id"]))
        .withColumn("sent", forwarded_records)
        .select(
            "event_id",
            "received_at",
            when(col("forwarded_count") == size("records"), 200)
            .otherwise(500)
            .alias("status_code"),
            size("sent").alias("sent_count"),
            transform(
                "sent", lambda record: json.get_string(record, KEY_JSON_PATH)
            ).alias("sent_keys"),
            transform("sent", build_body).alias("bodies"),
        )
    )


def build_upload_notifications(objects: DataFrame) -> DataFrame:
    """Build a flat queue message for each row of a listing, as if the object had just been uploaded.

    The message id is a hash of the body, so a repeat notification for an unchanged object counts as a redelivery.
    """
    event_time = times.format_iso_millis("modified_at")
    messages = objects.withColumn(
        "body", build_flat_body(col("bucket_name"), col("object_key"), event_time)
    )
    return messages.select(
        sha2("body", 256).alias("message_id"),
        col("modified_at").alias("sent_at"),
        "body",
    )
