"""Default parameters shared by several jobs."""

from datetime import UTC, datetime

# Fixed processing time for jobs whose output must be deterministic.
PROCESSING_TIME = datetime(2025, 4, 1, tzinfo=UTC)

# The schema that each feed's downstream consumers expect.
METERS_SCHEMA = {
    "reading_id": "bigint",
    "meter_id": "string",
    "read_at": "timestamp",
    "kwh": "double",
    "estimated": "boolean",
}
METERS_WITH_VOLTAGE_SCHEMA = {**METERS_SCHEMA, "voltage": "int"}
PARCELS_SCHEMA = {
    "parcel_id": "bigint",
    "depot": "string",
    "updated_at": "timestamp",
    "weight_kg": "double",
    "stage": "string",
}
PAYMENTS_SCHEMA = {
    "payment_id": "bigint",
    "account_no": "string",
    "paid_on": "date",
    "amount": "decimal(12,2)",
    "currency": "string",
    "memo": "string",
}
TICKETS_SCHEMA = {
    "ticket_id": "bigint",
    "opened_at": "timestamp",
    "urgency": "string",
    "note": "string",
}
TRIPS_SCHEMA = (
    "trip_id bigint, started_at timestamp, distance_km double, riders bigint, stops array<string>, "
    "vehicle struct<kind: string, seats: int>, toll double"
)
