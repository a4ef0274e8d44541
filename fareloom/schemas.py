"""Keys and schemas of the tables shared across jobs.

``destination`` is always the trip's destination, even on a return flight, so both legs of a
trip have the same value.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()

OUTBOUND = "outbound"
RETURN = "return"

# Identifies a single provider request within a run.
SEARCH_KEY = ("run_id", "direction", "destination", "flight_date")
# Award searches are one-way, so they need no direction.
AWARD_SEARCH_KEY = ("run_id", "destination", "flight_date")
# Only legs that share this key can be paired into a trip.
SERIES_KEY = ("run_id", "destination")
TRIP_KEY = (*SERIES_KEY, "depart_date", "trip_days")
# Routes and markets span all runs.
ROUTE_KEY = ("origin", "destination", "direction")
MARKET = (*ROUTE_KEY, "flight_date")


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by ``columns``."""
    base_fields = [field for schema in schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, preserving their order in ``schema``."""
    return StructType([field for field in schema if field.name in names])


SEARCH_KEY_SCHEMA = build_schema(
    run_id=LONG, direction=STRING, destination=STRING, flight_date=DATE
)
MARKET_KEY_SCHEMA = build_schema(
    origin=STRING, destination=STRING, direction=STRING, flight_date=DATE
)

DESTINATIONS_SCHEMA = build_schema(destination=STRING, city_name=STRING)

SEARCH_RUNS_SCHEMA = build_schema(
    run_id=LONG,
    fare_type=STRING,
    started_at=TIMESTAMP,
    origin=STRING,
    start_date=STRING,
    end_date=STRING,
    destination_codes=ArrayType(STRING),
    adults=INT,
    children=INT,
)

RAW_OFFER_SCHEMA = build_schema(
    name=STRING,
    departure=STRING,
    arrival=STRING,
    duration=STRING,
    stops=STRING,
    price=STRING,
)

SEARCH_RESPONSES_SCHEMA = build_schema(
    build_schema(response_id=LONG),
    SEARCH_KEY_SCHEMA,
    attempt=INT,
    fetched_at=TIMESTAMP,
    error_text=STRING,
    offers=ArrayType(RAW_OFFER_SCHEMA),
)

LEG_FIELDS_SCHEMA = build_schema(
    direction=STRING,
    destination=STRING,
    city_name=STRING,
    flight_date=DATE,
    price=LONG,
    airline=STRING,
    duration_hrs=DOUBLE,
    stops=INT,
    departure_time=STRING,
    arrival_time=STRING,
)
LEG_EXPORT_SCHEMA = build_schema(build_schema(run_id=LONG), LEG_FIELDS_SCHEMA)
NEW_LEGS_SCHEMA = build_schema(LEG_EXPORT_SCHEMA, offer_seq=LONG)
STORED_LEGS_SCHEMA = build_schema(
    build_schema(leg_id=LONG, run_id=LONG, origin=STRING),
    LEG_FIELDS_SCHEMA,
    saved_at=TIMESTAMP,
)

TRIPS_SCHEMA = build_schema(
    run_id=LONG,
    destination=STRING,
    city_name=STRING,
    depart_date=DATE,
    return_date=DATE,
    trip_days=INT,
    outbound_price=LONG,
    return_price=LONG,
    total_price=LONG,
    outbound_airline=STRING,
    return_airline=STRING,
    outbound_duration_hrs=DOUBLE,
    return_duration_hrs=DOUBLE,
    outbound_stops=INT,
    return_stops=INT,
)

LEDGER_SCHEMA = build_schema(SEARCH_KEY_SCHEMA, status=STRING)
FAILURES_SCHEMA = build_schema(
    SEARCH_KEY_SCHEMA, error_text=STRING, failed_at=TIMESTAMP
)

RUN_FILES_SCHEMA = build_schema(
    file_id=LONG, run_id=LONG, file_name=STRING, body=STRING
)

AWARD_PAGES_SCHEMA = build_schema(
    fetch_id=LONG,
    run_id=LONG,
    destination=STRING,
    flight_date=DATE,
    attempt=INT,
    fetched_at=TIMESTAMP,
    html=STRING,
)

AWARD_REPLIES_SCHEMA = build_schema(
    fetch_id=LONG, replied_at=TIMESTAMP, reply_text=STRING
)

AWARD_FLIGHT_SCHEMA = build_schema(
    departure_time=STRING,
    arrival_time=STRING,
    duration_hrs=DOUBLE,
    num_stops=INT,
    miles_cost=LONG,
    flight_numbers=STRING,
)

_AWARD_DESTINATION_DATE_SCHEMA = build_schema(
    destination=STRING, city_name=STRING, flight_date=DATE
)

AWARD_OFFERS_SCHEMA = build_schema(
    build_schema(award_id=LONG, run_id=LONG, origin=STRING),
    _AWARD_DESTINATION_DATE_SCHEMA,
    AWARD_FLIGHT_SCHEMA,
    saved_at=TIMESTAMP,
)

NEW_AWARD_OFFERS_SCHEMA = build_schema(
    build_schema(fetch_id=LONG, offer_seq=LONG, run_id=LONG),
    _AWARD_DESTINATION_DATE_SCHEMA,
    AWARD_FLIGHT_SCHEMA,
)
