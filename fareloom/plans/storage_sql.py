"""DuckDB reference queries for the export, partitioning and compaction jobs."""

from fareloom.plans.coverage_sql import SEARCH_KEY
from fareloom.plans.pairing_sql import ROUND_TRIPS, TRIP_ORDER


def csv_round_trip_sql(query: str, *string_cols: str) -> str:
    """Wrap ``query`` to mimic a CSV round trip, which nulls empty strings in ``string_cols``."""
    nullif_exprs = ", ".join(f"nullif({name}, '') AS {name}" for name in string_cols)
    return f"SELECT * REPLACE ({nullif_exprs}) FROM ({query})"


def utc_date_sql(timestamp_expr: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp_expr}))::DATE"


_TRIP_STRING_COLUMNS = (
    "destination",
    "city_name",
    "outbound_airline",
    "return_airline",
)

APPEND_LEGS = csv_round_trip_sql(
    "SELECT * EXCLUDE (leg_id, origin, saved_at) FROM stored_legs",
    *(
        "direction",
        "destination",
        "city_name",
        "airline",
        "departure_time",
        "arrival_time",
    ),
)

APPEND_TRIPS = csv_round_trip_sql(ROUND_TRIPS, *_TRIP_STRING_COLUMNS)

WRITE_TRIPS_SORTED = csv_round_trip_sql(
    f"SELECT row_number() OVER (ORDER BY {TRIP_ORDER}, run_id) AS position, * FROM ({ROUND_TRIPS})",
    *_TRIP_STRING_COLUMNS,
)

RUN_PARTITIONS = f"""
SELECT {utc_date_sql("started_at")} AS run_date, run_id, count(*) AS leg_count,
       count(DISTINCT ({SEARCH_KEY})) AS search_count, try_cast(sum(price) AS BIGINT) AS price_sum
FROM stored_legs JOIN search_runs USING (run_id) GROUP BY ALL
"""

COMPACT_LEGS = f"""
SELECT * FROM (FROM stored_legs QUALIFY saved_at = max(saved_at) OVER (PARTITION BY {SEARCH_KEY}))
QUALIFY leg_id = min(leg_id) OVER (PARTITION BY {SEARCH_KEY}, airline, departure_time, price)
"""
