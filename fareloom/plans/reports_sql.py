"""DuckDB SQL reference queries for the report jobs."""

from fareloom.plans.pairing_sql import (
    ROUND_TRIPS,
    STORED_LEGS,
    TRIP_KEY,
    TRIP_ORDER,
    round_trips_sql,
    exclude_budget_carriers_sql,
)


def url_encode_sql(expr: str) -> str:
    """Return SQL that URL-encodes ``expr`` for use in a query string."""
    return f"replace(url_encode({expr}), '%20', '+')"


_PRICE_LABEL = "if(total_price < 0, '-$', '$') || format('{:,}', abs(total_price))"

_LINK = f"""
'https://fares.example/search?from=' || {url_encode_sql("origin")}
|| '&to=' || {url_encode_sql("destination")} || '&depart=' || depart_date
|| '&return=' || return_date || '&adults=' || adults || '&cabin=economy'
"""


def _report_variants_sql(legs_sql: str) -> str:
    return f"""
    SELECT *, 'All Airlines' AS variant FROM ({round_trips_sql(legs_sql)})
    UNION ALL SELECT *, 'No Budget Airlines' FROM ({round_trips_sql(exclude_budget_carriers_sql(legs_sql))})
    """


def _ranked_trips_sql(legs_sql: str) -> str:
    return f"""
    SELECT *, row_number() OVER (
        PARTITION BY run_id, variant, city_name ORDER BY {TRIP_ORDER})::INT AS rank
    FROM ({_report_variants_sql(legs_sql)}) QUALIFY rank <= 5
    """


def build_report_sql(legs_sql: str) -> str:
    """Return SQL that builds the fare report from the ``legs_sql`` subquery."""
    return f"""
    SELECT run_id, variant, city_name, rank,
           city_name || ' (' || first(destination) OVER (
               PARTITION BY run_id, variant, city_name ORDER BY rank) || ')' AS heading,
           destination, depart_date, return_date, trip_days, total_price,
           {_PRICE_LABEL} AS price_label, outbound_airline, return_airline,
           outbound_duration_hrs, return_duration_hrs, outbound_stops, return_stops, {_LINK} AS link
    FROM ({_ranked_trips_sql(legs_sql)}) LEFT JOIN search_runs USING (run_id)
    """


REPORT_VARIANTS = _report_variants_sql(STORED_LEGS)
TOP_N_PER_CITY = _ranked_trips_sql(STORED_LEGS)
FARE_REPORT = build_report_sql(STORED_LEGS)
CITY_HEADING = (
    f"SELECT run_id, variant, city_name, heading FROM ({FARE_REPORT}) WHERE rank = 1"
)
FORMAT_PRICES = f"SELECT {TRIP_KEY}, total_price, {_PRICE_LABEL} AS price_label FROM ({ROUND_TRIPS})"

TRIP_LINKS = f"""
SELECT {TRIP_KEY}, {_LINK} AS link FROM ({ROUND_TRIPS}) LEFT JOIN search_runs USING (run_id)
"""

LABELLED_REPORT = f"""
SELECT run_id, variant, heading AS "City", rank AS "Rank", depart_date AS "Depart",
       return_date AS "Return", trip_days AS "Days", price_label AS "Total Price",
       outbound_airline AS "Outbound Airline", return_airline AS "Return Airline",
       outbound_duration_hrs AS "Out Duration (hrs)", return_duration_hrs AS "Ret Duration (hrs)",
       outbound_stops AS "Out Stops", return_stops AS "Ret Stops", link AS "Link"
FROM ({FARE_REPORT})
"""

EXPORTED_REPORT = f"""
SELECT * REPLACE (nullif("Outbound Airline", '') AS "Outbound Airline",
                  nullif("Return Airline", '') AS "Return Airline")
FROM ({LABELLED_REPORT})
"""
