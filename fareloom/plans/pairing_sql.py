"""DuckDB SQL reference queries for the pairing jobs, mostly brute-force self-joins of legs."""

from fareloom.plans.coverage_sql import SEARCH_KEY
from fareloom.plans.ingest_sql import NORMALIZE_OFFERS, WHITESPACE_PATTERN

TRIP_KEY = "run_id, destination, depart_date, trip_days"
TRIP_ORDER = "total_price, destination, depart_date, trip_days"


def _pairs(
    legs_sql: str, join_keys: str = "run_id, destination", lengths: str = "3, 4, 5, 6"
) -> str:
    return f"""
    WITH pool AS ({legs_sql})
    SELECT {join_keys}, o.flight_date AS depart_date, r.flight_date AS return_date,
           (r.flight_date - o.flight_date)::INT AS trip_days, o.price + r.price AS total_price, o, r
    FROM pool o JOIN pool r USING ({join_keys})
    WHERE o.direction = 'outbound' AND r.direction = 'return'
      AND r.flight_date - o.flight_date IN ({lengths})
    """


def _cheapest_legs_sql(legs_sql: str, borrowed: tuple[str, ...] = ()) -> str:
    fill_exprs = "".join(
        f", first({column} IGNORE NULLS) OVER w AS {column}" for column in borrowed
    )
    return f"""
    SELECT * REPLACE (price AS price {fill_exprs}), l.airline AS own_airline FROM ({legs_sql}) l
    WHERE direction IN ('outbound', 'return')
    WINDOW w AS (PARTITION BY {SEARCH_KEY} ORDER BY price, leg_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY row_number() OVER w = 1
    """


def round_trips_sql(
    legs_sql: str, borrowed: tuple[str, ...] = ("airline",), lengths: str = "3, 4, 5, 6"
) -> str:
    """Return SQL that builds round trips from the ``legs_sql`` subquery."""
    return f"""
    SELECT run_id, destination, o.city_name AS city_name, depart_date, return_date, trip_days,
           o.price AS outbound_price, r.price AS return_price, total_price,
           o.airline AS outbound_airline, r.airline AS return_airline,
           o.duration_hrs AS outbound_duration_hrs, r.duration_hrs AS return_duration_hrs,
           o.stops AS outbound_stops, r.stops AS return_stops
    FROM ({_pairs(_cheapest_legs_sql(legs_sql, borrowed), lengths=lengths)})
    """


def exclude_budget_carriers_sql(legs_sql: str) -> str:
    """Return SQL that filters budget carrier legs out of the ``legs_sql`` subquery."""
    return f"""
    SELECT * FROM ({legs_sql}) WHERE airline IS NULL OR NOT regexp_matches(
        translate(airline, 'EFINOPRST', 'efinoprst'), 'frontier|spirit')
    """


def union_new_legs_sql(new_legs_sql: str) -> str:
    """Return SQL that unions the stored legs with ``new_legs_sql``; stored leg IDs sort first."""
    columns = f"{SEARCH_KEY}, city_name, price, airline, duration_hrs, stops"
    return f"""
    SELECT {columns}, [0, leg_id] AS leg_id FROM stored_legs
    UNION ALL SELECT {columns}, [1, offer_seq] FROM ({new_legs_sql})
    """


def top_trips_sql(trips_sql: str) -> str:
    """Return SQL that selects each run's 20 cheapest trips from the ``trips_sql`` subquery."""
    return f"""
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY {TRIP_ORDER})::INT AS rank,
           destination, city_name, depart_date, return_date, trip_days, total_price,
           outbound_airline, return_airline
    FROM ({trips_sql}) QUALIFY rank <= 20
    """


STORED_LEGS = "SELECT * FROM stored_legs"
PENDING_SEARCH_LEGS = (
    f"SELECT * FROM ({NORMALIZE_OFFERS}) ANTI JOIN progress_keys USING ({SEARCH_KEY})"
)

SPLIT_DIRECTION = f"""
SELECT leg_id, {SEARCH_KEY}, price FROM stored_legs WHERE direction IN ('outbound', 'return')
"""
EXCLUDE_CARRIERS = exclude_budget_carriers_sql(STORED_LEGS)

CHEAPEST_LEG = f"""
SELECT run_id, direction, destination, city_name, flight_date, price, airline, duration_hrs, stops,
       departure_time, arrival_time, leg_id, own_airline
FROM ({_cheapest_legs_sql(STORED_LEGS, ("airline", "departure_time", "arrival_time"))})
"""

ROUND_TRIPS = round_trips_sql(STORED_LEGS)
ROUND_TRIPS_EXCLUDING = round_trips_sql(EXCLUDE_CARRIERS)
CUSTOM_LENGTH_TRIPS = round_trips_sql(STORED_LEGS, borrowed=(), lengths="2, 7, 14")
TOP_TRIPS = top_trips_sql(ROUND_TRIPS)

MATCH_RETURNS = f"""
SELECT {TRIP_KEY}, return_date, outbound_price, return_price, total_price FROM ({ROUND_TRIPS})
"""

MERGE_NEW_TRIPS = f"""
SELECT later.*, CASE WHEN earlier.total_price IS NULL THEN 'inserted'
                     WHEN later IS DISTINCT FROM earlier THEN 'updated'
                     ELSE 'unchanged' END AS change_kind
FROM ({round_trips_sql(union_new_legs_sql(PENDING_SEARCH_LEGS))}) later
LEFT JOIN ({ROUND_TRIPS}) earlier USING ({TRIP_KEY})
"""

_TRIP_CANDIDATES = f"""
SELECT {TRIP_KEY}, depart_date + trip_days AS return_date, outbound_price, total_price
FROM (SELECT *, unnest([3, 4, 5, 6]) AS trip_days
      FROM (SELECT run_id, destination, flight_date AS depart_date, min(price) AS outbound_price
            FROM stored_legs WHERE direction = 'outbound' GROUP BY ALL))
LEFT JOIN (SELECT {TRIP_KEY}, total_price FROM ({ROUND_TRIPS})) USING ({TRIP_KEY})
"""

EXPAND_TRIP_LENGTHS = f"""
SELECT * EXCLUDE (total_price), total_price IS NOT NULL AS has_return FROM ({_TRIP_CANDIDATES})
"""

FARE_CALENDAR = f"""
SELECT run_id, destination, depart_date, outbound_price,
       min(total_price) FILTER (trip_days = 3) AS total_3,
       min(total_price) FILTER (trip_days = 4) AS total_4,
       min(total_price) FILTER (trip_days = 5) AS total_5,
       min(total_price) FILTER (trip_days = 6) AS total_6,
       min(total_price) AS best_total,
       first(trip_days ORDER BY total_price, trip_days) FILTER (total_price IS NOT NULL)
           AS best_days
FROM ({_TRIP_CANDIDATES}) GROUP BY ALL
"""

UNPAIRED_DEPARTURES = f"""
SELECT {TRIP_KEY}, return_date, outbound_price,
       CASE WHEN count(direction) = 0 THEN 'not_searched'
            WHEN count(*) FILTER (status = 'error') = count(*) THEN 'failed'
            ELSE 'no_flights' END AS reason
FROM ({_TRIP_CANDIDATES})
LEFT JOIN (SELECT *, flight_date AS return_date FROM progress_keys WHERE direction = 'return')
    USING (run_id, destination, return_date)
WHERE total_price IS NULL GROUP BY ALL
"""

FLEXIBLE_DATE_SAVINGS = f"""
WITH trips AS ({ROUND_TRIPS})
SELECT run_id, destination, a.depart_date, trip_days, a.total_price,
       b.depart_date AS best_depart_date, b.total_price AS best_price,
       a.total_price - b.total_price AS saving
FROM trips a JOIN trips b USING (run_id, destination, trip_days)
WHERE abs(a.depart_date - b.depart_date) <= 3
QUALIFY row_number() OVER (
    PARTITION BY run_id, destination, a.depart_date, trip_days
    ORDER BY b.total_price, abs(a.depart_date - b.depart_date), b.depart_date) = 1
"""

BUDGET_CARRIER_PREMIUM = f"""
SELECT run_id, destination, count(*) AS trip_count, count(*) - count(b.total_price) AS lost_count,
       count(*) FILTER (b.total_price > a.total_price) AS dearer_count,
       min(a.total_price) AS best_price, min(b.total_price) AS best_price_no_budget,
       avg(b.total_price - a.total_price) AS mean_premium
FROM ({ROUND_TRIPS}) a LEFT JOIN ({ROUND_TRIPS_EXCLUDING}) b USING ({TRIP_KEY})
GROUP BY ALL
"""

_NONSTOP_DAYTIME_LEGS = f"""
SELECT * FROM stored_legs WHERE stops = 0 AND regexp_matches(departure_time,
    '^((0?[89]|1[01]):[0-5][0-9]{WHITESPACE_PATTERN}AM|(12|0?[1-5]):[0-5][0-9]{WHITESPACE_PATTERN}PM)')
"""

NONSTOP_DAYTIME_TRIPS = f"""
SELECT {TRIP_KEY}, o.leg_id AS outbound_leg_id, r.leg_id AS return_leg_id, p.total_price,
       p.total_price - t.total_price AS extra_cost
FROM ({_pairs(_cheapest_legs_sql(_NONSTOP_DAYTIME_LEGS))}) p JOIN ({ROUND_TRIPS}) t USING ({TRIP_KEY})
"""

_AIRPORT_FARES = (
    f"SELECT {SEARCH_KEY}, city_name, min(price) AS price FROM stored_legs GROUP BY ALL"
)

OPEN_JAW_TRIPS = f"""
SELECT run_id, city_name, depart_date, trip_days, o.destination AS outbound_destination,
       r.destination AS return_destination, total_price, same_airport_price
FROM (SELECT *, min(total_price) FILTER (o.destination = r.destination) OVER (
                    PARTITION BY run_id, city_name, depart_date, trip_days) AS same_airport_price
      FROM ({_pairs(_AIRPORT_FARES, "run_id, city_name")}))
WHERE o.destination <> r.destination
QUALIFY row_number() OVER (PARTITION BY run_id, city_name, depart_date, trip_days
                           ORDER BY total_price, o.destination, r.destination) = 1
"""

_SINGLE_CARRIER_LEGS = f"""
SELECT {SEARCH_KEY}, price, lower(trim(airline, ' ')) AS carrier FROM stored_legs
WHERE carrier <> '' AND NOT contains(carrier, ',')
"""

SAME_CARRIER_TRIPS = f"""
SELECT run_id, destination, carrier,
       first(depart_date ORDER BY total_price, depart_date, trip_days) AS depart_date,
       first(trip_days ORDER BY total_price, depart_date, trip_days) AS trip_days,
       min(total_price) AS total_price, count(DISTINCT (depart_date, trip_days)) AS date_pair_count
FROM ({_pairs(_SINGLE_CARRIER_LEGS, "run_id, destination, carrier")})
GROUP BY run_id, destination, carrier
"""

_DISTINCT_FLIGHTS = f"""
SELECT {SEARCH_KEY}, price, min(leg_id) AS leg_id FROM stored_legs
GROUP BY {SEARCH_KEY}, price, airline, departure_time
"""

ALTERNATIVE_LEG_PAIRS = f"""
SELECT run_id, destination, depart_date,
       row_number() OVER (PARTITION BY run_id, destination, depart_date
                          ORDER BY total_price, trip_days, o.leg_id, r.leg_id)::INT AS rank,
       trip_days, o.leg_id AS outbound_leg_id, r.leg_id AS return_leg_id, total_price
FROM ({_pairs(_DISTINCT_FLIGHTS)}) QUALIFY rank <= 5
"""

_TIMED_LEGS = f"""
SELECT DISTINCT {SEARCH_KEY}, price, round(duration_hrs * 60)::INT AS minutes FROM stored_legs
WHERE duration_hrs > 0 AND duration_hrs < 10
"""

PRICE_DURATION_FRONTIER = f"""
SELECT run_id, destination, total_price, o.minutes + r.minutes AS total_minutes,
       depart_date, trip_days
FROM ({_pairs(_TIMED_LEGS)})
QUALIFY coalesce(total_minutes < min(total_minutes) OVER (
    PARTITION BY run_id, destination ORDER BY total_price, total_minutes, depart_date, trip_days
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
"""

_FLIGHTS = """
SELECT CASE direction WHEN 'outbound' THEN origin ELSE destination END AS from_airport,
       CASE direction WHEN 'outbound' THEN destination ELSE origin END AS to_airport,
       flight_date, min(price) AS price
FROM stored_legs WHERE price > 0 AND direction IN ('outbound', 'return') GROUP BY ALL
"""

CHEAPEST_CONNECTIONS = f"""
WITH RECURSIVE fares AS (
    SELECT from_airport, to_airport, min(price) AS price FROM ({_FLIGHTS}) GROUP BY ALL
), chains AS (
    SELECT from_airport, to_airport, price AS total, 1 AS tickets FROM fares
    UNION ALL
    SELECT c.from_airport, f.to_airport, min(total + price), tickets + 1
    FROM chains c JOIN fares f ON c.to_airport = f.from_airport
    WHERE tickets < (SELECT count(DISTINCT from_airport) FROM fares)
    GROUP BY c.from_airport, f.to_airport, tickets
)
SELECT from_airport, to_airport, min(total) AS total_price,
       first(tickets ORDER BY total, tickets) AS ticket_count, min(price) AS direct_price
FROM chains LEFT JOIN fares USING (from_airport, to_airport)
WHERE from_airport <> to_airport GROUP BY ALL
"""

MULTI_STOP_ITINERARIES = f"""
WITH RECURSIVE flights AS ({_FLIGHTS}),
onward AS (SELECT *, flight_date - unnest([3, 4, 5, 6]) AS after_arrival FROM flights),
ways AS (
    SELECT from_airport AS home, to_airport AS airport, flight_date AS arrive_date,
           price AS total, 1 AS legs
    FROM flights WHERE from_airport IN (SELECT origin FROM stored_legs)
    UNION ALL
    SELECT home, to_airport, flight_date, min(total + price), legs + 1
    FROM ways JOIN onward ON airport = from_airport AND arrive_date = after_arrival
    GROUP BY home, to_airport, flight_date, legs
)
SELECT home, airport, arrive_date, min(total) AS total_price,
       first(legs ORDER BY total, legs) AS leg_count
FROM ways GROUP BY ALL
"""
