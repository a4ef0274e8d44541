"""DuckDB SQL reference queries for the planning jobs."""

SEARCH_KEY = "run_id, direction, destination, flight_date"


def strict_date_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a strict YYYY-MM-DD date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


_DATED_RUNS = f"""
SELECT *, {strict_date_sql("start_date")} AS first_date, {strict_date_sql("end_date")} AS last_date
FROM search_runs
"""

ACCEPTED_RUNS = f"SELECT * FROM ({_DATED_RUNS}) WHERE first_date <= last_date"
CASH_RUNS = f"{ACCEPTED_RUNS} AND fare_type = 'cash'"

VALIDATE_RUNS = f"""
SELECT run_id,
       CASE WHEN r.first_date IS NULL OR r.last_date IS NULL THEN 'bad_date'
            WHEN r.first_date > r.last_date THEN 'reversed_range' ELSE 'ok' END AS verdict,
       a.first_date, a.last_date, (a.last_date - a.first_date + 1)::INT AS day_count,
       CASE WHEN a.fare_type = 'cash' THEN a.last_date + 6 END AS last_return_date
FROM ({_DATED_RUNS}) r LEFT JOIN ({ACCEPTED_RUNS}) a USING (run_id)
"""

DATE_SPINE = f"""
SELECT run_id, first_date + unnest(range(last_date - first_date + 1))::INT AS flight_date
FROM ({ACCEPTED_RUNS})
"""

SHIFT_DATES = f"""
SELECT run_id, trip_days,
       first_date + trip_days AS first_return_date, last_date + trip_days AS last_return_date
FROM (SELECT *, unnest([3, 4, 5, 6]) AS trip_days FROM ({CASH_RUNS}))
"""

ROUTES = f"""
SELECT * FROM ({ACCEPTED_RUNS}) JOIN destinations ON list_contains(destination_codes, destination)
"""

ATTACH_CITY = (
    f"SELECT run_id, destination, city_name FROM ({ROUTES}) WHERE fare_type = 'cash'"
)

ALL_SEARCHES = f"""
SELECT run_id, 'outbound' AS direction, destination,
       first_date + unnest(range(last_date - first_date + 1))::INT AS flight_date,
       origin AS from_airport, destination AS to_airport, city_name
FROM ({ROUTES}) WHERE fare_type = 'cash'
UNION ALL
SELECT run_id, 'return', destination, first_date + unnest(range(last_date - first_date + 7))::INT,
       destination, origin, city_name
FROM ({ROUTES}) WHERE fare_type = 'cash'
"""

_CASH_RUN_SEARCHES = (
    f"SELECT s.* FROM ({ALL_SEARCHES}) s JOIN ({CASH_RUNS}) USING (run_id)"
)
SEARCH_GRID = f"{_CASH_RUN_SEARCHES} WHERE flight_date <= last_date"
RETURN_HORIZON = f"{_CASH_RUN_SEARCHES} WHERE flight_date > last_date"

COVERAGE_GAPS = (
    f"SELECT * FROM ({ALL_SEARCHES}) ANTI JOIN progress_keys USING ({SEARCH_KEY})"
)

COVERAGE_GAP_RANGES = f"""
WITH gaps AS ({COVERAGE_GAPS}),
edges AS (
    SELECT *, lag(flight_date) OVER w IS DISTINCT FROM flight_date - 1 AS opens,
              lead(flight_date) OVER w IS DISTINCT FROM flight_date + 1 AS closes
    FROM gaps WINDOW w AS (PARTITION BY run_id, direction, destination ORDER BY flight_date)
)
SELECT run_id, direction, destination, a.flight_date AS first_date, min(b.flight_date) AS last_date,
       (min(b.flight_date) - a.flight_date + 1)::INT AS day_count
FROM edges a JOIN edges b USING (run_id, direction, destination)
WHERE a.opens AND b.closes AND b.flight_date >= a.flight_date
GROUP BY run_id, direction, destination, a.flight_date
"""

RETRY_FAILED_SEARCHES = f"""
SELECT {SEARCH_KEY}, from_airport, to_airport, 'not_searched' AS reason FROM ({COVERAGE_GAPS})
UNION ALL
SELECT {SEARCH_KEY}, from_airport, to_airport, 'failed'
FROM ({ALL_SEARCHES})
SEMI JOIN progress_keys USING ({SEARCH_KEY})
ANTI JOIN (FROM progress_keys WHERE status IS DISTINCT FROM 'error') USING ({SEARCH_KEY})
"""

SHARED_FETCH_QUEUE = f"""
SELECT from_airport, to_airport, flight_date, adults, count(DISTINCT run_id) AS run_count,
       first(run_id ORDER BY started_at, run_id) AS first_run_id, min(started_at) AS waiting_since
FROM ({COVERAGE_GAPS}) JOIN search_runs USING (run_id)
GROUP BY ALL
"""

DESTINATION_STATUS = f"""
WITH asked AS (
    SELECT DISTINCT *
    FROM (SELECT run_id, unnest(destination_codes) AS destination FROM search_runs)
    WHERE destination IS NOT NULL
), flown AS (
    SELECT destination, first(city_name ORDER BY saved_at DESC, city_name) AS city_name
    FROM (FROM stored_legs UNION ALL BY NAME FROM award_offers) GROUP BY destination
), codes AS (
    SELECT destination, coalesce(d.city_name, f.city_name) AS city_name,
           CASE WHEN d.city_name IS NOT NULL THEN 'listed'
                WHEN f.city_name IS NOT NULL THEN 'added' ELSE 'unknown' END AS status
    FROM (SELECT destination FROM asked UNION SELECT destination FROM destinations)
    LEFT JOIN destinations d USING (destination) LEFT JOIN flown f USING (destination)
), ways(fare_type, direction, extra) AS (
    VALUES ('cash', 'outbound', 1), ('cash', 'return', 7), ('award', 'outbound', 1)
), needed AS (
    FROM (SELECT run_id, fare_type, direction, destination,
                 first_date + unnest(range(last_date - first_date + extra))::INT AS flight_date
          FROM ({ACCEPTED_RUNS}) JOIN ways USING (fare_type) JOIN asked USING (run_id)
          JOIN codes USING (destination) WHERE status <> 'unknown')
    ANTI JOIN progress_keys USING ({SEARCH_KEY})
)
SELECT *, (SELECT count(*) FROM asked WHERE destination = c.destination) AS run_count,
       (SELECT count(*) FROM needed WHERE destination = c.destination AND fare_type = 'cash')
           AS cash_pending,
       (SELECT count(*) FROM needed WHERE destination = c.destination AND fare_type = 'award')
           AS award_pending
FROM codes c
"""
