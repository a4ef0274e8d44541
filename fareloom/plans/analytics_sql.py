"""DuckDB SQL reference queries for the analytics jobs that produce exact results."""

from fareloom.plans.coverage_sql import COVERAGE_GAPS, SEARCH_KEY
from fareloom.plans.pairing_sql import ROUND_TRIPS, TOP_TRIPS
from fareloom.plans.storage_sql import utc_date_sql

MARKET_KEY = "origin, destination, direction, flight_date"

OBSERVATIONS = f"""
SELECT *, lag(saved_at) OVER w AS previous_saved_at, lag(fare) OVER w AS previous_fare
FROM (SELECT {MARKET_KEY}, saved_at, min(price) AS fare FROM stored_legs WHERE price > 0 GROUP BY ALL)
WINDOW w AS (PARTITION BY {MARKET_KEY} ORDER BY saved_at)
"""

CURRENT_FARES = f"""
SELECT {MARKET_KEY}, saved_at, price AS fare, leg_id, run_id, airline,
       min(saved_at) OVER (PARTITION BY {MARKET_KEY}) AS first_seen_at
FROM stored_legs WHERE price > 0
QUALIFY row_number() OVER (PARTITION BY {MARKET_KEY} ORDER BY saved_at DESC, price, leg_id) = 1
"""

FARE_HISTORY = f"""
SELECT {MARKET_KEY}, valid_from, lead(valid_from) OVER w AS valid_to, fare,
       lag(fare) OVER w AS previous_fare, observation_count
FROM (SELECT {MARKET_KEY}, stretch, fare, min(saved_at) AS valid_from, count(*) AS observation_count
      FROM (SELECT *, count(*) FILTER (fare <> previous_fare) OVER (
                          PARTITION BY {MARKET_KEY} ORDER BY saved_at) AS stretch
            FROM ({OBSERVATIONS}))
      GROUP BY ALL)
WINDOW w AS (PARTITION BY {MARKET_KEY} ORDER BY valid_from)
"""

FRESHEST_ROUND_TRIPS = f"""
WITH fares AS ({CURRENT_FARES})
SELECT origin, destination, o.flight_date AS depart_date,
       (r.flight_date - o.flight_date)::INT AS trip_days, o.fare AS outbound_price,
       r.fare AS return_price, o.fare + r.fare AS total_price,
       least(o.saved_at, r.saved_at) AS as_of
FROM fares o JOIN fares r USING (origin, destination)
WHERE o.direction = 'outbound' AND r.direction = 'return' AND trip_days BETWEEN 3 AND 6
"""

REUSABLE_FARES = f"""
SELECT run_id, {MARKET_KEY}, fare, saved_at,
       (epoch_us(started_at) - epoch_us(saved_at)) / 3600000000 AS age_hours
FROM ({COVERAGE_GAPS}) JOIN search_runs USING (run_id) JOIN ({OBSERVATIONS}) USING ({MARKET_KEY})
WHERE age_hours BETWEEN 0 AND 72
QUALIFY saved_at = max(saved_at) OVER (PARTITION BY {SEARCH_KEY})
"""

DEAL_RATINGS = f"""
SELECT run_id, rank, origin, destination, depart_date, trip_days, total_price,
       count(*) AS compared_count, count(*) FILTER (other > total_price) / count(*) AS dearer_share,
       bool_and(other >= total_price) AS is_lowest_ever
FROM ({TOP_TRIPS}) JOIN search_runs USING (run_id)
JOIN (SELECT origin, destination, total_price AS other
      FROM ({ROUND_TRIPS}) JOIN search_runs USING (run_id)) USING (origin, destination)
GROUP BY ALL
"""

RUN_TO_RUN_CHANGES = f"""
WITH fares AS (SELECT run_id, {MARKET_KEY}, min(price) AS fare FROM stored_legs GROUP BY ALL),
successions AS (
    SELECT run_id, origin, destination, lag(run_id) OVER (
        PARTITION BY origin, destination ORDER BY min(saved_at), run_id) AS previous_run_id
    FROM stored_legs GROUP BY run_id, origin, destination QUALIFY previous_run_id IS NOT NULL
)
SELECT run_id, {MARKET_KEY}, previous_run_id, fare, previous_fare,
       CASE WHEN previous_fare IS NULL THEN 'new' WHEN fare IS NULL THEN 'gone'
            WHEN fare < previous_fare THEN 'cheaper' ELSE 'dearer' END AS change_kind
FROM (FROM successions JOIN fares USING (run_id, origin, destination))
FULL JOIN (FROM successions
           JOIN (SELECT run_id AS previous_run_id, {MARKET_KEY}, fare AS previous_fare FROM fares)
               USING (previous_run_id, origin, destination))
    USING (run_id, previous_run_id, {MARKET_KEY})
WHERE fare IS DISTINCT FROM previous_fare
"""

BOOKING_LEAD_CURVE = f"""
SELECT destination, direction, ((flight_date - {utc_date_sql("saved_at")}) // 7)::INT AS weeks_ahead,
       count(*) AS observation_count, avg(fare) AS mean_fare, median(fare)::DOUBLE AS median_fare
FROM ({OBSERVATIONS})
WHERE direction IN ('outbound', 'return') AND flight_date >= {utc_date_sql("saved_at")}
GROUP BY ALL
"""

FARE_ROLLUP = """
SELECT CASE grouping(destination, origin, flight_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'route' WHEN 3 THEN 'destination'
           ELSE 'total' END AS grain,
       destination, origin, flight_month, count(*) AS leg_count,
       count(DISTINCT run_id) AS run_count, min(price) AS min_price, avg(price) AS mean_price,
       count(*) FILTER (stops = 0) / nullif(count(*) FILTER (stops >= 0), 0) AS nonstop_share
FROM (SELECT *, date_trunc('month', flight_date)::DATE AS flight_month FROM stored_legs)
GROUP BY ROLLUP (destination, origin, flight_month) HAVING count(*) > 0
"""

CARRIER_SHARE = f"""
WITH legs AS (
    SELECT *, price = min(price) OVER (PARTITION BY {SEARCH_KEY}) AS is_lowest,
           count(DISTINCT ({SEARCH_KEY})) OVER (PARTITION BY destination) AS searches
    FROM stored_legs
)
SELECT destination, carrier, count(DISTINCT ({SEARCH_KEY})) AS offered_count,
       count(DISTINCT ({SEARCH_KEY})) FILTER (is_lowest) AS cheapest_count,
       cheapest_count / min(searches) AS cheapest_share
FROM (SELECT *, lower(trim(unnest(string_split(airline, ',')), ' ')) AS carrier FROM legs)
WHERE carrier <> '' GROUP BY destination, carrier
"""

FARE_OUTLIERS = f"""
SELECT leg_id, {MARKET_KEY}, price, median_price, if(price < median_price, 'low', 'high') AS side
FROM stored_legs
JOIN (SELECT origin, destination, direction, median(price)::DOUBLE AS median_price
      FROM stored_legs WHERE price > 0 GROUP BY ALL HAVING count(*) >= 20)
    USING (origin, destination, direction)
WHERE price * 4 < median_price OR price > 4 * median_price
"""
