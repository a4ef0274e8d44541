"""DuckDB SQL reference queries for the streaming jobs' final tables, computed over the full input."""

from fareloom.plans.analytics_sql import OBSERVATIONS
from fareloom.plans.award_search_sql import AWARD_SEARCH_KEY, PAGES, REPLIES
from fareloom.plans.coverage_sql import COVERAGE_GAPS, SEARCH_KEY
from fareloom.plans.ingest_sql import RESPONSES
from fareloom.plans.reports_sql import TOP_N_PER_CITY

SEARCH_SUMMARIES = f"""
SELECT {SEARCH_KEY}, count(*) AS leg_count, min(price) AS best_price,
       first(airline ORDER BY price, leg_id) AS best_airline, max(saved_at) AS last_saved_at
FROM stored_legs GROUP BY ALL
"""

CITY_DEALS = f"""
SELECT run_id, city_name, rank, destination, depart_date, return_date, trip_days, total_price
FROM ({TOP_N_PER_CITY}) WHERE variant = 'All Airlines'
"""

RUN_PROGRESS = f"""
SELECT run_id, count(*) AS pending_count, count(fetched_at) AS answered_count,
       pending_count - answered_count AS remaining_count, max(fetched_at) AS last_fetched_at
FROM ({COVERAGE_GAPS})
LEFT JOIN (SELECT {SEARCH_KEY}, max(fetched_at) AS fetched_at FROM search_responses GROUP BY ALL)
    USING ({SEARCH_KEY})
GROUP BY run_id
"""

FAILURE_WINDOWS = f"""
SELECT window_start, count(*) AS response_count, count(*) FILTER (status = 'error') AS error_count,
       count(*) FILTER (status = 'empty') AS empty_count,
       error_count / response_count AS error_share
FROM (SELECT status,
             to_timestamp(300 * (floor(epoch(fetched_at) / 300) - unnest([0, 1]))) AS window_start
      FROM ({RESPONSES}))
GROUP BY window_start
"""

PRICE_DROP_ALERTS = (
    f"SELECT * FROM ({OBSERVATIONS}) WHERE fare * 10 <= previous_fare * 9"
)

FETCH_SESSIONS = f"""
SELECT run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS response_count, sum(offer_count)::BIGINT AS offer_count
FROM (SELECT *, count(*) FILTER (pause > 600000000) OVER (
                    PARTITION BY run_id ORDER BY fetched_at) AS session_no
      FROM (SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
                          PARTITION BY run_id ORDER BY fetched_at) AS pause
            FROM ({RESPONSES})))
GROUP BY run_id, session_no
"""

AWARD_MATCHES = f"""
SELECT p.fetch_id, {AWARD_SEARCH_KEY}, fetched_at, replied_at IS NOT NULL AS answered, replied_at
FROM ({PAGES}) p
LEFT JOIN ({REPLIES}) r ON p.fetch_id = r.fetch_id
    AND epoch_us(replied_at) - epoch_us(fetched_at) BETWEEN 0 AND 3600000000
WHERE length(html) >= 5000
"""
