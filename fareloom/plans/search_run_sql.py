"""DuckDB reference queries for the end-to-end search and its progress tracking."""

from fareloom.plans.coverage_sql import CASH_RUNS, COVERAGE_GAPS, SEARCH_KEY
from fareloom.plans.ingest_sql import NORMALIZE_OFFERS, RESPONSES
from fareloom.plans.pairing_sql import (
    ROUND_TRIPS,
    PENDING_SEARCH_LEGS,
    round_trips_sql,
    union_new_legs_sql,
)
from fareloom.plans.reports_sql import build_report_sql

_NEEDED_LEGS = f"SELECT * FROM ({NORMALIZE_OFFERS}) SEMI JOIN ({COVERAGE_GAPS}) USING ({SEARCH_KEY})"

FARE_SEARCH_RUN = f"""
WITH all_legs AS ({union_new_legs_sql(_NEEDED_LEGS)})
SELECT * FROM ({build_report_sql("SELECT * FROM all_legs")}) SEMI JOIN ({CASH_RUNS}) USING (run_id)
"""

RESUME_AFTER_STOP = f"""
SELECT {SEARCH_KEY}, handled_now, count(*) FILTER (leg_id[1] = 0) AS stored_count,
       count(*) FILTER (leg_id[1] = 1) AS new_count, min(price) AS best_price
FROM (SELECT {SEARCH_KEY}, bool_and(answered) AS handled_now
      FROM (SELECT {SEARCH_KEY}, false AS answered FROM progress_keys
            UNION ALL SELECT {SEARCH_KEY}, true FROM search_responses)
      GROUP BY ALL)
LEFT JOIN ({union_new_legs_sql(PENDING_SEARCH_LEGS)}) USING ({SEARCH_KEY})
GROUP BY ALL
"""

RUN_SUMMARY = f"""
WITH gaps AS ({COVERAGE_GAPS}), trips AS ({ROUND_TRIPS})
SELECT run_id,
       (SELECT count(*) FROM destinations WHERE list_contains(destination_codes, destination))::INT
           AS destination_count,
       first_date, last_date, (last_date - first_date + 1)::INT AS day_count,
       (SELECT count(*) FROM gaps WHERE run_id = runs.run_id) AS pending_count,
       (SELECT count(DISTINCT ({SEARCH_KEY})) FROM progress_keys WHERE run_id = runs.run_id)
           AS done_count,
       (SELECT count(*) FROM trips WHERE run_id = runs.run_id) AS trip_count
FROM ({CASH_RUNS}) runs
"""

NEW_STATUSES = f"""
SELECT {SEARCH_KEY}, CASE WHEN bool_or(status = 'ok') THEN 'ok'
                      WHEN bool_or(status = 'error') THEN 'error' ELSE 'empty' END AS status
FROM ({RESPONSES}) WHERE attempt BETWEEN 1 AND 3 GROUP BY {SEARCH_KEY}
"""

MERGE_PROGRESS = f"""
SELECT {SEARCH_KEY},
       CASE WHEN bool_or(status = 'ok') THEN 'ok' WHEN bool_or(status = 'empty') THEN 'empty'
            WHEN bool_or(status = 'error') THEN 'error' END AS status,
       bool_and(answered) AS is_new
FROM (SELECT {SEARCH_KEY}, status, false AS answered FROM progress_keys
      UNION ALL SELECT *, true FROM ({NEW_STATUSES}))
GROUP BY {SEARCH_KEY}
"""

ERROR_RECORDS = f"""
SELECT {SEARCH_KEY}, count(*) AS error_count,
       last(error_text ORDER BY fetched_at, response_id) AS error_text, max(fetched_at) AS failed_at
FROM ({RESPONSES}) SEMI JOIN (FROM ({NEW_STATUSES}) WHERE status = 'error') USING ({SEARCH_KEY})
WHERE attempt BETWEEN 1 AND 3 AND error_text IS NOT NULL
GROUP BY {SEARCH_KEY}
"""

PUBLISHED_RUN_FOLDERS = f"""
WITH gaps AS MATERIALIZED ({COVERAGE_GAPS}),
handled AS (FROM gaps SEMI JOIN search_responses USING ({SEARCH_KEY})),
all_legs AS MATERIALIZED ({union_new_legs_sql(_NEEDED_LEGS)}),
trips AS ({round_trips_sql("SELECT * FROM all_legs")}),
errors AS (FROM ({ERROR_RECORDS}) SEMI JOIN handled USING ({SEARCH_KEY})),
runs AS (
    SELECT *, strftime(make_timestamp(epoch_us(started_at)), '%Y-%m-%d') AS day,
           (SELECT count(*) FROM handled WHERE run_id = search_runs.run_id) AS handled_count
    FROM ({RUN_SUMMARY}) JOIN search_runs USING (run_id)
)
SELECT run_id,
       day || '/run_' || row_number() OVER (PARTITION BY day ORDER BY started_at, run_id) AS folder,
       destination_count, day_count, pending_count - handled_count AS pending_count,
       (SELECT count(*) FROM all_legs WHERE run_id = runs.run_id) AS leg_count,
       done_count + handled_count AS done_count,
       (SELECT count(*) FROM errors WHERE run_id = runs.run_id) AS error_count,
       (SELECT count(*) FROM trips WHERE run_id = runs.run_id) AS trip_count,
       (SELECT min(total_price) FROM trips WHERE run_id = runs.run_id) AS best_price
FROM runs
"""
