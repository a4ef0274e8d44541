"""DuckDB reference queries for the jobs that process archived runs."""

from fareloom.plans.coverage_sql import SEARCH_KEY, strict_date_sql
from fareloom.plans.pairing_sql import TRIP_ORDER, top_trips_sql, round_trips_sql
from fareloom.plans.reports_sql import build_report_sql

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"]*),'

_LINES = r"""
SELECT file_id, run_id, file_name, unnest(lines) AS line,
       unnest(range(1, len(lines) + 1)) AS line_no, len(lines) AS line_count
FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM run_files)
"""


def _parse_number_sql(expr: str, sql_type: str, pattern: str = "[+-]?[0-9]+") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {sql_type}) END"


SCAN_LEGS_CSV = f"""
SELECT * FROM (
    SELECT file_id, run_id, line_no, f[1] AS direction, f[2] AS destination, f[3] AS city_name,
           {strict_date_sql("f[4]")} AS flight_date, {_parse_number_sql("f[5]", "BIGINT")} AS price,
           f[6] AS airline,
           {_parse_number_sql("f[7]", "DOUBLE", "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)")} AS duration_hrs,
           {_parse_number_sql("f[8]", "INT")} AS stops, f[9] AS departure_time, f[10] AS arrival_time
    FROM (SELECT *, [nullif(if(x[1] = '"', replace(x[2:-2], '""', '"'), x), '')
                     FOR x IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN}', 1)] AS f
          FROM ({_LINES})
          WHERE file_name = 'legs.csv' AND line_no < line_count
            AND regexp_full_match(line || ',', '({_CSV_FIELD_PATTERN}){{10}}'))
)
WHERE COLUMNS(* EXCLUDE (airline, departure_time, arrival_time)) IS NOT NULL
"""

SCAN_PROGRESS = f"""
SELECT DISTINCT run_id, entry ->> 0 AS direction, entry ->> 1 AS destination,
       {strict_date_sql("(entry ->> 2)")} AS flight_date
FROM (SELECT run_id, unnest(json_extract(if(json_valid(body), body, '[]'), '$[*]')) AS entry
      FROM run_files WHERE file_name = 'progress.json')
WHERE json_type(entry, '$[*]') = ['VARCHAR', 'VARCHAR', 'VARCHAR'] AND flight_date IS NOT NULL
"""

SCAN_ERROR_LOG = f"""
WITH marked AS (
    SELECT *, regexp_matches(line, '^(outbound|return),[^,]+,[^,]*,')
              AND {strict_date_sql("split_part(line, ',', 3)")} IS NOT NULL AS starts
    FROM ({_LINES}) WHERE file_name = 'errors.log' AND (line_no < line_count OR line <> '')
), records AS (
    SELECT file_id, run_id, first_line,
           string_split(string_agg(line, chr(10) ORDER BY line_no), ',') AS f
    FROM (SELECT *, max(line_no) FILTER (starts) OVER (PARTITION BY file_id ORDER BY line_no)
                        AS first_line FROM marked)
    WHERE first_line IS NOT NULL GROUP BY file_id, run_id, first_line
)
SELECT file_id, run_id, first_line AS line_no, f[1] AS direction, f[2] AS destination,
       f[3]::DATE AS flight_date, array_to_string(f[4:], ',') AS error_text
FROM records
"""

RUN_FOLDER_AUDIT = f"""
SELECT {SEARCH_KEY}, coalesce(legs, 0) AS leg_count, coalesce(errors, 0) AS error_count,
       CASE WHEN listed IS NULL THEN 'not_in_ledger' WHEN legs > 0 THEN 'has_legs'
            WHEN errors > 0 THEN 'failed' ELSE 'no_flights' END AS finding
FROM (SELECT *, true AS listed FROM ({SCAN_PROGRESS}))
FULL JOIN (SELECT {SEARCH_KEY}, count(*) AS legs FROM ({SCAN_LEGS_CSV}) GROUP BY ALL) USING ({SEARCH_KEY})
FULL JOIN (SELECT {SEARCH_KEY}, count(*) AS errors FROM ({SCAN_ERROR_LOG}) GROUP BY ALL)
    USING ({SEARCH_KEY})
"""

_NUMBERED_LEGS = f"SELECT *, [line_no, file_id] AS leg_id FROM ({SCAN_LEGS_CSV})"
REBUILD_RUN_FOLDERS = top_trips_sql(round_trips_sql(_NUMBERED_LEGS))

_RUN_COUNT_QUERIES = {
    "leg_count": SCAN_LEGS_CSV,
    "done_count": SCAN_PROGRESS,
    "error_count": SCAN_ERROR_LOG,
    "trip_count": round_trips_sql(_NUMBERED_LEGS),
}
_RUN_COUNT_SUBQUERIES = ", ".join(
    f"(SELECT count(*) FROM ({query}) own WHERE own.run_id = runs.run_id) AS {name}"
    for name, query in _RUN_COUNT_QUERIES.items()
)

SYNCED_RUNS = f"""
SELECT run_id, {_RUN_COUNT_SUBQUERIES}, total_price AS best_price, link AS best_link
FROM (SELECT DISTINCT run_id FROM run_files) runs
LEFT JOIN (FROM ({build_report_sql(_NUMBERED_LEGS)}) WHERE variant = 'All Airlines'
           QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY {TRIP_ORDER}) = 1) USING (run_id)
"""
FIRST_SYNC = f"SELECT *, leg_count AS new_leg_count FROM ({SYNCED_RUNS})"

_LEG_COLUMNS = """run_id, origin, direction, destination, city_name, flight_date, price, airline,
          duration_hrs, stops, departure_time, arrival_time"""

IMPORTED_LEGS = f"""
WITH merged AS (
    SELECT 'stored' AS source, leg_id AS source_id, 0::BIGINT AS line_no, leg_id, {_LEG_COLUMNS}, saved_at
    FROM stored_legs
    UNION ALL
    SELECT 'archived', file_id, line_no,
           (SELECT coalesce(max(leg_id), 0) FROM stored_legs)
               + row_number() OVER (ORDER BY run_id, line_no, file_id), {_LEG_COLUMNS}, started_at
    FROM ({SCAN_LEGS_CSV}) JOIN search_runs USING (run_id)
), finished AS (
    SELECT {SEARCH_KEY}, true AS listed FROM progress_keys
    UNION SELECT {SEARCH_KEY}, true FROM ({SCAN_PROGRESS}) SEMI JOIN search_runs USING (run_id)
)
SELECT merged.*, listed IS NOT NULL AS in_ledger FROM merged LEFT JOIN finished USING ({SEARCH_KEY})
"""
