"""DuckDB SQL reference queries for the ingest jobs."""

from fareloom.plans.coverage_sql import SEARCH_KEY

# Matches any Unicode whitespace character.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

RESPONSES = """
SELECT DISTINCT ON (response_id) *, coalesce(len(offers), 0)::INT AS offer_count,
       CASE WHEN len(offers) > 0 THEN 'ok' WHEN error_text IS NOT NULL THEN 'error'
            ELSE 'empty' END AS status
FROM search_responses
"""

_SELECTED_RESPONSES = f"""
SELECT * FROM ({RESPONSES}) WHERE status = 'ok' AND attempt BETWEEN 1 AND 3
QUALIFY row_number() OVER (PARTITION BY {SEARCH_KEY} ORDER BY attempt, response_id) = 1
"""

RAW_OFFERS = f"""
SELECT response_id, offer_seq, {SEARCH_KEY}, attempt, o.name AS airline, o.departure AS departure_time,
       o.arrival AS arrival_time, o.duration AS duration, o.stops AS stops, o.price AS price
FROM (SELECT *, unnest(offers) AS o, unnest(range(len(offers))) AS offer_seq FROM ({RESPONSES}))
"""

_PARSED_OFFERS = f"""
SELECT *, round(hours, 2) AS duration_hrs FROM (
    SELECT * EXCLUDE (duration, stops, price),
           duration AS duration_text, r.stops AS stops_text, r.price AS price_text,
           CASE WHEN duration <> '' THEN
               coalesce(try_cast(regexp_extract(duration, '([0-9]+){WHITESPACE_PATTERN}*hr', 1) AS BIGINT), 0)
             + coalesce(try_cast(regexp_extract(duration, '([0-9]+){WHITESPACE_PATTERN}*min', 1) AS BIGINT), 0)
               / 60 END AS hours,
           try_cast(replace(regexp_extract(r.price, '[0-9,]+'), ',', '') AS BIGINT) AS price,
           coalesce(
               CASE WHEN regexp_full_match(r.stops, '[+-]?[0-9]+')
                    THEN try_cast(r.stops AS INT) END,
               CASE WHEN contains(lower(r.stops), 'nonstop') THEN 0 END,
               try_cast(regexp_extract(r.stops, '[0-9]+') AS INT), -1) AS stops
    FROM ({RAW_OFFERS}) r
)
"""

_PARSED_COLUMNS = "response_id, offer_seq, duration_hrs, price, stops"

NORMALIZE_OFFER_FIELDS = f"SELECT {_PARSED_COLUMNS} FROM ({_PARSED_OFFERS})"
NORMALIZE_DURATIONS = f"""
SELECT response_id, offer_seq, duration_text, hours AS duration_hrs FROM ({_PARSED_OFFERS})
"""
ROUND_DURATIONS = f"SELECT response_id, offer_seq, duration_text, duration_hrs FROM ({_PARSED_OFFERS})"
NORMALIZE_PRICES = (
    f"SELECT response_id, offer_seq, price_text, price FROM ({_PARSED_OFFERS})"
)
NORMALIZE_STOPS = (
    f"SELECT response_id, offer_seq, stops_text, stops FROM ({_PARSED_OFFERS})"
)
DROP_UNPARSED = (
    f"{NORMALIZE_OFFER_FIELDS} WHERE duration_hrs IS NOT NULL AND price IS NOT NULL"
)
FILTER_MAX_DURATION = f"{NORMALIZE_OFFER_FIELDS} WHERE duration_hrs < 10"
FILTER_MAX_STOPS = f"{NORMALIZE_OFFER_FIELDS} WHERE stops <= 1"

DEDUP_RAW_OFFERS = f"""
SELECT * FROM ({RAW_OFFERS}) SEMI JOIN ({_SELECTED_RESPONSES}) USING (response_id)
QUALIFY row_number() OVER (
    PARTITION BY response_id, airline, departure_time, arrival_time, price ORDER BY offer_seq) = 1
"""

_USABLE_OFFERS = f"""
SELECT * FROM ({_PARSED_OFFERS}) SEMI JOIN ({DEDUP_RAW_OFFERS}) USING (response_id, offer_seq)
WHERE price IS NOT NULL AND duration_hrs < 10 AND stops <= 1
QUALIFY row_number() OVER (
    PARTITION BY response_id, airline, departure_time, price ORDER BY offer_seq) = 1
"""

DEDUP_LEGS = f"SELECT {_PARSED_COLUMNS} FROM ({_USABLE_OFFERS})"

PROJECT_LEGS = f"""
SELECT run_id, direction, destination, city_name, flight_date, price,
       nullif(airline, '') AS airline, duration_hrs, stops,
       nullif(departure_time, '') AS departure_time, nullif(arrival_time, '') AS arrival_time,
       offer_seq, response_id
FROM ({_USABLE_OFFERS}) JOIN destinations USING (destination)
"""

NORMALIZE_OFFERS = f"SELECT * EXCLUDE (response_id) FROM ({PROJECT_LEGS})"

FIRST_SUCCESSFUL_ATTEMPT = f"""
SELECT {SEARCH_KEY}, response_id, attempt, coalesce(offer_count, 0) AS offer_count, response_count
FROM (SELECT {SEARCH_KEY}, count(*) AS response_count FROM ({RESPONSES}) GROUP BY ALL)
LEFT JOIN ({_SELECTED_RESPONSES}) USING ({SEARCH_KEY})
"""

RANK_BY_PRICE = f"""
SELECT run_id, row_number() OVER (
           PARTITION BY run_id ORDER BY price NULLS LAST, response_id, offer_seq) AS position,
       response_id, offer_seq, price, duration_hrs
FROM ({_PARSED_OFFERS}) WHERE duration_hrs < 10
"""

SEARCH_SUMMARY = f"""
SELECT {SEARCH_KEY}, count(offer_seq) AS leg_count, min(price) AS best_price,
       first(airline ORDER BY price, offer_seq) AS best_airline
FROM (SELECT DISTINCT {SEARCH_KEY} FROM search_responses)
LEFT JOIN ({NORMALIZE_OFFERS}) USING ({SEARCH_KEY})
GROUP BY ALL
"""

OFFER_REJECTION_AUDIT = f"""
SELECT run_id,
       CASE WHEN response_id NOT IN (SELECT response_id FROM ({_SELECTED_RESPONSES})) THEN 'unused_response'
            WHEN destination NOT IN (SELECT destination FROM destinations)
                THEN 'unknown_destination'
            WHEN is_first IS NULL THEN 'raw_duplicate'
            WHEN price IS NULL OR duration_hrs IS NULL THEN 'unparsed'
            WHEN duration_hrs >= 10 THEN 'too_long'
            WHEN stops > 1 THEN 'too_many_stops'
            WHEN is_kept IS NULL THEN 'leg_duplicate' ELSE 'kept' END AS fate,
       count(*) AS offer_count
FROM ({_PARSED_OFFERS})
LEFT JOIN (SELECT response_id, offer_seq, true AS is_first FROM ({DEDUP_RAW_OFFERS}))
    USING (response_id, offer_seq)
LEFT JOIN (SELECT response_id, offer_seq, true AS is_kept FROM ({_USABLE_OFFERS}))
    USING (response_id, offer_seq)
GROUP BY 1, 2
"""

RETRY_YIELD = f"""
SELECT destination, attempt, count(*) AS response_count,
       count(*) FILTER (status = 'ok') AS success_count,
       count(*) FILTER (status = 'error') AS error_count,
       count(*) FILTER (status = 'empty') AS empty_count,
       count(DISTINCT ({SEARCH_KEY})) FILTER (attempt = first_success) AS first_success_count,
       success_count / response_count AS success_rate
FROM (SELECT *, min(attempt) FILTER (status = 'ok') OVER (PARTITION BY {SEARCH_KEY}) AS first_success
      FROM ({RESPONSES}))
GROUP BY destination, attempt
"""

FAILURE_STREAKS = f"""
SELECT run_id, first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
       min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS response_count,
       count(DISTINCT ({SEARCH_KEY})) AS search_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at, response_id)
            - row_number() OVER (PARTITION BY run_id, status ORDER BY fetched_at, response_id)
              AS streak
    FROM ({RESPONSES})
)
WHERE status = 'error' GROUP BY run_id, streak HAVING count(*) >= 5
"""
