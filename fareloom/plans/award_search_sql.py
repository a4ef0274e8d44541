"""DuckDB SQL reference queries for the award jobs."""

from fareloom.plans.analytics_sql import OBSERVATIONS
from fareloom.plans.coverage_sql import ROUTES
from fareloom.plans.ingest_sql import WHITESPACE_PATTERN
from fareloom.plans.reports_sql import url_encode_sql
from fareloom.plans.storage_sql import csv_round_trip_sql

AWARD_SEARCH_KEY = "run_id, destination, flight_date"
_FLIGHT_COLUMNS = (
    "departure_time, arrival_time, duration_hrs, num_stops, miles_cost, flight_numbers"
)

PAGES = "SELECT DISTINCT ON (fetch_id) * FROM award_pages"
REPLIES = "SELECT DISTINCT ON (fetch_id) * FROM award_replies"

_SLICES = """
'[{"orig": ' || to_json(origin) || ', "origNearby": true, "dest": ' || to_json(destination)
|| ', "destNearby": true, "date": "' || flight_date || '"}]'
"""

AWARD_LINKS = f"""
SELECT {AWARD_SEARCH_KEY}, city_name,
       'https://awards.example/booking/search?locale=en_US&pax=' || (adults + children)
       || '&adult=' || adults || '&child=' || children
       || '&type=OneWay&searchType=Award&cabin=&carriers=ALL&slices=' || {url_encode_sql(_SLICES)}
       || '&maxAwardSegmentAllowed=2' AS link
FROM (SELECT *, first_date + unnest(range(last_date - first_date + 1))::INT AS flight_date
      FROM ({ROUTES}) WHERE fare_type = 'award')
ANTI JOIN (FROM progress_keys WHERE direction = 'outbound') USING ({AWARD_SEARCH_KEY})
"""

PAGE_VALIDITY = f"""
SELECT fetch_id, {AWARD_SEARCH_KEY}, attempt, coalesce(length(html), 0) AS html_chars,
       html_chars >= 5000 AS is_valid, if(is_valid, NULL, 'page_load_failed') AS error_text
FROM ({PAGES})
"""

CLEAN_PAGES = f"""
SELECT fetch_id, substr(text, 1, 100000) AS cleaned, length(text) > 100000 AS was_cut
FROM (SELECT fetch_id, html.regexp_replace('<script[^>]*>.*?</script>', '', 'gs')
                           .regexp_replace('<style[^>]*>.*?</style>', '', 'gs')
                           .regexp_replace('{WHITESPACE_PATTERN}+', ' ', 'g') AS text
      FROM ({PAGES}) WHERE html IS NOT NULL)
"""


def _json_field_sql(field_name: str, sql_type: str, json_types: str) -> str:
    return f"""CASE WHEN json_type(offer, '$.{field_name}') IN ({json_types})
                    THEN try_cast(offer ->> '$.{field_name}' AS {sql_type}) END AS {field_name}"""


EXPLODE_OFFER_JSON = f"""
WITH trimmed AS (
    SELECT fetch_id, regexp_replace(reply_text, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g') AS text
    FROM ({REPLIES})
), bare AS (
    SELECT fetch_id, if(starts_with(text, '```'),
                        text.regexp_replace('^```(json)?', '').regexp_replace('```$', ''),
                        text) AS body
    FROM trimmed
), lists AS (
    SELECT fetch_id, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS offers FROM bare
)
SELECT fetch_id, offer_seq,
       {_json_field_sql("departure_time", "VARCHAR", "'VARCHAR'")},
       {_json_field_sql("arrival_time", "VARCHAR", "'VARCHAR'")},
       {_json_field_sql("duration_hrs", "DOUBLE", "'BIGINT', 'UBIGINT', 'DOUBLE'")},
       {_json_field_sql("num_stops", "INT", "'BIGINT', 'UBIGINT'")},
       {_json_field_sql("miles_cost", "BIGINT", "'BIGINT', 'UBIGINT'")},
       {_json_field_sql("flight_numbers", "VARCHAR", "'VARCHAR'")}
FROM (SELECT fetch_id, unnest(offers) AS offer, unnest(range(len(offers))) AS offer_seq FROM lists)
WHERE json_type(offer) = 'OBJECT'
"""

WRITE_ALL_AND_FILTERED = csv_round_trip_sql(
    f"""
    SELECT unnest(if(duration_hrs < 10, ['all', 'filtered'], ['all'])) AS output_name,
           fetch_id, offer_seq, run_id, destination, city_name, flight_date, {_FLIGHT_COLUMNS}
    FROM ({EXPLODE_OFFER_JSON}) JOIN ({PAGES}) USING (fetch_id)
    LEFT JOIN destinations USING (destination)
    """,
    *("destination", "city_name", "departure_time", "arrival_time", "flight_numbers"),
)

AWARD_SEARCH_RUN = f"""
WITH chosen AS (
    SELECT {AWARD_SEARCH_KEY}, first(fetch_id ORDER BY attempt, fetch_id) FILTER (
        attempt IN (1, 2) AND length(html) > 5000 OR attempt = 3 AND length(html) >= 5000
    ) AS fetch_id
    FROM award_pages SEMI JOIN ({AWARD_LINKS}) USING ({AWARD_SEARCH_KEY}) GROUP BY {AWARD_SEARCH_KEY}
), counted AS (
    SELECT {AWARD_SEARCH_KEY}, fetch_id, count(offer_seq) AS offer_count,
           count(*) FILTER (duration_hrs < 10) AS kept_count,
           min(miles_cost) FILTER (duration_hrs < 10) AS best_miles
    FROM chosen LEFT JOIN ({EXPLODE_OFFER_JSON}) USING (fetch_id) GROUP BY ALL
)
SELECT {AWARD_SEARCH_KEY}, fetch_id,
       CASE WHEN fetch_id IS NULL THEN 'page_load_failed' WHEN offer_count = 0 THEN 'no_flights'
            WHEN kept_count = 0 THEN 'none_under_cap' ELSE 'found' END AS outcome,
       offer_count, kept_count, best_miles
FROM counted
"""

MERGED_AWARD_OFFERS = f"""
WITH merged AS (
    SELECT 'stored' AS source, award_id AS source_id, 0::BIGINT AS offer_seq, award_id, run_id,
           origin, destination, city_name, flight_date, {_FLIGHT_COLUMNS}, saved_at
    FROM award_offers
    UNION ALL
    SELECT 'new', fetch_id, offer_seq,
           (SELECT coalesce(max(award_id), 0) FROM award_offers)
               + row_number() OVER (ORDER BY fetch_id, offer_seq),
           run_id, origin, destination, city_name, flight_date, {_FLIGHT_COLUMNS}, replied_at
    FROM ({AWARD_SEARCH_RUN}) JOIN ({EXPLODE_OFFER_JSON}) USING (fetch_id)
    JOIN ({REPLIES}) USING (fetch_id) JOIN search_runs USING (run_id)
    JOIN destinations USING (destination)
)
SELECT *, CASE WHEN duration_hrs < 10 THEN row_number() OVER (
              PARTITION BY run_id, duration_hrs < 10 ORDER BY miles_cost NULLS LAST, award_id)
          END AS deal_rank
FROM merged
"""

AWARD_DEALS = f"""
SELECT run_id, row_number() OVER (
           PARTITION BY run_id ORDER BY miles_cost NULLS LAST, award_id)::INT AS rank,
       award_id, destination, city_name, flight_date, {_FLIGHT_COLUMNS}
FROM award_offers WHERE duration_hrs < 10 QUALIFY rank <= 10
"""

CASH_VERSUS_MILES = f"""
SELECT a.run_id, a.origin, a.destination, a.flight_date, award_id, miles_cost,
       c.saved_at AS cash_saved_at, fare AS cash_price, 100 * fare / miles_cost AS cents_per_mile
FROM (FROM award_offers WHERE miles_cost > 0 AND duration_hrs < 10
      QUALIFY row_number() OVER (PARTITION BY origin, {AWARD_SEARCH_KEY}
                                 ORDER BY miles_cost, award_id) = 1) a
LEFT JOIN (FROM ({OBSERVATIONS}) WHERE direction = 'outbound') c
    ON a.origin = c.origin AND a.destination = c.destination AND a.flight_date = c.flight_date
   AND c.saved_at <= a.saved_at
QUALIFY row_number() OVER (PARTITION BY award_id ORDER BY c.saved_at DESC) = 1
"""

AWARD_FLIGHT_AVAILABILITY = """
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY award_id) AS numbers
    FROM (SELECT DISTINCT award_id, flight_date, miles_cost,
                 translate(unnest(string_split(flight_numbers, '/')),
                           'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                     AS flight_number
          FROM award_offers)
    WHERE flight_number <> ''
)
SELECT flight_number, count(*) AS offer_count, count(*) FILTER (numbers > 1) AS connecting_count,
       count(DISTINCT flight_date) AS date_count, min(miles_cost) AS min_miles
FROM named GROUP BY ALL
"""
