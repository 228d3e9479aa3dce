"""DuckDB reference queries for the `collection` jobs."""

from fareloom.plans.shared_sql import RESPONSES_SQL

PLAN_FARE_SEARCHES_SQL = f"""
WITH {RESPONSES_SQL},
grid AS (
    SELECT DATE '2020-06-20' + day::INT AS outbound_date, stay::INT AS stay_days,
        outbound_date + stay_days AS inbound_date,
        'https://fares.example/browse/QVH/anywhere/' || outbound_date || '/' || inbound_date AS url
    FROM (SELECT day, unnest(range(7, 21)) AS stay FROM range(62) days(day))
)
SELECT outbound_date, stay_days, inbound_date, url,
    count(response_id) AS attempts, count(quote_list) = 0 AS is_pending
FROM grid LEFT JOIN responses USING (url) GROUP BY ALL
"""

AUDIT_FARE_RESPONSES_SQL = f"""
WITH {RESPONSES_SQL}
SELECT response_id, url, deliveries,
    CASE WHEN http_code IS DISTINCT FROM 200 THEN 'http_error'
        WHEN quote_list IS NULL THEN 'malformed'
        WHEN len(quote_list) = 0 THEN 'empty'
        ELSE 'ok' END AS status,
    len(quote_list)::INT AS quote_count,
    if(quote_list IS NULL, NULL, coalesce(len(place_list), 0))::INT AS place_count,
    if(quote_list IS NULL, NULL, coalesce(len(carrier_list), 0))::INT AS carrier_count
FROM responses
"""

INGEST_FARE_RESPONSES_SQL = f"WITH {RESPONSES_SQL} SELECT * FROM response_fares"

FLATTEN_RESPONSE_QUOTES_SQL = f"WITH {RESPONSES_SQL} SELECT * FROM quotes"

FLATTEN_RESPONSE_PLACES_SQL = f"""
WITH {RESPONSES_SQL}
SELECT response_id, entry_position AS place_position, place_id, iata_code, city_name, country_name
FROM place_entries
"""

FLATTEN_RESPONSE_CARRIERS_SQL = f"""
WITH {RESPONSES_SQL}
SELECT response_id, entry_position AS carrier_position, carrier_id, carrier_name
FROM carrier_entries
"""

BUILD_PLACE_CATALOG_SQL = f"""
WITH {RESPONSES_SQL}
SELECT place_id, iata_code, city_name, country_name,
    count(DISTINCT response_id) OVER (PARTITION BY place_id) AS response_count,
    count(DISTINCT city_name) OVER (PARTITION BY place_id) AS city_spellings
FROM place_entries WHERE place_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY place_id ORDER BY fetched_at DESC, response_id DESC, entry_position
) = 1
"""

UPSERT_CARRIER_CATALOG_SQL = f"""
WITH {RESPONSES_SQL},
known AS (SELECT carrier_id, min(carrier_name) AS old_name FROM carriers GROUP BY ALL),
named AS (
    SELECT carrier_id, carrier_name AS new_name FROM carrier_entries
    WHERE carrier_id IS NOT NULL AND carrier_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY carrier_id ORDER BY fetched_at DESC, response_id DESC, entry_position
    ) = 1
)
SELECT carrier_id, coalesce(new_name, old_name) AS carrier_name,
    CASE WHEN known.carrier_id IS NULL THEN 'inserted'
        WHEN new_name IS NOT NULL AND new_name IS DISTINCT FROM old_name THEN 'updated'
        ELSE 'kept' END AS change
FROM known FULL JOIN named USING (carrier_id)
"""

REFRESH_SEARCH_RESULTS_SQL = f"""
WITH {RESPONSES_SQL},
standing AS (
    SELECT url, response_id FROM responses WHERE quote_list IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT url, quote_position, response_id, min_price, direct,
    outbound_destination_id AS destination_id
FROM standing JOIN quotes USING (response_id)
"""

COUNTRY_REPORT_FROM_RESPONSES_SQL = f"""
WITH {RESPONSES_SQL}
SELECT country, count(*) AS quote_count, count(DISTINCT response_id) AS response_count,
    median(min_price) AS median_price, min(min_price) AS lowest_price
FROM response_fares WHERE country IS NOT NULL GROUP BY country HAVING count(*) > 50
"""
