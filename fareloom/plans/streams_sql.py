"""DuckDB reference queries for the output tables of `streams` after all input is processed."""

from fareloom.plans.shared_sql import FARES_SQL, FETCHES_SQL, RESPONSES_SQL, TIDY_SQL

STREAM_INGEST_RESPONSES_SQL = f"WITH {RESPONSES_SQL} SELECT * FROM response_fares"

STREAM_DISTINCT_FARES_SQL = f"WITH {FARES_SQL} SELECT DISTINCT {TIDY_SQL} FROM tidy"

STREAM_ENRICH_FARES_SQL = f"""
WITH {FARES_SQL}
SELECT fare_id, {TIDY_SQL}, distance_km
FROM tidy JOIN airport_distances USING (iata_code) WHERE isfinite(distance_km)
"""

STREAM_CARRIER_PRICE_STATS_SQL = """
SELECT carrier_departing, count(*) AS fare_count, count(*) > 50 AS is_frequent,
    count(price) AS price_count, avg(price) AS mean_price, stddev_samp(price) AS std_price,
    min(price) AS lowest_price, max(price) AS highest_price
FROM (SELECT carrier_departing, if(isfinite(min_price), min_price, NULL) AS price FROM fares)
WHERE carrier_departing IS NOT NULL GROUP BY carrier_departing
"""

STREAM_DAILY_COUNTRY_PRICES_SQL = """
SELECT quote_date, country, count(*) AS price_count, min(min_price) AS lowest_price,
    avg(min_price) AS mean_price, count(*) FILTER (loaded_at::DATE - quote_date > 7) AS late_count
FROM fares WHERE quote_date IS NOT NULL AND country IS NOT NULL AND isfinite(min_price)
GROUP BY quote_date, country
"""

STREAM_AIRPORT_DISTANCES_SQL = f"""
WITH {FETCHES_SQL}
SELECT iata_code,
    last(distance_km ORDER BY fetched_at, fetch_id) FILTER (status = 'ok') AS distance_km,
    last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (status = 'ok') AS fetch_id,
    last(http_code ORDER BY fetched_at, fetch_id) AS last_http_code
FROM fetches WHERE iata_code IS NOT NULL GROUP BY iata_code
"""
