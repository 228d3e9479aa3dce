"""DuckDB reference queries for the `archives` jobs."""

from fareloom.plans.shared_sql import FARES_SQL, TIDY_SQL, date_sql, ascii_fold_sql

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*),'

LOAD_FARE_CSV_SQL = rf"""
WITH records AS (
    SELECT line_id, line_text || ',' AS record FROM fare_csv_lines
    WHERE line_number <> 1 AND line_text <> ''
),
fields AS (
    SELECT line_id, [
        if(text IN ('', 'NA', 'NaN'), NULL, text) FOR text IN [
            if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record, '{_FIELD_PATTERN}', 1)
        ]
    ] AS f
    FROM records WHERE regexp_full_match(record, '(?:{_FIELD_PATTERN}){{10}}')
),
typed AS (
    SELECT line_id, f,
        if(regexp_full_match(f[1], '-?[0-9]+(\.[0-9]+)?'), f[1], NULL)::DOUBLE AS min_price,
        CASE lower(f[2]) WHEN 'true' THEN true WHEN 'false' THEN false END AS direct,
        if(length(f[3]) = 10, {date_sql("f[3]")}, NULL) AS quote_date,
        if(length(f[4]) = 10, {date_sql("f[4]")}, NULL) AS outbound_date,
        if(length(f[5]) = 10, {date_sql("f[5]")}, NULL) AS inbound_date,
        f[6] AS city_name, f[7] AS country, f[8] AS iata_code,
        f[9] AS carrier_departing, f[10] AS carrier_arriving
    FROM fields
),
accepted AS (
    SELECT * FROM typed
    WHERE (f[1] IS NULL OR min_price IS NOT NULL) AND (f[2] IS NULL OR direct IS NOT NULL)
        AND list_count(f[3:5]) = list_count([quote_date, outbound_date, inbound_date])
)
SELECT line_id, f IS NOT NULL AS is_valid, {TIDY_SQL}
FROM records LEFT JOIN accepted USING (line_id)
"""

EXPORT_FARES_CSV_SQL = f"""
WITH {FARES_SQL}
SELECT fare_id, min_price, direct, quote_date, outbound_date, inbound_date,
    nullif(city_name, '') AS city_name, nullif(country, '') AS country,
    nullif(iata_code, '') AS iata_code, nullif(carrier_departing, '') AS carrier_departing,
    nullif(carrier_arriving, '') AS carrier_arriving
FROM tidy
"""

UNION_FARE_ARCHIVES_SQL = f"""
SELECT * REPLACE (
    nullif(min_price, 'NaN'::DOUBLE) AS min_price, nullif(distance_km, 'NaN'::DOUBLE) AS distance_km
)
FROM (
    SELECT 'fares' AS source_table, fare_id, {TIDY_SQL}, NULL AS distance_km,
        loaded_at::DATE AS loaded_date
    FROM fares
    UNION ALL SELECT 'enriched_fares', fare_id, {TIDY_SQL}, distance_km, NULL FROM enriched_fares
)
"""

FOLD_PLACE_NAMES_SQL = f"""
SELECT fare_id, folded_city AS city_name, folded_country AS country,
    folded_city IS DISTINCT FROM stored.city_name OR folded_country IS DISTINCT FROM stored.country
        AS is_changed
FROM (
    SELECT *, {ascii_fold_sql("city_name")} AS folded_city, {ascii_fold_sql("country")} AS folded_country
    FROM fares
) AS stored
"""

FILTER_FREQUENT_FARES_SQL = (
    f"WITH {FARES_SQL} SELECT fare_id, {TIDY_SQL} FROM by_carrier"
)

UPSERT_LATEST_FARES_SQL = """
SELECT iata_code, outbound_date, inbound_date, carrier_departing, carrier_arriving,
    fare_id, quote_date, min_price,
    CASE WHEN loaded_at < TIMESTAMP '2020-05-01' THEN 'kept'
        WHEN min(loaded_at) OVER itinerary < TIMESTAMP '2020-05-01' THEN 'updated'
        ELSE 'inserted' END AS change
FROM fares
WHERE isfinite(min_price) AND list_count([quote_date, outbound_date, inbound_date]) = 3
    AND list_count([iata_code, carrier_departing, carrier_arriving]) = 3
WINDOW itinerary AS (
    PARTITION BY iata_code, outbound_date, inbound_date, carrier_departing, carrier_arriving
)
QUALIFY row_number() OVER (itinerary ORDER BY quote_date DESC, fare_id DESC) = 1
"""
