"""DuckDB reference queries for the jobs in `study`."""

from fareloom.plans.shared_sql import RESPONSES_SQL

REPORT_SAVED_STAGES_SQL = f"""
WITH {RESPONSES_SQL},
by_country AS (
    SELECT * FROM response_fares WHERE country IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY country) > 50
),
filtered AS (
    SELECT * FROM by_country WHERE carrier_departing IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY carrier_departing) > 50
),
stages AS (
    SELECT 'tidy' AS stage, *, NULL::DOUBLE AS distance_km FROM response_fares
    UNION ALL
    SELECT 'filtered', *, NULL FROM filtered
    UNION ALL
    SELECT 'enriched', filtered.*, distance_km
    FROM filtered JOIN airport_distances USING (iata_code) WHERE isfinite(distance_km)
)
SELECT stage, carrier_departing, count(*) AS fare_count, median(min_price) AS median_price,
    avg(distance_km) AS mean_distance_km
FROM stages GROUP BY ALL
"""
