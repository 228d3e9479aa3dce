"""DuckDB reference queries for the `distances` jobs."""

from fareloom.plans.shared_sql import FARES_SQL, FETCHES_SQL, HISTOGRAM_SQL, TIDY_SQL

_PAGE_URL_SQL = "'https://distances.example/from-qvh/to-' || lower(iata_code) || '/'"

_POINTS_SQL = """
points AS (
    SELECT unnest(['level', 'log']) AS distance_scale, unnest([distance_km, ln(distance_km)]) AS x,
        ln(min_price) AS y
    FROM enriched_fares
    WHERE isfinite(min_price) AND min_price > 0 AND isfinite(distance_km) AND distance_km > 0
)"""

PARSE_DISTANCE_PAGES_SQL = f"""
WITH {FETCHES_SQL} SELECT fetch_id, iata_code, status, distance_km, lenient_km FROM fetches
"""

EXTRACT_AIRPORT_DISTANCES_SQL = f"""
WITH {FETCHES_SQL},
latest AS (
    SELECT url, distance_km, status FROM fetches
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT iata_code, distance_km, coalesce(status, 'no_page') AS status
FROM (SELECT DISTINCT iata_code, {_PAGE_URL_SQL} AS url FROM fares WHERE iata_code IS NOT NULL)
LEFT JOIN latest USING (url)
"""

ENRICH_FARES_WITH_DISTANCE_SQL = f"""
WITH {FARES_SQL}
SELECT fare_id, {TIDY_SQL}, distance_km
FROM by_carrier JOIN ({EXTRACT_AIRPORT_DISTANCES_SQL}) USING (iata_code) WHERE status = 'ok'
"""

EXPORT_DISTANCE_LOOKUP_SQL = """
SELECT iata_code, if(isfinite(distance_km), distance_km, NULL) AS distance_km FROM airport_distances
"""

UPSERT_AIRPORT_DISTANCES_SQL = f"""
WITH {FETCHES_SQL},
candidates AS (
    SELECT iata_code, distance_km AS new_km, fetched_at FROM fetches
    WHERE iata_code IS NOT NULL AND status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
merged AS (
    SELECT iata_code, new_km, if(isfinite(distance_km), distance_km, NULL) AS old_km,
        CASE WHEN saved.iata_code IS NULL THEN 'inserted'
            WHEN new_km IS NOT NULL AND (old_km IS NULL OR fetched_at > saved_at) THEN 'updated'
            ELSE 'kept' END AS change
    FROM airport_distances AS saved FULL JOIN candidates USING (iata_code)
)
SELECT iata_code, if(change = 'kept', old_km, new_km) AS distance_km, change FROM merged
"""

AIRPORTS_WITHOUT_DISTANCE_SQL = f"""
SELECT iata_code,
    if(iata_code IN (SELECT iata_code FROM airport_distances), 'no_distance', 'not_saved')
        AS reason,
    fare_count, {_PAGE_URL_SQL} AS url
FROM (SELECT iata_code, count(*) AS fare_count FROM fares WHERE iata_code IS NOT NULL GROUP BY ALL)
WHERE iata_code NOT IN (SELECT iata_code FROM airport_distances WHERE isfinite(distance_km))
"""

DISTANCE_HISTOGRAM_SQL = f"""
WITH observations AS (
    SELECT 'distance' AS series, 100 AS bins, distance_km AS x FROM enriched_fares
    WHERE isfinite(distance_km)
),
{HISTOGRAM_SQL}
SELECT * EXCLUDE (series) FROM histogram
"""

FAR_DESTINATION_COUNTRIES_SQL = " UNION ALL ".join(
    f"""
    SELECT '{band}' AS band, count(*) AS fare_count, count(DISTINCT country) AS country_count,
        coalesce(string_agg(DISTINCT country, ', ' ORDER BY country), '') AS countries
    FROM enriched_fares WHERE isfinite(distance_km) AND {condition}"""
    for band, condition in (
        ("over_15000", "distance_km > 15000"),
        ("10000_to_15000", "distance_km > 10000 AND distance_km < 15000"),
    )
)

COUNTRY_PRICE_PER_KM_SQL = f"""
WITH {FARES_SQL},
trips AS (
    SELECT country, min_price,
        if(isfinite(min_price) AND min_price > 0 AND isfinite(distance_km) AND distance_km > 0,
            distance_km, NULL) AS measured_km
    FROM by_country LEFT JOIN airport_distances USING (iata_code)
)
SELECT country, count(*) AS fare_count, count(measured_km) AS measured_count,
    median(measured_km) AS median_distance_km,
    median(min_price / measured_km) AS median_price_per_km
FROM trips GROUP BY country
"""


def _bin_sql(axis: str) -> str:
    low = f"min({axis}) OVER scale"
    high = f"max({axis}) OVER scale"
    return f"if({low} = {high}, 0, least(floor(({axis} - {low}) / (({high} - {low}) / 50)), 49))"


PRICE_DISTANCE_DENSITY_SQL = f"""
WITH {_POINTS_SQL},
binned AS (
    SELECT *, {_bin_sql("x")}::INT AS x_bin, {_bin_sql("y")}::INT AS y_bin
    FROM points WINDOW scale AS (PARTITION BY distance_scale)
)
SELECT distance_scale, x_bin, y_bin, count(*) AS fare_count, avg(x) AS mean_x, avg(y) AS mean_y
FROM binned GROUP BY ALL
"""

PRICE_DISTANCE_REGRESSION_SQL = f"""
WITH {_POINTS_SQL},
fits AS (
    SELECT distance_scale, if(min(y) < max(y), corr(y, x), NULL) AS correlation,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY distance_scale HAVING min(x) < max(x)
)
SELECT distance_scale, count(x) AS row_count, correlation, slope, intercept,
    sqrt(avg((y - intercept - slope * x) ** 2)) AS rmse, correlation ** 2 AS r2
FROM (SELECT unnest(['level', 'log']) AS distance_scale)
LEFT JOIN points USING (distance_scale) LEFT JOIN fits USING (distance_scale)
GROUP BY distance_scale, correlation, slope, intercept
"""
