"""DuckDB SQL equivalents of the jobs in `prices`."""

from fareloom.plans.shared_sql import FARES_SQL, HISTOGRAM_SQL, TIDY_SQL

_FENCED_SQL = """
fenced AS (
    SELECT fare_id, carrier_departing, min_price,
        quantile_cont(min_price, 0.25) OVER carrier AS q1,
        quantile_cont(min_price, 0.75) OVER carrier AS q3,
        q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high,
        min_price BETWEEN fence_low AND fence_high AS is_inside
    FROM by_carrier WHERE isfinite(min_price) WINDOW carrier AS (PARTITION BY carrier_departing)
)"""

MOST_EXPENSIVE_FARES_SQL = f"""
SELECT row_number() OVER (ORDER BY min_price DESC, fare_id)::INT AS place, fare_id, {TIDY_SQL}
FROM fares WHERE isfinite(min_price) QUALIFY place <= 5
"""

TOP_CARRIERS_BY_COUNT_SQL = """
SELECT row_number() OVER (ORDER BY count(price) DESC, carrier_departing)::INT AS place,
    carrier_departing, count(price) AS price_count, avg(price) AS mean_price,
    printf('%.2f', avg(price)) AS mean_price_text
FROM (SELECT carrier_departing, if(isfinite(min_price), min_price, NULL) AS price FROM fares)
WHERE carrier_departing IS NOT NULL GROUP BY carrier_departing QUALIFY place <= 10
"""

COUNTRY_MEDIAN_PRICES_SQL = f"""
WITH {FARES_SQL}
SELECT *, row_number() OVER (ORDER BY median_price DESC NULLS LAST, country)::INT AS price_place,
    row_number() OVER (ORDER BY carrier_fare_count, country)::INT AS count_place
FROM (
    SELECT country, median(min_price) FILTER (isfinite(min_price)) AS median_price,
        count(carrier_departing) AS carrier_fare_count
    FROM by_country GROUP BY country
)
"""

CARRIER_MEDIAN_PRICES_SQL = f"""
WITH {FARES_SQL}
SELECT *,
    row_number() OVER (ORDER BY median_price DESC NULLS LAST, carrier_departing)::INT
        AS price_place,
    row_number() OVER (ORDER BY fare_count, carrier_departing)::INT AS count_place
FROM (
    SELECT carrier_departing, median(min_price) FILTER (isfinite(min_price)) AS median_price,
        count(*) AS fare_count
    FROM by_carrier GROUP BY carrier_departing
)
"""

CARRIER_MEDIAN_BENCHMARK_SQL = f"""
SELECT avg(median_price) FILTER (carrier_departing <> 'Velmorra Air') AS benchmark_price,
    count(median_price) FILTER (carrier_departing <> 'Velmorra Air') AS carrier_count,
    max(median_price) FILTER (carrier_departing = 'Velmorra Air') AS excluded_median
FROM ({CARRIER_MEDIAN_PRICES_SQL})
"""

CARRIER_PRICE_BOXPLOTS_SQL = f"""
WITH {FARES_SQL}, {_FENCED_SQL}
SELECT carrier_departing,
    row_number() OVER (ORDER BY median(min_price) DESC, carrier_departing)::INT AS place,
    count(*) AS price_count, q1, median(min_price) AS median_price, q3,
    least(min(min_price) FILTER (is_inside), q1) AS whisker_low,
    greatest(max(min_price) FILTER (is_inside), q3) AS whisker_high,
    median_price - 1.57 * (q3 - q1) / sqrt(price_count) AS notch_low,
    median_price + 1.57 * (q3 - q1) / sqrt(price_count) AS notch_high,
    count(*) FILTER (NOT is_inside) AS outlier_count
FROM fenced GROUP BY carrier_departing, q1, q3
"""

CARRIER_PRICE_OUTLIERS_SQL = f"""
WITH {FARES_SQL}, {_FENCED_SQL}
SELECT fare_id, carrier_departing, min_price, if(min_price < fence_low, 'low', 'high') AS side,
    if(min_price < fence_low, fence_low, fence_high) AS fence_price
FROM fenced WHERE NOT is_inside
"""

PRICE_HISTOGRAMS_SQL = f"""
WITH prices AS (
    SELECT 'all' AS price_set, min_price FROM fares WHERE isfinite(min_price)
    UNION ALL
    SELECT 'under_cutoff', min_price FROM fares WHERE isfinite(min_price) AND min_price < 500000
),
observations AS (
    SELECT [price_set, 'level'] AS series, 100 AS bins, min_price AS x FROM prices
    UNION ALL SELECT [price_set, 'log'], 50, ln(min_price) FROM prices WHERE min_price > 0
),
{HISTOGRAM_SQL}
SELECT series[1] AS price_set, series[2] AS price_scale, * EXCLUDE (series) FROM histogram
"""

LABEL_HISTOGRAMS_SQL = f"""
WITH prices AS (SELECT min_price FROM enriched_fares WHERE isfinite(min_price)),
observations AS (
    SELECT 'level' AS series, 100 AS bins, min_price AS x FROM prices
    UNION ALL SELECT 'log', 50, ln(min_price) FROM prices WHERE min_price > 0
),
{HISTOGRAM_SQL}
SELECT series AS price_scale, * EXCLUDE (series) FROM histogram
"""

DEPARTURE_PRICE_SUMMARY_SQL = """
SELECT outbound_date, country, carrier_departing, count(*) AS price_count,
    min(min_price) AS lowest_price, median(min_price) AS median_price, avg(min_price) AS mean_price,
    max(min_price) AS highest_price
FROM fares
WHERE isfinite(min_price) AND outbound_date IS NOT NULL AND country IS NOT NULL
    AND carrier_departing IS NOT NULL
GROUP BY ALL
"""

MELT_FARE_MEASURES_SQL = """
SELECT fare_id, unnest(['min_price', 'distance_km']) AS measure_name, carrier_departing,
    unnest([nullif(min_price, 'NaN'::DOUBLE), nullif(distance_km, 'NaN'::DOUBLE)]) AS measure_value
FROM enriched_fares
"""
