"""DuckDB SQL equivalents of the jobs in `quality`."""

from fareloom.plans.shared_sql import FARES_SQL, TIDY_SQL, ascii_fold_sql
from fareloom.schemas import TIDY_SCHEMA, TIDY_COLUMNS

_TEXT_COLUMNS = TIDY_COLUMNS[5:]

PREVIEW_FARES_SQL = f"""
WITH {FARES_SQL}
SELECT row_number() OVER (ORDER BY fare_id)::INT AS place, fare_id, {TIDY_SQL}
FROM tidy QUALIFY place <= 5
"""

PROFILE_FARES_SQL = f"WITH {FARES_SQL}" + " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS column_position,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count, 10 AS column_count,
        count(*) - count({field.name}) AS null_count, null_count > 0 AS has_null,
        null_count / nullif(row_count, 0) AS null_share,
        count(DISTINCT {field.name}) AS distinct_count
    FROM tidy""" for position, field in enumerate(TIDY_SCHEMA, 1))

DESCRIBE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{column}' AS column_name, count(x) AS value_count,
        avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
        quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3,
        max(x) AS max_value
    FROM (SELECT {column} AS x FROM {table} WHERE isfinite({column}))"""
    for table, column in (
        ("fares", "min_price"),
        ("enriched_fares", "min_price"),
        ("enriched_fares", "distance_km"),
    )
)

DESCRIBE_TEXT_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS value_count,
        count(*) AS distinct_count, first(text ORDER BY n DESC, text) AS top_value,
        max(n) AS top_count
    FROM (SELECT {column} AS text, count(*) AS n FROM fares WHERE text IS NOT NULL GROUP BY ALL)"""
    for column in _TEXT_COLUMNS
)

_NULL_FLAGS = (
    "[" + ", ".join(f"({column} IS NULL)::INT" for column in TIDY_COLUMNS) + "]"
)
_NULL_NAMES = ", ".join(
    f"if({column} IS NULL, '{column}', NULL)" for column in TIDY_COLUMNS
)

NULL_PATTERNS_SQL = f"""
WITH {FARES_SQL}
SELECT array_to_string(flags, '') AS null_pattern, list_sum(flags)::INT AS missing_count,
    count(*) AS row_count, count(*) / (SELECT count(*) FROM fares) AS row_share
FROM (SELECT {_NULL_FLAGS} AS flags FROM tidy) GROUP BY flags
"""

INCOMPLETE_FARES_SQL = f"""
WITH {FARES_SQL}
SELECT fare_id, concat_ws(',', {_NULL_NAMES}) AS missing_columns,
    list_sum({_NULL_FLAGS})::INT AS missing_count
FROM tidy WHERE missing_count > 0
"""

DUPLICATE_REPORT_SQL = f"""
WITH {FARES_SQL}
SELECT coalesce(sum(copies), 0)::BIGINT AS row_count, count(*) AS distinct_count,
    row_count - distinct_count AS duplicate_count, duplicate_count > 0 AS has_duplicates,
    count(*) FILTER (copies > 1) AS repeated_content_count, coalesce(max(copies), 0) AS max_copies
FROM (SELECT count(*) AS copies FROM tidy GROUP BY {TIDY_SQL})
"""

FLAG_DUPLICATE_FARES_SQL = f"""
WITH {FARES_SQL}
SELECT fare_id, min(fare_id) OVER same AS first_fare_id, count(*) OVER same AS copies
FROM tidy WINDOW same AS (PARTITION BY {TIDY_SQL}) QUALIFY fare_id > first_fare_id
"""

DISTINCT_CITIES_SQL = r"""
SELECT city_name, count(*) AS fare_count,
    regexp_matches(city_name, '[^\x00-\x7F]') AS has_non_ascii,
    count(DISTINCT iata_code) AS airport_count
FROM fares GROUP BY city_name
"""

CITY_FARE_LOOKUP_SQL = f"""
SELECT folded AS city_name, count(*) AS fare_count, count(DISTINCT spelling) AS spelling_count,
    rank() OVER (ORDER BY count(*) DESC)::INT AS count_rank
FROM (SELECT city_name AS spelling, {ascii_fold_sql("city_name")} AS folded FROM fares)
WHERE folded IS NOT NULL GROUP BY folded QUALIFY folded = 'Telore'
"""

RAREST_COUNTRIES_SQL = """
SELECT row_number() OVER (ORDER BY count(*), country)::INT AS place, country,
    count(*) AS fare_count, count(*) > 50 AS is_frequent
FROM fares WHERE country IS NOT NULL GROUP BY country QUALIFY place <= 10
"""

RAREST_CARRIERS_SQL = f"""
WITH {FARES_SQL}
SELECT row_number() OVER (ORDER BY count(*), carrier_departing)::INT AS place, carrier_departing,
    count(*) AS fare_count, count(*) > 50 AS is_frequent
FROM by_country WHERE carrier_departing IS NOT NULL GROUP BY carrier_departing QUALIFY place <= 5
"""

DISTINCT_CARRIER_COUNT_SQL = f"""
WITH {FARES_SQL}
SELECT count(*) AS fare_count, count(DISTINCT carrier_departing) AS named_carrier_count,
    named_carrier_count + (count(*) > count(carrier_departing))::INT AS carrier_count
FROM by_country
"""

FILTER_FUNNEL_SQL = f"WITH {FARES_SQL}" + " UNION ALL ".join(
    f"""
    SELECT {number} AS stage_number, '{name}' AS stage_name, count(*) AS row_count,
        10 AS column_count, (SELECT count(*) FROM {previous_cte}) - count(*) AS dropped_count,
        count(DISTINCT country) AS country_count, count(DISTINCT carrier_departing) AS carrier_count
    FROM {stage_cte}"""
    for number, name, previous_cte, stage_cte in (
        (1, "all", "tidy", "tidy"),
        (2, "frequent_country", "tidy", "by_country"),
        (3, "frequent_carrier", "by_country", "by_carrier"),
    )
)

APPROX_FREQUENT_ROUTES_SQL = """
SELECT iata_code, carrier_departing, count(*) AS count_estimate,
    sum(count(*)) OVER ()::BIGINT AS total_count
FROM fares WHERE iata_code IS NOT NULL AND carrier_departing IS NOT NULL
GROUP BY iata_code, carrier_departing QUALIFY count_estimate > 0.005 * total_count
"""
