"""DuckDB SQL equivalents of the jobs in `quotes`."""

from fareloom.plans.shared_sql import date_sql, ascii_fold_sql

_QUOTES_SQL = f"""
quotes AS (
    SELECT *,
        {date_sql("quote_date_time")} AS quote_date,
        {date_sql("outbound_departure_date")} AS outbound_date,
        {date_sql("inbound_departure_date")} AS inbound_date,
        if(len(outbound_carrier_ids) = 1, outbound_carrier_ids[1], NULL) AS outbound_key,
        if(len(inbound_carrier_ids) = 1, inbound_carrier_ids[1], NULL) AS inbound_key
    FROM (SELECT DISTINCT * FROM raw_quotes)
),
first_places AS (
    SELECT * FROM places
    QUALIFY row_number() OVER (
        PARTITION BY place_id
        ORDER BY city_name NULLS LAST, country_name NULLS LAST, iata_code NULLS LAST
    ) = 1
),
named AS (
    SELECT *,
        (SELECT min(carrier_name) FROM carriers WHERE carrier_id = outbound_key)
            AS carrier_departing,
        (SELECT min(carrier_name) FROM carriers WHERE carrier_id = inbound_key) AS carrier_arriving
    FROM quotes LEFT JOIN first_places ON place_id = outbound_destination_id
)"""


def _joined_key_sql(ids_column: str) -> str:
    digits = f"replace(array_to_string({ids_column}, ''), '-', '')"
    return f"if(list_count({ids_column}) = len({ids_column}), try_cast({digits} AS BIGINT), NULL)"


CLEAN_QUOTE_DATES_SQL = f"""
WITH {_QUOTES_SQL}
SELECT search_id, quote_id, quote_date, outbound_date, inbound_date,
    (quote_date_time IS NOT NULL AND quote_date IS NULL)::INT
    + (outbound_departure_date IS NOT NULL AND outbound_date IS NULL)::INT
    + (inbound_departure_date IS NOT NULL AND inbound_date IS NULL)::INT AS bad_date_count
FROM quotes
"""

CARRIER_LIST_KEYS_SQL = f"""
WITH {_QUOTES_SQL}
SELECT search_id, quote_id,
    outbound_key, {_joined_key_sql("outbound_carrier_ids")} AS outbound_joined_key,
    inbound_key, {_joined_key_sql("inbound_carrier_ids")} AS inbound_joined_key
FROM quotes
"""

JOIN_QUOTE_PLACES_SQL = f"""
WITH {_QUOTES_SQL}
SELECT search_id, quote_id, outbound_destination_id AS place_id, city_name, country_name AS country,
    iata_code, named.place_id IS NOT NULL AS is_matched
FROM named
"""

JOIN_QUOTE_CARRIERS_SQL = f"""
WITH {_QUOTES_SQL}
SELECT search_id, quote_id, carrier_departing, carrier_arriving,
    outbound_key = inbound_key AS is_same_carrier
FROM named
"""

TIDY_RAW_QUOTES_SQL = f"""
WITH {_QUOTES_SQL}
SELECT search_id, quote_id, nullif(min_price, 'NaN'::DOUBLE) AS min_price, direct,
    quote_date, outbound_date, inbound_date,
    {ascii_fold_sql("city_name")} AS city_name, {ascii_fold_sql("country_name")} AS country,
    iata_code, carrier_departing, carrier_arriving
FROM named
"""

VALIDATE_QUOTE_LEGS_SQL = f"""
WITH {_QUOTES_SQL},
verdicts AS (
    SELECT search_id, unnest([
        {{'check_name': 'same_destination', 'passes': outbound_destination_id = inbound_origin_id}},
        {{'check_name': 'same_home', 'passes': outbound_origin_id = inbound_destination_id}},
        {{'check_name': 'single_carriers',
            'passes': outbound_key IS NOT NULL AND inbound_key IS NOT NULL}},
        {{'check_name': 'readable_dates',
            'passes': list_count([quote_date, outbound_date, inbound_date]) = 3}},
        {{'check_name': 'return_not_earlier', 'passes': inbound_date >= outbound_date}},
        {{'check_name': 'positive_price', 'passes': isfinite(min_price) AND min_price > 0}}
    ], recursive := true)
    FROM quotes
),
checks AS (
    SELECT unnest(['same_destination', 'same_home', 'single_carriers', 'readable_dates',
        'return_not_earlier', 'positive_price']) AS check_name
)
SELECT check_name, count(search_id) AS quote_count,
    count(search_id) FILTER (passes IS NOT TRUE) AS failed_count,
    count(DISTINCT search_id) FILTER (passes IS NOT TRUE) AS failed_search_count
FROM checks LEFT JOIN verdicts USING (check_name) GROUP BY check_name
"""

UNRESOLVED_QUOTE_IDS_SQL = """
WITH used AS (
    SELECT search_id, quote_id, 'destination' AS id_role, outbound_destination_id AS missing_id
    FROM raw_quotes
    UNION SELECT search_id, quote_id, 'outbound_carrier', unnest(outbound_carrier_ids)
    FROM raw_quotes
    UNION SELECT search_id, quote_id, 'inbound_carrier', unnest(inbound_carrier_ids)
    FROM raw_quotes
)
SELECT id_role, missing_id, count(*) AS quote_count, count(DISTINCT search_id) AS search_count
FROM used
WHERE missing_id IS NOT NULL AND CASE id_role
    WHEN 'destination' THEN missing_id NOT IN (SELECT place_id FROM places)
    ELSE missing_id NOT IN (SELECT carrier_id FROM carriers) END
GROUP BY ALL
"""
