"""DuckDB SQL fragments shared by the reference queries of several jobs.

The reference queries define each job's expected output and favour clarity over scalability. They
read the input tables through views of the same name.
"""

TIDY_SQL = """min_price, direct, quote_date, outbound_date, inbound_date, city_name, country,
    iata_code, carrier_departing, carrier_arriving"""


def date_sql(expr: str) -> str:
    """Return SQL that parses the leading date of a string, or yields null if there is none."""
    return f"""CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast(left({expr}, 10) AS DATE) END"""


def ascii_fold_sql(expr: str) -> str:
    """Return SQL for ASCII folding. DuckDB lacks NFKD, so common ligatures are expanded by hand."""
    expanded = f"replace(replace(replace({expr}, 'ﬁ', 'fi'), 'ﬂ', 'fl'), chr(160), ' ')"
    return rf"regexp_replace(strip_accents({expanded}), '[^\x00-\x7F]', '', 'g')"


# `tidy`: fares with NaN prices replaced by null. `by_country` and `by_carrier`: the fares remaining
# after the first and second frequency filters, respectively.
FARES_SQL = """
tidy AS (SELECT * REPLACE (nullif(min_price, 'NaN'::DOUBLE) AS min_price) FROM fares),
by_country AS (
    SELECT * FROM tidy WHERE country IS NOT NULL QUALIFY count(*) OVER (PARTITION BY country) > 50
),
by_carrier AS (
    SELECT * FROM by_country WHERE carrier_departing IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY carrier_departing) > 50
)"""

# `responses`: deduplicated responses, with their arrays if parseable. `quotes`, `place_entries` and
# `carrier_entries`: those arrays exploded. `response_fares`: the quotes normalized to tidy fares.
RESPONSES_SQL = f"""
responses AS (
    SELECT *,
        (document -> 'Quotes')::JSON[] AS quote_list,
        (document -> 'Places')::JSON[] AS place_list,
        (document -> 'Carriers')::JSON[] AS carrier_list
    FROM (
        SELECT response_id, fetched_at, url, http_code, count(*) AS deliveries,
            CASE WHEN http_code = 200 AND json_valid(body) THEN body END::JSON AS document
        FROM fare_responses GROUP BY ALL
    )
),
quotes AS (
    SELECT response_id, quote_position::INT AS quote_position,
        (entry ->> 'QuoteId')::BIGINT AS quote_id,
        (entry ->> 'MinPrice')::DOUBLE AS min_price,
        (entry ->> 'Direct')::BOOLEAN AS direct,
        entry ->> 'QuoteDateTime' AS quote_date_time,
        (entry -> '$.OutboundLeg.CarrierIds')::BIGINT[] AS outbound_carrier_ids,
        (entry ->> '$.OutboundLeg.OriginId')::BIGINT AS outbound_origin_id,
        (entry ->> '$.OutboundLeg.DestinationId')::BIGINT AS outbound_destination_id,
        entry ->> '$.OutboundLeg.DepartureDate' AS outbound_departure_date,
        (entry -> '$.InboundLeg.CarrierIds')::BIGINT[] AS inbound_carrier_ids,
        (entry ->> '$.InboundLeg.OriginId')::BIGINT AS inbound_origin_id,
        (entry ->> '$.InboundLeg.DestinationId')::BIGINT AS inbound_destination_id,
        entry ->> '$.InboundLeg.DepartureDate' AS inbound_departure_date
    FROM (
        SELECT response_id, unnest(quote_list) AS entry,
            generate_subscripts(quote_list, 1) AS quote_position
        FROM responses
    )
),
place_entries AS (
    SELECT response_id, fetched_at, entry_position::INT AS entry_position,
        (entry ->> 'PlaceId')::BIGINT AS place_id, entry ->> 'IataCode' AS iata_code,
        entry ->> 'CityName' AS city_name, entry ->> 'CountryName' AS country_name
    FROM (
        SELECT response_id, fetched_at, unnest(place_list) AS entry,
            generate_subscripts(place_list, 1) AS entry_position
        FROM responses
    )
),
carrier_entries AS (
    SELECT response_id, fetched_at, entry_position::INT AS entry_position,
        (entry ->> 'CarrierId')::BIGINT AS carrier_id, entry ->> 'Name' AS carrier_name
    FROM (
        SELECT response_id, fetched_at, unnest(carrier_list) AS entry,
            generate_subscripts(carrier_list, 1) AS entry_position
        FROM responses
    )
),
first_places AS (
    SELECT * FROM place_entries
    QUALIFY row_number() OVER (PARTITION BY response_id, place_id ORDER BY entry_position) = 1
),
first_carriers AS (
    SELECT * FROM carrier_entries
    QUALIFY row_number() OVER (PARTITION BY response_id, carrier_id ORDER BY entry_position) = 1
),
response_fares AS (
    SELECT q.response_id, q.quote_position, q.min_price, q.direct,
        {date_sql("q.quote_date_time")} AS quote_date,
        {date_sql("q.outbound_departure_date")} AS outbound_date,
        {date_sql("q.inbound_departure_date")} AS inbound_date,
        {ascii_fold_sql("p.city_name")} AS city_name,
        {ascii_fold_sql("p.country_name")} AS country,
        p.iata_code, going.carrier_name AS carrier_departing, back.carrier_name AS carrier_arriving
    FROM quotes q
    LEFT JOIN first_places p
        ON p.response_id = q.response_id AND p.place_id = q.outbound_destination_id
    LEFT JOIN first_carriers going ON going.response_id = q.response_id
        AND going.carrier_id = if(len(q.outbound_carrier_ids) = 1, q.outbound_carrier_ids[1], NULL)
    LEFT JOIN first_carriers back ON back.response_id = q.response_id
        AND back.carrier_id = if(len(q.inbound_carrier_ids) = 1, q.inbound_carrier_ids[1], NULL)
)"""

# `fetches`: deduplicated page fetches, with their airport, status and parsed distances.
FETCHES_SQL = r"""
figures AS (
    SELECT DISTINCT fetch_id, fetched_at, url, http_code,
        regexp_replace(
            array_to_string(
                regexp_extract_all(
                    regexp_replace(
                        regexp_extract(html, '(?is)<h2(?:\s[^>]*)?>(.*?)</h2\s*>', 1),
                        '<[^>]*>', '', 'g'
                    ),
                    '/([^:]+)km', 1
                ),
                ' '
            ),
            '^\s+|\s+$', '', 'g'
        ) AS figure
    FROM distance_pages
),
fetches AS (
    SELECT fetch_id, fetched_at, url, http_code,
        nullif(
            upper(regexp_extract(url, '^https://distances\.example/from-qvh/to-([a-z]+)/$', 1)), ''
        ) AS iata_code,
        CASE WHEN http_code = 200 AND regexp_full_match(figure, '[0-9]+(\.[0-9]+)?')
            THEN figure END::DOUBLE AS distance_km,
        CASE WHEN http_code = 200
            AND regexp_full_match(replace(figure, ',', ''), '[0-9]+(\.[0-9]+)?')
            THEN replace(figure, ',', '') END::DOUBLE AS lenient_km,
        CASE WHEN http_code = 404 THEN 'not_found'
            WHEN http_code IS DISTINCT FROM 200 THEN 'http_error'
            WHEN distance_km IS NULL THEN 'parse_error'
            ELSE 'ok' END AS status
    FROM figures
)"""

# `histogram`: equal-width bins for each `series` in a table `observations(series, bins, x)`.
HISTOGRAM_SQL = """
extents AS (
    SELECT series, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS low,
        (max(x) + if(min(x) = max(x), 0.5, 0) - low) / bins AS width
    FROM observations GROUP BY series, bins
),
filled AS (
    SELECT series, least(floor((x - low) / width), bins - 1) AS bin_number, count(*) AS fare_count
    FROM observations JOIN extents USING (series, bins) GROUP BY ALL
),
histogram AS (
    SELECT series, bin_number::INT AS bin_number, low + bin_number * width AS bin_low,
        low + (bin_number + 1) * width AS bin_high, coalesce(fare_count, 0) AS fare_count
    FROM (SELECT *, unnest(range(bins)) AS bin_number FROM extents)
    LEFT JOIN filled USING (series, bin_number)
)"""

# `features`: each enriched fare's features, split and fold. `usable`: rows eligible for modelling.
FEATURES_SQL = """
features AS (
    SELECT fare_id,
        ln(if(isfinite(min_price) AND min_price > 0, min_price, NULL)) AS min_price_log,
        direct::INT AS direct, country, carrier_departing AS depcar, carrier_arriving AS arrcar,
        if(isfinite(distance_km), distance_km, NULL) AS distance_km,
        ln(if(isfinite(distance_km) AND distance_km > 0, distance_km, NULL)) AS distance_km_log,
        (inbound_date - outbound_date)::INT AS days_spent,
        monthname(outbound_date) AS month_leaving, monthname(inbound_date) AS month_coming_back,
        (outbound_date - quote_date)::INT AS days_quote_dep,
        if(md5('20202020:' || fare_id) < '33333333', 'test', 'train') AS split,
        if(split = 'train', ('0x' || right(md5('20202020:' || fare_id), 8))::BIGINT % 5, NULL)::INT
            AS fold
    FROM enriched_fares
),
usable AS (
    SELECT * FROM features
    WHERE min_price_log + distance_km_log + direct + days_spent + days_quote_dep IS NOT NULL
)"""
