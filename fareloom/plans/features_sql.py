"""DuckDB reference queries for the `features` jobs."""

from fareloom.plans.shared_sql import FEATURES_SQL

_CATEGORIES_SQL = """
categories AS (
    SELECT * FROM (
        SELECT fare_id, split, unnest(range(5)) AS category_number,
            unnest(['country', 'depcar', 'arrcar', 'month_leaving', 'month_coming_back'])
                AS category,
            unnest([country, depcar, arrcar, month_leaving, month_coming_back]) AS level
        FROM usable
    )
    WHERE level IS NOT NULL
)"""

BUILD_FARE_FEATURES_SQL = (
    f"WITH {FEATURES_SQL} SELECT * EXCLUDE (split, fold) FROM features"
)

SPLIT_TRAIN_TEST_SQL = f"WITH {FEATURES_SQL} SELECT fare_id, split, fold FROM features"

FEATURE_LEVELS_SQL = f"""
WITH {FEATURES_SQL}, {_CATEGORIES_SQL}
SELECT category, level,
    row_number() OVER (PARTITION BY category ORDER BY level)::INT - 1 AS level_number,
    level_number = 0 AS is_base, if(is_base, NULL, category || '_' || level) AS indicator_name,
    row_count
FROM (SELECT category, level, count(*) AS row_count FROM categories GROUP BY ALL)
"""

ONE_HOT_FARE_FEATURES_SQL = f"""
WITH {FEATURES_SQL}, {_CATEGORIES_SQL},
ones AS (
    SELECT fare_id, category_number, category || '_' || level AS name FROM categories
    QUALIFY level > min(level) OVER (PARTITION BY category)
),
lists AS (SELECT fare_id, list(name ORDER BY category_number) AS found FROM ones GROUP BY ALL)
SELECT fare_id, coalesce(found, []) AS indicators,
    (SELECT count(DISTINCT name) FROM ones)::INT AS indicator_count
FROM usable LEFT JOIN lists USING (fare_id)
"""

ASSEMBLE_FEATURE_VECTORS_SQL = f"""
WITH {FEATURES_SQL}, {_CATEGORIES_SQL},
indicators AS (
    SELECT *, 3 + row_number() OVER (ORDER BY category_number, level) AS slot
    FROM (
        SELECT DISTINCT category_number, level FROM categories WHERE split = 'train'
        QUALIFY level > min(level) OVER (PARTITION BY category_number)
    )
),
cells AS (
    SELECT fare_id, unnest(range(4)) AS slot,
        unnest([distance_km, direct, days_spent, days_quote_dep]) AS entry
    FROM usable
    UNION ALL
    SELECT fare_id, slot, 1.0 FROM categories JOIN indicators USING (category_number, level)
)
SELECT fare_id, split, min_price_log AS label,
    4 + (SELECT count(*) FROM indicators)::INT AS vector_size,
    list(slot::INT ORDER BY slot) AS positions, list(entry ORDER BY slot) AS entries
FROM usable JOIN cells USING (fare_id) WHERE entry <> 0 GROUP BY fare_id, split, min_price_log
"""
