"""DuckDB SQL equivalent of the mean baseline in `linear_models`."""

from fareloom.plans.shared_sql import FEATURES_SQL

BASELINE_MEAN_MODEL_SQL = f"""
WITH {FEATURES_SQL},
splits AS (
    SELECT unnest(['train', 'test']) AS split,
        (SELECT avg(min_price_log) FROM usable WHERE split = 'train') AS prediction
)
SELECT split, count(min_price_log) AS row_count, avg(min_price_log) AS mean_label, prediction,
    avg((min_price_log - prediction) ** 2) AS mse, sqrt(mse) AS rmse,
    rmse / nullif(mean_label, 0) AS rmse_ratio,
    CASE WHEN min(min_price_log) < max(min_price_log)
        THEN if(split = 'train', 0, 1 - mse / var_pop(min_price_log)) END AS r2
FROM splits LEFT JOIN usable USING (split) GROUP BY split, prediction
"""
