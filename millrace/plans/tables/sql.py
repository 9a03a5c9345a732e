"""Independent DuckDB SQL reference queries for the table jobs that do not use a model."""

from millrace.plans.retail.sql import CLEAN_DAILY_SALES, TARGET_LAGS

_PIVOT_COLUMNS = ", ".join(
    f"coalesce(avg(item_price) FILTER (date_block_num = {month}), 0) AS p_{month}"
    for month in range(34)
)

MEAN_PRICES_BY_MONTH = f"""
SELECT item_id, shop_id, {_PIVOT_COLUMNS} FROM ({CLEAN_DAILY_SALES})
WHERE item_price IS NOT NULL AND date_block_num BETWEEN 0 AND 33 GROUP BY item_id, shop_id"""

LAST_MONTH_CLASS_SCORES = f"""
WITH classified AS (
    SELECT date_block_num, least(ceil(item_cnt_month), 2) AS actual,
           least(ceil(coalesce(item_cnt_month_lag_1, 0)), 2) AS predicted,
           unnest([0, 1, 2]) AS class
    FROM ({TARGET_LAGS}) WHERE date_block_num BETWEEN 1 AND 33
), counted AS (
    SELECT date_block_num, class, count(*) FILTER (actual = class) AS n_actual,
           count(*) FILTER (predicted = class) AS n_predicted,
           count(*) FILTER (actual = class AND predicted = class) AS n_right
    FROM classified GROUP BY date_block_num, class
)
SELECT *, n_right / nullif(n_predicted, 0) AS "precision", n_right / nullif(n_actual, 0) AS recall,
       2 * n_right / (n_actual + n_predicted) AS f1
FROM counted WHERE n_actual + n_predicted > 0"""
