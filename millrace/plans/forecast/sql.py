"""Independent DuckDB SQL reference queries for the forecast jobs that do not fit a model."""

from millrace.plans.retail.sql import (
    DATED_SALES,
    FEATURE_PANEL,
    MERGED_SCORING_KEYS,
    MONTHLY_SCALED_PRICES,
    TARGET_LAGS,
)

_ALL_LAGS = (1, 2, 3, 6, 12)
_TREE_FEATURES = [
    *"date_block_num shop_id item_id city_code item_category_id type_code subtype_code".split(),
    *(f"item_cnt_month_lag_{k}" for k in _ALL_LAGS),
    "date_avg_item_cnt_lag_1",
    *(
        f"date_{name}_avg_item_cnt_lag_{k}"
        for name in ("item", "shop", "cat")
        for k in _ALL_LAGS
    ),
    *(
        f"date_{name}_avg_item_cnt_lag_{k}"
        for name in "shop_cat shop_type shop_subtype city item_city type subtype".split()
        for k in (1, 6)
    ),
    *"delta_price_lag delta_revenue_lag_1 month days".split(),
    *"item_shop_last_sale item_shop_first_sale item_first_sale item_last_sale".split(),
]

TREE_TRAINING_MATRIX = f"""
SELECT date_block_num, shop_id, item_id, id,
       CASE date_block_num WHEN 34 THEN 'score' WHEN 33 THEN 'valid' ELSE 'train' END AS split,
       if(date_block_num < 34, item_cnt_month, NULL) AS label,
       [{", ".join(f"coalesce({name}, 0)::DOUBLE" for name in _TREE_FEATURES)}] AS features
FROM ({FEATURE_PANEL})"""

BASELINE_ERRORS = f"""
SELECT baseline, split, shop_id, count(*) AS n_rows,
       avg(pow(item_cnt_month - coalesce(predicted, 0), 2)) AS mse, sqrt(mse) AS rmse
FROM (SELECT *, if(date_block_num = 33, 'valid', 'train') AS split,
             unnest(['last_month', 'last_year']) AS baseline,
             unnest([item_cnt_month_lag_1, item_cnt_month_lag_12]) AS predicted
      FROM ({TARGET_LAGS}) WHERE date_block_num BETWEEN 12 AND 33)
GROUP BY baseline, split, ROLLUP (shop_id)"""

SEQUENCE_DATASET = f"""
WITH steps AS (
    SELECT *, unnest([strftime(DATE '2013-01-01' + to_months(k), '%Y-%m') FOR k IN range(34)])
              AS sale_month
    FROM ({MERGED_SCORING_KEYS})
), counts AS (
    SELECT sale_month, shop_id, item_id, least(greatest(sum(item_cnt_day), 0), 20) AS units
    FROM ({DATED_SALES}) GROUP BY ALL
), sequences AS (
    SELECT id, list([coalesce(units, 0), coalesce(scaled_price, 0)] ORDER BY sale_month) AS series
    FROM steps LEFT JOIN counts USING (sale_month, shop_id, item_id)
    LEFT JOIN ({MONTHLY_SCALED_PRICES}) USING (sale_month, shop_id, item_id) GROUP BY id
)
SELECT id, if(row_number() OVER (ORDER BY id DESC) <= (15 * count(*) OVER () + 99) // 100,
              'valid', 'train') AS split,
       series[1:33] AS train_window, series[34][1] AS label, series[2:34] AS score_window
FROM sequences"""
