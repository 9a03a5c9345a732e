"""What the sales jobs return, stated independently as DuckDB SQL over the input tables.

These statements work on the dense rows, with self-joins and windows, where the jobs do not. The
tests compare the two.
"""

_LAGS = (1, 2, 3, 6, 12)
_PANEL_KEY = "date_block_num, shop_id, item_id, id"
_MERGED_SHOP = (
    "CASE shop_id WHEN 0 THEN 57 WHEN 1 THEN 58 WHEN 10 THEN 11 ELSE shop_id END"
)
_WITHIN_LIMITS = """coalesce(isfinite(item_price) AND isfinite(item_cnt_day)
    AND item_price < 100000 AND item_cnt_day < 1200, false)"""
_GROUPINGS = {
    "all": [],
    "item": ["item_id"],
    "shop": ["shop_id"],
    "cat": ["item_category_id"],
    "shop_cat": ["shop_id", "item_category_id"],
    "shop_type": ["shop_id", "type_code"],
    "shop_subtype": ["shop_id", "subtype_code"],
    "city": ["city_code"],
    "item_city": ["item_id", "city_code"],
    "type": ["type_code"],
    "subtype": ["subtype_code"],
}


def _relative_delta_sql(value: str, base: str) -> str:
    ratio = f"({value} - {base}) / nullif({base}, 0)"
    return f"CASE WHEN abs({ratio}) < 1e-9 THEN 0 ELSE {ratio} END"


def _label_encode_sql(label: str) -> str:
    rank = f"dense_rank() OVER (ORDER BY {label} NULLS LAST)"
    return f"(CASE WHEN {label} IS NOT NULL THEN {rank} - 1 END)::INT"


def _lag_join_sql(rows: str, lags: range | tuple, columns: str) -> str:
    """Join `rows`, as ``p``, to the same pair's row k months earlier, as ``lag<k>``."""
    joins = " ".join(
        f"""LEFT JOIN p AS lag{k} ON lag{k}.shop_id = p.shop_id AND lag{k}.item_id = p.item_id
            AND lag{k}.date_block_num = p.date_block_num::BIGINT - {k}"""
        for k in lags
    )
    return f"""WITH p AS MATERIALIZED ({rows})
        SELECT p.date_block_num, p.shop_id, p.item_id, p.id, {columns} FROM p {joins}"""


SALE_DAY = r"""CASE WHEN regexp_full_match(sale_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}')
    AND sale_date NOT LIKE '%0000' THEN try_strptime(sale_date, '%d.%m.%Y')::DATE END"""

MERGED_SCORING_KEYS = f"SELECT id, {_MERGED_SHOP} AS shop_id, item_id FROM scoring_keys"

CLEAN_DAILY_SALES = f"""
SELECT {SALE_DAY} AS sale_day, date_block_num, {_MERGED_SHOP} AS shop_id, item_id,
       CASE WHEN item_price >= 0 THEN item_price ELSE (
           SELECT median(item_price) FROM daily_sales
           WHERE {_WITHIN_LIMITS} AND item_price > 0
             AND shop_id = 32 AND item_id = 2973 AND date_block_num = 4
       ) END AS item_price, item_cnt_day
FROM daily_sales WHERE {_WITHIN_LIMITS}"""

SLICE_MEDIAN_PRICES = f"""
SELECT date_block_num, shop_id, item_id,
       count(*) FILTER (item_price > 0) AS donor_rows,
       count(*) FILTER (item_price < 0) AS negative_rows,
       median(item_price) FILTER (item_price > 0) AS median_price
FROM daily_sales WHERE {_WITHIN_LIMITS} GROUP BY ALL"""

SHOP_CITY_CODES = f"""
SELECT shop_id, city, {_label_encode_sql("city")} AS city_code
FROM (
    SELECT shop_id, regexp_extract(
        regexp_replace(shop_name, '^Старый Квельдим', 'СтарыйКвельдим'), '^!?([^ ]*)', 1) AS city
    FROM shops)"""

_TRIM_PATTERN = r"'^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$'"

CATEGORY_TYPE_CODES = f"""
SELECT *, {_label_encode_sql("type_name")} AS type_code, {_label_encode_sql("subtype_name")} AS subtype_code
FROM (
    SELECT item_category_id,
           regexp_replace(pieces[1], {_TRIM_PATTERN}, '', 'g') AS type_name,
           regexp_replace(coalesce(pieces[2], pieces[1]), {_TRIM_PATTERN}, '', 'g') AS subtype_name
    FROM (SELECT *, string_split(item_category_name, '-') AS pieces FROM item_categories))"""

MONTHLY_TOTALS = f"""
SELECT date_block_num, shop_id, item_id, sum(item_cnt_day) AS units,
       least(greatest(sum(item_cnt_day), 0), 20) AS item_cnt_month, count(*) AS sale_rows
FROM ({CLEAN_DAILY_SALES}) GROUP BY ALL"""

MONTHLY_SALES_GRID = f"""
WITH totals AS (FROM ({MONTHLY_TOTALS}) WHERE date_block_num BETWEEN 0 AND 33)
SELECT date_block_num, shop_id, item_id,
       coalesce(units, 0) AS units, coalesce(item_cnt_month, 0) AS item_cnt_month
FROM (SELECT DISTINCT date_block_num, shop_id FROM totals)
JOIN (SELECT DISTINCT date_block_num, item_id FROM totals) USING (date_block_num)
LEFT JOIN totals USING (date_block_num, shop_id, item_id)"""

_PANEL = f"""
SELECT date_block_num, shop_id, item_id, NULL::BIGINT AS id, item_cnt_month
FROM ({MONTHLY_SALES_GRID})
UNION ALL SELECT 34, shop_id, item_id, id, 0 FROM ({MERGED_SCORING_KEYS})"""

BASE_PANEL = f"""
SELECT {_PANEL_KEY}, item_cnt_month, city_code, item_category_id, type_code, subtype_code,
       date_block_num % 12 AS month,
       day(last_day(make_date(2013, date_block_num % 12 + 1, 1)))::INT AS days
FROM ({_PANEL})
LEFT JOIN ({SHOP_CITY_CODES}) USING (shop_id)
LEFT JOIN catalog_items USING (item_id)
LEFT JOIN ({CATEGORY_TYPE_CODES}) USING (item_category_id)"""

TARGET_LAGS = _lag_join_sql(
    _PANEL,
    _LAGS,
    "p.item_cnt_month, "
    + ", ".join(f"lag{k}.item_cnt_month AS item_cnt_month_lag_{k}" for k in _LAGS),
)


def _not_null_sql(keys: list[str]) -> str:
    return " AND ".join(f"{key} IS NOT NULL" for key in keys) or "true"


GROUP_MONTH_MEANS = f"WITH panel AS MATERIALIZED ({BASE_PANEL}) " + " UNION ALL ".join(
    f"""SELECT '{name}' AS group_name, date_block_num,
               {[*keys, "NULL"][0]}::BIGINT AS key_1, {[*keys, "NULL", "NULL"][1]}::BIGINT AS key_2,
               count(*) AS n_rows, avg(item_cnt_month) AS avg_item_cnt
        FROM panel WHERE id IS NULL AND {_not_null_sql(keys)} GROUP BY ALL"""
    for name, keys in _GROUPINGS.items()
)

_MEANS = ", ".join(
    f"""CASE WHEN {_not_null_sql(keys)} THEN avg(item_cnt_month)
        OVER (PARTITION BY {", ".join(["date_block_num", *keys])}) END AS mean_{name}"""
    for name, keys in _GROUPINGS.items()
)
_MEAN_LAGS = {"date_avg_item_cnt_lag_1": "lag1.mean_all"} | {
    f"date_{name}_avg_item_cnt_lag_{k}": f"lag{k}.mean_{name}"
    for name, keys in _GROUPINGS.items()
    for k in _LAGS
    if keys
}

LAGGED_MEAN_ENCODINGS = _lag_join_sql(
    f"SELECT {_PANEL_KEY}, {_MEANS} FROM ({BASE_PANEL})",
    _LAGS,
    ", ".join(f"{value} AS {name}" for name, value in _MEAN_LAGS.items()),
)

ITEM_PRICE_LEVELS = f"""
WITH sales AS ({CLEAN_DAILY_SALES})
SELECT date_block_num, item_id, month_price, overall_price,
       {_relative_delta_sql("month_price", "overall_price")} AS price_delta
FROM (SELECT date_block_num, item_id, avg(item_price) AS month_price FROM sales GROUP BY ALL)
JOIN (SELECT item_id, avg(item_price) AS overall_price FROM sales GROUP BY ALL) USING (item_id)"""

SHOP_REVENUE_LEVELS = f"""
WITH monthly AS (
    SELECT date_block_num, shop_id, coalesce(sum(item_price * item_cnt_day), 0) AS revenue
    FROM ({CLEAN_DAILY_SALES}) GROUP BY ALL)
SELECT date_block_num, shop_id, revenue, mean_revenue,
       {_relative_delta_sql("revenue", "mean_revenue")} AS revenue_delta
FROM monthly
JOIN (SELECT shop_id, avg(revenue) AS mean_revenue FROM monthly GROUP BY ALL) USING (shop_id)"""

_PRICE_DELTAS = ", ".join(f"lag{k}.price_delta" for k in range(1, 7))

PRICE_TREND = _lag_join_sql(
    f"FROM ({_PANEL}) LEFT JOIN ({ITEM_PRICE_LEVELS}) USING (date_block_num, item_id)",
    range(1, 7),
    f"""coalesce([d FOR d IN [{_PRICE_DELTAS}] IF d IS NULL OR d <> 0][1], 0) AS delta_price_lag,
        coalesce({_PRICE_DELTAS}, 0) AS nearest_delta_price""",
)

REVENUE_TREND = _lag_join_sql(
    f"FROM ({_PANEL}) LEFT JOIN ({SHOP_REVENUE_LEVELS}) USING (date_block_num, shop_id)",
    (1,),
    "lag1.revenue_delta AS delta_revenue_lag_1",
)

SALE_RECENCY = f"""
SELECT {_PANEL_KEY},
       CASE WHEN bool_or(item_cnt_month <> 0) OVER earlier_pair_rows
            THEN date_block_num - lag(date_block_num) OVER pair ELSE -1 END AS item_shop_last_sale,
       CASE WHEN bool_or(item_cnt_month <> 0) OVER earlier_item_rows
             AND date_block_num > lag(date_block_num) OVER item
            THEN date_block_num - lag(date_block_num) OVER item ELSE -1 END AS item_last_sale,
       date_block_num - min(date_block_num) OVER pair AS item_shop_first_sale,
       date_block_num - min(date_block_num) OVER item AS item_first_sale
FROM ({_PANEL})
WINDOW pair AS (PARTITION BY shop_id, item_id ORDER BY date_block_num, id),
       item AS (PARTITION BY item_id ORDER BY date_block_num, id, shop_id),
       earlier_pair_rows AS (pair ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       earlier_item_rows AS (item ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

TRUE_SALE_RECENCY = f"""
WITH p AS MATERIALIZED ({_PANEL}), sold AS (FROM p WHERE item_cnt_month > 0)
SELECT p.date_block_num, p.shop_id, p.item_id, p.id,
       coalesce(p.date_block_num - pair.date_block_num, -1) AS months_since_pair_sale,
       coalesce(p.date_block_num - item.date_block_num, -1) AS months_since_item_sale
FROM p
ASOF LEFT JOIN sold AS pair ON pair.shop_id = p.shop_id AND pair.item_id = p.item_id
    AND pair.date_block_num < p.date_block_num
ASOF LEFT JOIN sold AS item ON item.item_id = p.item_id
    AND item.date_block_num < p.date_block_num"""

_FILLED_LAGS = ", ".join(
    f"coalesce({name}, 0) AS {name}"
    for name in [*(f"item_cnt_month_lag_{k}" for k in _LAGS), *_MEAN_LAGS]
)
_FEATURE_JOINS = " ".join(
    f"""JOIN (SELECT * EXCLUDE (id), [id] AS row_id FROM ({family}))
        USING (date_block_num, shop_id, item_id, row_id)"""
    for family in (
        TARGET_LAGS,
        LAGGED_MEAN_ENCODINGS,
        PRICE_TREND,
        REVENUE_TREND,
        SALE_RECENCY,
    )
)

FEATURE_PANEL = f"""
SELECT {_PANEL_KEY}, base.item_cnt_month, city_code, item_category_id, type_code, subtype_code,
       {_FILLED_LAGS}, delta_price_lag, delta_revenue_lag_1, month, days,
       item_shop_last_sale, item_last_sale, item_shop_first_sale, item_first_sale
FROM (SELECT *, [id] AS row_id FROM ({BASE_PANEL})) AS base {_FEATURE_JOINS}
WHERE date_block_num >= 12"""

PANEL_TYPE_NARROWING = f"""
SELECT column_name, min(v) AS min_value, max(v) AS max_value, count(*) - count(v) AS n_nulls,
       CASE WHEN min(v) < -2147483648 OR max(v) > 2147483647 THEN 'bigint'
            WHEN min(v) < -32768 OR max(v) > 32767 THEN 'int'
            WHEN min(v) < -128 OR max(v) > 127 THEN 'smallint' ELSE 'tinyint' END AS narrow_type
FROM ({FEATURE_PANEL}) UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    {_PANEL_KEY}, city_code, item_category_id, type_code, subtype_code, month, days,
    item_shop_last_sale, item_last_sale, item_shop_first_sale, item_first_sale))
GROUP BY column_name"""

DATED_SALES = f"""
SELECT *, strftime(sale_day, '%Y-%m') AS sale_month
FROM ({CLEAN_DAILY_SALES}) WHERE sale_day IS NOT NULL"""

_PIVOT_COLUMNS = ", ".join(
    f"""least(greatest(sum(if(sale_month = '{year}-{month:02d}', item_cnt_day, 0)), 0), 20)
        AS m_{year}_{month:02d}"""
    for year in (2013, 2014, 2015)
    for month in range(1, 11 if year == 2015 else 13)
)

MONTHLY_SALES_PIVOT = f"""
SELECT shop_id, item_id, {_PIVOT_COLUMNS}
FROM ({DATED_SALES}) WHERE sale_month BETWEEN '2013-01' AND '2015-10' GROUP BY ALL"""

MONTHLY_SCALED_PRICES = f"""
SELECT strftime(sale_day, '%Y-%m') AS sale_month, shop_id, item_id, count(*) AS sale_rows,
       avg((item_price - low) / if(high > low, high - low, 1)) AS scaled_price
FROM (SELECT *, min(item_price) OVER () AS low, max(item_price) OVER () AS high
      FROM ({CLEAN_DAILY_SALES}))
WHERE sale_day IS NOT NULL GROUP BY ALL"""

CALENDAR_SHOP_REVENUE = f"""
SELECT sale_month, shop_id, city, coalesce(sum(item_price * item_cnt_day), 0) AS revenue,
       count(*) AS sale_rows
FROM ({DATED_SALES}) LEFT JOIN ({SHOP_CITY_CODES}) USING (shop_id) GROUP BY ALL"""

PAIR_SALE_STATE = f"""
SELECT shop_id, item_id, (count(*) FILTER (units > 0))::INT AS sold_months,
       min(date_block_num) FILTER (units > 0) AS first_sold,
       max(date_block_num) FILTER (units > 0) AS last_sold,
       coalesce(34 - last_sold, -1) AS months_since_sale
FROM ({MONTHLY_TOTALS}) WHERE date_block_num BETWEEN 0 AND 33 GROUP BY shop_id, item_id"""

RETAIL_INPUT_AUDIT = f"""
SELECT table_name, date_block_num, count(*) AS n_rows,
       count(*) FILTER (table_name = 'daily_sales' AND NOT {_WITHIN_LIMITS}) AS dropped,
       count(*) FILTER (item_price < 0) AS negative_price,
       count(*) FILTER (item_cnt_day < 0) AS return_rows,
       count(*) FILTER (shop_id IN (0, 1, 10)) AS merged_shop,
       count(*) FILTER (shop_id NOT IN (SELECT shop_id FROM shops)) AS unknown_shop,
       count(*) FILTER (item_id NOT IN (SELECT item_id FROM catalog_items)) AS unknown_item,
       count(*) FILTER (item_id IN (
           SELECT item_id FROM catalog_items ANTI JOIN item_categories USING (item_category_id)
       )) AS unknown_category
FROM (SELECT 'daily_sales' AS table_name, * FROM daily_sales
      UNION ALL BY NAME
      SELECT 'scoring_keys' AS table_name, 34 AS date_block_num, * FROM scoring_keys)
GROUP BY table_name, date_block_num"""

_COLUMN_LAGS = ", ".join(
    f"lag{k}.{column} AS {column}_lag_{k}"
    for column, lags in {
        "sale_rows": _LAGS,
        "mean_price": range(1, 7),
        "last_day": [1],
    }.items()
    for k in lags
)

PANEL_COLUMN_LAGS = "SELECT * EXCLUDE (id) FROM ({})".format(
    _lag_join_sql(
        f"""SELECT date_block_num, shop_id, item_id, NULL AS id, count(*) AS sale_rows,
                   avg(item_price) AS mean_price, max(sale_day) AS last_day
            FROM ({CLEAN_DAILY_SALES}) GROUP BY date_block_num, shop_id, item_id""",
        (*range(1, 7), 12),
        f"p.sale_rows, p.mean_price, p.last_day, {_COLUMN_LAGS}",
    )
)

DUPLICATE_SHOP_CANDIDATES = r"""
WITH named AS (
    SELECT shop_id, [lower(w) FOR w IN regexp_extract_all(shop_name, '[\pL\p{Nd}]+')] AS words
    FROM shops WHERE len(words) > 0
), traded AS (
    SELECT shop_id, any_value(words) AS words, count(date_block_num) AS n_rows,
           list_distinct(list(date_block_num)) AS months
    FROM named LEFT JOIN daily_sales USING (shop_id) GROUP BY shop_id)
SELECT a.shop_id, b.shop_id AS merge_into,
       if(a.words = b.words, 'same_words', 'extra_word') AS match_kind,
       a.n_rows AS sale_rows, len(a.months)::INT AS sale_months,
       b.n_rows AS into_rows, len(b.months)::INT AS into_months,
       len(list_intersect(a.months, b.months))::INT AS shared_months
FROM traded AS a JOIN traded AS b ON a.shop_id < b.shop_id
WHERE a.words = b.words OR a.words = array_pop_back(b.words) OR b.words = array_pop_back(a.words)"""

ORDERED_PANEL = f"""
SELECT {_PANEL_KEY}, item_cnt_month,
       row_number() OVER (
           ORDER BY date_block_num, if(date_block_num = 34, id, shop_id), item_id) - 1 AS row_no
FROM ({FEATURE_PANEL})"""
