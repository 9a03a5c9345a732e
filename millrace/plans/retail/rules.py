"""Column names, calendar constants and business rules shared by all sales jobs."""

MONTH = "date_block_num"
SHOP = "shop_id"
ITEM = "item_id"
CITY = "city_code"
CATEGORY = "item_category_id"
TARGET = "item_cnt_month"
PAIR_KEY = (SHOP, ITEM)
PANEL_KEY = (MONTH, SHOP, ITEM, "id")

# Months are indexed from January 2013. Months 0 to 33 are history; month 34 is the forecast month.
FIRST_YEAR = 2013
FORECAST_MONTH = 34
LAST_MONTH = FORECAST_MONTH - 1

# Days per month from January to December, ignoring leap years.
MONTH_LENGTHS = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)

# Feature lags in months. Models only use months whose longest lag falls within the calendar.
LAGS = (1, 2, 3, 6, 12)
PRICE_LAGS = (1, 2, 3, 4, 5, 6)
FIRST_MODEL_MONTH = max(LAGS)

# Catalog hierarchy levels above the item, mapped to their columns.
CATEGORY_LEVELS = {"cat": CATEGORY, "type": "type_code", "subtype": "subtype_code"}

# Grouping keys for the monthly mean counts.
GROUPINGS = {
    "all": (),
    "item": (ITEM,),
    "shop": (SHOP,),
    "cat": (CATEGORY,),
    "shop_cat": (SHOP, CATEGORY),
    "shop_type": (SHOP, "type_code"),
    "shop_subtype": (SHOP, "subtype_code"),
    "city": (CITY,),
    "item_city": (ITEM, CITY),
    "type": ("type_code",),
    "subtype": ("subtype_code",),
}

# A daily row at or above either limit is an outlier.
PRICE_LIMIT = 100_000
COUNT_LIMIT = 1_200

# Monthly counts and forecasts are clipped to this range.
TARGET_RANGE = (0.0, 20.0)

# Maps each duplicate shop id to the canonical id it is merged into.
SHOP_MERGE_MAP = {0: 57, 1: 58, 10: 11}

# Selects the sales whose median price is used to impute all negative prices.
PRICE_DONOR_FILTER = {SHOP: 32, ITEM: 2973, MONTH: 4}

# City names containing a space, which would otherwise be parsed as the end of the name.
TWO_WORD_CITIES = ("Старый Квельдим",)
