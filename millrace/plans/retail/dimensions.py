"""City, type and subtype dimensions, parsed from shop and category names."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import strip_whitespace
from millrace.operators.joins import broadcast_if_small
from millrace.operators.ranking import label_encode
from millrace.plans.retail.rules import CATEGORY, CITY, ITEM, SHOP, TWO_WORD_CITIES
from millrace.sources.tables import read_table


class Catalog(NamedTuple):
    """The shop and item dimension tables, with their label-encoded attributes."""

    shops: DataFrame
    items: DataFrame

    def describe(self, df: DataFrame) -> DataFrame:
        """Left join the shop and item codes onto `df`; ids not in the catalog get nulls."""
        return df.join(self.shops, SHOP, "left").join(self.items, ITEM, "left")


def extract_city(
    shop_name: Column, two_word_cities: Sequence[str] = TWO_WORD_CITIES
) -> Column:
    """Extract the first word of a shop name, without the ``!`` that marks a duplicate shop."""
    for city in two_word_cities:
        shop_name = F.regexp_replace(
            shop_name, rf"\A{re.escape(city)}", city.replace(" ", "")
        )
    return F.regexp_replace(F.substring_index(shop_name, " ", 1), r"\A!", "")


def read_shop_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each shop with its `city`, which is null if the shop has no name."""
    shops = read_table(spark, data_dir, "shops")
    return shops.select(SHOP, extract_city(F.col("shop_name")).alias("city"))


def shop_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's city, label-encoded in sorted order."""
    return label_encode(read_shop_cities(spark, data_dir), {CITY: "city"})


def category_type_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's type and subtype, label-encoded in sorted order.

    Names have the format ``Type - Subtype``. A name without a hyphen is used for both.
    """
    name_parts = F.split("item_category_name", "-")
    categories = read_table(spark, data_dir, "item_categories").select(
        CATEGORY,
        strip_whitespace(name_parts[0]).alias("type_name"),
        strip_whitespace(F.coalesce(F.get(name_parts, 1), name_parts[0])).alias(
            "subtype_name"
        ),
    )
    return label_encode(
        categories, {"type_code": "type_name", "subtype_code": "subtype_name"}
    )


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Build the catalog from the shop, item and category tables."""
    categories = broadcast_if_small(category_type_codes(spark, data_dir))
    items = read_table(spark, data_dir, "catalog_items").join(
        categories, CATEGORY, "left"
    )
    return Catalog(
        shops=broadcast_if_small(shop_city_codes(spark, data_dir).select(SHOP, CITY)),
        items=items.select(ITEM, CATEGORY, "type_code", "subtype_code"),
    )
