"""Detection of duplicate shops that are listed under two ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.joins import HotKeys
from millrace.plans.retail.rules import MONTH, SHOP
from millrace.sources.tables import read_table
from millrace.sources.workspace import materialize

_MATCH_COLUMNS = [SHOP, "merge_into", "match_kind"]


def match_shop_names(shops: DataFrame) -> DataFrame:
    """Find pairs of shops whose tokenised names are equal or differ by one extra trailing token.

    Tokens are lowercased runs of letters and digits. A single equi-join finds both kinds of match,
    and join keys shared by many names are salted to avoid skew.
    """
    tokens = F.regexp_extract_all("shop_name", F.lit(r"[\p{L}\p{Nd}]+"), 0)
    tokenised = shops.select(
        SHOP, F.transform(tokens, lambda token: F.lower(token)).alias("words")
    )
    tokenised = tokenised.filter("size(words) > 0")
    variants = tokenised.selectExpr(
        f"{SHOP} AS other",
        """stack(2, 'same_words', words, 'extra_word', slice(words, 1, size(words) - 1))
            AS (match_kind, words)""",
    )
    joined = HotKeys.of(variants, "words", salt_by="other").join(
        variants, tokenised, ["words"], "inner"
    )
    matches = joined.filter(f"match_kind = 'extra_word' OR {SHOP} < other")
    ordered_ids = F.least(SHOP, "other"), F.greatest(SHOP, "other")
    return matches.select(*ordered_ids, "match_kind").toDF(*_MATCH_COLUMNS)


def duplicate_shop_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest shops to merge into the higher id, based on name, with supporting sales statistics.

    True duplicates have few overlapping sales months. The statistics count raw sales rows, before
    any filtering or merging, and do not affect which shops match.
    """
    monthly_counts = (
        read_table(spark, data_dir, "daily_sales").groupBy(SHOP, MONTH).count()
    )
    matches = materialize(match_shop_names(read_table(spark, data_dir, "shops")))
    exploded = matches.selectExpr("*", f"explode(array({SHOP}, merge_into)) AS side")
    match_counts = (
        HotKeys.of(exploded, "side", salt_by=f"{SHOP}, merge_into")
        .join(exploded, monthly_counts.withColumnRenamed(SHOP, "side"), ["side"])
        .groupBy(*_MATCH_COLUMNS, MONTH)
        .agg(
            F.expr(f"sum(count) FILTER (WHERE side = {SHOP}) AS own"),
            F.expr("sum(count) FILTER (WHERE side = merge_into) AS other"),
        )
    )
    return match_counts.groupBy(_MATCH_COLUMNS).agg(
        F.expr("coalesce(sum(own), 0) AS sale_rows"),
        F.expr("int(count(own)) AS sale_months"),
        F.expr("coalesce(sum(other), 0) AS into_rows"),
        F.expr("int(count(other)) AS into_months"),
        F.expr("int(count(own, other)) AS shared_months"),
    )
