"""Build a clean catalogue from offer sheets and map offers to the articles they cover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    size,
    stack,
    substring_index,
    try_divide,
    upper,
    when,
)

from tillwise.categories.exclusions import filter_to_level
from tillwise.codes import CAMPAIGN_COL, OFFER_COL
from tillwise.functions.lines import explode_level_codes
from tillwise.functions.numbers import first_match
from tillwise.functions.text import (
    parse_comma_separated,
    parse_sheet_amount,
    parse_sheet_date,
)

KEY = [CAMPAIGN_COL, OFFER_COL]
PRODUCT_LISTS = {"ARTICLE": "article_list", "AH5": "ah5_list", "AH4": "ah4_list"}

# Promotion types that can be mailed, and exclusion types that block an article for all members.
MAILABLE_PROMOTIONS = ("Paper Coupon", "Clipless Coupon")
BLOCKING_EXCLUSION_TYPES = ("CONTENT", "PURCHASE_CYCLE", "INVENTORY")


def explode_offer_products(offers: DataFrame, *columns: str) -> DataFrame:
    """Explode the product lists into one row per offer, `level` and `code`."""
    stack_args = [
        arg
        for level, column in PRODUCT_LISTS.items()
        for arg in (lit(level), parse_comma_separated(column))
    ]
    per_level = offers.select(
        *KEY,
        *columns,
        stack(lit(len(PRODUCT_LISTS)), *stack_args).alias("level", "code")
    )
    return per_level.withColumn("code", explode("code"))


def explode_offer_articles(offers: DataFrame) -> DataFrame:
    return offers.select(
        *KEY, explode(parse_comma_separated("article_list")).alias("article_nbr")
    )


def find_excluded_articles(offers: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the articles that disqualify an article offer, each with its exclusion rule."""
    blocking_rules = filter_to_level(exclusions, "ARTICLE", "article_nbr").where(
        upper("exclusion_type").isin(*BLOCKING_EXCLUSION_TYPES)
    )
    articles = explode_offer_articles(offers.where(col("cpn_type") == "article"))
    return articles.join(blocking_rules, "article_nbr").select(
        *KEY, "article_nbr", "rule_id", "exclusion_type"
    )


def build_catalogue(
    offers: DataFrame, excluded_articles: DataFrame, forced_in: Sequence[str] = ()
) -> DataFrame:
    """Parse offer text fields and add a `status`: `kept`, or the reason an article offer was rejected.

    Offers in `forced_in` bypass the excluded-article check.
    """
    is_mailable = (col("eligible") == 1) & col("promo_type").isin(*MAILABLE_PROMOTIONS)
    status = first_match(
        (col("cpn_type") != "article", "kept"),
        (~coalesce(is_mailable, lit(False)), "ineligible"),
        (size(parse_comma_separated("article_list")) == 0, "no_articles"),
        (col("_banned") & ~col(OFFER_COL).isin(list(forced_in)), "excluded"),
        otherwise="kept",
    )
    dollar_off = parse_sheet_amount("cpn_dollar_off")
    min_price = parse_sheet_amount(substring_index("price_range", "-", 1))
    flagged_offers = offers.join(
        excluded_articles.select(*KEY, lit(True).alias("_banned")).distinct(),
        KEY,
        "left",
    )
    return flagged_offers.withColumns(
        {
            "status": status,
            "dollar_off": dollar_off,
            "start_date": parse_sheet_date("cpn_start"),
            "end_date": parse_sheet_date("cpn_end"),
            "discount_depth": try_divide(dollar_off, min_price).cast("decimal(11,2)"),
        }
    ).drop("_banned")


def compute_article_coverage(offers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Return every article each offer covers, with its current category and most specific matching level (`via`)."""
    products = explode_offer_products(offers)
    article_hierarchy = current_items.select(
        "article_nbr", explode_level_codes(["AH4", "AH5"])
    )
    articles = products.join(article_hierarchy, ["level", "code"], "left").withColumn(
        "article_nbr",
        when(col("level") == "ARTICLE", col("code")).otherwise(col("article_nbr")),
    )
    specificity = array_position(lit(list(PRODUCT_LISTS)), col("level"))
    coverage = (
        articles.dropna(subset="article_nbr")
        .groupBy(*KEY, "article_nbr")
        .agg(min_by("level", specificity).alias("via"))
    )
    return coverage.join(
        current_items.select("article_nbr", "ah5_cd"), "article_nbr", "left"
    )
