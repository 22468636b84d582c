"""Offer affinity, usage and eligibility derived from member purchase history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, lit, min_by, struct, when

from tillwise import codes
from tillwise.categories.metrics import CODE_KEY, CYCLE_WEIGHT, SEASON_WEIGHT
from tillwise.codes import PURCHASE_DATE_COL, MEMBER_COL, OFFER_COL, RECEIPT_COL
from tillwise.functions.lines import has_code, has_discount, explode_level_codes
from tillwise.functions.numbers import (
    first_match,
    flag,
    zero_if_null,
    safe_divide,
    sum_or_zero,
)
from tillwise.offers.catalogue import (
    PRODUCT_LISTS,
    explode_offer_articles,
    explode_offer_products,
)
from tillwise.operators.fanout import group_by_high_cardinality, repartition_for_fanout
from tillwise.operators.rows import left_join_all

# Departments in which two offers in the same category would compete for the same purchase.
SUBSTITUTABLE_DEPARTMENTS = ("SUNDRIES", "GENERAL MERCHANDISE")


def count_product_trips(purchases: DataFrame, current_items: DataFrame) -> DataFrame:
    """Count distinct receipt-article pairs and find the `last_purchase` date per member, level and code.

    Articles are mapped to the current hierarchy, not that of the scanned barcode, so reclassified articles
    keep their history. Categories are rolled up from articles, so lines are only counted once.
    """
    per_receipt = group_by_high_cardinality(
        purchases, MEMBER_COL, "article_nbr", RECEIPT_COL
    ).agg(F.max(PURCHASE_DATE_COL).alias(PURCHASE_DATE_COL))
    per_article = group_by_high_cardinality(per_receipt, MEMBER_COL, "article_nbr").agg(
        count(RECEIPT_COL).alias("trips"),
        F.max(PURCHASE_DATE_COL).alias("last_purchase"),
    )
    with_hierarchy = per_article.join(
        current_items.select("article_nbr", "ah4_cd", "ah5_cd"), "article_nbr", "left"
    )
    per_level = (
        repartition_for_fanout(with_hierarchy, MEMBER_COL)
        .select(
            MEMBER_COL, "trips", "last_purchase", explode_level_codes(PRODUCT_LISTS)
        )
        .where(has_code())
    )
    return per_level.groupBy(MEMBER_COL, *CODE_KEY).agg(
        F.sum("trips").alias("trips"), F.max("last_purchase").alias("last_purchase")
    )


def offer_targets(offers: DataFrame) -> DataFrame:
    """Return each offer's target product codes and the `quantity` required to redeem it."""
    is_article = col("cpn_type") == "article"
    threshold = col("cpn_qty_threshold")
    matching_type = when(col("level") == "ARTICLE", "article").otherwise("category")
    targets = explode_offer_products(offers, "cpn_type", "cpn_qty_threshold").where(
        col("cpn_type") == matching_type
    )
    return targets.select(
        OFFER_COL,
        *CODE_KEY,
        when(is_article & (threshold > 0), threshold).otherwise(1).alias("quantity"),
    )


def with_season_weight(targets: DataFrame, indices: Sequence[DataFrame]) -> DataFrame:
    """Weight each target by its seasonality in the campaign month and its purchase cycle."""
    blend = SEASON_WEIGHT * col("scaled_seasonality") + CYCLE_WEIGHT * col(
        "scaled_cycle"
    )
    weight = coalesce(blend, lit(1.0))
    return left_join_all(targets, indices, CODE_KEY).select(
        *targets.columns, weight.alias("weight")
    )


def compute_offer_affinity(trips: DataFrame, targets: DataFrame) -> DataFrame:
    """Estimate how many times each member could have redeemed each offer, adding `adjusted_trips` for weighted targets."""
    trip_metrics = {"trips": col("trips")}
    if "weight" in targets.columns:
        trip_metrics["adjusted_trips"] = col("trips") * col("weight")
    affinity = group_by_high_cardinality(
        trips.join(targets, CODE_KEY), MEMBER_COL, OFFER_COL, "quantity"
    ).agg(
        *(
            (F.sum(metric) / col("quantity")).alias(name)
            for name, metric in trip_metrics.items()
        ),
        F.max("last_purchase").alias("last_purchase"),
    )
    return affinity.drop("quantity")


def compute_offer_usage(purchases: DataFrame, offers: DataFrame) -> DataFrame:
    """Per member and article offer, count receipts containing its articles and those with a coupon discount on one."""
    articles = explode_offer_articles(offers.where(col("cpn_type") == "article"))
    redeemed = flag(
        has_discount(
            codes.PAPER_DISCOUNT, codes.DIGITAL_DISCOUNT, codes.ECOMMERCE_DISCOUNT
        )
    )
    offer_purchases = purchases.join(articles, "article_nbr")
    receipts = group_by_high_cardinality(
        offer_purchases, MEMBER_COL, OFFER_COL, RECEIPT_COL
    ).agg(F.max(redeemed).alias("used"))
    usage = group_by_high_cardinality(receipts, MEMBER_COL, OFFER_COL).agg(
        count("*").alias("purchases"), F.sum("used").alias("redemptions")
    )
    return usage.withColumn("coupon_share", safe_divide("redemptions", "purchases"))


def find_primary_categories(
    offers: DataFrame,
    current_items: DataFrame,
    article_sales: DataFrame,
    departments: Sequence[str] = SUBSTITUTABLE_DEPARTMENTS,
) -> DataFrame:
    """Return each article offer's top-selling category, based on its articles in the given departments."""
    department_items = current_items.where(
        (col("ah5_cd") != "") & col("mch3_desc").isin(*departments)
    )
    articles = explode_offer_articles(offers.where(col("cpn_type") == "article")).join(
        department_items, "article_nbr"
    )
    with_sales = articles.join(article_sales, "article_nbr", "left")
    category_sales = with_sales.groupBy(OFFER_COL, "ah5_cd").agg(
        sum_or_zero("sales").alias("sales")
    )
    return category_sales.groupBy(OFFER_COL).agg(
        min_by("ah5_cd", struct(-col("sales"), "ah5_cd")).alias("home_category")
    )


def compute_offer_eligibility(
    offers: DataFrame,
    primary_categories: DataFrame,
    affinity: DataFrame,
    heroes: Sequence[str] = (),
    excluded: Sequence[str] = (),
    forced_in: Sequence[str] = (),
) -> DataFrame:
    """Flag each offer's hero and backfill eligibility, with a `reason` for the backfill decision.

    Only the highest-demand offer in each primary category is eligible for backfill, so that a mailing is not
    padded with competing offers (e.g. two shampoos). The others reference it as their `substitute`.
    """
    demand = affinity.groupBy(OFFER_COL).agg(
        F.round(F.sum("adjusted_trips"), 6).alias("demand")
    )
    is_excluded = col(OFFER_COL).isin(list(excluded)) & ~col(OFFER_COL).isin(
        list(forced_in)
    )
    category_window = Window.partitionBy("home_category").orderBy(
        is_excluded, zero_if_null("demand").desc(), OFFER_COL
    )
    with_top_offer = primary_categories.join(demand, OFFER_COL, "left").withColumn(
        "winner", first(OFFER_COL).over(category_window)
    )
    reason = first_match(
        (col(OFFER_COL).isin(list(forced_in)), "forced_in"),
        (is_excluded, "excluded"),
        (col("winner") != col(OFFER_COL), "substituted"),
        otherwise="eligible",
    )
    return (
        offers.join(with_top_offer, OFFER_COL, "left")
        .withColumn("reason", reason)
        .select(
            OFFER_COL,
            flag(
                (col("cpn_type") == "basket") | col(OFFER_COL).isin(list(heroes))
            ).alias("hero_eligible"),
            flag(col("reason").isin("forced_in", "eligible")).alias(
                "backfill_eligible"
            ),
            "home_category",
            when(col("reason") == "substituted", col("winner")).alias("substitute"),
            "reason",
        )
    )
