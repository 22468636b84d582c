"""Audits of mailed content and audience composition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from tillwise.campaigns.print_order import NON_AUTO_RENEW_CODES
from tillwise.campaigns.segments import Segment, condition
from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, OFFER_COL
from tillwise.functions.members import has_rewards_tier, is_staff, is_trial
from tillwise.functions.numbers import flag
from tillwise.operators.rows import melt
from tillwise.operators.statistics import summarize

AUTO_RENEW_CODES = ("P", "A", "C", "D")
SAME_DAY_ZIP_CODES = ("00001", "00009", "00017")


def count_offer_impressions(assignments: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute impressions, mailed members, mean slot and backfill share per offer, including unassigned offers."""
    is_mailed = col("mail_flag") == 1
    metrics = assignments.groupBy(CAMPAIGN_COL, OFFER_COL).agg(
        count_if(is_mailed).alias("impressions"),
        count_distinct(when(is_mailed, col(MEMBER_COL))).alias("mailed_members"),
        avg(when(is_mailed, col("slot_nbr"))).alias("mean_slot"),
        avg(flag(col("is_backfill") == 1)).alias("backfill_share"),
    )
    all_offers = offers.select(CAMPAIGN_COL, OFFER_COL, "cpn_type").join(
        metrics, [CAMPAIGN_COL, OFFER_COL], "left"
    )
    return all_offers.fillna(0, ["impressions", "mailed_members"])


def build_member_predicates() -> dict[str, Column]:
    """Return named predicates for member segments and service message eligibility."""
    buys_fuel = col("fuel_trips_52w") > 0
    site_has_fuel = col("site_has_fuel") == 1
    has_account = col("has_account") == 1
    would_gain_from_rewards = col("store_spend_52w").between(1500, 3500) | col(
        "store_spend_12w"
    ).between(400, 900)
    return {
        "staff": is_staff(),
        "trial": is_trial(),
        "active": col("mbrshp_stat_cd") == "AM",
        "fuel_buyer": buys_fuel,
        "fuel_site": site_has_fuel,
        "fuel_either": buys_fuel | site_has_fuel,
        "auto_renewal": col("auto_rnwl_ind").isin(*AUTO_RENEW_CODES),
        "has_account": has_account,
        "renewal_message": col("auto_rnwl_ind").isin(*NON_AUTO_RENEW_CODES)
        & (col("days_to_expiry") > 90),
        "rewards_message": has_rewards_tier("N", "P") & would_gain_from_rewards,
        "same_day_message": has_account & col("home_zip_cd").isin(*SAME_DAY_ZIP_CODES),
    }


def compute_composition(
    placements: DataFrame, keys: Sequence[str], predicates: Mapping[str, Segment]
) -> DataFrame:
    """Compute the share of each group's placements that match each predicate."""
    shares = (
        avg(flag(condition(predicate))).alias(name)
        for name, predicate in predicates.items()
    )
    return placements.groupBy(*keys).agg(count("*").alias("placements"), *shares)


def explode_breakdowns(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode each member into three rows labelled by `breakdown` and `bucket`: overall, fee tier and tenure."""
    buckets = {
        "all": lit("all"),
        "tier": col("fee_tier").cast("string"),
        "tenure": col("tenure_group"),
    }
    return melt(members, columns, buckets, "breakdown", "bucket").fillna(
        "unknown", "bucket"
    )


def summarize_savings(member_savings: DataFrame) -> DataFrame:
    """Summarise annual savings and the most common top category overall, by fee tier and by tenure."""
    exploded = explode_breakdowns(
        member_savings, ["total_savings_52w", "first_category"]
    )
    group_cols = ["breakdown", "bucket"]
    category_counts = (
        exploded.dropna(subset="first_category")
        .groupBy(*group_cols, "first_category")
        .count()
    )
    top_categories = category_counts.groupBy(*group_cols).agg(
        min_by("first_category", struct(-col("count"), "first_category")).alias(
            "top_category"
        )
    )
    return (
        summarize(exploded, ["total_savings_52w"], group_cols, median=0.5)
        .join(top_categories, group_cols, "left")
        .select(
            *group_cols,
            col("row_count").alias("member_count"),
            col("minimum").alias("min_savings"),
            col("mean").alias("mean_savings"),
            col("median").alias("median_savings"),
            col("maximum").alias("max_savings"),
            "top_category",
        )
    )
