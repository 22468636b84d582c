"""Estimates of the incremental trips and spend from mailing a member."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, call_function, coalesce, col, greatest, lit, when

from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, YEAR_WEEKS
from tillwise.functions.members import trip_decile
from tillwise.functions.numbers import flag, zero_if_null, safe_divide

MAILING_WEEKS = 3


def average_basket() -> Column:
    """Return the average store spend per trip over the last 52 weeks, or 0 if there were no trips."""
    return zero_if_null(safe_divide("store_spend_52w", "trips_52w"))


def annualized(count: Column, tenure: Column) -> Column:
    """Annualize the count for members in their first year, rounding up."""
    days = greatest(tenure, lit(1))
    return when(
        tenure.between(0, 365), call_function("div", count * 365 + days - 1, days)
    ).otherwise(count)


def trip_headroom(yearly_trips: Column) -> Column:
    """Return 1 minus the member's expected baseline trips during the mailing period."""
    return 1 - MAILING_WEEKS * yearly_trips / YEAR_WEEKS


def compute_shop_rate_ratios(
    placements: DataFrame, members: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute the ratio of shop rates for mailed versus unmailed placements in each trip decile."""
    shopped = flag(col("outcome") > 0)
    is_mailed = col("mailed") == 1
    joined_df = placements.join(members, MEMBER_COL).join(
        outcomes, [CAMPAIGN_COL, MEMBER_COL], "left"
    )
    return joined_df.groupBy(trip_decile().alias("decile")).agg(
        safe_divide(
            avg(when(is_mailed, shopped)), avg(when(~is_mailed, shopped))
        ).alias("shop_rate_ratio")
    )


def estimate_incremental_value(members: DataFrame, ratios: DataFrame) -> DataFrame:
    """Estimate incremental trips and spend per member. Requires decile, probability, tenure and 52-week trips and spend."""
    yearly_trips = annualized(col("trips_52w"), col("tenure"))
    incremental_trips = greatest(trip_headroom(yearly_trips), lit(0.0))
    return members.join(ratios, "decile", "left").select(
        MEMBER_COL,
        "decile",
        yearly_trips.alias("yearly_trips"),
        incremental_trips.alias("extra_trips"),
        (incremental_trips * col("probability") * average_basket()).alias(
            "extra_spend"
        ),
        (average_basket() * coalesce("shop_rate_ratio", lit(1.0))).alias(
            "scaled_spend"
        ),
    )
