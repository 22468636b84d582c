"""Assign email basket offers based on each member's average spend."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, lit, when

from tillwise.codes import MEMBER_COL, RESTRICTED_CLASS, YEAR_WEEKS
from tillwise.functions.lines import is_merchandise, is_sold
from tillwise.functions.numbers import first_match, zero_if_null, safe_divide
from tillwise.operators.panel import Panel

# Offers keyed by each tier's exclusive upper spend bound. Spend beyond the last tier gets TOP_OFFER.
TIER_OFFERS = {75: "5_off_50", 125: "10_off_100", 175: "15_off_150", 225: "20_off_200"}
TOP_OFFER = "25_off_250"


def spend_tier_offers(audience: Panel, lines: DataFrame, weeks: int) -> DataFrame:
    """Return each member's average spend per `weeks`-week period (`period_spend`) and the matching `offer`.

    Spend is annualized first for members with less than a year of tenure.
    """
    eligible_lines = lines.where(
        is_merchandise() & is_sold() & (col("mc_cd") != RESTRICTED_CLASS)
    )
    observed_days = when(col("tenure") >= 1, least("tenure", lit(365)))
    spend = zero_if_null(
        safe_divide(col("amount_52w") * (weeks * 365), observed_days * YEAR_WEEKS)
    )
    offer = first_match(
        *((spend < upper_bound, name) for upper_bound, name in TIER_OFFERS.items()),
        otherwise=TOP_OFFER
    )
    return audience.roll(eligible_lines, amount=[YEAR_WEEKS]).select(
        MEMBER_COL, spend.alias("period_spend"), offer.alias("offer")
    )
