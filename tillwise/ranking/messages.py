"""Service messages sent in place of an offer."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillwise.functions.members import fee_tier, has_rewards_tier, is_trial
from tillwise.functions.numbers import first_match

# Annual savings a member must exceed to receive a savings summary, by membership fee.
SAVINGS_THRESHOLD_BY_FEE = {55: 75, 110: 130}
EARLY_DAYS = 90


def renewal_dates(as_of: date, months_ahead: Sequence[int] = (2, 3)) -> list[date]:
    """Return the month-end renewal dates that a mailing planned on `as_of` can still influence."""
    year_months = (
        divmod(as_of.year * 12 + as_of.month - 1 + offset, 12)
        for offset in months_ahead
    )
    return [
        date(year, month + 1, monthrange(year, month + 1)[1])
        for year, month in year_months
    ]


def anniversary_message(expiry_dates: Sequence[date]) -> Column:
    """Select an annual savings message for members due to renew whose savings exceed their fee tier's threshold."""
    savings_threshold = first_match(
        *(
            (fee_tier() == fee, savings)
            for fee, savings in SAVINGS_THRESHOLD_BY_FEE.items()
        )
    )
    is_eligible = (
        col("mbrshp_exp_dt").isin(list(expiry_dates))
        & (col("trips_52w") > 1)
        & (col("tenure") > 0)
        & col("first_category").isNotNull()
        & (col("total_savings_52w") > savings_threshold)
    )
    return first_match(
        (is_eligible & (col("fuel_trips_52w") > 0), "fuel"),
        (is_eligible, "non_fuel"),
        otherwise="other",
    )


def rewards_message() -> Column:
    """Select an upgrade message for new members with repeat trips, otherwise a reminder of their rewards tier."""
    is_new_repeat_shopper = (col("tenure") <= EARLY_DAYS) & (col("trips_52w") >= 2)
    return first_match(
        (is_new_repeat_shopper & has_rewards_tier("Y"), "upgrade_elite"),
        (
            is_new_repeat_shopper
            & has_rewards_tier("N", "D")
            & ~is_trial().eqNullSafe(True),
            "upgrade_plus",
        ),
        (has_rewards_tier("P"), "plus"),
        (has_rewards_tier("E"), "elite"),
        otherwise="other",
    )
