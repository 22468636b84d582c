"""Forecast a campaign's cost by backtesting its offers against members' historical purchases."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillwise.codes import MEMBER_COL, OFFER_COL, RECEIPT_COL
from tillwise.functions.numbers import decimal_literal, first_match, flag, sum_or_zero
from tillwise.functions.text import parse_sheet_amount, parse_sheet_date
from tillwise.functions.weeks import in_date_range
from tillwise.loading.conform import FIRST_LINE_DAY

# Fraction of members with a qualifying purchase who redeem the offer, by offer type.
REDEMPTION_RATES = {"article": 0.37, "category": 0.25, "basket": 0.33}


def in_replay_window(
    offers: DataFrame,
    start: date | str | None,
    end: date | str | None,
    days_back: int,
    as_of: date,
) -> Column:
    """Return a filter for purchases from `start` to `end`, shifted back by `days_back` days.

    `start` and `end` default to the bounds of the offers' validity period.
    """
    offer_dates = offers.agg(
        F.min(parse_sheet_date("cpn_start")), F.max(parse_sheet_date("cpn_end"))
    ).first()
    bounds = [
        override or default for override, default in zip((start, end), offer_dates)
    ]
    if None in bounds:
        return lit(False)
    window_start, window_end = (
        date.fromisoformat(str(day)) - timedelta(days=days_back) for day in bounds
    )
    return in_date_range(max(window_start, FIRST_LINE_DAY), min(window_end, as_of))


def backtest_offers(
    member_offers: DataFrame,
    offers: DataFrame,
    coverage: DataFrame,
    purchases: DataFrame,
) -> DataFrame:
    """Flag a member-offer pair as `qualified` if covered spend on a single receipt meets the offer's threshold.

    Lines are aggregated per receipt and offer before the join to `member_offers`, which avoids duplicating a pair
    for every article that the offer covers.
    """
    offer_terms = member_offers.join(
        offers.select(OFFER_COL, "cpn_type", "cpn_dollar_threshold"), OFFER_COL
    )
    is_basket = col("cpn_type") == "basket"

    def get_max_receipt_amount(lines: DataFrame, *keys: str) -> DataFrame:
        receipts = lines.groupBy(*keys, RECEIPT_COL).agg(
            sum_or_zero("amount").alias("amount")
        )
        return receipts.groupBy(*keys).agg(F.max("amount").alias("amount"))

    covered_lines = purchases.join(
        coverage.select(OFFER_COL, "article_nbr"), "article_nbr"
    )
    basket_amounts = offer_terms.where(is_basket).join(
        get_max_receipt_amount(purchases, MEMBER_COL), MEMBER_COL
    )
    amounts = basket_amounts.unionByName(
        offer_terms.where(~is_basket).join(
            get_max_receipt_amount(covered_lines, MEMBER_COL, OFFER_COL),
            [MEMBER_COL, OFFER_COL],
        )
    )
    qualifying_amounts = amounts.where(
        coalesce(col("amount") >= col("cpn_dollar_threshold"), lit(True))
    )
    qualified_pairs = qualifying_amounts.select(
        MEMBER_COL, OFFER_COL, lit(True).alias("qualified")
    ).distinct()
    flagged = offer_terms.join(qualified_pairs, [MEMBER_COL, OFFER_COL], "left")
    return flagged.select(
        *member_offers.columns, "cpn_type", flag(col("qualified")).alias("qualified")
    )


def expected_redemptions(rates: Mapping[str, float]) -> Column:
    """Return `qualified` multiplied by the offer type's redemption rate, or null if the type has no rate."""
    return col("qualified") * first_match(
        *(
            (col("cpn_type") == offer_type, decimal_literal(rate))
            for offer_type, rate in rates.items()
        )
    )


def forecast_by_offer(
    backtest: DataFrame, offers: DataFrame, rates: Mapping[str, float]
) -> DataFrame:
    """Forecast `impressions`, `qualified` members, `redemptions` and `budget` per offer, including unmailed offers."""
    counts = backtest.groupBy(OFFER_COL).agg(
        count("*").alias("impressions"), F.sum("qualified").alias("qualified")
    )
    return (
        offers.join(counts, OFFER_COL, "left")
        .fillna(0, ["impressions", "qualified"])
        .select(
            OFFER_COL,
            "cpn_type",
            "impressions",
            "qualified",
            expected_redemptions(rates).cast("decimal(18,2)").alias("redemptions"),
            (expected_redemptions(rates) * parse_sheet_amount("cpn_dollar_off"))
            .cast("decimal(22,4)")
            .alias("budget"),
        )
    )


def forecast_by(backtest: DataFrame, key: str, rates: Mapping[str, float]) -> DataFrame:
    return backtest.groupBy(key).agg(
        count("*").alias("impressions"),
        sum_or_zero(expected_redemptions(rates)).alias("redemptions"),
    )
