"""Transaction features: member spend, visit frequency and payment methods."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    lit,
    nullif,
    pmod,
    stddev_samp,
    unix_date,
    when,
)

from tillwise import codes
from tillwise.codes import (
    PURCHASE_DATE_COL,
    MEMBER_COL,
    RECEIPT_COL,
    WEEK_COL,
    YEAR_WEEKS,
)
from tillwise.functions import lines as line
from tillwise.functions.members import is_house_account
from tillwise.functions.numbers import (
    first_match,
    flag,
    as_money,
    zero_if_null,
    safe_divide,
)
from tillwise.operators.panel import Panel, window_column_name
from tillwise.operators.rows import union_all

WEEKLY_MEASURES = (
    "transactions",
    "shopping_days",
    "trips",
    "spend",
    "store_spend",
    "units",
    "units_over_50",
    "fuel_trips",
    "fuel_days",
    "fuel_spend",
    "cross_shop_days",
    "online_trips",
    "online_spend",
)
HIGH_UNIT_PRICE = 50

# Tender types by reporting group; other types are ignored.
TENDER_GROUPS = {
    "cash": ("CASH",),
    "credit": ("CREDIT", "CHARGE"),
    "debit": ("DEBIT",),
    "ebt": ("EBT",),
    "store_card": ("STORECARD",),
    "coupon": codes.COUPON_TENDERS,
}


class DistanceBand(NamedTuple):
    """Yearly spend benchmarks for members whose distance to a store is in `[near, far)`."""

    near: float
    far: float
    lower_quartile: int
    median: int


STRATEGIC_BANDS = (DistanceBand(0, 5, 300, 700), DistanceBand(5, 10, 250, 550))


def build_visits(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per receipt with `trips` and `fuel_trips` flags. Duplicate lines have no effect."""
    receipt_flags = lines.groupBy(
        RECEIPT_COL, PURCHASE_DATE_COL, WEEK_COL, MEMBER_COL, "site_nbr"
    ).agg(
        F.max(flag(line.is_trip_line())).alias("trips"),
        F.max(flag(line.is_fuel())).alias("fuel_trips"),
    )
    return receipt_flags.where(col(MEMBER_COL).isNotNull())


def compute_activity(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute additive shopping measures, with one row per receipt header and one for its aggregated lines.

    Coupon reductions are added back to spend because the store still receives their value.
    """
    amount = col("amount")
    units = col("qty_in_units")
    coupon_value = when(line.used_coupon(), col("reduction_amt"))
    sold_in_store = line.is_in_store() & line.is_sold()
    is_fuel = line.is_fuel()
    is_trip = line.is_trip_line()
    is_online = (
        line.is_merchandise()
        & (col("site_nbr") == codes.ONLINE_SITE)
        & (col("mc_cd") != codes.RESTRICTED_CLASS)
    )
    is_high_priced = col("extended_unit_prc_amt") > HIGH_UNIT_PRICE
    line_measures = lines.groupBy(
        RECEIPT_COL, PURCHASE_DATE_COL, WEEK_COL, MEMBER_COL
    ).agg(
        F.max(flag(is_trip)).alias("trips"),
        F.max(when(is_trip, col(PURCHASE_DATE_COL))).alias("last_trip"),
        as_money(F.sum(coupon_value)).alias("spend"),
        as_money(
            F.sum(
                zero_if_null(when(line.is_store_line(), amount))
                + zero_if_null(coupon_value)
            )
        ).alias("store_spend"),
        F.sum(when(sold_in_store, units)).alias("units"),
        F.sum(when(sold_in_store & is_high_priced, units)).alias("units_over_50"),
        F.max(flag(is_fuel)).alias("fuel_trips"),
        as_money(F.sum(when(is_fuel, amount))).alias("fuel_spend"),
        F.max(flag(is_online)).alias("online_trips"),
        as_money(F.sum(when(is_online, amount))).alias("online_spend"),
        bool_or(sold_in_store).alias("bought_in_store"),
        bool_or(is_fuel & line.is_sold()).alias("bought_fuel"),
    )
    receipt_measures = receipts.select(
        RECEIPT_COL,
        PURCHASE_DATE_COL,
        WEEK_COL,
        MEMBER_COL,
        lit(1).alias("transactions"),
        as_money("tot_sales_amt").alias("spend"),
    )
    return union_all([receipt_measures, line_measures]).where(
        col(MEMBER_COL).isNotNull()
    )


def compute_daily_activity(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_activity` per member and day, adding the day-count measures."""
    day_counts = {
        "shopping_days": F.max("transactions"),
        "fuel_days": F.max("fuel_trips"),
        "cross_shop_days": flag(bool_or("bought_in_store") & bool_or("bought_fuel")),
    }
    measures = (
        day_counts.get(name, F.sum(name)).alias(name) for name in WEEKLY_MEASURES
    )
    return (
        compute_activity(receipts, lines)
        .groupBy(MEMBER_COL, PURCHASE_DATE_COL, WEEK_COL)
        .agg(*measures)
    )


def compute_transaction_sums(
    panel: Panel, receipts: DataFrame, lines: DataFrame, lookback_weeks: Sequence[int]
) -> DataFrame:
    """Sum the visit, spend, unit, fuel and online measures over each lookback window."""
    return panel.roll(
        compute_daily_activity(receipts, lines),
        **dict.fromkeys(WEEKLY_MEASURES, lookback_weeks),
    )


def spend_volatility(
    panel: Panel, lines: DataFrame, period_weeks: int = 4, num_periods: int = 13
) -> DataFrame:
    """Compute the standard deviation of store spend and shopping days over consecutive periods up to each week.

    Rows `period_weeks` apart cover adjacent periods, so they share a partition and a simple sliding window suffices.
    """
    daily_spend = (
        lines.where(line.is_store_line())
        .groupBy(MEMBER_COL, PURCHASE_DATE_COL, WEEK_COL)
        .agg(F.sum("amount").alias("spend"))
    )
    extended_panel = panel.starting_earlier(period_weeks * (num_periods - 1))
    period_sums = extended_panel.roll(
        daily_spend.withColumn("days", lit(1)),
        spend=[period_weeks],
        days=[period_weeks],
    )
    period_offset = pmod(unix_date(WEEK_COL), lit(7 * period_weeks))
    period_window = (
        Window.partitionBy(MEMBER_COL, period_offset)
        .orderBy(WEEK_COL)
        .rowsBetween(1 - num_periods, 0)
    )
    stdev_columns = [
        stddev_samp(col(window_column_name(measure, period_weeks)).cast("double"))
        .over(period_window)
        .alias(f"{measure}_stdev")
        for measure in ("spend", "days")
    ]
    return period_sums.select(MEMBER_COL, WEEK_COL, *stdev_columns).where(
        panel.reaches()
    )


def tender_mix(
    panel: Panel,
    payments: DataFrame,
    groups: Mapping[str, Sequence[str]] = TENDER_GROUPS,
) -> DataFrame:
    """Sum each member's payments over the trailing year by tender group."""
    tender_type = col("tender_type_cd")
    amount = col("sales_pymt_amt")
    group_amounts = payments.withColumns(
        {
            group: when(tender_type.isin(*types), amount)
            for group, types in groups.items()
        }
    )
    return panel.roll(group_amounts, **dict.fromkeys(groups, [YEAR_WEEKS]))


def trend_headroom(
    panel: Panel,
    activity: DataFrame,
    members: DataFrame,
    geography: DataFrame,
    bands: Sequence[DistanceBand] = STRATEGIC_BANDS,
) -> DataFrame:
    """Compute period-over-period spend and trip ratios, dummy account flags and headroom for nearby low spenders.

    Headroom is the additional spend needed to reach the median of the member's distance band.
    A distance of 0 is treated as unknown.
    """
    enriched_panel = panel.with_attributes(members, "mbrshp_nbr").with_attributes(
        geography, "club_distance"
    )
    rolling_sums = enriched_panel.roll(
        activity, spend=[12, 24, 26, 52], trips=[12, 24, 26, 52]
    )

    def compute_trend(measure: str, weeks: int):
        recent_total = col(window_column_name(measure, weeks))
        two_period_total = col(window_column_name(measure, 2 * weeks))
        return safe_divide(recent_total, two_period_total - recent_total).alias(
            f"{measure}_trend_{weeks}w"
        )

    spend = col("spend_52w")
    distance = nullif("club_distance", lit(0))
    headroom = first_match(
        *(
            (
                (distance >= band.near)
                & (distance < band.far)
                & (spend < band.lower_quartile),
                band.median - spend,
            )
            for band in bands
        )
    )
    return rolling_sums.select(
        MEMBER_COL,
        WEEK_COL,
        *(
            compute_trend(measure, weeks)
            for measure in ("spend", "trips")
            for weeks in (12, 26)
        ),
        flag((spend > codes.RESELLER_YEARLY_SPEND) | is_house_account()).alias(
            "is_dummy"
        ),
        flag(headroom.isNotNull()).alias("is_strategic"),
        as_money(zero_if_null(headroom)).alias("headroom"),
    )
