"""Feature families, each bound to its input tables.

A family accepts any panel: the full panel for the cube, or a single week for a campaign or an audit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.codes import LOOKBACK_WEEKS
from tillwise.features import coupons, habits, membership, transactions
from tillwise.loading.sites import find_fuel_start_weeks
from tillwise.operators.panel import Panel
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


def weekly_transactions(tables: Tables, panel: Panel) -> DataFrame:
    return transactions.compute_transaction_sums(
        panel, tables.receipts, tables.lines, [1]
    )


def rolling_transactions(tables: Tables, panel: Panel) -> DataFrame:
    return transactions.compute_transaction_sums(
        panel, tables.receipts, tables.lines, LOOKBACK_WEEKS
    )


def spend_volatility(tables: Tables, panel: Panel) -> DataFrame:
    return transactions.spend_volatility(panel, tables.lines)


def tender_mix(tables: Tables, panel: Panel) -> DataFrame:
    return transactions.tender_mix(panel, tables.payments)


def trend_headroom(tables: Tables, panel: Panel, **options) -> DataFrame:
    activity = transactions.compute_activity(tables.receipts, tables.lines)
    return transactions.trend_headroom(
        panel, activity, tables.members, tables.geography, **options
    )


def keyword_affinity(tables: Tables, panel: Panel) -> DataFrame:
    return habits.keyword_affinity(panel, tables.lines_with_repeats, tables.items)


def basket_rhythm(tables: Tables, panel: Panel) -> DataFrame:
    return habits.basket_rhythm(panel, tables.lines)


def most_shopped(tables: Tables, panel: Panel) -> DataFrame:
    return habits.most_shopped(panel, tables.lines)


def preferred_site(tables: Tables, panel: Panel) -> DataFrame:
    fuel_sites = materialize(find_fuel_start_weeks(tables.lines))
    return habits.preferred_site(
        panel, tables.lines_with_repeats, tables.members, fuel_sites
    )


def coupon_redemptions(tables: Tables, panel: Panel) -> DataFrame:
    return coupons.coupon_redemptions(panel, tables.lines, tables.payments)


def digital_engagement(tables: Tables, panel: Panel) -> DataFrame:
    return coupons.digital_engagement(
        panel, tables.clips, tables.emails, tables.lines_with_repeats, tables.payments
    )


def total_savings(tables: Tables, panel: Panel, **options) -> DataFrame:
    events = coupons.savings_events(
        tables.lines, tables.payments, tables.awards, tables.history, **options
    )
    return panel.roll(events, total_savings=coupons.SPANS)


def coupon_channel(tables: Tables, panel: Panel) -> DataFrame:
    return coupons.coupon_channel(panel, tables.lines_with_repeats)


def status_as_of(tables: Tables, panel: Panel) -> DataFrame:
    return membership.status_as_of(panel, tables.members, tables.history)


type Family = Callable[[Tables, Panel], DataFrame]

WEEKLY_FAMILIES: tuple[Family, ...] = (
    weekly_transactions,
    rolling_transactions,
    spend_volatility,
    tender_mix,
    trend_headroom,
    keyword_affinity,
    basket_rhythm,
    most_shopped,
    preferred_site,
    coupon_redemptions,
    digital_engagement,
    total_savings,
    coupon_channel,
    status_as_of,
)
