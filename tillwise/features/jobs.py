"""Jobs that each build one feature family. `plans.member_cube` builds and merges all families."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwise.codes import MEMBER_COL, WEEK_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.features import families, membership
from tillwise.features.coupons import NO_CLAIM_CLASSES
from tillwise.features.snapshot import StoredPanel
from tillwise.features.transactions import (
    STRATEGIC_BANDS,
    DistanceBand,
    compute_activity,
)
from tillwise.functions.numbers import clamp, as_money
from tillwise.operators.rows import union_labelled
from tillwise.operators.statistics import (
    approximate_quantiles,
    bucket_number,
    impute_mean,
)
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

SNAPSHOT_DATES = ("2025-07-09", "2025-11-29", "2026-03-19")
SNAPSHOT_COLUMNS = (MEMBER_COL, WEEK_COL, "mbrshp_nbr", "trips_52w", "spend_52w")


def _build_family(
    family: families.Family, spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    tables = Tables(spark, data_dir, config)
    return family(tables, tables.panel.bare())


def _write_family(
    family: families.Family, spark: SparkSession, data_dir: str, config: RunConfig
) -> DataFrame:
    return Outputs(spark, config).table(
        f"features/{family.__name__}",
        _build_family(family, spark, data_dir, config),
        WEEK_COL,
    )


def member_weekly_transactions(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write each member's weekly visit, spend, unit, fuel and online measures."""
    return _write_family(families.weekly_transactions, spark, data_dir, config)


def member_rolling_transactions(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Sum every weekly transaction measure over the trailing 4, 8, 12, 26 and 52 weeks."""
    return _build_family(families.rolling_transactions, spark, data_dir, config)


def member_spend_volatility(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute the standard deviation of spend and shopping days over the trailing 13 four-week periods."""
    return _build_family(families.spend_volatility, spark, data_dir, config)


def member_tender_mix(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Sum each member's payments over the trailing year by tender group."""
    return _build_family(families.tender_mix, spark, data_dir, config)


def member_keyword_affinity(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Flag members who bought men's, women's, pet, children's or baby products in the trailing year."""
    return _build_family(families.keyword_affinity, spark, data_dir, config)


def member_basket_rhythm(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute each member's median basket value, distinct product groups, trip recency and gaps between trips."""
    return _build_family(families.basket_rhythm, spark, data_dir, config)


def member_most_shopped(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write each member's top two display categories over the trailing year."""
    return _write_family(families.most_shopped, spark, data_dir, config)


def member_preferred_site(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Find each member's preferred site, its share of their trips and whether it sells fuel."""
    return _build_family(families.preferred_site, spark, data_dir, config)


def member_trend_headroom(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    bands: Sequence[Sequence] = STRATEGIC_BANDS,
) -> DataFrame:
    """Compute spend and trip trends, flag dummy accounts and estimate headroom for low spenders near a store.

    Each entry in `bands` lists the field values of a `DistanceBand`.
    """
    family = partial(
        families.trend_headroom, bands=[DistanceBand(*band) for band in bands]
    )
    return _build_family(family, spark, data_dir, config)


def member_coupon_redemptions(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write the count and value of each member's coupon redemptions, weekly and over rolling windows."""
    return _write_family(families.coupon_redemptions, spark, data_dir, config)


def member_digital_engagement(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write each member's coupon clips, email open rate and days since their last clip, open and redemption."""
    return _write_family(families.digital_engagement, spark, data_dir, config)


def member_total_savings(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    no_claim_classes: Sequence[str] = NO_CLAIM_CLASSES,
) -> DataFrame:
    """Sum each member's savings from lower prices, coupons, fuel rebates and awards."""
    return _build_family(
        partial(families.total_savings, no_claim_classes=no_claim_classes),
        spark,
        data_dir,
        config,
    )


def member_coupon_channel(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Classify each member's coupon usage as paper, digital, dual or none."""
    return _build_family(families.coupon_channel, spark, data_dir, config)


def member_status_as_of(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write point-in-time membership status for every week, with tenure and renewal features."""
    return _write_family(families.status_as_of, spark, data_dir, config)


def member_profile(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write each member's staff, trial and fee-tier flags, first fee and household demographics."""
    tables = Tables(spark, data_dir, config)
    return Outputs(spark, config).table(
        "features/profile", membership.member_profile(tables.members, tables.history)
    )


def cube_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    days: Sequence[str] = SNAPSHOT_DATES,
    columns: Sequence[str] = SNAPSHOT_COLUMNS,
    cube_dir: str | None = None,
) -> DataFrame:
    """Read member features as of each date in `days`.

    `cube_dir` is the path to a stored cube. If omitted, a small cube of yearly trips and spend is built first.
    """
    if cube_dir is None:
        tables = Tables(spark, data_dir, config)
        outputs = Outputs(spark, config)
        panel = tables.panel.bare().with_attributes(tables.members, "mbrshp_nbr")
        outputs.table(
            "yearly_cube",
            panel.roll(
                compute_activity(tables.receipts, tables.lines), trips=[52], spend=[52]
            ),
            WEEK_COL,
        )
        cube_dir = outputs.path("yearly_cube")
    cube = StoredPanel(spark, cube_dir)
    return union_labelled(
        "request_date",
        {day: cube.as_of(day, columns) for day in map(date.fromisoformat, days)},
    )


def snapshot_capped_deciles(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Prepare members for analysis: impute missing ages, cap yearly spend at its 99th percentile and add deciles."""
    tables = Tables(spark, data_dir, config)
    members = tables.members.select(MEMBER_COL, col("member_age").alias("age"))
    yearly_spend = materialize(
        tables.today(members)
        .roll(compute_activity(tables.receipts, tables.lines), spend=[52])
        .drop(WEEK_COL)
    )
    *decile_edges, cap = approximate_quantiles(
        yearly_spend, "spend_52w", [*(decile / 10 for decile in range(1, 10)), 0.99]
    )
    return impute_mean(yearly_spend, "age", sentinel=0).withColumns(
        {
            "cap": as_money(lit(cap)),
            "capped_spend": as_money(clamp("spend_52w", high=cap)),
            "spend_decile": bucket_number("spend_52w", decile_edges),
        }
    )
