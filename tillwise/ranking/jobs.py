"""Ranking jobs for the planned campaign's audience; `k` is the maximum length of a member's ranked list."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.campaigns.audience import select_audience
from tillwise.codes import CAMPAIGN_COL, CATEGORY_COL, MEMBER_COL, OFFER_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.features import families
from tillwise.features.transactions import build_visits
from tillwise.functions.numbers import flag
from tillwise.offers.pairs import Pool
from tillwise.offers.planning import OfferPlan
from tillwise.operators.rows import union_all, union_labelled
from tillwise.ranking import messages, presets, strategies
from tillwise.ranking.pool import (
    personal_pool,
    build_pool_without_history,
    get_basket_features,
)
from tillwise.ranking.strategies import NO_LIMIT, THRESHOLD, Step, Strategy
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


def _build_pool(
    spark: SparkSession, data_dir: str, config: RunConfig, **needs: bool
) -> Pool:
    return personal_pool(OfferPlan(Tables(spark, data_dir, config), **needs))


def _rank_per_product_type(strategy: Strategy, pool: Pool, k: int) -> DataFrame:
    return union_all(
        Step(strategy, offer_type).rank(pool, k)
        for offer_type in ("article", "category")
    )


def rank_by_trips(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, k: int = 12
) -> DataFrame:
    """Rank each member's article and category offers separately by purchase frequency."""
    pool = _build_pool(spark, data_dir, config, seasonal=False, scored=False)
    return _rank_per_product_type(strategies.ByTrips(), pool, k).select(
        MEMBER_COL, "cpn_type", "rank", OFFER_COL, "trips"
    )


def rank_by_popularity(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, k: int = 24
) -> DataFrame:
    """Rank each member's article and category offers separately by popularity across the audience."""
    strategy = strategies.Popular()
    ranked_df = _rank_per_product_type(
        strategy, _build_pool(spark, data_dir, config), k
    )
    return ranked_df.select(
        MEMBER_COL,
        "cpn_type",
        "rank",
        OFFER_COL,
        strategy.popularity().alias("popularity"),
    )


def rank_by_score_with_fallback(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, k: int = 12
) -> DataFrame:
    """Rank article offers by personalized score, at most two per category, and backfill with popular offers."""
    return presets.SCORE_WITH_FALLBACK.rank(
        _build_pool(spark, data_dir, config), k
    ).select(MEMBER_COL, "rank", OFFER_COL, "source")


def rank_stretch_categories(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    k: int = 4,
    **options
) -> DataFrame:
    """Rank offers in each member's stretch categories (those with growth potential). `options` set `ByScore` fields."""
    strategy = strategies.ByScore(
        **({"label": "stretch", "share_of_best": 0.5, "same_rank": "flag"} | options)
    )
    ranked_df = Step(strategy, "category").rank(
        _build_pool(spark, data_dir, config, seasonal=False), k
    )
    return ranked_df.select(
        MEMBER_COL, "rank", OFFER_COL, CATEGORY_COL, "score", "same_rank"
    )


def rank_blended(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, k: int = 12
) -> DataFrame:
    """Build each member's standard ranking: purchased articles, one stretch category, then fallback articles."""
    ranked_df = presets.BLENDED.rank(_build_pool(spark, data_dir, config), k)
    is_backfill = flag(col("source").isin(*presets.BACKFILL_SOURCES))
    return ranked_df.select(
        MEMBER_COL, "rank", OFFER_COL, "source", is_backfill.alias("is_backfill")
    )


def rank_fixed_then_personal(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, k: int = 12
) -> DataFrame:
    """Rank a welcome or renewal offer first for eligible members, then purchased articles, then fallback offers."""
    return presets.FIXED_THEN_PERSONAL.rank(
        _build_pool(spark, data_dir, config), k
    ).select(MEMBER_COL, "rank", OFFER_COL, "source")


def rank_strategy_waterfall(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    k: int = 8,
    waterfall: Strategy | Mapping = presets.REGULARS_WATERFALL,
) -> DataFrame:
    """Run a configured waterfall of strategies and record which one supplied each offer."""
    ranked_df = strategies.as_strategy(waterfall).rank(
        _build_pool(spark, data_dir, config), k
    )
    return ranked_df.select(
        MEMBER_COL, "rank", OFFER_COL, col("step").alias("strategy")
    )


def rank_basket_offers(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, k: int = 2
) -> DataFrame:
    """Rank basket coupons against each member's average basket by tier, highest threshold and stretch spend."""
    tables = Tables(spark, data_dir, config)
    basket_offers_df = tables.of_planned(tables.offers).where(
        col("cpn_type") == "basket"
    )
    members_df = materialize(get_basket_features(tables, select_audience(tables)))
    pool = build_pool_without_history(
        members_df,
        basket_offers_df.select(CAMPAIGN_COL, OFFER_COL, "cpn_type", THRESHOLD),
    )
    rankings = {
        "tier": strategies.BasketTier().rank(pool, NO_LIMIT),
        "hardest": strategies.HighestThreshold().rank(pool, k),
        "stretch": strategies.StretchSpend().rank(pool, k),
    }
    ranked_df = union_labelled("strategy", rankings)
    return ranked_df.select(
        MEMBER_COL, "strategy", "rank", OFFER_COL, col(THRESHOLD).alias("threshold")
    )


def rank_random_offers(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, k: int = 6
) -> DataFrame:
    """Generate reproducible random rankings for control groups: one per member, and one shared by all members."""
    plan = OfferPlan(Tables(spark, data_dir, config))
    pool = build_pool_without_history(
        plan.audience.select(MEMBER_COL),
        plan.offers.select(CAMPAIGN_COL, OFFER_COL, "cpn_type"),
    )
    rankings = {
        "personal": strategies.Random().rank(pool, k),
        "shared": strategies.Random(shared=True).rank(pool, k),
    }
    return union_labelled("strategy", rankings).select(
        MEMBER_COL, "strategy", "rank", OFFER_COL
    )


def membership_messages(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Choose each audience member's anniversary message and rewards message."""
    tables = Tables(spark, data_dir, config)
    audience_df = select_audience(tables)
    expiry_dates = messages.renewal_dates(config.as_of)
    renewal_panel = tables.today(
        audience_df.where(col("mbrshp_exp_dt").isin(expiry_dates)).select(MEMBER_COL)
    ).narrow()
    renewal_tables = tables.of_panel(renewal_panel)
    members_df = (
        tables.today(audience_df)
        .roll(build_visits(tables.lines_with_repeats), trips=[52], fuel_trips=[52])
        .join(families.most_shopped(renewal_tables, renewal_panel), MEMBER_COL, "left")
        .join(families.total_savings(renewal_tables, renewal_panel), MEMBER_COL, "left")
    )
    return members_df.select(
        MEMBER_COL,
        messages.anniversary_message(expiry_dates).alias("anniversary"),
        messages.rewards_message().alias("rewards"),
    )
