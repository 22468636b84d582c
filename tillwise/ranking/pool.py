"""Candidate pools and features used by the ranking strategies."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from tillwise.codes import MEMBER_COL, OFFER_COL
from tillwise.offers.pairs import SparsePool
from tillwise.offers.planning import OfferPlan
from tillwise.offers.scores import with_total_score
from tillwise.operators.rows import create_literal_table
from tillwise.propensity.value import average_basket
from tillwise.session import run_in_parallel
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


def with_offer_popularity(pool: SparsePool) -> DataFrame:
    """Add popularity metrics to the pool's offers, dropping article offers with no purchases and no positive score.

    Trip aggregates are rounded so that floating-point summation order cannot affect tie-breaking.
    """
    purchases_df = pool.history.where(col("trips") > 0).join(
        pool.members, MEMBER_COL, "left_semi"
    )
    popularity_df = purchases_df.groupBy(OFFER_COL).agg(
        F.round(avg("trips"), 6).alias("mean_trips"),
        F.round(F.sum("trips"), 6).alias("total_trips"),
    )
    offers_df = pool.offers
    is_eligible = (col("cpn_type") != "article") | col("mean_trips").isNotNull()
    if pool.is_scored:
        offers_df = with_total_score(offers_df, pool.members, pool.offer_count)
        is_eligible = is_eligible | (col("total_score") > 0)
    return (
        offers_df.join(popularity_df, OFFER_COL, "left")
        .where(is_eligible)
        .fillna(0, "total_trips")
    )


def personal_pool(plan: OfferPlan) -> SparsePool:
    """Return the plan's pool with offer popularity metrics and, for seasonal plans, eligibility flags."""
    offers_df, qualifiers_df = run_in_parallel(
        plan.tables.spark,
        lambda: materialize(with_offer_popularity(plan.pool)),
        lambda: materialize(plan.qualifiers) if plan.seasonal else None,
    )
    if qualifiers_df:
        offers_df = materialize(
            offers_df.join(
                qualifiers_df.select(OFFER_COL, "hero_eligible", "backfill_eligible"),
                OFFER_COL,
                "left",
            )
        )
    return replace(plan.pool, offers=offers_df)


def build_pool_without_history(
    members_df: DataFrame, offers_df: DataFrame
) -> SparsePool:
    """Build a pool with no purchase history, so ties fall through to the random tiebreaker."""
    empty_history_df = create_literal_table(
        members_df.sparkSession,
        [],
        f"{MEMBER_COL} bigint, {OFFER_COL} string, trips double",
    )
    return SparsePool.of(
        members_df, offers_df.withColumn("mean_trips", lit(0.0)), empty_history_df
    )


def get_basket_features(tables: Tables, audience_df: DataFrame) -> DataFrame:
    """Return the member features used by the basket strategies: `average_basket` and `mail_score`."""
    panel = tables.today(audience_df.select(MEMBER_COL, "mail_score"))
    yearly_df = panel.roll(tables.shopping, trips=[52], store_spend=[52])
    return yearly_df.select(
        MEMBER_COL, "mail_score", average_basket().alias("average_basket")
    )
