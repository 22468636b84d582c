"""Suppress offers similar to those a member was recently sent."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, stack, when

from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, OFFER_COL
from tillwise.functions.hashing import tiebreak_hash
from tillwise.sources.tables import Tables

PRINT_CHANNELS = ("POSTCARD", "BOOKLET")


def exposure_recency(
    assignments: DataFrame,
    offers: DataFrame,
    campaigns: DataFrame,
    reference_date: date | None,
) -> DataFrame:
    """Return the minimum `days` between a mailing and `reference_date` per member, channel and offer `class` or `type`."""
    similarity_keys = stack(
        lit(2),
        lit("class"),
        col("cpn_class_id").cast("string"),
        lit("type"),
        col("cpn_type"),
    )
    mailings = offers.join(campaigns.dropna(), CAMPAIGN_COL).select(
        CAMPAIGN_COL,
        OFFER_COL,
        "channel",
        F.abs(datediff("inhome_date", lit(reference_date).cast("date"))).alias("days"),
        similarity_keys.alias("kind", "subject"),
    )
    exposures = assignments.where(col("mail_flag") == 1).join(
        mailings.dropna(subset="subject"), [CAMPAIGN_COL, OFFER_COL]
    )
    return exposures.groupBy(MEMBER_COL, "kind", "subject", "channel").agg(
        F.min("days").alias("days")
    )


def compute_planned_campaign_recency(tables: Tables) -> DataFrame:
    """Run `exposure_recency` on all other campaigns, relative to the planned campaign's in-home date."""
    planned = tables.planned_campaign
    other_campaigns = tables.campaigns.where(
        col(CAMPAIGN_COL) != lit(planned.experiment_id)
    )
    return exposure_recency(
        tables.raw("offer_assignments"),
        tables.offers,
        other_campaigns,
        planned.inhome_date,
    )


def _min_exposure_days(recency: DataFrame, channels: Sequence[str]) -> DataFrame:
    channel_recency = recency.where(col("channel").isin(*channels))
    return channel_recency.groupBy(MEMBER_COL, "kind", "subject").agg(
        F.min("days").alias("nearest_days")
    )


def _with_similarity_key(offers: DataFrame) -> DataFrame:
    """Add the join key for similar offers: basket offers share one key, and all others are keyed by class."""
    is_basket = col("cpn_type") == "basket"
    return offers.withColumns(
        {
            "kind": when(is_basket, "type").otherwise("class"),
            "subject": when(is_basket, "basket").otherwise(
                col("cpn_class_id").cast("string")
            ),
        }
    )


def suppress_recently_exposed(
    candidates: DataFrame,
    recency: DataFrame,
    days: int = 30,
    channels: Sequence[str] = PRINT_CHANNELS,
) -> DataFrame:
    """Keep candidates with no exposure to a similar offer, or whose `nearest_days` exceeds `days`."""
    with_recency = _with_similarity_key(candidates).join(
        _min_exposure_days(recency, channels), [MEMBER_COL, "kind", "subject"], "left"
    )
    eligible = with_recency.where(
        col("nearest_days").isNull() | (col("nearest_days") > days)
    )
    return eligible.select(*candidates.columns, "nearest_days")


def find_suppressed_pairs(
    offers: DataFrame,
    recency: DataFrame,
    days: int,
    channels: Sequence[str] = PRINT_CHANNELS,
) -> DataFrame:
    """Return the member-offer pairs that `suppress_recently_exposed` would remove."""
    recent_exposures = _min_exposure_days(recency, channels).where(
        col("nearest_days") <= days
    )
    return recent_exposures.join(
        _with_similarity_key(offers), ["kind", "subject"]
    ).select(MEMBER_COL, OFFER_COL)


def downsample_offer(
    candidates: DataFrame, offer: Column | str, fraction: float
) -> DataFrame:
    """Sample about `fraction` of a limited-supply offer's rows by hash, keeping all rows for other offers."""
    if fraction >= 1:
        return candidates
    hash_cutoff = f"{int(fraction * 0x10000):04x}"
    return candidates.where(
        ~col(OFFER_COL).eqNullSafe(offer) | (tiebreak_hash() < hash_cutoff)
    )
