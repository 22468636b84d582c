"""The audit base table: one row per campaign slot, enriched with offer and member attributes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    row_number,
    struct,
)

from tillwise.codes import CATEGORY_COL, MEMBER_COL, OFFER_COL, WEEK_COL
from tillwise.functions.numbers import flag
from tillwise.operators.statistics import cap_at_quantile, value_shares
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

COUNT_KEYS = ("cell_id", "cpn_type", "slot_nbr", "is_backfill")


def compute_capped_behaviour(tables: Tables, **windows: Sequence[int]) -> DataFrame:
    """Compute rolling totals per panel member, capped at the 99th percentile so that resellers do not skew means."""
    totals = (
        tables.today(tables.panel.bare().ids)
        .roll(tables.shopping, **windows)
        .drop(WEEK_COL)
    )
    return cap_at_quantile(materialize(totals), totals.columns[1:])


def with_behaviour(df: DataFrame, behaviour: DataFrame) -> DataFrame:
    """Left join the output of `compute_capped_behaviour`, filling in 0 for members with no purchases."""
    return df.join(behaviour, MEMBER_COL, "left").fillna(0, behaviour.columns[1:])


def offer_scores(
    category_scores: DataFrame, coverage: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return, per assigned member and offer, the top covered category's `score` and its rank for that member."""
    rank = F.rank().over(Window.partitionBy(MEMBER_COL).orderBy(desc("score")))
    ranked = category_scores.select(
        MEMBER_COL, CATEGORY_COL, "score", rank.alias("score_rank")
    ).hint("merge")
    categories = coverage.select(
        OFFER_COL, col("ah5_cd").alias(CATEGORY_COL)
    ).distinct()
    covered = ranked.join(
        assignments.select(MEMBER_COL, OFFER_COL)
        .distinct()
        .join(categories, OFFER_COL),
        [MEMBER_COL, CATEGORY_COL],
    )
    return covered.groupBy(MEMBER_COL, OFFER_COL).agg(
        F.max("score").alias("score"), F.min("score_rank").alias("score_rank")
    )


def rank_offers_by_affinity(affinity: DataFrame, assignments: DataFrame) -> DataFrame:
    """Rank offers by adjusted trips, descending, for each assigned member, including offers they did not receive.

    Adjusted trips are rounded for ranking, so that floating-point summation order cannot break a tie.
    """
    rank_window = Window.partitionBy(MEMBER_COL).orderBy(
        F.round("adjusted_trips", 6).desc(), OFFER_COL
    )
    member_affinity = affinity.join(
        assignments.select(MEMBER_COL).distinct(), MEMBER_COL, "left_semi"
    )
    rank = row_number().over(rank_window).alias("affinity_rank")
    return member_affinity.select(
        MEMBER_COL, OFFER_COL, "trips", "adjusted_trips", rank
    )


def join_ranks_with_assignments(ranks: DataFrame, assignments: DataFrame) -> DataFrame:
    """Full outer join ranks and assignments. Unassigned pairs have a null `first_slot`, unranked pairs a null rank."""
    assigned_pairs = (
        assignments.where(col(OFFER_COL).isNotNull())
        .groupBy(MEMBER_COL, OFFER_COL)
        .agg(
            F.min("slot_nbr").alias("first_slot"),
            F.min("is_backfill").alias("is_backfill"),
        )
    )
    return ranks.join(assigned_pairs, [MEMBER_COL, OFFER_COL], "full")


def build_audit_base(
    assignments: DataFrame, offers: DataFrame, scores: DataFrame, behaviour: DataFrame
) -> DataFrame:
    """Build one row per slot, flagging each cell's placement with the fewest backfills as its best-case example."""
    typed_slots = assignments.join(
        offers.select(OFFER_COL, "cpn_type"), OFFER_COL, "left"
    )
    slot_type = struct("cell_id", "slot_nbr", "cpn_type").alias("_slot_type")
    shares = value_shares(typed_slots, "cpn_type", ["cell_id", "slot_nbr"]).select(
        slot_type, col("share").alias("type_share")
    )
    backfill_counts = assignments.groupBy("cell_id", MEMBER_COL).agg(
        count_if(col("is_backfill") == 1).alias("fallbacks")
    )
    examples = backfill_counts.groupBy("cell_id").agg(
        F.min(struct("fallbacks", MEMBER_COL))[MEMBER_COL].alias("_example")
    )
    enriched = (
        with_behaviour(typed_slots.select("*", slot_type), behaviour)
        .join(scores, [MEMBER_COL, OFFER_COL], "left")
        .join(shares, "_slot_type")
        .join(examples, "cell_id")
    )
    return enriched.select(
        "cell_id",
        MEMBER_COL,
        "slot_nbr",
        OFFER_COL,
        "cpn_type",
        "is_backfill",
        "score",
        "score_rank",
        *behaviour.columns[1:],
        "type_share",
        flag(col(MEMBER_COL) == col("_example")).alias("is_example"),
    )


def aggregate_by_member(audit_base: DataFrame) -> DataFrame:
    return audit_base.groupBy(
        "cell_id", MEMBER_COL, "trips_52w", "store_spend_52w"
    ).agg(
        count("*").alias("slots"),
        count_if(col("is_backfill") == 1).alias("backfill_slots"),
        avg("score").alias("mean_score"),
        avg("score_rank").alias("mean_score_rank"),
    )


def build_grouped_report(
    audit_base: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Count distinct members and rows by `keys`, adding the named SQL `aggregates`."""
    extra_aggs = (expr(sql_expr).alias(name) for name, sql_expr in aggregates.items())
    return audit_base.groupBy(*keys).agg(
        count_distinct(MEMBER_COL).alias("members"),
        count("*").alias("rows"),
        *extra_aggs,
    )
