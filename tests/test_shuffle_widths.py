"""Tests that shuffle partition counts for member purchases and offers follow data size, not the session setting."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from tests.builders import AS_OF, table, build_tables, collect_sorted_rows
from tests.running import get_shuffle_partition_counts
from tests.test_offer_scores import (
    OFFER_CATEGORIES,
    MEMBER_OFFER_KEY,
    MEMBER_CATEGORY_SCORES,
    TRIPS,
    build_sparse_pool,
)
from tillwise.campaigns.assignment import build_filled_slots
from tillwise.campaigns.layouts import SlotGroup, fill_layouts, layout_candidates
from tillwise.features.habits import most_shopped
from tillwise.offers.affinity import (
    compute_offer_affinity,
    compute_offer_eligibility,
    compute_offer_usage,
    count_product_trips,
)
from tillwise.offers.pairs import ExplicitPool
from tillwise.operators.fanout import (
    TASK_BYTES_SETTING,
    TASK_ROWS_SETTING,
    estimate_stored_bytes,
)
from tillwise.operators.panel import Panel
from tillwise.ranking import presets
from tillwise.ranking.strategies import Popular, as_strategy
from tillwise.recommender.matrix import MatrixSpec, aggregate_purchase_pairs
from tillwise.sources.scratch import materialize

NUM_PARTITIONS = 10


def materialize_for_ten_partitions(df):
    materialized_df = materialize(df)
    df.sparkSession.conf.set(
        TASK_BYTES_SETTING,
        str(int(estimate_stored_bytes(materialized_df)) // NUM_PARTITIONS + 1),
    )
    return materialized_df


@pytest.fixture
def purchases(spark):
    """Build purchases for 50 members, each buying one article on four two-line receipts, once with a coupon."""
    lines_df = (
        spark.newSession()
        .range(400)
        .selectExpr(
            "id % 50 as mbrshp_sid",
            "id % 200 as purch_hdr_id",
            f"date'{AS_OF}' as purch_dt",
            "'a1' as article_nbr",
            "'g1' as ah4_cd",
            "'c1' as ah5_cd",
            "'Tea' as ah5_desc",
            "3 as normal_prc_amt",
            "1 as qty_in_units",
            "if(id < 50, 'ZPAP', null) as discount_type_cd",
            f"date'{AS_OF}' as week_end",
        )
    )
    return materialize_for_ten_partitions(lines_df)


def build_product_trips(purchases):
    items_df = table(
        purchases.sparkSession,
        "article_nbr string, ah4_cd string, ah5_cd string",
        [("a1", "g1", "c1")],
    )
    return count_product_trips(purchases, items_df)


def test_product_trips_shuffle_is_sized_from_purchases(purchases):
    trips_df = build_product_trips(purchases)
    assert get_shuffle_partition_counts(trips_df, "mbrshp_sid") == {NUM_PARTITIONS}
    assert collect_sorted_rows(trips_df, "trips", "last_purchase") == [(4, AS_OF)] * 150


def test_purchase_matrix_shuffle_is_sized_from_purchases(purchases):
    members_df = purchases.sparkSession.range(40).selectExpr(
        "id as mbrshp_sid", "4 as mbrshp_type_id"
    )
    pairs_df = aggregate_purchase_pairs(
        purchases, members_df, MatrixSpec(AS_OF, AS_OF, AS_OF)
    )
    assert get_shuffle_partition_counts(pairs_df, "mbrshp_sid") == {NUM_PARTITIONS}
    assert collect_sorted_rows(pairs_df) == [
        (member, "c1", 4, 24, 8, 0) for member in range(40)
    ]


def make_targets_df(spark):
    schema = "cpn_nbr string, level string, code string, quantity int, weight double"
    return table(
        spark,
        schema,
        [("o1", "ARTICLE", "a1", 2, 0.5), ("o2", "ARTICLE", "a1", 1, 0.5)],
    )


def test_offer_affinity_shuffle_is_sized_from_trips(purchases):
    affinity_df = compute_offer_affinity(
        materialize_for_ten_partitions(build_product_trips(purchases)),
        make_targets_df(purchases.sparkSession),
    )
    assert get_shuffle_partition_counts(affinity_df, "mbrshp_sid") == {NUM_PARTITIONS}
    assert (
        collect_sorted_rows(affinity_df, "cpn_nbr", "trips", "adjusted_trips")
        == [("o1", 2, 1)] * 50 + [("o2", 4, 2)] * 50
    )


def test_substitute_selection_member_shuffles_are_sized_from_purchases(purchases):
    spark = purchases.sparkSession
    offers_df = table(
        spark, "cpn_nbr string, cpn_type string", [("o1", "article"), ("o2", "article")]
    )
    home_categories_df = offers_df.selectExpr("cpn_nbr", "'c1' as home_category")
    eligibility_df = compute_offer_eligibility(
        offers_df,
        home_categories_df,
        compute_offer_affinity(build_product_trips(purchases), make_targets_df(spark)),
    )
    assert get_shuffle_partition_counts(eligibility_df, "mbrshp_sid") == {
        NUM_PARTITIONS
    }
    assert collect_sorted_rows(
        eligibility_df, "cpn_nbr", "backfill_eligible", "substitute"
    ) == [("o1", 0, "o2"), ("o2", 1, None)]


def test_weekly_category_units_shuffle_is_sized_from_lines(purchases):
    lines_df = purchases.selectExpr("*", "ah5_desc as mbr_facing_category")
    ranked_df = most_shopped(
        Panel(lines_df.sparkSession.range(50).toDF("mbrshp_sid"), AS_OF, AS_OF),
        lines_df,
    )
    assert get_shuffle_partition_counts(ranked_df, "category") == {NUM_PARTITIONS}
    assert (
        collect_sorted_rows(ranked_df, "first_category", "second_category")
        == [("Tea", None)] * 50
    )


def test_offer_usage_shuffle_is_sized_from_purchases(purchases):
    offer = {
        "row_id": 1,
        "experiment_id": 7,
        "cpn_nbr": "o1",
        "cpn_type": "article",
        "article_list": "a1",
    }
    usage_df = compute_offer_usage(
        purchases,
        build_tables(purchases.sparkSession, campaign_offers=[offer]).raw(
            "campaign_offers"
        ),
    )
    assert get_shuffle_partition_counts(usage_df, "mbrshp_sid") == {NUM_PARTITIONS}
    assert collect_sorted_rows(usage_df) == [
        (member, "o1", 4, 1, 0.25) for member in range(50)
    ]


@pytest.fixture
def pool(unmerged):
    """Build a pool of 30 members, sized at three per partition, whose history is not broadcast."""
    unmerged.conf.set(TASK_ROWS_SETTING, "300")
    base_pool = build_sparse_pool(
        unmerged, 30, OFFER_CATEGORIES, MEMBER_CATEGORY_SCORES, TRIPS
    )
    return replace(
        base_pool,
        members=base_pool.members.withColumn("days_to_expiry", lit(90)),
        offers=base_pool.offers.withColumn("backfill_eligible", lit(1)),
        history=base_pool.history.withColumn("adjusted_trips", col("trips")),
    )


def to_listed_pool(pool):
    return ExplicitPool(materialize(pool.pairs(lit(True))))


def test_candidate_history_join_uses_pool_partitions(pool):
    candidates_df = pool.candidates()
    assert get_shuffle_partition_counts(candidates_df, "tenure") == {NUM_PARTITIONS}
    assert collect_sorted_rows(
        candidates_df, *MEMBER_OFFER_KEY, "trips", "score"
    ) == collect_sorted_rows(
        to_listed_pool(pool).candidates(), *MEMBER_OFFER_KEY, "trips", "score"
    )


LAYOUTS = {"A": (SlotGroup(2, "article"), SlotGroup(5, "article"))}


def test_layout_candidate_ranking_uses_pool_partitions(pool):
    ranked_df = layout_candidates(pool, LAYOUTS)
    assert get_shuffle_partition_counts(ranked_df, "mbrshp_sid", "mean_trips") == {
        NUM_PARTITIONS
    }
    assert collect_sorted_rows(ranked_df) == collect_sorted_rows(
        layout_candidates(to_listed_pool(pool), LAYOUTS)
    )


def assert_fill_uses_pool_partitions(pool, frontfill_first):
    filled_df = build_filled_slots(
        build_tables(pool.members.sparkSession),
        pool,
        pool.members,
        LAYOUTS,
        frontfill_first,
    )
    assert collect_sorted_rows(filled_df) == collect_sorted_rows(
        fill_layouts(
            layout_candidates(to_listed_pool(pool), LAYOUTS), LAYOUTS, frontfill_first
        )
    )
    assert filled_df.rdd.getNumPartitions() == NUM_PARTITIONS


def test_group_by_group_layout_fill_uses_pool_partitions(pool):
    assert_fill_uses_pool_partitions(pool, frontfill_first=False)


def test_frontfill_first_layout_fill_uses_pool_partitions(pool):
    assert_fill_uses_pool_partitions(pool, frontfill_first=True)


def assert_rank_uses_pool_partitions(pool, strategy):
    ranked_df = strategy.rank(pool, 6)
    assert get_shuffle_partition_counts(ranked_df, "tenure") == {NUM_PARTITIONS}
    assert collect_sorted_rows(
        ranked_df, *MEMBER_OFFER_KEY, "rank"
    ) == collect_sorted_rows(
        strategy.rank(to_listed_pool(pool), 6), *MEMBER_OFFER_KEY, "rank"
    )


def test_popularity_ranking_uses_pool_partitions(pool):
    assert_rank_uses_pool_partitions(pool, Popular())


def test_fixed_then_personal_ranking_uses_pool_partitions(pool):
    assert_rank_uses_pool_partitions(pool, presets.FIXED_THEN_PERSONAL)


def test_configured_waterfall_ranking_uses_pool_partitions(pool):
    assert_rank_uses_pool_partitions(pool, as_strategy(presets.REGULARS_WATERFALL))


def test_score_with_fallback_ranking_uses_pool_partitions(pool):
    assert_rank_uses_pool_partitions(pool, presets.SCORE_WITH_FALLBACK)
