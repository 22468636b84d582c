"""Test that sparse ranking from member category scores and offer targets matches ranking all member-offer pairs."""

from dataclasses import replace
from random import Random

import pytest
from pyspark.sql.functions import lit

from tests.builders import table, build_tables, collect_sorted_rows
from tests.running import get_physical_plan
from tillwise.config import RunConfig
from tillwise.offers.pairs import ExplicitPool, SparsePool
from tillwise.offers.planning import OfferPlan
from tillwise.offers.scores import TargetIndex, TopKOfferSearch
from tillwise.ranking.pool import with_offer_popularity
from tillwise.ranking.strategies import ByColumns, ByScore
from tillwise.recommender.baseline import build_baseline_slate
from tillwise.recommender.matrix import Interactions
from tillwise.recommender.scoring import predictions_name
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize

MEMBER_OFFER_KEY = ("mbrshp_sid", "cpn_nbr")
SCORES_SCHEMA = "mbrshp_sid bigint, category_cd string, score double, past_trips bigint, relative_trips double"

# Use few distinct scores and trip counts to force ties. Member 0 has no scores, and some offers have no category.
rng = Random(5)
CATEGORIES = [f"c{number}" for number in range(12)]
OFFER_CATEGORIES = {
    f"o{number}": rng.sample(CATEGORIES, rng.choice([0, 1, 1, 1, 2, 5]))
    for number in range(40)
}
MEMBER_CATEGORY_SCORES = {
    (member, category): (rng.randint(1, 6) / 8, rng.choice([0, 0, 90]))
    for member in range(1, 30)
    for category in rng.sample(CATEGORIES, rng.randint(1, 12))
}
TRIPS = {
    (member, offer): float(rng.randint(1, 2))
    for member in range(30)
    for offer in rng.sample([*OFFER_CATEGORIES], 5)
}


def build_sparse_pool(
    spark, member_count, offer_categories, category_scores, trips
) -> SparsePool:
    targets = [
        (offer, "AH5", category)
        for offer, categories in offer_categories.items()
        for category in categories
    ]
    index = TargetIndex(
        table(spark, "cpn_nbr string, level string, category_cd string", targets)
    )
    scores = table(
        spark,
        SCORES_SCHEMA,
        [
            (*pair, score, past_trips, float(past_trips))
            for pair, (score, past_trips) in category_scores.items()
        ],
    )
    members = spark.range(member_count).selectExpr(
        "id as mbrshp_sid", "nullif(id * 20, 100) as tenure", "0.5 as probability"
    )
    offers = table(spark, "cpn_nbr string", zip(offer_categories)).selectExpr(
        "*", "'article' as cpn_type", "7 as experiment_id"
    )
    pool = SparsePool.of(
        materialize(index.with_tastes(members, scores.withColumn("level", lit("AH5")))),
        index.with_targets(offers),
        table(
            spark,
            "mbrshp_sid bigint, cpn_nbr string, trips double",
            [(*pair, n) for pair, n in trips.items()],
        ),
    )
    return replace(pool, offers=materialize(with_offer_popularity(pool)))


@pytest.fixture(scope="module")
def pool(spark):
    return build_sparse_pool(spark, 30, OFFER_CATEGORIES, MEMBER_CATEGORY_SCORES, TRIPS)


@pytest.fixture(scope="module")
def all_pairs(pool):
    return materialize(pool.pairs(lit(True)))


def collect_ranking(strategy, pool, k=3):
    return collect_sorted_rows(
        strategy.rank(pool, k),
        *MEMBER_OFFER_KEY,
        "rank",
        "score",
        "category_cd",
        "trips",
    )


def test_offer_score_is_max_category_score_and_total_sums_over_members(pool, all_pairs):
    def get_best_match(member: int, offer: str) -> tuple:
        candidates = [
            (MEMBER_CATEGORY_SCORES[member, category][0], category)
            for category in sorted(OFFER_CATEGORIES[offer])
            if (member, category) in MEMBER_CATEGORY_SCORES
        ]
        return max(candidates, key=lambda candidate: candidate[0], default=(None, None))

    expected = sorted(
        (member, offer, *get_best_match(member, offer))
        for member in range(30)
        for offer in OFFER_CATEGORIES
    )
    assert (
        collect_sorted_rows(all_pairs, *MEMBER_OFFER_KEY, "score", "category_cd")
        == expected
    )
    for offer, total in collect_sorted_rows(pool.offers, "cpn_nbr", "total_score"):
        assert total == sum(
            get_best_match(member, offer)[0] or 0 for member in range(30)
        )


@pytest.mark.parametrize(
    "strategy",
    [
        ByScore(),
        ByScore(offers="cpn_nbr < 'o3'", per_category=1),
        ByScore(label="hook", share_of_best=0.5),
        ByScore(label="stretch", free_for_new=False, same_rank="keep"),
        ByScore(rank_limit=4, least_score=0.3),
        ByScore(shuffle_top=7),
        ByScore(where="trips > 0"),
        ByColumns(("score",), ascending=True),
    ],
)
def test_sparse_ranking_matches_all_pairs_ranking(pool, all_pairs, strategy):
    assert collect_ranking(strategy, pool) == collect_ranking(strategy, all_pairs) != []


def test_ranking_with_index_blocks_and_excluded_pairs_matches_explicit_pool(
    pool, all_pairs
):
    excluded_pairs = materialize(ByScore().rank(all_pairs, 2).select(*MEMBER_OFFER_KEY))
    remaining_pool = ExplicitPool(
        all_pairs.join(excluded_pairs, list(MEMBER_OFFER_KEY), "left_anti")
    )
    assert collect_ranking(
        ByScore(), replace(pool, index_blocks=3).withholding(excluded_pairs)
    ) == collect_ranking(ByScore(), remaining_pool)


def test_pairs_generated_and_stored_per_member_do_not_grow_with_offer_count(spark):
    offer_categories = {f"o{number}": [f"c{number % 300}"] for number in range(600)}
    category_scores = {
        (member, f"c{n}"): (1 + (7 * n + member) % 300, 0)
        for member in range(10)
        for n in range(300)
    }
    large_pool = build_sparse_pool(spark, 10, offer_categories, category_scores, {})
    assert (large_pool.members.count(), large_pool.history.count()) == (10, 0)
    assert (
        large_pool.best_scored(lit(True), TopKOfferSearch(k=5, per_category=2)).count()
        == 10 * 6
    )


def test_trips_filter_prunes_member_offer_cross_join(pool):
    empty_member_scan = "LocalTableScan <empty>, [mbrshp_sid"
    assert empty_member_scan not in get_physical_plan(pool.candidates())
    assert empty_member_scan in get_physical_plan(pool.candidates().where("trips >= 1"))


@pytest.mark.parametrize("aimed_at", [[*CATEGORIES[2:], "never sold"], []])
def test_baseline_scores_match_slate_without_explode_or_window(spark, aimed_at):
    purchases = [
        (*pair, past_trips + int(8 * score) % 3, 1)
        for pair, (score, past_trips) in MEMBER_CATEGORY_SCORES.items()
    ]
    overflow_row = (30, "c3", 10**15, 0)
    future_only_row = (31, "c3", 0, 2)
    schema = "mbrshp_sid bigint, category_cd string, trips bigint, future_trips bigint"
    interactions = Interactions(
        table(spark, schema, [*purchases, overflow_row, future_only_row])
    )
    hierarchy = [
        (category, ["g0", "g1", "", None][n % 4])
        for n, category in enumerate(CATEGORIES)
    ] + [("c3", "g1")]
    items = table(spark, "ah5_cd string, ah4_cd string", hierarchy)
    targets = [("o", "AH5", category) for category in aimed_at]
    index = TargetIndex(
        table(spark, "cpn_nbr string, level string, category_cd string", targets)
    )
    members = spark.range(32).where("id != 7").toDF("mbrshp_sid")

    def collect_scores(df) -> dict:
        return {member: scores or None for member, scores in df.collect()}

    actual_df = index.with_baseline_tastes(members, interactions, items)
    expected_df = index.with_tastes(
        members,
        build_baseline_slate(interactions, items).withColumn("level", lit("AH5")),
    )
    assert (actual_df.dtypes, collect_scores(actual_df)) == (
        expected_df.dtypes,
        collect_scores(expected_df),
    )
    assert "Generate" not in get_physical_plan(
        actual_df
    ) and "Window" not in get_physical_plan(actual_df)


def test_falls_back_to_ah4_score_only_when_ah5_category_is_missing(spark, tmp_path):
    outputs = Outputs(spark, RunConfig(output_dir=str(tmp_path)))
    scores_by_level = {
        "AH5": {"tea": 0.25, "pets": 0.125},
        "AH4": {"drinks": 0.75, "pets": 0.5, "tools": -1.0},
    }
    for level, scores in scores_by_level.items():
        outputs.table(
            predictions_name(level),
            table(
                spark, SCORES_SCHEMA, [(1, *score, 0, 0.0) for score in scores.items()]
            ),
        )
    hierarchy = [("tea", "drinks", "tea"), ("leash", "pets", ""), ("loose", None, None)]
    offer_defaults = {"experiment_id": 7, "eligible": 1, "promo_type": "Paper Coupon"}
    offers = {
        "a": {"cpn_type": "category", "ah5_list": "tea", "ah4_list": "drinks"},
        "b": {"cpn_type": "category", "ah5_list": " ,", "ah4_list": "drinks,pets"},
        "c": {"cpn_type": "category", "ah4_list": "tools"},
        "d": {"cpn_type": "article", "article_list": "tea,leash,loose"},
    }
    tables = build_tables(
        spark,
        RunConfig(scores_dir=str(tmp_path)),
        members=[{"mbrshp_sid": 1, "mbrshp_nbr": "1", "mail_status": "Y"}],
        item_master=[
            {"gtin_cd": name, "article_nbr": name, "ah4_cd": ah4, "ah5_cd": ah5}
            for name, ah4, ah5 in hierarchy
        ],
        campaign_cells=[{"cell_id": 1, "experiment_id": 7}],
        campaign_offers=[
            offer_defaults | {"cpn_nbr": coupon_number} | fields
            for coupon_number, fields in offers.items()
        ],
    )
    scored_df = (
        OfferPlan(tables, seasonal=False).pool.candidates().dropna(subset="score")
    )
    assert collect_sorted_rows(
        scored_df, "cpn_nbr", "level", "category_cd", "score"
    ) == [
        ("a", "AH5", "tea", 0.25),
        ("b", "AH4", "drinks", 0.75),
        ("d", "AH4", "pets", 0.5),
    ]
