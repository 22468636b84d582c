import pytest

from tests.builders import table, collect_sorted_rows
from tillwise.functions.hashing import uniform
from tillwise.ranking.strategies import (
    ByColumns,
    ByScore,
    ByTrips,
    Fixed,
    Popular,
    Sql,
    as_strategy,
)

POOL_SCHEMA = """cpn_nbr string, cpn_type string, trips double, score decimal(5,4), category_cd string, past_trips bigint,
    total_trips double, backfill_eligible int"""
OFFERS = [
    ("a", "article", 1.0, 0.9, "x", 80, 1.0, 1),
    ("b", "article", 3.0, 0.9, "x", 80, 2.0, 0),
    ("c", "article", 2.0, 0.9, "x", 80, 3.0, 1),
    ("d", "article", 0.0, 0.5, "y", 0, 4.0, 1),
    ("e", "article", 0.0, 0.2, "z", 1, 5.0, 1),
    ("f", "article", 0.0, None, None, None, 6.0, 1),
    ("placeholder", "placeholder", 0.0, None, None, None, 0.0, None),
]


@pytest.fixture(scope="module")
def pool(spark):
    return table(spark, POOL_SCHEMA, OFFERS).selectExpr(
        "*",
        "1 as mbrshp_sid",
        "7 as experiment_id",
        "1.0 as mean_trips",
        "400 as tenure",
        "0.5 as probability",
        "past_trips as relative_trips",
        "cpn_nbr != 'f' as is_candidate",
    )


@pytest.mark.parametrize(
    ("strategy", "order"),
    [
        (ByTrips(), "bca"),
        (ByTrips(least_trips=2), "bc"),
        (ByColumns(("score",), "cpn_type = 'article'", ascending=True), "edbc"),
        (ByColumns(where="total_trips < 2"), "a"),
        (Popular("trips"), "fedc"),
        (ByScore(), "bcde"),
        (ByScore(label="hook"), "bc"),
        (ByScore(label="stretch", share_of_best=0.4), "de"),
        (ByScore(label="stretch", share_of_best=0.41), "d"),
        (ByScore(rank_limit=4), "bcd"),
        (ByScore(least_score=0.5, per_category=1), "bd"),
        (ByScore(where="cpn_nbr != 'c'", same_rank="keep"), "bde"),
        (Fixed((("tenure < 150", "N"), ("tenure < 500", "T")), otherwise="O"), "T"),
        (Fixed((("tenure < 150", "N"),)), ""),
        ({"type": "fixed", "otherwise": "O", "offer_type": "article"}, "O"),
        (Sql("select * from {pool} where score is null"), ""),
        (Sql("select * from {pool} where score is null", all_pairs=True), "f"),
        (Sql("select *, -total_trips as position from {pool} where trips > 0"), "cba"),
        (
            {
                "type": "waterfall",
                "steps": [{"type": "by_trips", "limit": 1}, {"type": "by_score"}],
            },
            "bcde",
        ),
        (
            {
                "type": "chain",
                "steps": [
                    {"type": "popular", "measure": "trips", "limit": 3},
                    {"type": "by_score"},
                ],
            },
            "de",
        ),
    ],
)
def test_strategy_ranks_offers_in_expected_order(pool, strategy, order):
    assert collect_sorted_rows(
        as_strategy(strategy).rank(pool, 4), "rank", "cpn_nbr"
    ) == list(enumerate(order, start=1))


def test_shuffle_top_order_is_determined_by_seed(pool):
    top_offers_df = pool.where("cpn_nbr in ('b', 'c', 'd')")
    distinct_orders = set()
    for seed in range(6):
        expected_order = [
            offer
            for _, offer in collect_sorted_rows(
                top_offers_df.select(
                    uniform(seed, "top band", "mbrshp_sid", "cpn_nbr"), "cpn_nbr"
                )
            )
        ]
        ranked_df = ByScore(shuffle_top=3, seed=seed).rank(pool, 4)
        assert collect_sorted_rows(ranked_df, "rank", "cpn_nbr") == list(
            enumerate(expected_order, start=1)
        )
        distinct_orders.add(tuple(expected_order))
    assert len(distinct_orders) > 1


def test_unknown_strategy_type_is_rejected():
    with pytest.raises(ValueError, match="unknown strategy type 'best'"):
        as_strategy({"type": "best"})
