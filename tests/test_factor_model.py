"""Test the factor model's ALS solver and top-N search against naive reference implementations."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, pmod

from tests.builders import table, build_tables, collect_sorted_rows
from tillwise.functions.numbers import flag
from tillwise.recommender import equations, rules
from tillwise.recommender.eligibility import Eligibility
from tillwise.recommender.matrix import Interactions
from tillwise.recommender.model import FactorModel, FactorSettings, TrainingSet
from tillwise.recommender.scoring import Recommender
from tillwise.recommender.search import InnerProductSearch, find_top_categories
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


def plain_nonnegative(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by brute force, trying every active set (factors fixed at zero)."""
    solutions = []
    for free_mask in map(np.array, product([False, True], repeat=len(target))):
        solutions.append(np.zeros(len(target)))
        solutions[-1][free_mask] = np.linalg.solve(
            matrix[np.ix_(free_mask, free_mask)], target[free_mask]
        )
    return min(
        (x for x in solutions if (x >= 0).all()),
        key=lambda x: x @ matrix @ x / 2 - target @ x,
    )


def reference_als_half_step(
    ratings: np.ndarray, known: np.ndarray, settings: FactorSettings
) -> np.ndarray:
    def solve(row: np.ndarray) -> np.ndarray:
        weighted = known.T * (1 + settings.alpha * row)
        penalty = (
            settings.regularisation * np.count_nonzero(row) * np.eye(settings.rank)
        )
        return plain_nonnegative(weighted @ known + penalty, weighted @ (row > 0))

    return np.array(list(map(solve, ratings)))


@pytest.mark.parametrize("bold_steps", [0, equations.BOLD_STEPS])
def test_nonnegative_least_squares_matches_brute_force(bold_steps, monkeypatch):
    monkeypatch.setattr(equations, "BOLD_STEPS", bold_steps)
    rng = np.random.default_rng(2)
    roots = rng.normal(size=(80, 5, 5))
    targets = rng.normal(size=(80, 5)).round(1)
    matrices = roots @ roots.mT + 0.01 * np.eye(5)
    expected = list(map(plain_nonnegative, matrices, targets))
    assert np.allclose(equations.solve_nonnegative(matrices, targets), expected)


def test_distributed_als_matches_dense_reference(spark):
    rng = np.random.default_rng(3)
    ratings = rng.integers(0, 4, (40, 6)) * (rng.random((40, 6)) < 0.5) + np.eye(6)[0]
    rows = [
        (int(member), str(c), ratings[member, c]) for member, c in np.argwhere(ratings)
    ]
    training = TrainingSet(
        table(spark, "mbrshp_sid bigint, category_cd string, rating double", rows)
    )
    training.baskets = training.baskets.repartition(7)
    trials = [
        FactorSettings(rank=3, alpha=2, iterations=2),
        FactorSettings(rank=2, regularisation=1, iterations=1),
    ]

    for settings, model in zip(trials, training.fit_together(trials, seed=1)):
        category_factors = np.abs(
            np.random.default_rng(1).normal(size=(6, settings.rank))
        )
        category_factors /= np.linalg.norm(category_factors, axis=1, keepdims=True)
        for _ in range(settings.iterations):
            category_factors = reference_als_half_step(
                ratings.T,
                reference_als_half_step(ratings, category_factors, settings),
                settings,
            )
        member_factors = [factors for _, factors in collect_sorted_rows(model.tastes)]
        assert np.allclose(model.traits, category_factors) and np.allclose(
            member_factors, reference_als_half_step(ratings, category_factors, settings)
        )


@pytest.mark.parametrize(
    ("n", "block", "least"), [(1, 1, -np.inf), (4, 3, 2), (25, 7, -1), (99, 8, -np.inf)]
)
def test_blocked_search_matches_full_sort_including_ties(n, block, least):
    rng = np.random.default_rng(n)
    member_factors, category_factors = (
        rng.integers(0, 3, (row_count, 2)).astype(float) for row_count in (50, 30)
    )
    eligible_mask, candidate_mask = rng.random((2, 50, 30)) < 0.8
    ids, scores = InnerProductSearch([], category_factors, n, least, block=block).best(
        member_factors, eligible_mask, candidate_mask
    )
    for member, signed_scores in enumerate(
        np.where(eligible_mask, 1, -1) * (member_factors @ category_factors.T)
    ):
        expected = sorted(
            (-score, index)
            for index, score in enumerate(signed_scores)
            if candidate_mask[member, index] and score >= least
        )
        assert [
            (-score, index)
            for index, score in zip(ids[member], scores[member])
            if score > -np.inf
        ] == expected[:n]


def test_search_prunes_most_long_tail_categories(monkeypatch):
    rng = np.random.default_rng(0)
    scored_counts = []
    original_products = InnerProductSearch.products

    def spy_on_products(search, member_factors, ids):
        scored_counts.append(len(member_factors) * len(ids))
        return original_products(search, member_factors, ids)

    monkeypatch.setattr(InnerProductSearch, "products", spy_on_products)
    category_factors = rng.random((2000, 5)) / rng.permutation(range(1, 2001))[:, None]
    all_true_mask = np.ones((20, 2000), bool)
    InnerProductSearch([], category_factors, n=10).best(
        rng.random((20, 5)), all_true_mask, all_true_mask
    )
    assert sum(scored_counts) < all_true_mask.size / 10


def test_search_matches_rules_applied_to_dense_scores(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.01")
    recommender = Recommender(tables, trips_only=True)
    eligibility = Eligibility(tables, ["AH5"])
    interactions = recommender.interactions
    # Use small integer factors so that many scores tie.
    member_factors_col = array(
        *(pmod(F.hash("mbrshp_sid", lit(n)), 3).cast("float") for n in range(2))
    ).alias("taste")
    categories = [
        code for (code,) in collect_sorted_rows(interactions.categories, "category_cd")
    ]
    category_factors = (
        np.random.default_rng(0).integers(0, 4, (len(categories), 2)).astype(np.float32)
    )
    model = FactorModel(
        materialize(
            interactions.matrix.select("mbrshp_sid", member_factors_col).distinct()
        ),
        categories,
        category_factors,
    )

    eligibility_df = eligibility.judge(
        recommender.with_probability(model.slate(interactions)), "AH5"
    )
    rule_columns = {"eligible": flag(col("reason") == "ok"), "label": rules.label()}
    dense_df = materialize(
        eligibility_df.withColumns(
            rule_columns | {"score": rules.negate_if_ineligible(col("score"))}
        )
    )
    columns = (
        "mbrshp_sid",
        "rank",
        "category_cd",
        "score",
        "eligible",
        "label",
        "past_trips",
        "relative_trips",
    )
    for n, filters in (
        (90, {}),
        (5, {"most_trip_share": 0.05, "least_score": 2}),
        (2, {"only_label": "hook"}),
    ):
        actual_df = find_top_categories(
            model, interactions, eligibility, "AH5", n, rules.Filters(**filters)
        )
        assert (
            collect_sorted_rows(actual_df, *columns)
            == collect_sorted_rows(rules.recommend(dense_df, n, **filters), *columns)
            != []
        )


@pytest.mark.parametrize(
    ("switches", "expected"),
    [
        ({"ratings": "units"}, [2, 6, 4]),
        ({"ratings": "binary", "by_cycle": True}, [1 / 2, 1 / 4, 1 / 2]),
        ({"by_cycle": False}, [1 / 2, 3 / 2, 1]),
        ({"ratings": "trips", "by_size": True}, [2, 2, 2]),
        ({"by_size": True}, [0.8 / 0.5, 1.2 / 1.5, 1 / 0.5]),
    ],
)
def test_rating_normalisations_are_independently_configurable(
    spark, switches, expected
):
    items = [
        {"gtin_cd": str(n), "article_nbr": str(n), "ah5_cd": code}
        for n, code in enumerate("abbb")
    ]
    recommender = Recommender(build_tables(spark, item_master=items))
    interaction_rows = [(1, "a", 1, 2), (1, "b", 3, 6), (2, "a", 1, 4)]
    schema = "mbrshp_sid bigint, category_cd string, trips bigint, units bigint"
    recommender.interactions = Interactions(table(spark, schema, interaction_rows))
    recommender.cycles = table(
        spark, "category_cd string, cycle_days double", [("a", 182.0), ("b", 91.0)]
    )
    ratings_df = recommender.ratings(FactorSettings(**switches).recipe)
    assert [
        rating
        for *_, rating in collect_sorted_rows(
            ratings_df, "mbrshp_sid", "category_cd", "rating"
        )
    ] == pytest.approx(expected)
