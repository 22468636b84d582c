"""Fitted models have no exact expected output, so these tests check invariants and held-out accuracy."""

import json
import random
from collections import defaultdict
from decimal import Decimal
from math import sqrt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import (
    AS_OF,
    days_ago,
    header,
    line,
    table,
    build_tables,
    collect_sorted_rows,
)
from tests.comparison import index_by_key
from tillwise.config import RunConfig
from tillwise.recommender import jobs as recommender_jobs
from tillwise.recommender import rules
from tillwise.recommender.baseline import build_baseline_slate
from tillwise.recommender.calibration import LogisticCurve
from tillwise.recommender.matrix import (
    Interactions,
    MatrixSpec,
    aggregate_purchase_pairs,
)
from tillwise.recommender.model import FactorModel, FactorSettings, TrainingSet
from tillwise.sources.outputs import Outputs

MEMBER_CATEGORY_KEY = ("mbrshp_sid", "category_cd")
MEMBER_CATEGORY_SCHEMA = "mbrshp_sid bigint, category_cd string, trips bigint, sales decimal(18,2), future_trips bigint"
MEMBER_WEEK_KEY = ("mbrshp_sid", "week_end")


def auc(scores, labels):
    ranks = pd.Series(list(scores), dtype=float).rank().to_numpy()
    labels = np.array(list(labels), dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_slate_includes_only_top_selling_categories_and_their_buyers(spark):
    rows = [
        (1, "a", 1, 5, 0),
        (1, "b", 2, 9, 1),
        (2, "c", 1, 5, 0),
        (2, "b", 0, 0, 4),
        (3, "a", 1, 0, 0),
    ]
    slate = Interactions(
        table(spark, MEMBER_CATEGORY_SCHEMA, rows), max_categories=2
    ).slate()
    assert collect_sorted_rows(
        slate, *MEMBER_CATEGORY_KEY, "past_trips", "future_trips"
    ) == [(1, "a", 1, 0), (1, "b", 2, 1), (3, "a", 1, 0), (3, "b", 0, 0)]


def test_brand_level_matrix_filters_by_tenure_and_min_categories(spark):
    brands = {"a1": "X", "a2": "Y", "a3": "UNBRANDED"}
    baskets = {1: ["a1", "a2", "a3"], 2: ["a1", "a3"], 3: ["a1", "a2"]}
    tables = build_tables(
        spark,
        members=[
            {
                "mbrshp_sid": n,
                "mbrshp_type_id": 4,
                "mbrshp_enr_dt": days_ago(120 if n == 3 else 900),
            }
            for n in baskets
        ],
        item_master=[
            {"gtin_cd": "g1", "article_nbr": article, "brand": brand}
            for article, brand in brands.items()
        ],
        receipt_headers=[header(n, days_ago(100), n) for n in baskets],
        receipt_lines=[
            line(n, days_ago(100), article_nbr=article)
            for n, articles in baskets.items()
            for article in articles
        ],
    )
    spec = MatrixSpec.ending(
        AS_OF, level="BRAND", tenured_only=True, least_categories=2
    )
    assert collect_sorted_rows(
        aggregate_purchase_pairs(tables.purchases, tables.members, spec),
        *MEMBER_CATEGORY_KEY,
    ) == [(1, "X"), (1, "Y")]


def test_baseline_score_stays_exact_when_integers_would_overflow(spark):
    interactions = Interactions(
        table(
            spark, MEMBER_CATEGORY_SCHEMA, [(1, "a", 10**16, 0, 0), (2, "b", 1, 0, 0)]
        )
    )
    items = table(spark, "ah4_cd string, ah5_cd string", [("g", "a"), ("g", "b")])
    assert (1, "b", Decimal("0.6249")) in collect_sorted_rows(
        build_baseline_slate(interactions, items), *MEMBER_CATEGORY_KEY, "score"
    )


def test_recommendations_are_filtered_before_ranking(spark):
    schema = (
        "mbrshp_sid int, category_cd string, score double, past_trips int, label string"
    )
    rows = [
        (1, "a", 0.9, 8, "stretch"),
        (1, "b", 0.8, 1, "hook"),
        (1, "c", 0.7, 1, "stretch"),
        (1, "d", 0.1, 0, "stretch"),
    ]
    recommendations = rules.recommend(
        table(spark, schema, rows),
        3,
        only_label="stretch",
        least_score=0.2,
        most_trip_share=0.5,
    )
    assert collect_sorted_rows(recommendations, "category_cd", "rank") == [("c", 1)]


def test_saved_factor_model_recovers_synthetic_preferences_without_64_bit_id_collisions(
    spark, tmp_path
):
    preferences = {5 + n * 2**32: "abcd" if n % 2 else "wxyz" for n in range(40)}
    ratings = [
        (member, c, 3.0)
        for n, (member, categories) in enumerate(preferences.items())
        for c in categories
        if c != categories[n // 2 % 4]
    ]
    outputs = Outputs(spark, RunConfig(output_dir=str(tmp_path)))
    training_set = TrainingSet(
        table(spark, "mbrshp_sid bigint, category_cd string, rating double", ratings)
    )
    training_set.fit(FactorSettings(), seed=1).save(outputs, "model")
    slate = table(
        spark,
        "mbrshp_sid bigint, category_cd string",
        [(member, c) for member in preferences for c in "abcdwxyz"],
    )
    recommendations = rules.recommend(
        FactorModel.load(outputs, "model").score(slate), 4
    )
    assert collect_sorted_rows(recommendations, *MEMBER_CATEGORY_KEY) == [
        (member, c) for member, categories in preferences.items() for c in categories
    ]


def test_factor_model_beats_popularity_baseline_on_held_out_purchases(
    spark, data_root, tmp_path
):
    config = RunConfig(output_dir=str(tmp_path))
    scores = recommender_jobs.cf_train_model(
        spark, f"{data_root}/sf0.01", config
    ).toPandas()
    buyer_counts = scores[scores.past_trips > 0].groupby("category_cd").size()
    unseen = scores[scores.past_trips == 0]
    assert len(scores) == scores.mbrshp_sid.nunique() * scores.category_cd.nunique()
    assert (scores.score >= 0).all()
    assert auc(unseen.score, unseen.future_trips > 0) >= auc(
        unseen.category_cd.map(buyer_counts), unseen.future_trips > 0
    )
    assert json.loads((tmp_path / "recommender/AH5/model/evaluation.json").read_text())[
        "pairs"
    ] == len(scores)

    curve = recommender_jobs.cf_hit_rate_curve(
        spark, f"{data_root}/sf0.01", RunConfig(scores_dir=str(tmp_path))
    )
    pair_count, max_midpoint = curve.agg(F.sum("pairs"), F.max("midpoint")).first()
    assert (pair_count, max_midpoint) == (
        len(unseen),
        pytest.approx(unseen.score.max(), abs=0.01),
    )


def test_tuning_grid_supports_multiple_rating_types(spark, data_root, tmp_path):
    config = RunConfig(output_dir=str(tmp_path))
    rating_types = ["binary", "normalised"]
    grid = {"ratings": rating_types, "by_size": [False, True], "iterations": [2]}
    recommender_jobs.cf_tune_model(spark, f"{data_root}/sf0.001", config, grid)
    trials = Outputs(spark, config).read_document(f"recommender/AH5/tuning/{AS_OF}")
    assert [
        (trial["ratings"], trial["by_member"], trial["by_size"])
        for trial in trials
        if trial["rmse"] > 0
    ] == [
        (rating_type, rating_type == "normalised", by_size)
        for rating_type in rating_types
        for by_size in (False, True)
    ]
    assert len({trial["rmse"] for trial in trials}) == 4


@pytest.mark.job("cf_tune_model")
def test_tuning_evaluates_every_parameter_combination_on_full_slate(result, expected):
    future_trips = [row["future_trips"] for row in expected.rows("cf_baseline_slate")]
    assert index_by_key(result, "model_rank", "alpha").keys() == {
        (10, 1),
        (10, 5),
        (15, 1),
        (15, 5),
    }
    assert [row for row in result if row["is_best"]] == [
        min(result, key=lambda row: row["rmse"])
    ]
    for row in result:
        assert (row["pairs"], row["zero_rmse"]) == (
            len(future_trips),
            pytest.approx(sqrt(np.mean(np.square(future_trips)))),
        )
        assert row["rmse"] <= row["zero_rmse"] + 0.25


@pytest.mark.job("cf_recommend")
def test_recommendations_follow_business_rules_and_rank_by_score(result, expected):
    ratings = expected.rows("cf_prepare_ratings")
    reasons = index_by_key(expected.rows("cf_business_rules"), *MEMBER_CATEGORY_KEY)
    ah5_rows = index_by_key(
        [row for row in result if row["level"] == "AH5"], *MEMBER_CATEGORY_KEY
    )
    assert ah5_rows.keys() == {
        (m, c)
        for m in {r[MEMBER_CATEGORY_KEY[0]] for r in ratings}
        for c in {r[MEMBER_CATEGORY_KEY[1]] for r in ratings}
    }
    assert all(
        row["eligible"] == (reasons[pair]["reason"] == "ok")
        for pair, row in ah5_rows.items()
    )
    ranks_by_member_level = defaultdict(list)
    for row in sorted(result, key=lambda row: (-row["score"], row["category_cd"])):
        assert row["score"] >= 0 if row["eligible"] else row["score"] <= 0
        ranks_by_member_level[row["mbrshp_sid"], row["level"]].append(row["rank"])
    assert {level for _, level in ranks_by_member_level} == {"AH4", "AH5"}
    assert all(
        ranks == list(range(1, len(ranks) + 1))
        for ranks in ranks_by_member_level.values()
    )


@pytest.mark.job("near_best_category")
def test_near_best_category_is_selected_from_member_candidates(result, expected):
    candidates = index_by_key(expected.rows("near_best_choices"), *MEMBER_CATEGORY_KEY)
    assert index_by_key(result, "mbrshp_sid").keys() == {
        member for member, _ in candidates
    }
    assert all(
        row == candidates[pair]
        for pair, row in index_by_key(result, *MEMBER_CATEGORY_KEY).items()
    )
    assert any(row["score"] < row["best_score"] for row in result)


def test_logistic_curve_fit_recovers_parameters(spark):
    points = (
        spark.range(50)
        .select((col("id") / 50).alias("x"))
        .withColumn("y", LogisticCurve(0.6, 17.0, 0.43)(col("x")))
    )
    assert vars(LogisticCurve.fit(points, "x", "y")) == pytest.approx(
        {"m": 0.6, "k": 17.0, "x0": 0.43}, rel=0.01
    )


@pytest.mark.job("cf_calibrate_scores")
def test_calibration_fits_hit_rates_as_well_as_grid_search(result):
    x, y, fitted = (
        np.array([row[name] for row in result])
        for name in ("midpoint", "hit_rate", "fitted")
    )
    errors = []
    for k in np.geomspace(0.01, 100, 150):
        sigmoids = 1 / (
            1 + np.exp(-np.clip(k * (x - np.linspace(-5, 5, 2001)[:, None]), -300, 300))
        )
        amplitudes = np.clip(sigmoids @ y / np.square(sigmoids).sum(axis=1), 0, 1)
        errors.append(np.square(amplitudes[:, None] * sigmoids - y).sum(axis=1).min())
    assert np.square(fitted - y).sum() <= 1.001 * min(errors)


def test_factor_scores_are_independent_of_session_partitioning(spark, unmerged):
    def fit_and_score(session):
        ratings = session.range(160_000).selectExpr(
            "id div 40 as mbrshp_sid",
            "string(id % 40 * 2 + abs(hash(id)) % 2) as category_cd",
            "id % 7 + 1 as rating",
        )
        model = TrainingSet(ratings).fit(FactorSettings(rank=3, iterations=2), seed=1)
        return [
            score
            for *_, score in collect_sorted_rows(
                model.score(ratings.where("mbrshp_sid < 20"))
            )
        ]

    assert fit_and_score(spark) == pytest.approx(fit_and_score(unmerged), abs=1e-4)
