"""End-to-end tests for recommender and propensity model runs."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from tests.builders import table
from tests.comparison import index_by_key
from tillwise.config import RunConfig
from tillwise.plans import propensity
from tillwise.plans.propensity import propensity_end_to_end
from tillwise.plans.recommender import recommender_end_to_end
from tillwise.sources.outputs import Outputs

MEMBER_OFFER_KEY = ("mbrshp_sid", "cpn_nbr")
MEMBER_WEEK_KEY = ("mbrshp_sid", "week_end")


@pytest.fixture
def out(spark, tmp_path):
    return Outputs(spark, RunConfig(output_dir=str(tmp_path)))


@pytest.mark.job("recommender_end_to_end")
@pytest.mark.job("cf_recommend")
def test_offer_score_is_max_positive_score_across_targets(results, expected):
    recommendations = index_by_key(
        results["cf_recommend"].table.to_pylist(), "mbrshp_sid", "level", "category_cd"
    )
    members = {member for member, *_ in recommendations} & {
        row["mbrshp_sid"] for row in expected.rows("audience")
    }
    targets = defaultdict(list)
    for row in expected.rows("offer_targets"):
        targets[row["cpn_nbr"]].append((row["level"], row["category_cd"]))

    actual = index_by_key(
        results["recommender_end_to_end"].table.to_pylist(), *MEMBER_OFFER_KEY
    )
    assert actual.keys() == {(member, offer) for member in members for offer in targets}
    assert {row["level"] for row in actual.values()} == {"AH5", "AH4", None}
    for (member, offer), row in actual.items():
        scores = {
            target: recommendations[member, *target]["score"]
            for target in targets[offer]
            if (member, *target) in recommendations
        }
        level_counts = Counter(level for level, _ in targets[offer])
        max_score = max(scores.values(), default=0)
        assert (row["ah5_targets"], row["ah4_targets"]) == (
            level_counts["AH5"],
            level_counts["AH4"],
        )
        if max_score > 0:
            assert [
                row["score"],
                scores[row["level"], row["category_cd"]],
            ] == pytest.approx([max_score] * 2, abs=1e-6)
        else:
            assert (row["score"], row["level"], row["category_cd"]) == (
                None,
                None,
                None,
            )
