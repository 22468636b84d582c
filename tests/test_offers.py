import pytest

from tests.builders import AS_OF, table, build_tables, collect_sorted_rows
from tillwise.config import RunConfig
from tillwise.offers import affinity, catalogue
from tillwise.offers.bank import OfferBank
from tillwise.offers.planning import OfferPlan
from tillwise.recommender.scoring import predictions_name
from tillwise.sources.outputs import Outputs
from tillwise.sources.schemas import CAMPAIGN_OFFERS_SCHEMA


@pytest.fixture
def bank(spark, tmp_path):
    return OfferBank(Outputs(spark, RunConfig(output_dir=str(tmp_path))))


def load(bank, campaign, coupon_numbers):
    offers = table(
        bank.out.spark,
        "cpn_nbr string, experiment_id bigint",
        [(coupon_number, campaign) for coupon_number in coupon_numbers],
    )
    bank.load(offers, campaign, f"run {campaign}")
    return collect_sorted_rows(
        bank.read(), "cpn_nbr", "experiment_id", "state", "replaced_by"
    )


def test_load_is_idempotent_and_removing_offer_restores_previous_row(bank):
    load(bank, 1, "ab")
    loaded_rows = load(bank, 2, "bc")
    assert loaded_rows == [
        ("a", 1, "current", None),
        ("b", 1, "displaced", 2),
        ("b", 2, "current", None),
        ("c", 2, "current", None),
    ]
    assert load(bank, 2, "bc") == loaded_rows
    assert collect_sorted_rows(bank.audit_log(), "run_name", "run_date") == [
        ("run 2", AS_OF)
    ]
    assert load(bank, 2, "d") == [
        ("a", 1, "current", None),
        ("b", 1, "current", None),
        ("d", 2, "current", None),
    ]


def test_failed_load_leaves_offer_bank_unchanged(spark, bank):
    load(bank, 1, "a")
    new_offers = spark.range(1).selectExpr(
        "'b' as cpn_nbr", "2L as experiment_id", "'text' as cpn_desc", "id"
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        bank.load(new_offers.selectExpr("*", "1 / id as broken"), 2, "stops")
    assert collect_sorted_rows(bank.current(), "cpn_nbr") == [("a",)]
    bank.load(new_offers, 2, "again")
    assert collect_sorted_rows(bank.current(), "cpn_nbr", "cpn_desc") == [
        ("a", None),
        ("b", "text"),
    ]


def test_offer_with_excluded_article_can_be_force_included(spark):
    offer_defaults = {
        "experiment_id": 1,
        "cpn_type": "article",
        "eligible": 1,
        "promo_type": "Paper Coupon",
        "article_list": "7, 8",
    }
    overrides = {
        "a": {},
        "b": {},
        "c": {"eligible": None},
        "d": {"article_list": " ,"},
        "e": {"cpn_type": "basket"},
    }
    offers = table(
        spark,
        CAMPAIGN_OFFERS_SCHEMA,
        [
            offer_defaults | {"cpn_nbr": coupon_number} | fields
            for coupon_number, fields in overrides.items()
        ],
    )
    exclusions = table(
        spark,
        "level string, code string, rule_id int, exclusion_type string",
        [("ARTICLE", "8", 1, "Content")],
    )
    catalogue_df = catalogue.build_catalogue(
        offers,
        catalogue.find_excluded_articles(offers, exclusions),
        forced_in=["b", "c"],
    )
    assert dict(collect_sorted_rows(catalogue_df, "cpn_nbr", "status")) == {
        "a": "excluded",
        "b": "kept",
        "c": "ineligible",
        "d": "no_articles",
        "e": "kept",
    }


def test_excluded_offer_is_not_selected_for_its_category(spark):
    offers = table(
        spark,
        "cpn_nbr string, cpn_type string",
        [(coupon_number, "article") for coupon_number in "abcd"],
    )
    primary_categories = table(
        spark,
        "cpn_nbr string, home_category string",
        [(coupon_number, "shampoo") for coupon_number in "abcd"],
    )
    demand = table(
        spark, "cpn_nbr string, adjusted_trips double", [("a", 9.0), ("c", 5.0)]
    )
    eligibility_df = affinity.compute_offer_eligibility(
        offers,
        primary_categories,
        demand,
        heroes=["b"],
        excluded=["a"],
        forced_in=["d"],
    )
    assert collect_sorted_rows(
        eligibility_df,
        "cpn_nbr",
        "hero_eligible",
        "backfill_eligible",
        "substitute",
        "reason",
    ) == [
        ("a", 0, 0, None, "excluded"),
        ("b", 1, 0, "c", "substituted"),
        ("c", 0, 1, None, "eligible"),
        ("d", 0, 1, None, "forced_in"),
    ]


def test_published_model_scores_can_replace_the_baseline(spark, tmp_path):
    schema = "mbrshp_sid bigint, category_cd string, score double, past_trips bigint, relative_trips double"
    rows = [(1, "tea", 0.25, 0, 0.0), (1, "jam", -0.9, 0, 0.0)]
    Outputs(spark, RunConfig(output_dir=str(tmp_path))).table(
        predictions_name("AH5"), table(spark, schema, rows)
    )
    offer_defaults = {"experiment_id": 7, "cpn_type": "category"}
    tables = build_tables(
        spark,
        RunConfig(scores_dir=str(tmp_path)),
        members=[{"mbrshp_sid": 1, "mbrshp_nbr": "1", "mail_status": "Y"}],
        item_master=[
            {"gtin_cd": code, "article_nbr": code, "ah5_cd": code}
            for code in ("tea", "jam")
        ],
        campaign_cells=[{"cell_id": 1, "experiment_id": 7}],
        campaign_offers=[
            offer_defaults | {"cpn_nbr": "a", "ah5_list": "tea,jam"},
            offer_defaults | {"cpn_nbr": "b", "ah5_list": "jam"},
        ],
    )
    scored_df = (
        OfferPlan(tables, seasonal=False).pool.candidates().dropna(subset="score")
    )
    assert collect_sorted_rows(scored_df, "cpn_nbr", "category_cd", "score") == [
        ("a", "tea", 0.25)
    ]
