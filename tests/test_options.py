"""Tests for jobs run on the tiny shop dataset with non-default options, or run in sequence."""

from dataclasses import replace
from pathlib import Path

import pytest

from tests.builders import days_ago, collect_sorted_rows
from tests.running import get_physical_plan
from tests.tiny_shop import make_offer, write_shop
from tillwise.audits.jobs import audit_campaign
from tillwise.campaigns.jobs import campaign_sizing
from tillwise.categories.jobs import category_profile
from tillwise.config import RunConfig
from tillwise.delivery.jobs import mail_file, measurement_cell_register
from tillwise.features.families import weekly_transactions
from tillwise.features.transactions import compute_activity
from tillwise.plans.campaign import campaign_end_to_end
from tillwise.ranking.jobs import rank_by_popularity, rank_by_trips
from tillwise.recommender.scoring import Recommender
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import Tables


@pytest.fixture
def config(tmp_path) -> RunConfig:
    return RunConfig(output_dir=str(tmp_path / "out"))


def test_mail_file_reflects_campaign_options_and_layout_width(spark, tmp_path, config):
    basket_offers = [
        make_offer(
            10, str(30 + n), "basket", None, str(20 + n), cpn_dollar_threshold=200
        )
        for n in range(12)
    ]
    shop_path = write_shop(spark, tmp_path, campaign_offers=basket_offers)
    (tmp_path / "extra.csv").write_text("mbrshp_sid\n3\n")
    article_group = {"size": 2, "offer_type": "article"}
    layouts = {
        "A": [
            article_group,
            {
                "size": 14,
                "offer_type": "basket",
                "frontfill": {"type": "hardest"},
                "backfill": None,
            },
        ],
        "B": [article_group, article_group | {"size": 1, "universal": True}],
    }
    mail_df = campaign_end_to_end(
        spark,
        shop_path,
        config,
        layouts,
        extra_lists=[str(tmp_path / "extra.csv")],
        overrides={"never_backfill": ["22"]},
        rest_days=30,
        sort_slots_by=["-dollar_off"],
        pieces_per_member=2,
        holdout_percent=0,
    )
    # Offer 21 is in cooldown for member 1. Member 3 is only on the extra list and cannot get offer 22 as backfill.
    assert collect_sorted_rows(
        mail_df, "mbrshp_sid", "cpn1", "cpn2", "cpn3", "cpn15", "cpn16"
    ) == [
        (1, "41", "40", "39", "22", None),
        (2, "22", "22", "21", None, None),
        (3, "41", "40", "39", "21", None),
    ]
    findings_df = Outputs(spark, config).read("campaign/audit/integrity")
    assert collect_sorted_rows(
        findings_df.where("passed = 0"), "check_name", "failures"
    ) == [("slot_count", 2)]


def test_default_layouts_pass_integrity_audit(spark, data_root, config):
    campaign_end_to_end(spark, f"{data_root}/sf0.001", config)
    outputs = Outputs(spark, config)
    assert collect_sorted_rows(
        outputs.read("campaign/final_assignments").select("layout").distinct()
    ) == [("A",), ("B",)]
    assert outputs.read("campaign/audit/integrity").where("passed = 0").collect() == []


def test_mail_file_overwrite_requires_force_and_preserves_other_campaigns(
    spark, shop_dir, config
):
    def list_mail_files(campaign_id: int) -> list[Path]:
        return list(
            Path(config.output_dir, f"mail_files/experiment_id={campaign_id}").glob(
                "*.csv"
            )
        )

    mail_file(spark, shop_dir, replace(config, campaign=8))
    mail_file(spark, shop_dir, replace(config, campaign=9))
    campaign_8_files = list_mail_files(8)
    campaign_9_files = list_mail_files(9)
    with pytest.raises(FileExistsError):
        mail_file(spark, shop_dir, config)
    wider_df = mail_file(
        spark, shop_dir, replace(config, campaign=9, force=True), slots=15
    )
    assert collect_sorted_rows(wider_df, "mbrshp_sid", "cpn15") == [
        (1, None),
        (2, None),
    ]
    assert (
        list_mail_files(8) == campaign_8_files
        and list_mail_files(9) != campaign_9_files
        and len(list_mail_files(9)) == 1
    )


def test_category_profile_preserves_previously_written_levels(spark, shop_dir, config):
    for level in ("AH4", "AH5"):
        category_profile(spark, shop_dir, config, [level])
    outputs = Outputs(spark, config)
    for folder in ("category_profile", f"archive/{config.as_of}/category_profile"):
        assert collect_sorted_rows(outputs.read(f"{folder}/AH4"), "code") == [
            ("drinks",),
            ("pets",),
        ]
    assert {path.parent.name for path in Path(config.output_dir).rglob("*.csv")} == {
        "AH4",
        "AH5",
    }


def test_cell_register_continues_id_sequence_and_is_idempotent(spark, shop_dir, config):
    initial_rows = collect_sorted_rows(
        measurement_cell_register(spark, shop_dir, config, {9: [91]})
    )
    updated_rows = collect_sorted_rows(
        measurement_cell_register(spark, shop_dir, config, {8: [], 9: [90]})
    )
    assert [row[:2] for row in updated_rows] == [
        (cell_id, 8 if cell_id < -24 else 9) for cell_id in range(-46, 0)
    ]
    assert (
        updated_rows[22:] == initial_rows
        and collect_sorted_rows(measurement_cell_register(spark, shop_dir, config))
        == updated_rows
    )


def test_sizing_accepts_custom_dates_and_rates_and_applies_thresholds_per_receipt(
    spark, tmp_path
):
    offers = [
        make_offer(
            9, str(threshold), "basket", None, "4", cpn_dollar_threshold=threshold
        )
        for threshold in (60, 61)
    ]
    assignments = [
        (1, 9, 90, threshold, str(threshold), 0, 1) for threshold in (60, 61)
    ]
    shop_path = write_shop(
        spark, tmp_path, campaign_offers=offers, offer_assignments=assignments
    )
    sizing_df = campaign_sizing(
        spark,
        shop_path,
        start=days_ago(100),
        end=str(days_ago(0)),
        days_back=0,
        rates={"basket": 0.5},
    )
    assert collect_sorted_rows(
        sizing_df.where("impressions > 0"), "cpn_nbr", "qualified", "budget"
    ) == [("11", 0, None), ("12", 0, None), ("60", 1, 2), ("61", 0, 0)]


def test_popularity_ties_at_cutoff_are_broken_by_member_trips(spark, shop_dir):
    ranked_df = rank_by_popularity(spark, shop_dir, k=1).where("cpn_type = 'article'")
    assert collect_sorted_rows(ranked_df, "mbrshp_sid", "cpn_nbr") == [
        (1, "21"),
        (2, "22"),
    ]


def test_rank_by_trips_avoids_member_offer_cross_product(spark, shop_dir):
    assert "inline(" not in get_physical_plan(rank_by_trips(spark, shop_dir))


@pytest.mark.parametrize(
    ("most", "kept"), [(3, ["cold", "dog", "hot"]), (2, ["dog", "hot"])]
)
def test_categories_are_filtered_by_sales_only_above_max_categories(
    spark, shop_dir, most, kept
):
    recommender = Recommender(
        Tables(spark, shop_dir), trips_only=True, max_categories=most
    )
    assert collect_sorted_rows(recommender.interactions.matrix, "category_cd") == list(
        zip(kept)
    )


def test_audit_optionally_includes_affinity_rank_per_slot(spark, shop_dir):
    audit_df = audit_campaign(spark, shop_dir, with_affinity=True)
    assert collect_sorted_rows(
        audit_df, "mbrshp_sid", "slot_nbr", "trips", "affinity_rank"
    ) == [
        (1, 1, 2, 1),
        (1, 2, None, None),
        (1, 3, None, None),
        (2, 1, 1, 2),
        (2, 2, 1, 2),
    ]
