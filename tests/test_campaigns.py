"""Test sequential campaign steps against plain Python reference implementations that process one member at a time."""

import hashlib
import random
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal
from math import ceil, floor, sqrt

import pytest

from tests.builders import table, collect_sorted_rows
from tests.comparison import assert_same_rows, index_by_key
from tillwise.campaigns import jobs
from tillwise.campaigns.closures import ClosureAllocation
from tillwise.campaigns.layouts import SlotGroup, fill_layouts
from tillwise.campaigns.print_order import permuted_slot_number
from tillwise.config import RunConfig
from tillwise.delivery.mail import write_mail_files
from tillwise.plans.campaign import CampaignRun, campaign_end_to_end
from tillwise.sources.outputs import Outputs
from tillwise.sources.schemas import CAMPAIGN_OFFERS_SCHEMA, OFFER_ASSIGNMENTS_SCHEMA

SLOT_KEY = ("cell_id", "mbrshp_sid", "slot_nbr")


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_slot_mapping_must_be_a_permutation():
    with pytest.raises(ValueError, match="permutation"):
        permuted_slot_number({1: 2})


def test_audience_includes_extra_members_unless_in_control_group(
    spark, data_dir, expected, tmp_path
):
    member_number_counts = Counter(
        member["mbrshp_nbr"] for member in expected.rows("member_master")
    )
    member_by_status = {
        m["mail_status"]: m["mbrshp_sid"]
        for m in expected.rows("member_master")
        if member_number_counts[m["mbrshp_nbr"]] == 1
    }
    (tmp_path / "extra.csv").write_text(
        "mbrshp_sid\n" + "".join(f"{member_by_status[code]}\n" for code in "NNCY")
    )
    config = RunConfig(output_dir=str(tmp_path / "out"))
    actual = collect_sorted_rows(
        jobs.build_audience(spark, data_dir, config, [str(tmp_path / "extra.csv")]),
        "mbrshp_sid",
    )
    assert actual == sorted(
        zip(
            [
                member_by_status["N"],
                *(member["mbrshp_sid"] for member in expected.rows("audience")),
            ]
        )
    )
    with pytest.raises(FileExistsError):
        jobs.build_audience(spark, data_dir, config)


@pytest.mark.parametrize("frontfill_first", [False, True])
def test_layouts_are_filled_greedily(spark, frontfill_first):
    rng = random.Random(6)
    groups = [SlotGroup(2), SlotGroup(2, universal=True), SlotGroup(1), SlotGroup(3)]
    fill_steps = [
        (group_nbr, is_backfill) for group_nbr in range(1, 5) for is_backfill in (0, 1)
    ]
    ranked_offers = {
        (member, *step): rng.sample("abcdefg", rng.randint(0, 3))
        for member in range(150)
        for step in fill_steps
    }
    expected_rows = []
    for member in range(150):
        slots_by_group, used_offers = defaultdict(list), set()
        for group_nbr, is_backfill in (
            sorted(fill_steps, key=lambda step: step[1])
            if frontfill_first
            else fill_steps
        ):
            group = groups[group_nbr - 1]
            for offer in ranked_offers[member, group_nbr, is_backfill]:
                if len(slots_by_group[group_nbr]) < group.size and (
                    group.universal or offer not in used_offers
                ):
                    slots_by_group[group_nbr].append((group_nbr, offer, is_backfill))
                    used_offers |= set() if group.universal else {offer}
        expected_rows += [
            (member, n, *slot)
            for n, slot in enumerate(
                (s for g in sorted(slots_by_group) for s in slots_by_group[g]), start=1
            )
        ]

    schema = "layout string, mbrshp_sid int, slot_group int, is_backfill int, rank int, cpn_nbr string"
    rows = [
        ("L", *key, rank, offer)
        for key, offers in ranked_offers.items()
        for rank, offer in enumerate(offers, start=1)
    ]
    filled_df = fill_layouts(
        table(spark, schema, rng.sample(rows, len(rows))),
        {"L": groups},
        frontfill_first,
    )
    assert (
        collect_sorted_rows(
            filled_df, "mbrshp_sid", "slot_nbr", "slot_group", "cpn_nbr", "is_backfill"
        )
        == expected_rows
    )


@pytest.mark.job("spend_tier_email_test")
def test_email_experiment_splits_arms_four_to_one(results, result, expected):
    assert_same_rows(
        results["spend_tier_email_test"].table.drop_columns("arm"),
        expected.table("spend_tier_offers"),
    )
    assert abs(
        sum(row["arm"] == "Test" for row in result) - 0.8 * len(result)
    ) <= 1 + 1.6 * sqrt(len(result))


def allocate(assignments, offers, eligible_pairs, one_per_category=False):
    """Return the expected offer and allocation method for each slot after all four closure passes."""
    closures = sorted(
        (o for o in offers if o["closure_priority"] is not None),
        key=lambda o: (o["closure_priority"], o["cpn_nbr"]),
    )
    categories = {
        o["cpn_nbr"]: o["closure_ah5_list"] if one_per_category else o["cpn_nbr"]
        for o in closures
    }
    replaceable_offers = {
        o["cpn_nbr"] for o in offers if o["cpn_type"] == "article"
    } - categories.keys()
    slots = [
        row | {"method": "NATURAL" if row["cpn_nbr"] in categories else "NONE"}
        for row in assignments
    ]
    mailed_count = len(
        {
            (slot["cell_id"], slot["mbrshp_sid"])
            for slot in slots
            if slot["mail_flag"] == 1
        }
    )
    for method, share_column in (
        ("SWAP", "max_share"),
        ("HIT_MIN", "min_share"),
        ("SWAP_BF", "max_share"),
        ("HIT_MAX", "max_share"),
    ):
        for offer in closures:
            cpn_nbr, is_hit, best_slots = offer["cpn_nbr"], method.startswith("HIT"), {}
            covered_members = {
                (s["cell_id"], s["mbrshp_sid"])
                for s in slots
                if categories.get(s["cpn_nbr"]) == categories[cpn_nbr]
            }
            for slot in sorted(slots, key=lambda slot: slot["slot_nbr"]):
                is_low_priority = (
                    slot["slot_nbr"] in (11, 12) or slot["is_backfill"] == 1
                )
                matches_fill_type = slot["is_backfill"] == (method == "SWAP_BF")
                is_equivalent = (
                    matches_fill_type and slot["cpn_nbr"] == offer["equivalent_cpn_nbr"]
                )
                member_key = (slot["cell_id"], slot["mbrshp_sid"])
                if (
                    slot["mail_flag"] == 1
                    and slot["cpn_nbr"] in replaceable_offers
                    and (is_low_priority if is_hit else is_equivalent)
                ):
                    if (
                        member_key not in covered_members
                        and (member_key[1], cpn_nbr) in eligible_pairs
                    ):
                        best_slots[member_key] = slot
            ranked_slots = sorted(
                best_slots.values(),
                key=lambda s: (
                    is_hit * s["slot_nbr"],
                    sha256_hex(f"{offer['experiment_id']}{cpn_nbr}{s['mbrshp_sid']}"),
                    -s["cell_id"],
                ),
                reverse=True,
            )
            remaining_quota = floor((offer[share_column] or 0) * mailed_count) - sum(
                slot["cpn_nbr"] == cpn_nbr for slot in slots
            )
            for slot in ranked_slots[: max(remaining_quota, 0)]:
                slot |= {"cpn_nbr": cpn_nbr, "method": method}
    return {
        key: (slot["cpn_nbr"], slot["method"])
        for key, slot in index_by_key(slots, *SLOT_KEY).items()
    }


@pytest.mark.job("assign_closures")
def test_closure_allocation_matches_four_pass_reference(result, expected):
    assignments = expected.rows("last_assignments")
    offers = [
        offer
        for offer in expected.rows("offers")
        if offer["experiment_id"] == assignments[0]["experiment_id"]
    ]
    eligible_pairs = {
        (row["mbrshp_sid"], row["cpn_nbr"])
        for row in expected.rows("closure_eligibility")
        if row["eligible"]
    }
    actual = {
        key: (row["cpn_nbr"], row["closure_method"])
        for key, row in index_by_key(result, *SLOT_KEY).items()
    }
    assert actual == allocate(assignments, offers, eligible_pairs)


def test_closures_can_be_limited_to_one_per_category(unmerged):
    rng = random.Random(8)
    fields = (
        "cpn_nbr",
        "closure_priority",
        "closure_ah5_list",
        "min_share",
        "max_share",
        "equivalent_cpn_nbr",
    )
    offer_rows = [
        ("x", 1, "tea", Decimal("0.2"), Decimal("0.5"), "a"),
        ("y", 1, "tea", Decimal("0.99"), None, None),
        ("z", 2, "jam", None, Decimal("0.6"), "b"),
        *((cpn_nbr, *[None] * 5) for cpn_nbr in "abcd"),
    ]
    offers = [
        dict(zip(fields, row), experiment_id=7, cpn_type="article")
        for row in offer_rows
    ]
    assignments = [
        dict(
            zip(SLOT_KEY, (cell, member, slot)),
            experiment_id=7,
            cpn_nbr=rng.choice([*"abcd" * 6, *"xyz?", None]),
        )
        | {"is_backfill": rng.randint(0, 1), "mail_flag": int(member % 7 > 0)}
        for cell in (1, 2)
        for member in range(50)
        for slot in (1, 2, 12)
    ]
    eligible_pairs = {
        (member, cpn_nbr)
        for member in range(48)
        for cpn_nbr in "xyz"
        if rng.random() < 0.8
    }
    allocation = ClosureAllocation(
        table(unmerged, OFFER_ASSIGNMENTS_SCHEMA, assignments),
        table(unmerged, CAMPAIGN_OFFERS_SCHEMA, offers),
        table(
            unmerged,
            "mbrshp_sid bigint, cpn_nbr string, eligible int",
            [(*pair, 1) for pair in eligible_pairs],
        ),
        one_per_category=True,
    )
    actual = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            allocation.run(), *SLOT_KEY, "cpn_nbr", "closure_method"
        )
    }
    assert actual == allocate(
        assignments, offers, eligible_pairs, one_per_category=True
    )
    assert {method for _, method in actual.values()} == {
        "NONE",
        "NATURAL",
        "SWAP",
        "HIT_MIN",
        "SWAP_BF",
        "HIT_MAX",
    }
    assert [offer["cpn_nbr"] for offer in allocation.report() if offer["short"]] == [
        "y"
    ]


@pytest.mark.parametrize(("relax", "relaxed"), [(False, 0), (True, 2)])
def test_relaxing_one_per_category_fills_unmet_quota(spark, relax, relaxed):
    base_offer = {"experiment_id": 7, "cpn_type": "article"}
    closure_offer = base_offer | {"closure_ah5_list": "tea", "min_share": 0.5}
    offers = [
        base_offer | {"cpn_nbr": "a"},
        *(closure_offer | {"cpn_nbr": n, "closure_priority": 1} for n in "xy"),
    ]
    allocation = ClosureAllocation(
        table(
            spark,
            OFFER_ASSIGNMENTS_SCHEMA,
            [(member, 7, 1, slot, "a", 1, 1) for member in range(4) for slot in (1, 2)],
        ),
        table(spark, CAMPAIGN_OFFERS_SCHEMA, offers),
        table(
            spark,
            "mbrshp_sid bigint, cpn_nbr string, eligible int",
            [(m, n, 1) for m in (0, 1) for n in "xy"],
        ),
        one_per_category=True,
        relax=relax,
    )
    assert collect_sorted_rows(allocation.state, "mbrshp_sid") == [(0,), (1,)]
    assert Counter(row.cpn_nbr for row in allocation.run().collect()) == Counter(
        x=2, y=relaxed, a=6 - relaxed
    )


@pytest.mark.parametrize("parts", [1, 10])
def test_writes_one_mail_file_per_campaign_unless_multiple_parts_requested(
    unmerged, tmp_path, parts
):
    records_df = unmerged.range(1010).selectExpr(
        "if(id < 10, 1, 2) as experiment_id", "id as mbrshp_sid"
    )
    written_df = write_mail_files(
        Outputs(unmerged, RunConfig(output_dir=str(tmp_path))),
        records_df,
        [1, 2],
        parts,
    )
    file_counts = Counter(path.parent.name for path in tmp_path.rglob("*.csv"))
    assert collect_sorted_rows(written_df) == collect_sorted_rows(records_df)
    assert len(file_counts) == 2 and min(parts, 2) <= max(file_counts.values()) <= parts


def test_configured_campaign_resumes_after_failure_and_writes_valid_mail_file(
    spark, data_root, tmp_path, monkeypatch
):
    data_dir = f"{data_root}/sf0.001"
    config = RunConfig(output_dir=str(tmp_path))
    groups = [
        {
            "size": 1,
            "offer_type": "basket",
            "frontfill": {"type": "basket_tier"},
            "backfill": {"type": "hardest"},
        },
        {
            "size": 1,
            "frontfill": {"type": "fixed", "otherwise": "placeholder"},
            "backfill": None,
        },
        {"size": 4, "offer_type": "article"},
    ]

    def run_campaign():
        return campaign_end_to_end(
            spark,
            data_dir,
            config,
            layouts={"A": groups, "B": groups},
            pieces_per_member=2,
        )

    def circulation(_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CampaignRun, "circulation", circulation)
        run_campaign()
    assignment_files = set((tmp_path / "campaign" / "assigned").iterdir())
    records = run_campaign().collect()
    outputs = Outputs(spark, config)
    assert set((tmp_path / "campaign" / "assigned").iterdir()) == assignment_files

    offer_types = dict(
        collect_sorted_rows(outputs.read("campaign/offers"), "cpn_nbr", "cpn_type")
    )
    assert (
        len({record.mbrshp_sid for record in records})
        == len(records)
        == outputs.read("campaign/audience").count()
    )
    for record in records:
        assert [offer_types.get(record[f"cpn{n}"]) for n in range(1, 8)] == [
            "basket",
            None,
            *["article"] * 4,
            None,
        ]
    assert all(
        check.passed for check in outputs.read("campaign/audit/integrity").collect()
    )
    with pytest.raises(FileExistsError):
        campaign_end_to_end(spark, data_dir, replace(config, seed=1))
