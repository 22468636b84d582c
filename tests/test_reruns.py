"""Tests for the outputs jobs write and how reruns handle existing outputs."""

from dataclasses import replace
from datetime import date

import pytest

from tests.builders import collect_sorted_rows
from tillwise.campaigns.jobs import assign_closures, select_circulation
from tillwise.config import RunConfig
from tillwise.delivery.jobs import measurement_assignments
from tillwise.loading.jobs import sample_members_cascade
from tillwise.sources.outputs import Outputs


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def out(spark, tmp_path):
    return Outputs(spark, RunConfig(output_dir=str(tmp_path)))


def test_stored_sample_is_reused_regardless_of_seed(spark, small, out):
    member_df = (
        spark.read.parquet(f"{small}/member_history.parquet")
        .select("mbrshp_sid")
        .limit(1)
    )
    stored_sample = collect_sorted_rows(out.table("sample/members", member_df))
    counts_df = sample_members_cascade(
        spark, small, replace(out.config, seed=9), reuse=True
    )
    assert (
        collect_sorted_rows(counts_df.where("history_rows > 0"), "mbrshp_sid")
        == stored_sample
    )


def test_assign_closures_reads_existing_backup(spark, small, out):
    first_slots_df = spark.read.parquet(f"{small}/offer_assignments.parquet").where(
        "experiment_id = 710 and slot_nbr < 4"
    )
    backup_df = out.table("closures/710/backup", first_slots_df.distinct())
    updated_df = assign_closures(spark, small, out.config)
    slot_key = ("cell_id", "mbrshp_sid", "slot_nbr")
    assert collect_sorted_rows(
        updated_df, *slot_key, "original_cpn_nbr"
    ) == collect_sorted_rows(backup_df, *slot_key, "cpn_nbr")
    assert any(offer["short"] for offer in out.read_document("closures/710/quotas"))


def test_campaigns_are_added_to_measurement_once(spark, small, out):
    offer_by_version = {version: f"offer {version}" for version in "ABC"}
    previous_df = measurement_assignments(
        spark, small, replace(out.config, campaign=709), offer_by_version
    )
    assert {offer for (offer,) in collect_sorted_rows(previous_df, "cpn_nbr")} & {
        *offer_by_version,
        *offer_by_version.values(),
    } == {*offer_by_version.values()}

    latest_df = measurement_assignments(spark, small, out.config)
    assert (
        out.read("measurement/assignments").count()
        == previous_df.count() + latest_df.count()
    )
    cells_df = out.read("measurement/cells").where("experiment_id = 710")
    assert collect_sorted_rows(cells_df, "measurement_cell_id", "inhome_date") == [
        (n, date(2026, 3, 11)) for n in range(-44, -22)
    ]
    assert set(collect_sorted_rows(previous_df, "measurement_cell_id")) & set(
        collect_sorted_rows(latest_df, "measurement_cell_id")
    ) <= {(None,)}
    with pytest.raises(FileExistsError, match="already holds cell_id"):
        measurement_assignments(spark, small, out.config)


def test_circulation_includes_own_tier_cell_with_zero_budget(spark, small, out):
    circulation_rows = select_circulation(
        spark, small, out.config, pieces_per_member=0, own_tier_cells=[9096]
    ).collect()
    slots_df = spark.read.parquet(f"{small}/offer_assignments.parquet").where(
        "experiment_id = 710"
    )
    min_cell_by_member = dict(slots_df.groupBy("mbrshp_sid").min("cell_id").collect())
    expected_members = {
        member for member, cell_id in min_cell_by_member.items() if cell_id == 9096
    }
    assert {
        row.mbrshp_sid for row in circulation_rows if row.tier == "cell_9096"
    } == expected_members
    assert not any(row.tier.startswith("decile") for row in circulation_rows)
    mail_flags_df = (
        out.read("circulation/assignments").select("mbrshp_sid", "mail_flag").distinct()
    )
    assert collect_sorted_rows(mail_flags_df) == sorted(
        (row.mbrshp_sid, row.mail_flag) for row in circulation_rows
    )
