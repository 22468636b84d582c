"""Tests for audit customisation options and the checks that audits persist."""

import pytest

from tests.builders import table, collect_sorted_rows
from tillwise.audits import jobs
from tillwise.audits.balance import check_cell_balance
from tillwise.config import RunConfig


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


def test_audit_counts_accept_extra_grouping_keys_and_aggregates(spark, small, tmp_path):
    config = RunConfig(output_dir=str(tmp_path))
    base_df = jobs.audit_campaign(
        spark, small, config, ["is_example"], {"scored": "count(score)"}
    )
    counts_df = spark.read.csv(f"{tmp_path}/audit/counts", header=True).where(
        "is_example = 1"
    )
    expected_df = base_df.where("is_example = 1").selectExpr("count(*)", "count(score)")
    assert collect_sorted_rows(
        counts_df.selectExpr("sum(rows)", "sum(scored)")
    ) == collect_sorted_rows(expected_df)


def test_composition_audit_accepts_custom_grouping_keys_and_predicates(spark, small):
    shares = jobs.audit_audience_composition(
        spark, small, by=["pieces"], app_message="has_account = 0"
    ).collect()
    assert {row.pieces for row in shares} == {1, 2}
    assert all(row.app_message == pytest.approx(1 - row.has_account) for row in shares)


def test_funnel_audit_can_be_grouped_by_cell(spark, small):
    member_count = (
        spark.read.parquet(f"{small}/members.parquet")
        .select("mbrshp_sid")
        .distinct()
        .count()
    )
    fee_rows = (
        jobs.audit_audience_funnel(spark, small, by=["cell_id"])
        .where("measure = 'fee'")
        .collect()
    )
    assert sum(row.member_count for row in fee_rows) == member_count
    assert {None, 9096} <= {row.cell_id for row in fee_rows}


def test_balance_check_fails_when_trial_cell_outspends_other_cells(spark):
    schema = "cell_name string, mean_spend_52w double, size_ok int, balanced int"
    comparison_df = table(
        spark, schema, [("New and Trial", 900.0, 1, 1), (None, 500.0, 0, 1)]
    )
    assert dict(collect_sorted_rows(check_cell_balance(comparison_df))) == {
        "cell_sizes": 0,
        "test_matches_control": 1,
        "basket_cells_spend_less": 1,
        "trial_cells_spend_less": 0,
    }
