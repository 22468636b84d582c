import json
from dataclasses import replace
from datetime import date, datetime
from math import sqrt

import pytest

from tests.builders import (
    AS_OF,
    days_ago,
    header,
    line,
    table,
    build_tables,
    collect_sorted_rows,
)
from tests.comparison import assert_same_rows, index_by_key
from tillwise.config import RunConfig
from tillwise.loading import stages
from tillwise.quality.checks import QualityError
from tillwise.sources.outputs import Outputs

# One week of extracts; the card number, subject and user code are synthetic test data.
EXTRACTS = {
    "receipt_headers": [header(1), header(1), header(2, days_ago(7)), header(3, None)],
    "receipt_lines": [
        line(1),
        line(1),
        line(1, number=2),
        line(2, days_ago(7)),
        line(9),
    ],
    "receipt_payments": [
        {"purch_hdr_id": 1, "purch_pymt_seq_id": 1, "mbrshp_sid": 1, "cpn_nbr": "007"}
    ],
    "item_master": [{"gtin_cd": "g1", "article_nbr": "a1", "brand": 'A|"B"'}],
    "member_master": [{"mbrshp_sid": 1, "mbrshp_nbr": "00000000001"}],
    "member_tracts": [],
    "member_usercodes": [{"mbrshp_sid": 1, "usercode": "u1"}],
    "member_awards": [],
    "member_history": [
        {"mbrshp_hist_sid": 1, "mbrshp_sid": 1, "eff_dt": days_ago(7), "exp_dt": AS_OF}
    ],
    "email_events": [
        {
            "mbrshp_nbr": "00000000001",
            "email_subject": 'Hello,\n"you"',
            "first_open_date": AS_OF,
        }
    ]
    * 2,
    "coupon_events": [
        {
            "usercode": "u1",
            "eventtype": "Activation",
            "eventdatetime": datetime(2026, 2, 28, 23, 59),
        }
    ],
}


def test_later_extract_updates_or_deletes_receipt(spark):
    headers = [
        header(1, extract_dt=days_ago(7), tot_sales_amt=99),
        header(1, tot_sales_amt=-5),
        header(2, extract_dt=days_ago(7)),
        header(2, None),
        header(3, days_ago(-1)),
        header(4, date(2012, 8, 31)),
        header(5, date(2012, 9, 1), member=None),
    ]
    receipts = build_tables(spark, receipt_headers=headers).receipts
    assert collect_sorted_rows(receipts, "purch_hdr_id", "tot_sales_amt") == [
        (1, -5),
        (5, 10),
    ]


def test_lines_must_match_receipt_date_and_joins_do_not_fan_out(spark):
    item = {"gtin_cd": "g1", "article_nbr": "a1"}
    tables = build_tables(
        spark,
        receipt_headers=[header(1), header(1, site_nbr=30)],
        receipt_lines=[
            line(1),
            line(1),
            line(1, discount_type_cd="ZECM"),
            line(1, days_ago(1)),
            line(1, number=2, gtin_cd="?"),
        ],
        item_master=[
            item | {"ah5_cd": "stale"},
            item | {"ah5_cd": "kept", "exp_dt": AS_OF},
        ],
    )
    assert collect_sorted_rows(tables.lines, "purch_dtl_id", "amount", "ah5_cd") == [
        (1, 0, "kept"),
        (1, 10, "kept"),
        (2, 10, None),
    ]


def test_invalid_history_version_does_not_fall_back_to_older_version(spark):
    version = {"mbrshp_sid": 1, "eff_dt": days_ago(9)}
    history = [
        version | {"mbrshp_hist_sid": 1, "exp_dt": AS_OF},
        version | {"mbrshp_hist_sid": 2, "exp_dt": days_ago(9)},
    ]
    assert build_tables(spark, member_history=history).history.isEmpty()


def test_failed_quality_check_is_reported_or_aborts_load_before_overwrite(
    spark, tmp_path
):
    def run_load(config, row_count):
        headers = [header(receipt_id, days_ago(7)) for receipt_id in range(row_count)]
        return stages.load_receipts(
            build_tables(spark, config, receipt_headers=headers), Outputs(spark, config)
        )

    config = RunConfig(output_dir=str(tmp_path), stop_on_failure=True)
    run_load(replace(config, as_of=days_ago(7)), 10)
    with pytest.raises(QualityError, match="rows_against_previous_run"):
        run_load(config, 5)
    assert Outputs(spark, config).read("receipts").count() == 10
    assert run_load(replace(config, stop_on_failure=False), 5).count() == 5
    findings = json.loads(
        (tmp_path / "findings" / "receipts" / f"{AS_OF}.json").read_text()
    )
    assert {f["check"] for f in findings if not f["passed"]} == {
        "rows_against_previous_run",
        "amount_against_previous_run",
    }

    archive_path = f"archive/{AS_OF}/receipts"
    with pytest.raises(QualityError):
        run_load(config, 2)
    assert Outputs(spark, config).read(archive_path).count() == 5
    run_load(config, 10)
    assert Outputs(spark, config).read(archive_path).count() == 10


@pytest.mark.job("load_email_events")
def test_email_ids_are_unique(results, expected):
    emails = results["load_email_events"].table
    assert len(set(emails["email_id"].to_pylist())) == emails.num_rows
    emails_without_id = emails.drop_columns("email_id")
    assert_same_rows(
        emails_without_id,
        expected.table("emails").select(emails_without_id.column_names),
    )


@pytest.mark.job("sample_members_cascade")
def test_sample_includes_all_rows_for_sampled_members(result, expected):
    members = index_by_key(expected.rows("member_row_counts"), "mbrshp_sid")
    assert abs(
        len(index_by_key(result, "mbrshp_sid")) - 0.05 * len(members)
    ) <= 1 + 4 * sqrt(0.0475 * len(members))
    assert all(row == members[row["mbrshp_sid"]] for row in result)
