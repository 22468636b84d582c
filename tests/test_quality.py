import random
from collections import Counter
from decimal import Decimal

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
from tillwise.config import RunConfig
from tillwise.quality import checks, jobs, reconcile
from tillwise.quality.row_match import RowComparison
from tillwise.sources.delimited import FEEDS


def test_schema_differences_are_reported(spark):
    df = table(spark, "id string, extra int", [])
    assert checks.find_schema_differences(df, "id int, day date") == [
        "id is string, expected int",
        "day is missing, expected date",
        "extra is unexpected",
    ]


def test_column_violations_are_counted_per_value(spark):
    df = table(spark, "code string", [("1",), ("one",), ("2",), (None,)])
    violations_df = checks.count_column_violations(
        df, {"code": "int"}, ["code"], {"code": ["1"]}
    )
    assert collect_sorted_rows(violations_df, "fault", "errors", "row_count") == [
        ("missing", 1, 4),
        ("not_allowed", 2, 4),
        ("uncastable", 1, 4),
    ]


@pytest.mark.job("check_column_values")
def test_missing_value_counts_match_raw_tables(result, expected):
    for row in (row for row in result if row["fault"] == "missing"):
        query = f"SELECT count(*) - count({row['column_name']}), count(*) FROM {row['table_name']}"
        assert expected.connection.sql(query).fetchall() == [
            (row["errors"], row["row_count"])
        ]


def test_failed_checks_raise_only_with_stop_on_failure(spark):
    findings_df = checks.measure_group_balance(
        table(spark, "week int", [(1,), (1,), (2,)]), "week"
    )
    assert collect_sorted_rows(checks.enforce_checks(findings_df, RunConfig())) == [
        (2, 1, 2, 2, 0)
    ]
    with pytest.raises(checks.QualityError):
        checks.enforce_checks(findings_df, RunConfig(stop_on_failure=True))


def test_first_run_seeds_drift_baseline_for_next_run(spark, tmp_path):
    config = RunConfig(
        extract_dir=str(tmp_path / "in"), output_dir=str(tmp_path / "out")
    )

    def run_drift_check(headers):
        feeds = {
            "receipt_headers": headers,
            "receipt_lines": [],
            "receipt_payments": [],
            "item_master": [],
        }
        for feed, rows in feeds.items():
            extract_df = table(spark, FEEDS[feed].schema, rows)
            FEEDS[feed].dialect.write(
                extract_df, f"{config.extract_dir}/{feed}", mode="overwrite"
            )
        report_df = jobs.check_aggregate_drift(spark, "", config, rebuild_prior=False)
        return collect_sorted_rows(
            report_df.where(
                "stage = 'receipts' and metric = 'rows' and baseline = 'prior'"
            ),
            "drift",
            "passed",
        )

    assert run_drift_check([header(1, days_ago(7), extract_dt=days_ago(6))]) == [
        (0.0, 1)
    ]
    assert run_drift_check(
        [header(1, days_ago(7), extract_dt=days_ago(6)), header(2)]
    ) == [(1.0, 0)]


def test_total_missing_on_either_side_is_a_mismatch(spark):
    purchase_dates = {1: AS_OF, 2: days_ago(1), 3: days_ago(27)}
    tables = build_tables(
        spark,
        receipt_headers=[
            header(receipt_id, day, site_nbr=None, sales_channel_id="90")
            for receipt_id, day in purchase_dates.items()
        ],
        receipt_lines=[
            line(receipt_id, day) for receipt_id, day in purchase_dates.items()
        ],
    )
    control_df = table(
        spark,
        FEEDS["sales_control"].schema,
        [("day", "2026-02-28", "all", 10.5, 1), ("day", "2026-02-26", "all", 3, 1)],
    )
    loaded_df = reconcile.line_totals(tables.lines, AS_OF)
    report_df = reconcile.compare_totals(
        control_df, loaded_df, [("control_sales", "line_sales")], tables.members, AS_OF
    )
    assert collect_sorted_rows(report_df, "subject", "mismatch") == [
        ("2026-02-26", 1),
        ("2026-02-27", 1),
        ("2026-02-28", 0),
    ]


def test_skewed_key_counts_match_brute_force_join(spark):
    rng = random.Random(2)
    amounts = [
        None,
        0,
        *(
            Decimal(sign * cents) / 100
            for sign in (1, -1)
            for cents in (1, 399, 400, 401, 402, *range(9900, 10100, 17))
        ),
    ]

    def make_random_rows(keys):
        return [
            (rng.choice(keys), rng.choice(["a", "b", None]), rng.choice(amounts))
            for _ in range(120)
        ]

    control_rows = make_random_rows([1] * 10 + [2] * 5 + list(range(3, 12)))
    loaded_rows = make_random_rows([1] * 10 + list(range(6, 14)))
    pairs = [
        (left, right)
        for left in control_rows
        for right in [row for row in loaded_rows if row[0] == left[0]] or [(None,) * 3]
    ]

    def is_amount_mismatch(a, b):
        return a != b and (
            a is None or b is None or 2 * abs(a - b) > Decimal("0.005") * abs(a + b)
        )

    schema = "id int, code string, amount decimal(9,2)"
    missing_count = sum(right[0] is None for _, right in pairs)
    comparison = RowComparison(
        table(spark, schema, control_rows),
        table(spark, schema, loaded_rows),
        ["id"],
        crowd=12,
    )
    assert collect_sorted_rows(comparison.crowded) == [(1,), (2,)]
    assert collect_sorted_rows(comparison.summary()) == [
        (
            "amount",
            len(pairs),
            missing_count,
            sum(is_amount_mismatch(left[2], right[2]) for left, right in pairs),
        ),
        (
            "code",
            len(pairs),
            missing_count,
            sum(left[1] != right[1] for left, right in pairs),
        ),
    ]
    assert (
        collect_sorted_rows(comparison.examples(2), "column_name")
        == [("amount",)] * 2 + [("code",)] * 2
    )

    def build_expected_row(left):
        matched_rows = [right for right in loaded_rows if right[0] == left[0]]
        mismatch_counts = sum(left[1] != row[1] for row in matched_rows), sum(
            is_amount_mismatch(left[2], row[2]) for row in matched_rows
        )
        return *left, len(matched_rows), *(mismatch_counts if matched_rows else (1, 1))

    assert Counter(collect_sorted_rows(comparison.per_row())) == Counter(
        map(build_expected_row, control_rows)
    )


def test_examples_include_column_that_mismatches_only_on_skewed_key(spark):
    control_rows = [(1, n, "same") for n in range(18)]
    loaded_rows = [(1, 9, "same")]
    comparison = RowComparison(
        *(
            table(spark, "id int, amount int, code string", rows)
            for rows in (control_rows, loaded_rows)
        ),
        ["id"],
    )
    assert collect_sorted_rows(
        comparison.examples(), "column_name", "amount", "loaded_amount"
    ) == [("amount", n, 9) for n in range(5)]
