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
from tests.tiny_shop import make_receipt, make_sale_line, write_shop
from tillwise.categories import metrics
from tillwise.categories.exclusions import resolve_inherited_exclusions
from tillwise.categories.jobs import category_seasonality
from tillwise.features import families


def today(tables):
    return tables.today(tables.panel.bare().ids)


def test_52_week_window_includes_first_sunday_and_excludes_prior_saturday(spark):
    purchase_dates = {1: days_ago(364), 2: days_ago(363), 3: AS_OF}
    tables = build_tables(
        spark,
        receipt_headers=[header(n, day) for n, day in purchase_dates.items()],
        receipt_lines=[
            line(n, day, extended_prc_amt=n, discount_type_cd="ZPAP", reduction_amt=1)
            for n, day in purchase_dates.items()
        ],
    )
    rolling_df = families.rolling_transactions(tables, today(tables))
    assert collect_sorted_rows(
        rolling_df, "trips_52w", "spend_52w", "store_spend_52w"
    ) == [(2, 22, 7)]
    basket_stats_df = families.basket_rhythm(tables, today(tables))
    assert collect_sorted_rows(
        basket_stats_df, "median_basket", "min_gap", "max_gap"
    ) == [(3.5, 1, 363)]


def test_fuel_rebate_uses_tier_as_of_purchase_date(spark):
    purchase_dates = {1: days_ago(20), 2: days_ago(10), 3: days_ago(5)}
    fuel_fields = {"mc_cd": "A01010001", "sales_uom": "GLL", "sales_ctgry_cd": "01"}
    tables = build_tables(
        spark,
        receipt_headers=[header(n, day) for n, day in purchase_dates.items()],
        receipt_lines=[
            line(n, day, sales_qty=f"{n}.125", **fuel_fields)
            for n, day in purchase_dates.items()
        ],
        member_history=[
            {
                "mbrshp_hist_sid": n,
                "mbrshp_sid": 1,
                "eff_dt": purchase_dates[n],
                "exp_dt": AS_OF,
                "rwds_mbr_ind": tier,
            }
            for n, tier in ((2, "P"), (3, "N"))
        ],
    )
    assert collect_sorted_rows(
        families.total_savings(tables, today(tables)), "total_savings_4w"
    ) == [(Decimal("0.2125"),)]


def test_exclusions_inherit_from_lowest_excluded_parent_unless_code_has_own_rule(spark):
    hierarchy_paths = [
        ("1", "10", "a", "X"),
        ("2", "10", "b", ""),
        ("2", "20", "c", "Y"),
        ("2", None, "d", "Z"),
    ]
    rules = [
        (1, "AH4", "2", "exclude"),
        (2, "AH4", "1", "exclude"),
        (3, "AH5", "20", "exclude"),
        (4, "AH5", "20", None),
    ]
    tables = build_tables(
        spark,
        item_master=[
            dict(zip(("ah4_cd", "ah5_cd", "article_nbr", "brand"), path), gtin_cd="g")
            for path in hierarchy_paths
        ],
        exclusion_rules=[
            dict(
                zip(
                    ("rule_id", "category_type", "category_cd", "include_or_exclude"),
                    rule,
                )
            )
            for rule in rules
        ],
    )
    assert collect_sorted_rows(
        resolve_inherited_exclusions(tables.items, tables.rules),
        "level",
        "code",
        "rule_id",
        "inherited",
    ) == [
        ("AH4", "1", 2, 0),
        ("AH4", "2", 1, 0),
        ("AH5", "10", 2, 1),
        ("ARTICLE", "a", 2, 1),
        ("ARTICLE", "b", 2, 1),
        ("BRAND", "X", 2, 1),
    ]


def test_seasonality_uses_complete_years_and_scales_to_monthly_mean_of_one(
    spark, tmp_path
):
    # Tea sales in January and December make 2025 a complete year, with ten units sold. Soda sales in 2026 are excluded.
    headers = [make_receipt(7, 400, 1, 30), make_receipt(8, 70, 1, 40)]
    lines = [make_sale_line(7, 400, "tea", 3, 30), make_sale_line(8, 70, "tea", 4, 40)]
    seasonality_df = category_seasonality(
        spark, write_shop(spark, tmp_path, receipt_headers=headers, receipt_lines=lines)
    )
    november_mean = (1.5 + 1.5 + 36.5 / 30) / 3
    expected = [
        ("cold", 11, 365 / 30, 1.5 / november_mean),
        ("dog", 11, 365 / 30, 1.5 / november_mean),
        ("hot", 1, 3 * 36.5 / 31, 1),
        ("hot", 3, 2 * 36.5 / 31, 1),
        ("hot", 11, 36.5 / 30, 36.5 / 30 / november_mean),
        ("hot", 12, 4 * 36.5 / 31, 1),
    ]
    rows = collect_sorted_rows(
        seasonality_df.where("level = 'AH5'"),
        "code",
        "month",
        "seasonality",
        "scaled_seasonality",
    )
    assert rows == [pytest.approx(row) for row in expected]


def test_scales_index_by_median(spark):
    indices = table(
        spark,
        "level string, index double",
        [("AH5", value) for value in (0.01, 2.0, 9.0)],
    )
    assert collect_sorted_rows(
        indices.select(metrics.median_scaled_index("index", 2.0))
    ) == [(0.05,), (1.0,), (1.75,)]


@pytest.mark.parametrize(
    "lines_per_task", [100, 1], ids=["by member", "one household too large"]
)
def test_purchase_cycle_excludes_house_accounts_and_resellers(
    spark, monkeypatch, lines_per_task
):
    monkeypatch.setattr(metrics, "LINES_PER_TASK", lines_per_task)
    visits = [
        (1, 30, 10),
        (1, 30, 10),
        (1, 20, None),
        (1, 0, 10),
        (2, 1, 10),
        (2, 0, 10),
        (3, 400, 500_000),
        (3, 0, 1),
    ]
    tables = build_tables(
        spark,
        members=[
            {"mbrshp_sid": n, "mbrshp_nbr": card_number}
            for n, card_number in ((1, "061"), (2, "088"), (3, "061"))
        ],
        receipt_headers=[
            header(n, days_ago(days), member)
            for n, (member, days, _) in enumerate(visits)
        ],
        receipt_lines=[
            line(n, days_ago(days), extended_prc_amt=amount)
            for n, (_, days, amount) in enumerate(visits)
        ],
    )
    assert collect_sorted_rows(metrics.ProductStatistics(tables).purchase_cycle()) == [
        ("ARTICLE", "a1", 15.0, 1.0, 1.0)
    ]
