"""Expected output of each job for the `tiny_shop` dataset, calculated by hand from the business rules."""

from datetime import date
from hashlib import sha256
from math import sqrt
from typing import NamedTuple

from tests.builders import AS_OF, days_ago


class Example(NamedTuple):
    columns: str
    rows: list[tuple]
    where: str = "true"


CURRENT_WEEK_FILTER = f"week_end = '{AS_OF}'"
REGULAR_MEMBER_WEEK_FILTER = f"{CURRENT_WEEK_FILTER} AND mbrshp_sid = 1"
LAST_CAMPAIGN_FILTER = "experiment_id = 9"

LOADING_EXAMPLES = {
    "load_receipts": Example(
        "purch_hdr_id week_end",
        [
            (1, days_ago(350)),
            (2, days_ago(98)),
            (3, days_ago(98)),
            (4, AS_OF),
            (5, AS_OF),
            (6, days_ago(14)),
        ],
    ),
    "conform_receipt_lines": Example(
        "purch_hdr_id mbrshp_sid ah5_cd amount",
        [
            (3, 2, "cold", 20),
            (3, 2, "dog", 40),
            (4, 1, "cold", 60),
            (5, 1, None, 25),
            (6, None, None, 10_000),
        ],
        "purch_hdr_id > 2",
    ),
    "conform_payments": Example(
        "purch_hdr_id cpn_nbr sales_pymt_amt week_end",
        [
            (1, None, 30, days_ago(350)),
            (2, "007", 3, days_ago(98)),
            (2, None, 7, days_ago(98)),
            (4, None, 60, AS_OF),
        ],
    ),
    "load_item_brands": Example(
        "gtin_cd brand_cd is_current",
        [("g0", None, 0), ("g1", 2, 1), ("g2", 1, 1), ("g3", 3, 1)],
    ),
    "load_members": Example(
        "mbrshp_sid tract has_account", [(1, "t1", 1), (2, None, 0), (3, None, 0)]
    ),
    "clean_member_history": Example(
        "mbrshp_sid week_end", [(1, days_ago(994)), (2, days_ago(98))]
    ),
    "load_awards": Example(
        "mbrshp_sid cert_nbr amount week_end", [(1, "c1", 5, AS_OF)]
    ),
    "load_coupon_clips": Example(
        "mbrshp_sid event_date week_end", [(1, days_ago(3), AS_OF)]
    ),
    "member_week_spine": Example(
        "mbrshp_sid is_shopper",
        [(1, 1), (2, 1), (3, 0)],
        f"anchor_4w = '{days_ago(21)}'",
    ),
    "qualifying_lines": Example(
        "kind amount",
        [("purchase", 60), ("store", 60), ("with_fuel", 85)],
        CURRENT_WEEK_FILTER,
    ),
    "site_fuel_start": Example("site_nbr first_fuel_week", [(31, days_ago(14))]),
    "site_assortment": Example(
        "code sales carried",
        [("gas", 10_025, 1), ("kibble", 40, 0), ("soda", 80, 0), ("tea", 40, 0)],
        "level = 'ARTICLE'",
    ),
    "site_assortment_by_month": Example(
        "month(month) code",
        [(2, "Fizz"), (2, "gas"), (2, "soda"), (3, "Leaf"), (11, "Fizz"), (11, "Woof")],
        "carried = 1",
    ),
}

QUALITY_EXAMPLES = {
    "source_quality_report": Example(
        "table_name row_count repeated_keys conflicting_keys",
        [
            ("receipt_headers", 7, 1, 0),
            ("receipt_lines", 8, 1, 0),
            ("receipt_payments", 6, 1, 0),
        ],
        "passed = 0",
    ),
    "reconcile_sales": Example(
        "subject line_sales mismatch",
        [
            ("2025-03-15", 30, 1),
            ("2025-11-22", 70, 1),
            ("2026-02-14", 10_000, 1),
            ("2026-02-28", 85, 0),
        ],
        "grain = 'day' AND scope = 'all'",
    ),
    "reconcile_payments": Example(
        "subject paid_amount payments paid_receipts mismatch",
        [
            ("1", 100, 4, 3, 0),
            ("2025-11-22|CASH", 7, 1, 1, 0),
            ("2026-02-28|CREDIT", 60, 1, 1, 1),
        ],
        "control_amount > 0",
    ),
    "reconcile_line_rows": Example(
        "column_name pairs missing_rows mismatches",
        [
            ("article_nbr", 2, 1, 1),
            ("discount_type_cd", 2, 1, 0),
            ("extended_prc_amt", 2, 1, 2),
        ],
        "column_name < 'p'",
    ),
    "reconcile_payment_rows": Example(
        "purch_hdr_id matches cpn_mismatches amount_mismatches",
        [(2, 1, 1, 0), (4, 1, 0, 1), (99, 0, 1, 1)],
    ),
    "check_campaign_inputs": Example(
        "check_name errors",
        [("bad_amount", 1), ("bad_date", 2), ("no_price", 1)],
        f"{LAST_CAMPAIGN_FILTER} AND passed = 0",
    ),
    "check_table_links": Example(
        "link matched only_left only_right passed",
        [
            ("email_events -> members", 1, 0, 2, 1),
            ("member_history -> members", 2, 0, 1, 1),
            ("offer_assignments -> campaign_cells", 3, 0, 2, 1),
            ("offer_assignments -> campaign_offers", 4, 1, 5, 1),
            ("receipt_headers -> members", 2, 0, 1, 1),
            ("receipt_lines -> item_master", 3, 0, 1, 1),
            ("receipt_lines -> receipt_headers", 6, 0, 0, 1),
            ("receipt_payments -> receipt_headers", 3, 1, 3, 1),
        ],
    ),
    "check_outlier_days": Example(
        "metric value weekday_mean is_outlier",
        [("receipts", 2, 1.5, 1), ("sales", 85, 2546.25, 1)],
    ),
    "check_outlier_weeks": Example(
        "week_end value",
        [(days_ago(350), 1 / 3), (days_ago(98), 2 / 3), (AS_OF, 1 / 3)],
        "feature = 'trips' AND statistic = 'mean' AND is_outlier = 1",
    ),
    "check_cube_restatement": Example(
        "feature old_value new_value",
        [("spend", 12, 72), ("store_spend", 12, 72), ("trips", 1, 2)],
        "restated = 1",
    ),
}

FEATURE_EXAMPLES = {
    "member_weekly_transactions": Example(
        "transactions shopping_days trips spend store_spend units_over_50 fuel_spend cross_shop_days",
        [(2, 1, 1, 85, 60, 1, 25, 1)],
        REGULAR_MEMBER_WEEK_FILTER,
    ),
    "member_rolling_transactions": Example(
        "mbrshp_sid trips_52w spend_26w store_spend_52w",
        [(1, 3, 97, 102), (2, 1, 60, 60), (3, 0, 0, 0)],
        CURRENT_WEEK_FILTER,
    ),
    "member_spend_volatility": Example(
        "mbrshp_sid spend_stdev days_stdev",
        [(2, 60 / sqrt(13), 1 / sqrt(13)), (3, 0, 0)],
        f"{CURRENT_WEEK_FILTER} AND mbrshp_sid > 1",
    ),
    "member_tender_mix": Example(
        "cash_52w credit_52w debit_52w coupon_52w",
        [(37, 60, 0, 3)],
        REGULAR_MEMBER_WEEK_FILTER,
    ),
    "member_keyword_affinity": Example(
        "mbrshp_sid bought_pet", [(1, 0), (2, 1), (3, 0)], CURRENT_WEEK_FILTER
    ),
    "member_basket_rhythm": Example(
        "mbrshp_sid median_basket distinct_groups days_since_last_trip min_gap max_gap",
        [
            (1, 30, 1, 0, 98, 252),
            (2, 60, 2, 98, None, None),
            (3, 0, 0, None, None, None),
        ],
        CURRENT_WEEK_FILTER,
    ),
    "member_most_shopped": Example(
        "mbrshp_sid first_category second_category",
        [(1, "Hot Drinks", None), (2, "Cold Drinks", None), (3, None, None)],
        CURRENT_WEEK_FILTER,
    ),
    "member_preferred_site": Example(
        "mbrshp_sid preferred_site site_trips site_has_fuel",
        [(1, 31, 3, 1), (2, 31, 1, 1), (3, 31, None, 1)],
        CURRENT_WEEK_FILTER,
    ),
    "member_trend_headroom": Example(
        "spend_trend_12w is_strategic headroom",
        [(85 / 12, 1, 700 - 127)],
        REGULAR_MEMBER_WEEK_FILTER,
    ),
    "member_coupon_redemptions": Example(
        "redemptions_12w redemptions_26w savings_26w",
        [(0, 2, 5)],
        REGULAR_MEMBER_WEEK_FILTER,
    ),
    "member_digital_engagement": Example(
        "clips email_open_rate days_since_clip days_since_open days_since_redemption",
        [(1, 0.5, 3, 19, 98)],
        REGULAR_MEMBER_WEEK_FILTER,
    ),
    "member_total_savings": Example(
        "mbrshp_sid total_savings_52w",
        [(1, 0.2 * (30 + 2 + 60) + 2 + 3 + 5), (2, 12), (3, 0)],
        CURRENT_WEEK_FILTER,
    ),
    "member_coupon_channel": Example(
        "mbrshp_sid cpn_channel",
        [(1, "paper"), (2, "no_cpns"), (3, "no_cpns")],
        CURRENT_WEEK_FILTER,
    ),
    "member_profile": Example(
        "mbrshp_sid is_staff is_trial fee_tier first_fee",
        [(1, 0, 0, 55, 50), (2, 0, 1, None, 0), (3, 1, 0, 110, None)],
    ),
    "member_status_as_of": Example(
        "mbrshp_sid days_until_exp tenure_group",
        [(1, 100, "tenured"), (2, 265, "new"), (3, None, "expired")],
        CURRENT_WEEK_FILTER,
    ),
    "cube_snapshot_as_of": Example(
        "week_end trips_52w spend_52w",
        [(date(2025, 7, 12), 1, 30), (date(2025, 11, 29), 2, 42), (AS_OF, 3, 127)],
        "mbrshp_sid = 1",
    ),
}

PRODUCT_EXAMPLES = {
    "category_metrics": Example(
        "code buyers trips units sales penetration",
        [
            ("cold", 2, 2, 4, 80, 1),
            ("dog", 1, 1, 1, 40, 0.5),
            ("hot", 1, 2, 3, 40, 0.5),
        ],
        "level = 'AH5'",
    ),
    "category_purchase_cycle": Example(
        "code cycle_days cycle_index",
        [("drinks", 175, 1), ("hot", 252, 175 / 252)],
        "level LIKE 'AH%'",
    ),
    "category_profile": Example(
        "code buyers cycle_days excluded",
        [("cold", 2, None, 0), ("dog", 1, None, 1), ("hot", 1, 252, 0)],
        "level = 'AH5'",
    ),
    "inherit_exclusions": Example(
        "code inherited", [("Woof", 1), ("dog", 1), ("kibble", 1), ("pets", 0)]
    ),
    "brand_exclusions": Example(
        "brand verdict", [("Fizz", "include"), ("Leaf", "include"), ("Woof", "exclude")]
    ),
}

# Baseline scores for 0, 1 and 2 trips to sibling categories, given two members and one buyer per category.
LOW, MIDDLE, HIGH = 0.0781, 0.1388, 0.1875

OFFER_EXAMPLES = {
    "build_offer_catalogue": Example(
        "cpn_nbr status dollar_off start_date discount_depth",
        [
            ("11", "kept", 2, date(2026, 3, 11), 0.25),
            ("12", "kept", 3, None, None),
            ("13", "kept", None, None, None),
        ],
        LAST_CAMPAIGN_FILTER,
    ),
    "upsert_offer_bank": Example(
        "experiment_id state replaced_by",
        [(8, "displaced", 9), (9, "current", None)],
        "cpn_nbr = '11'",
    ),
    "offer_article_coverage": Example(
        "cpn_nbr article_nbr via exclusion_type",
        [
            ("11", "tea", "ARTICLE", None),
            ("12", "kibble", "ARTICLE", "SENSITIVE"),
            ("13", "soda", "AH5", None),
        ],
        LAST_CAMPAIGN_FILTER,
    ),
    "member_product_trips": Example(
        "mbrshp_sid code trips days_since_last",
        [(1, "drinks", 3, 0), (2, "drinks", 1, 98), (2, "pets", 1, 98)],
        "level = 'AH4'",
    ),
    "member_offer_affinity": Example(
        "mbrshp_sid cpn_nbr trips",
        [(1, "21", 2), (1, "22", 1), (1, "23", 1), (2, "22", 1), (2, "23", 1)],
    ),
    "member_offer_usage": Example(
        "mbrshp_sid cpn_nbr coupon_share", [(1, "21", 0.5), (1, "22", 0), (2, "22", 0)]
    ),
    "offer_backfill_eligibility": Example(
        "cpn_nbr backfill_eligible", [("24", 1), ("25", 1)], "hero_eligible = 1"
    ),
    "offer_candidates": Example(
        "cpn_nbr trips score",
        [
            ("21", 0, MIDDLE),
            ("22", 1, LOW),
            ("23", 1, LOW),
            ("24", 0, None),
            ("25", 0, None),
        ],
        "mbrshp_sid = 2",
    ),
    "exposure_recency": Example(
        "mbrshp_sid subject channel days",
        [
            (1, "1", "APP", 52),
            (1, "1", "BOOKLET", 14),
            (1, "2", "BOOKLET", 14),
            (3, "1", "APP", 52),
        ],
        "kind = 'class'",
    ),
    "suppress_exposed_offers": Example(
        "mbrshp_sid cpn_nbr", [(1, "22"), (2, "21"), (2, "22")], "cpn_type = 'article'"
    ),
}

SHARED_ORDER = sorted(
    map(str, range(21, 26)),
    key=lambda coupon_number: sha256(f"10{coupon_number}".encode()).digest(),
    reverse=True,
)

RANKING_EXAMPLES = {
    "rank_by_trips": Example(
        "mbrshp_sid rank cpn_nbr",
        [(1, 1, "21"), (1, 2, "22"), (2, 1, "22")],
        "cpn_type = 'article'",
    ),
    "rank_by_popularity": Example(
        "mbrshp_sid cpn_nbr popularity",
        [(1, "21", 2), (1, "23", LOW + HIGH), (2, "22", 2), (2, "23", LOW + HIGH)],
        "rank = 1",
    ),
    "rank_by_score_with_fallback": Example(
        "mbrshp_sid rank cpn_nbr",
        [(1, 1, "22"), (1, 2, "21"), (2, 1, "21"), (2, 2, "22")],
    ),
    "rank_stretch_categories": Example(
        "mbrshp_sid cpn_nbr score", [(1, "23", HIGH), (2, "23", LOW)]
    ),
    "rank_blended": Example(
        "rank cpn_nbr source",
        [(1, "22", "bought"), (2, "23", "stretch"), (3, "21", "fallback")],
        "mbrshp_sid = 2",
    ),
    "rank_fixed_then_personal": Example(
        "rank cpn_nbr", [(1, "WELCOME"), (2, "22"), (3, "21")], "mbrshp_sid = 2"
    ),
    "rank_strategy_waterfall": Example(
        "mbrshp_sid rank cpn_nbr strategy",
        [
            (1, 1, "22", 2),
            (1, 2, "21", 2),
            (2, 1, "WELCOME", 1),
            (2, 2, "22", 2),
            (2, 3, "21", 3),
        ],
    ),
    "rank_basket_offers": Example(
        "strategy threshold",
        [("hardest", 100), ("stretch", 50), ("tier", 50)],
        "rank = 1 AND mbrshp_sid = 1",
    ),
    "rank_random_offers": Example(
        "rank cpn_nbr",
        list(enumerate(SHARED_ORDER, start=1)),
        "strategy = 'shared' AND mbrshp_sid = 2",
    ),
    "membership_messages": Example(
        "mbrshp_sid anniversary rewards", [(1, "other", "other"), (2, "other", "other")]
    ),
}

CAMPAIGN_EXAMPLES = {
    "build_audience": Example(
        "mbrshp_sid score decile pieces", [(1, 0.5, 2, 1), (2, 0.2, 6, 1)]
    ),
    "evaluate_segments": Example(
        "mbrshp_sid is_new is_trial is_local fuel_buyer past_study target",
        [(1, 0, 0, 1, 1, 1, 1), (2, 1, 1, 0, 0, 0, 0)],
    ),
    "campaign_member_data": Example(
        "mbrshp_sid rwds_mbr_ind club_of_frequency trips_52w spend_26w first_fuel_week",
        [(1, "N", 31, 3, 97, days_ago(14)), (2, "P", 32, 1, 60, None)],
    ),
    "layout_candidates": Example(
        "is_backfill rank cpn_nbr",
        [(0, 1, "22"), (1, 1, "22"), (1, 2, "21")],
        "mbrshp_sid = 2 AND layout = 'B' AND slot_group = 1",
    ),
    "fill_layout_by_group": Example(
        "slot_nbr cpn_nbr is_backfill",
        [(1, "23", 0), (2, "22", 1), (3, "21", 1)],
        "mbrshp_sid = 2 AND layout = 'A'",
    ),
    "fill_layout_frontfill_first": Example(
        "slot_nbr cpn_nbr is_backfill",
        [(1, "23", 0), (2, "21", 1), (3, "22", 0)],
        "mbrshp_sid = 2 AND layout = 'A'",
    ),
    "reorder_slots": Example(
        "sorted_slot mapped_slot cpn_nbr",
        [(1, 1, "12"), (2, 3, "11"), (3, 2, "A"), (4, None, "MSG_RENEW")],
        "cell_id = 90",
    ),
    "closure_eligibility": Example("mbrshp_sid units eligible", [(1, 1, 0), (2, 0, 1)]),
    "campaign_sizing": Example(
        "cpn_nbr impressions qualified redemptions budget",
        [("11", 1, 1, 0.37, 0.74), ("12", 1, 0, 0, 0), ("13", 0, 0, 0, None)],
    ),
}

DELIVERY_EXAMPLES = {
    "mail_file": Example(
        "mbrshp_nbr mail_flag version cpn1 cpn2 cpn3 trips_52w",
        [
            ("06100000001", "CIRC", "A", "11", "12", None, 3),
            ("07200000002", "NO MAIL", None, "13", "13", None, 1),
        ],
        LAST_CAMPAIGN_FILTER,
    ),
    "verify_returned_file": Example(
        "cell_id mbrshp_sid records status", [(90, 1, 1, "different")]
    ),
    "app_offer_feed": Example(
        "identifier offer_code association_code",
        [("06100000001", "8-11-1", "260301000000001")],
    ),
    "email_offer_feed": Example("cpn_nbr", [("11",), ("12",)]),
    "measurement_assignments": Example(
        "mbrshp_sid arm measurement_cell_id",
        [(1, "mailed", -3), (2, "holdout", -12)],
        "slot_nbr = 1",
    ),
    "measurement_cell_register": Example(
        "measurement_cell_id arm band placements",
        [
            (-38, "holdout", "new", 1),
            (-25, "mailed", "sample_cell:90", 1),
            (-1, "mailed", "sample_cell:80", 2),
        ],
        "placements > 0",
    ),
    "counterfactual_assignments": Example(
        "mbrshp_sid slot_nbr cpn_nbr",
        [(1, 1, "23"), (1, 2, "21"), (1, 3, "22")],
        "cell_id = 100",
    ),
}

AUDIT_EXAMPLES = {
    "audit_campaign": Example(
        "slot_nbr cpn_type score score_rank trips_52w",
        [
            (1, "article", LOW, 2, 3),
            (2, "article", LOW, 2, 3),
            (3, None, None, None, 3),
        ],
        "mbrshp_sid = 1",
    ),
    "audit_offer_affinity": Example(
        "mbrshp_sid cpn_nbr trips affinity_rank first_slot is_backfill",
        [
            (1, "11", 2, 1, 1, 0),
            (1, "12", None, None, 2, 1),
            (1, "13", 1, 2, None, None),
            (1, "A", None, None, 3, 0),
        ]
        + [(2, "12", 1, 1, None, None), (2, "13", 1, 2, 1, 0)],
    ),
    "audit_cell_comparison": Example(
        "cell_id holdouts impressions mean_spend_52w size_ok",
        [(90, 0, 3, 102, 1), (91, 1, 0, None, 0)],
    ),
    "audit_decile_report": Example(
        "band mail_flag slots mean_spend basket",
        [(0, 0, 2, 60, 60), (2, 1, 3, 102, 34)],
    ),
    "audit_audience_funnel": Example(
        "stage member_count mean",
        [("excluded", 1, 110), ("holdout", 1, 0), ("mailed", 1, 55)],
        "measure = 'fee'",
    ),
    "audit_offer_impressions": Example(
        "cpn_nbr impressions mean_slot backfill_share",
        [("11", 1, 1, 0), ("12", 1, 2, 1), ("13", 0, None, 0)],
        LAST_CAMPAIGN_FILTER,
    ),
    "audit_audience_composition": Example(
        "cell_id trial fuel_buyer auto_renewal renewal_message same_day_message",
        [(90, 0, 1, 0, 1, 1), (91, 1, 0, 1, 0, 0)],
    ),
    "audit_savings_content": Example(
        "bucket median_savings top_category",
        [(bucket, 28.4, "Hot Drinks") for bucket in ("55", "all", "tenured")],
    ),
    "audit_printed_savings": Example(
        "mbrshp_sid printed_trips cube_trips cube_fuel_trips cube_tenure savings_gap category_differs",
        [(1, 2, 3, 1, 1000, 11 - 28.4, 0)],
    ),
    "audit_score_coverage": Example(
        "cell_id unscored unscored_mailed outside_model", [(90, 1, 1, 0), (91, 1, 0, 0)]
    ),
    "audit_longitudinal_overlap": Example(
        "cell_id previous_cell_id touches kept dropped added",
        [(80, None, 1, 0, 0, 2), (90, 80, 2, 1, 1, 0)],
    ),
    "audit_assignment_integrity": Example(
        "experiment_id check_name failures",
        [(9, "no_repeat", 1), (9, "slot_count", 1)],
        "passed = 0",
    ),
    "audit_sensitive_backfill": Example(
        "mbrshp_sid cpn_nbr subtype articles", [(1, "12", "PET", 1)]
    ),
}

WEEK_PARTITION_GLOB = "week_end=*/*.parquet"

# Expected output path and partition layout of each job's result.
RESULT_FILES = {
    "load_receipts": f"receipts/{WEEK_PARTITION_GLOB}",
    "conform_payments": f"payments/{WEEK_PARTITION_GLOB}",
    "clean_member_history": "history/*.parquet",
    "load_awards": f"awards/{WEEK_PARTITION_GLOB}",
    "load_coupon_clips": f"clips/{WEEK_PARTITION_GLOB}",
    "member_week_spine": f"spine/{WEEK_PARTITION_GLOB}",
    "site_fuel_start": "sites/*.parquet",
    "site_assortment": "site_assortment/*.parquet",
    "source_quality_report": "source_quality/*.parquet",
    "reconcile_sales": "sales_reconciliation/grain=*/*.parquet",
    "reconcile_payments": "payment_reconciliation/grain=*/*.parquet",
    "check_campaign_inputs": "offer_sheet_findings/*.parquet",
    "member_weekly_transactions": f"features/weekly_transactions/{WEEK_PARTITION_GLOB}",
    "member_most_shopped": f"features/most_shopped/{WEEK_PARTITION_GLOB}",
    "member_coupon_redemptions": f"features/coupon_redemptions/{WEEK_PARTITION_GLOB}",
    "member_digital_engagement": f"features/digital_engagement/{WEEK_PARTITION_GLOB}",
    "member_status_as_of": f"features/status_as_of/{WEEK_PARTITION_GLOB}",
    "member_profile": "features/profile/*.parquet",
    "cf_interaction_matrix": "recommender/AH5/matrix/*.parquet",
    "build_offer_catalogue": "catalogue/offers/*.parquet",
    "offer_article_coverage": "offer_articles/*.parquet",
    "member_offer_usage": "member_offer_usage/*.parquet",
    "build_audience": "mailing_list/*.csv",
    "closure_eligibility": "closures/eligibility/*.parquet",
    "measurement_assignments": "measurement/assignments/cell_id=*/*.parquet",
    "audit_assignment_integrity": "audit/integrity/*.parquet",
}
