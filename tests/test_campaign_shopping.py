"""Tests that a campaign aggregates receipt lines into trips and spend once and reuses the result across stages."""

from tests.builders import (
    days_ago,
    header,
    line,
    table,
    build_tables,
    collect_sorted_rows,
)
from tillwise.audits.base import compute_capped_behaviour
from tillwise.campaigns.balance import with_balancing_features
from tillwise.delivery.mail import mail_records
from tillwise.ranking.pool import get_basket_features
from tillwise.sources.schemas import OFFER_ASSIGNMENTS_SCHEMA


def test_downstream_stages_reuse_materialized_shopping_aggregates(spark):
    tables = build_tables(
        spark,
        receipt_headers=[
            header(1, days_ago(3)),
            header(2, days_ago(300)),
            header(3, days_ago(400)),
        ],
        receipt_lines=[
            line(1, days_ago(3)),
            line(1, days_ago(3)),
            line(2, days_ago(300), extended_prc_amt=30),
            line(3, days_ago(400)),
        ],
    )
    tables.pin("shopping")
    tables.use_stored("lines", tables.lines.limit(0))

    members_df = table(
        spark,
        "mbrshp_sid bigint, tenure int, decile int, mail_score double",
        [(1, 900, 2, 0.5)],
    )
    slots_df = table(
        spark,
        OFFER_ASSIGNMENTS_SCHEMA,
        [{"mbrshp_sid": 1, "experiment_id": 7, "cell_id": 5, "slot_nbr": 1}],
    )
    assert collect_sorted_rows(
        with_balancing_features(members_df, tables), "recent_spend", "days_away"
    ) == [(10, 3)]
    assert collect_sorted_rows(
        get_basket_features(tables, members_df), "average_basket"
    ) == [(20,)]
    assert collect_sorted_rows(
        mail_records(tables, slots_df, 1), "trips_52w", "store_spend_52w"
    ) == [(2, 40)]
    assert collect_sorted_rows(
        compute_capped_behaviour(tables, trips=[52], store_spend=[4])
    ) == [(1, 2, 10)]
