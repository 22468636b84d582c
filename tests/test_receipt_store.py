"""Tests for the query results, shuffles and incremental writes of co-bucketed receipts, lines and payments."""

from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import broadcast, spark_partition_id

from tests.builders import (
    AS_OF,
    days_ago,
    header,
    line,
    build_tables,
    collect_sorted_rows,
)
from tests.running import stopping_at
from tillwise.config import RunConfig
from tillwise.features.transactions import compute_activity
from tillwise.loading.receipt_store import STORE_NAME, ReceiptStore
from tillwise.quality.jobs import reconcile_receipt_totals
from tillwise.quality.receipt_totals import build_reconciliation_report


def make_payment(receipt_id: int, amount: float | Decimal = 10) -> dict:
    return {
        "purch_hdr_id": receipt_id,
        "purch_pymt_seq_id": 1,
        "sales_pymt_amt": amount,
    }


def loaded(tables, store_dir, **options) -> ReceiptStore:
    return ReceiptStore(tables.spark, str(store_dir), AS_OF).load(
        tables.delivery, **options
    )


def make_receipt_rows(receipt_ids, **header_overrides) -> dict[str, list]:
    return {
        "receipt_headers": [
            header(receipt_id, extract_dt=days_ago(7), **header_overrides)
            for receipt_id in receipt_ids
        ],
        "receipt_lines": [
            line(receipt_id, number=number)
            for receipt_id in receipt_ids
            for number in range(3)
        ],
        "receipt_payments": [make_payment(receipt_id) for receipt_id in receipt_ids],
    }


def get_segment_row_counts(store: ReceiptStore) -> dict[str, list[int]]:
    tables = store.folder.manifest()["tables"]
    return {
        name: [segment["rows"] for segment in table["segments"]]
        for name, table in tables.items()
    }


def assert_matches_full_load(store: ReceiptStore, *batches: dict[str, list]) -> None:
    combined_rows = {
        name: [row for batch in batches for row in batch[name]] for name in batches[0]
    }
    expected = build_tables(store.spark, **combined_rows)
    assert collect_sorted_rows(store.receipts()) == collect_sorted_rows(
        expected.receipts
    )
    assert collect_sorted_rows(
        store.lines(expected.items), *expected.lines.columns
    ) == collect_sorted_rows(expected.lines)
    assert collect_sorted_rows(store.payments()) == collect_sorted_rows(
        expected.payments
    )


def shuffles(df) -> bool:
    return (
        "Exchange hashpartitioning"
        in df._jdf.queryExecution().executedPlan().toString()
    )


def test_bucketed_joins_avoid_shuffle_and_split_skewed_receipt_across_partitions(
    unmerged, tmp_path
):
    regular_lines = [
        line(receipt_id, number=number)
        for receipt_id in range(400)
        for number in range(5)
    ]
    skewed_lines = [line(0, number=number) for number in range(5, 1000)]
    unmatched_lines = [
        line(0, days_ago(1)),
        line(9999),
        line(2, None),
        line(None),
        line(400, days_ago(4000)),
    ]
    tables = build_tables(
        unmerged,
        receipt_headers=[
            header(receipt_id, tot_sales_amt=50 if receipt_id else 10_000)
            for receipt_id in range(400)
        ]
        + [header(400, days_ago(4000))],
        receipt_lines=regular_lines
        + skewed_lines
        + unmatched_lines
        + regular_lines[:50]
        + skewed_lines[:1] * 50,
        receipt_payments=[
            make_payment(receipt_id, 50 if receipt_id else 10_000)
            for receipt_id in range(400)
        ],
    )
    store = loaded(tables, tmp_path / "till's data", rows_per_bucket=450)
    lines_df = store.lines(broadcast(tables.items.limit(0)))
    assert (
        not shuffles(lines_df)
        and not shuffles(store.part_totals())
        and shuffles(tables.lines)
    )
    assert collect_sorted_rows(
        store.lines(tables.items), *tables.lines.columns
    ) == collect_sorted_rows(tables.lines)

    line_partitions = collect_sorted_rows(
        lines_df.select(spark_partition_id(), "purch_hdr_id")
    )
    assert (
        len(
            {
                partition_id
                for partition_id, receipt_id in line_partitions
                if receipt_id == 0
            }
        )
        >= 6
    )
    assert (
        max(Counter(partition_id for partition_id, _ in line_partitions).values()) < 600
    )
    report_df = build_reconciliation_report(store.part_totals(), Decimal(0))
    assert collect_sorted_rows(
        report_df, "status", "receipts", "lines", "header_sales"
    ) == [("balanced", 400, 2995, 29_950), ("no_lines", 1, 0, 10)]


def test_header_corrections_apply_to_stored_lines_atomically(spark, tmp_path):
    initial_headers = [
        header(1, extract_dt=days_ago(7)),
        header(2, extract_dt=days_ago(7)),
    ]
    tables = build_tables(
        spark,
        receipt_headers=initial_headers,
        receipt_lines=[line(1), line(2), line(3)],
    )
    manifest_before = loaded(tables, tmp_path).folder.manifest()["tables"]
    corrections = build_tables(
        spark,
        receipt_headers=[header(1, member=7), header(2, None), header(3, member=8)],
    ).delivery

    def reopen_store(as_of=AS_OF) -> ReceiptStore:
        return ReceiptStore(spark, str(tmp_path), as_of)

    with stopping_at(str(tmp_path)):
        reopen_store().append(corrections)
    assert collect_sorted_rows(
        reopen_store().lines(tables.items), "purch_hdr_id", "mbrshp_sid"
    ) == [(1, 1), (2, 1)]

    manifest_after = reopen_store().append(corrections).folder.manifest()["tables"]
    assert collect_sorted_rows(
        reopen_store().lines(tables.items), "purch_hdr_id", "mbrshp_sid"
    ) == [(1, 7), (3, 8)]
    assert [
        name
        for name in manifest_before
        if manifest_before[name] != manifest_after[name]
    ] == ["headers"]
    assert reopen_store().is_current and not reopen_store(days_ago(-7)).is_current
    assert reopen_store(days_ago(7)).receipts().isEmpty()


def test_append_writes_only_new_rows_even_if_stored_receipt_becomes_skewed(
    unmerged, tmp_path
):
    initial_batch = make_receipt_rows(range(400))
    weekly_batch = make_receipt_rows(range(395, 410))
    stale_header = header(2, member=9, extract_dt=days_ago(14))
    withdrawn_header = header(3, None)
    weekly_batch["receipt_headers"] += [
        header(1, member=7),
        stale_header,
        withdrawn_header,
        header(None),
    ]
    weekly_batch["receipt_lines"] += [
        line(None),
        *(line(0, number=number) for number in range(303)),
    ]
    store = loaded(
        build_tables(unmerged, **initial_batch), tmp_path, rows_per_bucket=200
    )
    files_before = set(store.payments().inputFiles())

    store.append(build_tables(unmerged, **weekly_batch).delivery)
    # The 22 new header rows are ten new receipts, two corrections and the ten parts of the skewed receipt.
    assert get_segment_row_counts(store) == {
        "headers": [400, 22],
        "lines": [1200, 330],
        "payments": [400, 10],
    }
    assert files_before < set(store.payments().inputFiles())
    assert_matches_full_load(store, initial_batch, weekly_batch)

    lines_df = store.lines(broadcast(build_tables(unmerged).items.limit(0)))
    assert not any(
        map(
            shuffles,
            (lines_df, store.receipts(), store.payments(), store.part_totals()),
        )
    )
    line_partitions = collect_sorted_rows(
        lines_df.select(spark_partition_id(), "purch_hdr_id")
    )
    assert (
        len(
            {
                partition_id
                for partition_id, receipt_id in line_partitions
                if receipt_id == 0
            }
        )
        >= 4
    )
    assert collect_sorted_rows(
        build_reconciliation_report(store.part_totals(), Decimal(9999)),
        "receipts",
        "lines",
    ) == [(409, 1527)]

    manifest_before_replay = store.folder.manifest()["tables"]
    assert (
        store.append(
            build_tables(unmerged, **initial_batch).delivery
        ).folder.manifest()["tables"]
        == manifest_before_replay
    )


def test_append_compacts_small_segments_and_rebuckets_as_store_grows(spark, tmp_path):
    batches = [
        make_receipt_rows(range(100)),
        make_receipt_rows(range(98, 110), member=2),
        make_receipt_rows(range(108, 120), member=3),
    ]
    store = ReceiptStore(spark, str(tmp_path), AS_OF)
    for batch in batches:
        store.append(build_tables(spark, **batch).delivery, rows_per_bucket=150)
    assert (
        get_segment_row_counts(store)["lines"],
        store.folder.manifest()["buckets"],
    ) == ([300, 60], 3)
    assert_matches_full_load(store, *batches)

    store.append(
        build_tables(
            spark, **(large_batch := make_receipt_rows(range(115, 300)))
        ).delivery
    )
    assert (
        get_segment_row_counts(store)["lines"],
        store.folder.manifest()["buckets"],
    ) == ([900], 8)
    assert_matches_full_load(store, *batches, large_batch)


def test_jobs_read_store_instead_of_raw_tables_and_fail_if_it_is_stale(spark, tmp_path):
    raw_tables = build_tables(
        spark, RunConfig(panel_weeks=2), **make_receipt_rows(range(5))
    )
    loaded(raw_tables, tmp_path / STORE_NAME)
    config = replace(raw_tables.config, store_dir=str(tmp_path))

    def collect_features(tables) -> list[tuple]:
        return collect_sorted_rows(
            tables.panel.roll(
                compute_activity(tables.receipts, tables.lines_with_repeats),
                spend=[1],
                trips=[1],
            )
        )

    assert (
        collect_features(build_tables(spark, config))
        == collect_features(raw_tables)
        != []
    )
    assert collect_sorted_rows(
        build_tables(spark, config).payments
    ) == collect_sorted_rows(raw_tables.payments)
    assert collect_sorted_rows(
        reconcile_receipt_totals(spark, "", config), "status", "receipts"
    ) == [("lines_differ", 5)]
    with pytest.raises(FileNotFoundError, match="no receipt store that reaches"):
        collect_features(build_tables(spark, replace(config, as_of=days_ago(-7))))


def test_each_receipt_is_reported_under_first_failed_check(spark, tmp_path):
    header_totals = {1: 10, 2: None, 3: 10, 4: 10, 5: 99, 6: 12, 7: 10}
    tables = build_tables(
        spark,
        receipt_headers=[
            header(receipt_id, tot_sales_amt=amount)
            for receipt_id, amount in header_totals.items()
        ],
        receipt_lines=[
            *map(line, (1, 1, 2, 4, 5, 6, 7)),
            line(3, days_ago(1)),
            line(1, number=2, discount_type_cd="ZECM"),
        ],
        receipt_payments=[
            make_payment(1, 11),
            make_payment(1, 11),
            make_payment(3),
            make_payment(5),
            make_payment(6, 12),
            make_payment(7, 8),
            make_payment(8),
        ],
    )
    report_df = build_reconciliation_report(
        loaded(tables, tmp_path).part_totals(), tolerance=Decimal(1)
    )
    assert collect_sorted_rows(report_df.drop("week_end", "site_nbr")) == [
        ("balanced", 1, 2, 1, 10, 10, 11),
        ("both_differ", 1, 1, 1, 99, 10, 10),
        ("lines_differ", 1, 1, 1, 12, 10, 12),
        ("no_lines", 1, 0, 1, 10, 0, 10),
        ("no_tenders", 1, 1, 0, 10, 10, 0),
        ("no_total", 1, 1, 0, 0, 10, 0),
        ("tenders_differ", 1, 1, 1, 10, 10, 8),
    ]


def test_empty_tables_produce_empty_store(spark, tmp_path):
    tables = build_tables(spark)
    store = loaded(tables, tmp_path).append(tables.delivery)
    assert (
        store.lines(tables.items).isEmpty()
        and build_reconciliation_report(store.part_totals(), Decimal(0)).isEmpty()
    )
