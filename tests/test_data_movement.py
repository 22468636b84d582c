"""Tests for shuffle volume and skew in receipt line loading, narrow panels and mail file writes."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.builders import (
    AS_OF,
    days_ago,
    header,
    line,
    build_tables,
    collect_sorted_rows,
)
from tests.running import get_shuffle_row_counts
from tillwise.config import RunConfig
from tillwise.delivery.mail import write_mail_files
from tillwise.features import families
from tillwise.loading.buckets import ReceiptBuckets
from tillwise.operators.key_filter import build_bloom_filter
from tillwise.operators.panel import Panel
from tillwise.sources import files
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


def test_lines_are_shuffled_once_and_skewed_receipt_is_split_across_partitions(
    unmerged,
):
    receipt_dates = {receipt: days_ago(7 * (receipt % 3)) for receipt in range(1400)}
    regular_lines = [
        line(receipt, day, line_nbr)
        for receipt, day in receipt_dates.items()
        for line_nbr in range(5)
    ]
    skewed_lines = [line(0, AS_OF, line_nbr) for line_nbr in range(5, 3500)]
    unmatched_lines = [
        line(1, AS_OF),
        line(9999),
        line(2, None),
        line(3, days_ago(-400)),
        line(4, days_ago(9000)),
    ]
    tables = build_tables(
        unmerged,
        receipt_headers=[
            header(receipt, day) for receipt, day in receipt_dates.items()
        ],
        receipt_lines=regular_lines
        + skewed_lines
        + unmatched_lines
        + regular_lines[:50]
        + skewed_lines[:50],
    )
    raw_df = materialize(tables.raw("receipt_lines"))
    buckets = ReceiptBuckets.fitted_to(raw_df, AS_OF, lines_per_bucket=1000)
    lines_df = buckets.lines(raw_df, tables.receipts, tables.items)
    assert (buckets.count, buckets.hot_receipts) == (11, (0,))
    assert lines_df.schema.names == tables.lines.schema.names and collect_sorted_rows(
        lines_df
    ) == collect_sorted_rows(tables.lines)

    partition_rows = collect_sorted_rows(
        lines_df.select(spark_partition_id(), "purch_hdr_id", "week_end")
    )
    assert (
        max(Counter(partition_id for partition_id, *_ in partition_rows).values())
        < 1300
    )
    assert (
        len(
            {
                partition_id
                for partition_id, receipt, _ in partition_rows
                if receipt == 0
            }
        )
        >= 6
    )
    assert (
        len({(partition_id, week) for partition_id, _, week in partition_rows})
        <= 11 + 3
    )

    unskewed_df = raw_df.where(
        "purch_hdr_id > 0 and purch_dt between '2016-01-01' and '2026-12-31'"
    )
    lines_df = ReceiptBuckets.fitted_to(unskewed_df, AS_OF, 1000).lines(
        unskewed_df, tables.receipts, tables.items
    )
    assert get_shuffle_row_counts(lines_df, "purch_dtl_id") == [unskewed_df.count()]


@pytest.mark.parametrize("weeks", [1, 3])
def test_narrow_panel_shuffle_volume_is_proportional_to_member_count(unmerged, weeks):
    events_df = unmerged.range(300_000).selectExpr(
        "id % 50000 as mbrshp_sid",
        f"date_sub('{AS_OF}', int(7 * (id % 7))) as week_end",
        "id % 11 as spend",
    )
    panel = Panel(
        unmerged.range(0, 50_000, 100).toDF("mbrshp_sid"),
        days_ago(7 * (weeks - 1)),
        AS_OF,
    )
    baseline_df, prefiltered_df = (
        variant.roll(events_df, spend=[4]) for variant in (panel, panel.narrow())
    )
    assert collect_sorted_rows(prefiltered_df) == collect_sorted_rows(baseline_df)
    assert sum(get_shuffle_row_counts(prefiltered_df, "sum")) == pytest.approx(
        sum(get_shuffle_row_counts(baseline_df, "sum")) / 100, rel=0.2
    )


def test_bloom_filter_matches_all_keys_across_integer_types_and_none_when_empty(spark):
    keys_df = spark.range(-500, 500).selectExpr("int(id * 7) as key")
    probe_df = spark.range(-3500, 3500).toDF("key")
    assert (
        probe_df.where(
            build_bloom_filter(keys_df, "key") & (col("key") % 7 == 0)
        ).count()
        == 1000
    )
    assert probe_df.where(build_bloom_filter(keys_df.limit(0), "key")).isEmpty()


def test_narrow_panel_filters_raw_lines_before_shuffle(spark, data_root):
    tables = Tables(spark, f"{data_root}/sf0.01")
    panel = tables.today(
        tables.members.select("mbrshp_sid").where("hash(mbrshp_sid) % 25 = 0")
    )
    narrow_panel = panel.narrow()
    baseline_df = families.most_shopped(tables, panel)
    prefiltered_df = families.most_shopped(tables.of_panel(narrow_panel), narrow_panel)
    assert collect_sorted_rows(prefiltered_df) == collect_sorted_rows(baseline_df)
    assert (
        0
        < max(get_shuffle_row_counts(prefiltered_df, "purch_dtl_id"))
        < max(get_shuffle_row_counts(baseline_df, "purch_dtl_id")) / 10
    )


@pytest.mark.parametrize(
    "capability", [files.CAN_CONCATENATE, "that.no.file.system.has"]
)
def test_part_files_are_merged_into_one_mail_file_with_single_header(
    spark, tmp_path, monkeypatch, capability
):
    monkeypatch.setattr(files, "CAN_CONCATENATE", capability)
    records_df = spark.range(0, 60, 1, 6).selectExpr(
        "id % 2 as experiment_id",
        "id as mbrshp_sid",
        "spark_partition_id() as task",
        "'a,\\n\"b' as note",
    )
    written_df = write_mail_files(
        Outputs(spark, RunConfig(output_dir=str(tmp_path))), records_df, [0, 1, 2]
    )
    assert collect_sorted_rows(written_df) == collect_sorted_rows(records_df)
    for campaign, row_count in enumerate([30, 30, 0]):
        (file,) = Path(tmp_path, f"mail_files/experiment_id={campaign}").glob("*.csv")
        header_row, *rows = file.read_text().splitlines()
        assert (header_row, len(rows)) == ("mbrshp_sid,task,note", row_count)
        assert [int(row.split(",")[1]) for row in rows] == [
            index // 5 for index in range(row_count)
        ]
