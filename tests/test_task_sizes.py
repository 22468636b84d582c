"""Tests that fan-out steps scale the partition count, not the partition size, as their input grows."""

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import (
    AS_OF,
    days_ago,
    header,
    line,
    build_tables,
    collect_sorted_rows,
)
from tests.running import get_shuffle_row_counts
from tillwise.categories import metrics
from tillwise.codes import LEVELS
from tillwise.features.habits import most_shopped
from tillwise.loading import conform
from tillwise.operators.fanout import (
    TASK_BYTES_SETTING,
    TASK_ROWS_SETTING,
    repartition_for_fanout,
    get_task_count,
)
from tillwise.operators.panel import Panel
from tillwise.sources.schemas import RAW_TABLE_SCHEMAS
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set(TASK_BYTES_SETTING, "8000")
    return isolated_session


def write_and_read_lines(session, base_dir, member_count):
    session.range(0, member_count, 1, 1).selectExpr(
        "xxhash64(id) as mbrshp_sid",
        f"date'{AS_OF}' as week_end",
        f"date'{AS_OF}' as purch_dt",
        "2 as qty_in_units",
        "'Tea' as mbr_facing_category",
    ).write.parquet(path := f"{base_dir}/{member_count} members")
    return session.read.parquet(path)


def test_partition_count_scales_linearly_with_input_size(session, tmp_path):
    repartitioned_dfs = (
        repartition_for_fanout(
            write_and_read_lines(session, tmp_path, size), "mbrshp_sid"
        )
        for size in (0, 8000, 32_000)
    )
    empty, small, large = (df.rdd.getNumPartitions() for df in repartitioned_dfs)
    assert empty <= get_task_count(session) < small and 3 * small < large <= 4 * small


@pytest.mark.parametrize(
    "measure", ["volumes", "monthly_buyers", "cycle_days", "purchase_cycle"]
)
def test_product_statistics_limit_partition_size_regardless_of_compression(
    spark, monkeypatch, tmp_path, measure
):
    session, row_limit = spark.newSession(), 4000
    session.conf.set(TASK_ROWS_SETTING, str(row_limit))
    tables = Tables(session, str(tmp_path))
    tables.members = session.range(2000).toDF("mbrshp_sid")
    tables.purchases = session.range(12_000).selectExpr(
        "id % 2000 as mbrshp_sid",
        *(f"date'{tables.as_of}' as {name}" for name in ("purch_dt", "week_end")),
        *(f"'Tea' as {name}" for name in LEVELS.values()),
        *(
            f"1 as {name}"
            for name in ("qty_in_units", "amount", "normal_prc_amt", "sales_qty")
        ),
    )
    monkeypatch.setattr(metrics, "is_house_account", lambda: lit(False))
    monkeypatch.setattr(metrics, measure, lambda lines_df, *_: lines_df)
    repartitioned_df = getattr(metrics.ProductStatistics(tables), measure)()
    partition_sizes = [
        size
        for _, size in repartitioned_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 12_000
        and max(partition_sizes) * len(LEVELS) < 1.3 * row_limit
    )


def test_most_shopped_scales_partition_count_with_input_size(session, tmp_path):
    lines_df = write_and_read_lines(session, tmp_path, 8000)
    ranked_df = most_shopped(
        Panel(lines_df.select("mbrshp_sid"), AS_OF, AS_OF), lines_df
    )
    assert ranked_df.rdd.getNumPartitions() > 2 * get_task_count(session)
    assert (
        collect_sorted_rows(ranked_df, "first_category", "second_category")
        == [("Tea", None)] * 8000
    )


def make_receipt_tables(session, receipt_count):
    """Build tables with five lines per receipt, plus duplicate and unmatched lines, exceeding a 1000-row task limit."""
    session.conf.set(TASK_BYTES_SETTING, "1000")
    session.conf.set(TASK_ROWS_SETTING, "1000")
    receipt_dates = {
        receipt_id: days_ago(receipt_id % 21) for receipt_id in range(receipt_count)
    }
    lines = [
        line(receipt_id, day, line_id)
        for receipt_id, day in receipt_dates.items()
        for line_id in range(5)
    ]
    unmatched_lines = [
        line(1, AS_OF),
        line(None),
        line(-1),
        line(2, None),
        line(3, days_ago(-400)),
        line(4, days_ago(9000)),
    ]
    source_tables = build_tables(
        session,
        receipt_headers=[
            header(receipt_id, day, receipt_id % 50 or None)
            for receipt_id, day in receipt_dates.items()
        ],
        receipt_lines=lines[:50] + lines + unmatched_lines,
        item_master=[
            {"gtin_cd": "g1", "article_nbr": "a1", "mbr_facing_category": "Tea"}
        ],
    )
    raw_dfs = {name: source_tables.raw(name) for name in RAW_TABLE_SCHEMAS}
    return Tables(
        session,
        "",
        given=raw_dfs | {"receipt_lines": materialize(raw_dfs["receipt_lines"])},
    )


@pytest.mark.parametrize("receipts", [1200, 3600])
def test_deduplication_limits_partition_size_regardless_of_line_count(
    session, receipts
):
    tables = make_receipt_tables(session, receipts)
    partition_sizes = [
        size for _, size in tables.lines.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 5 * receipts and max(partition_sizes) < 1600
    expected_df = conform.lines(
        tables.raw("receipt_lines"), tables.receipts, tables.items
    )
    assert tables.lines.dtypes == expected_df.dtypes and collect_sorted_rows(
        tables.lines
    ) == collect_sorted_rows(expected_df)


def test_most_shopped_deduplicates_only_after_shuffle(unmerged):
    tables = make_receipt_tables(unmerged, 400)
    ranked_df = most_shopped(
        tables.today(unmerged.range(1, 50).toDF("mbrshp_sid")), tables.lines
    )
    # The shuffle includes the 50 duplicates and two unmatched lines, so no scan task aggregated its lines in memory.
    assert get_shuffle_row_counts(ranked_df, "purch_dtl_id") == [2000 + 50 + 2]
    assert (
        collect_sorted_rows(ranked_df, "first_category", "second_category")
        == [("Tea", None)] * 49
    )
