from dataclasses import replace
from datetime import date, datetime

import pytest

from tests.builders import AS_OF, days_ago, header, table, collect_sorted_rows
from tests.running import stopping_at
from tillwise.config import RunConfig
from tillwise.sources.delimited import FEEDS
from tillwise.sources.schemas import COUPON_EVENTS_SCHEMA, RECEIPT_HEADERS
from tillwise.sources.versions import read_table
from tillwise.streaming import jobs
from tillwise.streaming.clips import ClipCounter
from tillwise.streaming.receipts import ReceiptUpserter


@pytest.fixture
def config(tmp_path):
    return RunConfig(extract_dir=str(tmp_path / "in"), output_dir=str(tmp_path / "out"))


def append_feed_rows(spark, config, feed, rows):
    FEEDS[feed].dialect.write(
        table(spark, FEEDS[feed].schema, rows),
        f"{config.extract_dir}/{feed}",
        mode="append",
    )


def clip(usercode, event_date, event_type="Activation"):
    return {
        "usercode": usercode,
        "eventtype": event_type,
        "eventdatetime": datetime(
            event_date.year, event_date.month, event_date.day, 23, 30
        ),
    }


@pytest.mark.parametrize("unpublished", ["weekly_site_totals", "receipts"])
def test_correction_moves_receipt_to_new_week_after_interrupted_run(
    spark, config, unpublished
):
    append_feed_rows(
        spark,
        config,
        "receipt_headers",
        [header(1, days_ago(70), extract_dt=days_ago(69)), header(2), header(2)],
    )
    assert collect_sorted_rows(jobs.stream_receipt_totals(spark, "", config)) == [
        (31, days_ago(70), 1, 1, 10),
        (31, AS_OF, 1, 1, 10),
    ]

    stale_header = header(2, extract_dt=days_ago(7), tot_sales_amt=99)
    append_feed_rows(
        spark,
        config,
        "receipt_headers",
        [header(1, tot_sales_amt=7), stale_header, header(2**40, days_ago(700), None)],
    )
    with stopping_at(f"{config.output_dir}/receipt_stream/{unpublished}"):
        jobs.stream_receipt_totals(spark, "", config)
    receipts_df = read_table(spark, f"{config.output_dir}/receipt_stream/receipts")
    assert collect_sorted_rows(receipts_df, "purch_hdr_id", "purch_dt") == [
        (1, days_ago(70)),
        (2, AS_OF),
    ]
    assert collect_sorted_rows(jobs.stream_receipt_totals(spark, "", config)) == [
        (31, days_ago(700), 1, 0, 10),
        (31, AS_OF, 2, 1, 17),
    ]


def test_upsert_does_not_rewrite_unaffected_id_ranges(spark, tmp_path):
    upserter = ReceiptUpserter(str(tmp_path), ids_per_range=10)
    upserter.apply(table(spark, RECEIPT_HEADERS, [header(1), header(11)]), 0)
    snapshot_df = upserter.receipts.read(spark)
    upserter.apply(table(spark, RECEIPT_HEADERS, [header(12, member=2)]), 1)
    unchanged_files = set(snapshot_df.inputFiles()) & set(
        upserter.receipts.read(spark).inputFiles()
    )
    assert collect_sorted_rows(
        spark.read.parquet(*unchanged_files), "purch_hdr_id"
    ) == [(1,)]
    assert collect_sorted_rows(snapshot_df, "purch_hdr_id") == [(1,), (11,)]
    assert collect_sorted_rows(upserter.totals.read(spark)) == [(31, AS_OF, 3, 2, 30)]


def test_early_arriving_receipt_is_counted_after_its_week_closes(spark, config):
    invalid_headers = [
        header(None),
        header(3, None),
        header(4, date(1900, 1, 1)),
        header(5, date(9999, 12, 31)),
    ]
    append_feed_rows(
        spark,
        config,
        "receipt_headers",
        [header(1, days_ago(7)), header(2), *invalid_headers],
    )
    assert collect_sorted_rows(
        jobs.stream_receipt_totals(spark, "", replace(config, as_of=days_ago(7)))
    ) == [(31, days_ago(7), 1, 1, 10)]
    assert collect_sorted_rows(jobs.stream_receipt_totals(spark, "", config)) == [
        (31, week, 1, 1, 10) for week in (days_ago(7), AS_OF)
    ]


def test_empty_batch_produces_empty_tables(spark, tmp_path):
    upserter = ReceiptUpserter(str(tmp_path))
    upserter.apply(table(spark, RECEIPT_HEADERS, []), 0)
    assert (
        collect_sorted_rows(upserter.receipts.read(spark))
        == collect_sorted_rows(upserter.totals.read(spark))
        == []
    )


def test_clip_counts_accumulate_across_runs_including_late_events(spark, config):
    append_feed_rows(
        spark, config, "member_usercodes", [(1, "shared"), (2, "shared"), (2, "shared")]
    )
    append_feed_rows(
        spark,
        config,
        "coupon_events",
        [
            clip("shared", AS_OF),
            clip("shared", AS_OF, "activation"),
            clip("unknown", AS_OF),
        ],
    )
    jobs.stream_weekly_clips(spark, "", config)
    append_feed_rows(
        spark,
        config,
        "coupon_events",
        [
            clip("shared", days_ago(1)),
            clip("shared", days_ago(364)),
            clip("shared", days_ago(-1)),
        ],
    )
    assert collect_sorted_rows(jobs.stream_weekly_clips(spark, "", config)) == [
        (member, *weekly_stats)
        for member in (1, 2)
        for weekly_stats in ((days_ago(364), 1, days_ago(364)), (AS_OF, 2, AS_OF))
    ]


def test_replayed_batch_is_not_counted_twice(spark, tmp_path):
    counter = ClipCounter(
        str(tmp_path),
        table(spark, "mbrshp_sid bigint, usercode string", [(1, "u")]),
        AS_OF,
    )
    batch_df = counter.clips(table(spark, COUPON_EVENTS_SCHEMA, [clip("u", AS_OF)] * 2))
    for batch_id in (0, 1, 1):
        counter.apply(batch_df, batch_id)
    assert collect_sorted_rows(counter.counts.read(spark), "clips") == [(4,)]
    with pytest.raises(ValueError, match="another checkpoint"):
        counter.apply(batch_df, 0)
