"""Tests for gzip-compressed feeds."""

from tests.builders import line, table, collect_sorted_rows
from tillwise.sources import files
from tillwise.sources.delimited import FEEDS


def test_compressed_feed_is_smaller_and_round_trips_through_read_and_sample(
    spark, tmp_path
):
    feed = FEEDS["receipt_lines"]
    uncompressed_path = f"{tmp_path}/plain"
    compressed_path = f"{tmp_path}/packed"
    lines_df = table(
        spark,
        feed.schema,
        [line(receipt_id, offer_id='a|"\nb') for receipt_id in range(900)],
    )
    feed.dialect.write(lines_df, uncompressed_path)
    feed.dialect.write(lines_df, compressed_path, compressed=True)
    assert files.size(spark, compressed_path) < files.size(spark, uncompressed_path) / 3
    sampled_df = feed.sample(spark, compressed_path, 1.0).dropna(subset="purch_hdr_id")
    assert (
        collect_sorted_rows(feed.read(spark, compressed_path))
        == collect_sorted_rows(sampled_df)
        == collect_sorted_rows(lines_df)
    )
