"""Streaming jobs. Each run ingests the files added to `config.extract_dir` since the previous run."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.config import DEFAULTS, RunConfig
from tillwise.sources.delimited import FEEDS
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import Tables
from tillwise.streaming.clips import ClipCounter
from tillwise.streaming.receipts import ReceiptUpserter
from tillwise.streaming.table import process_available_batches


def _read_feed_stream(
    spark: SparkSession, feed: str, config: RunConfig, files_per_batch: int
) -> DataFrame:
    if not config.extract_dir:
        raise ValueError(f"set extract_dir to the folder in which {feed} files arrive")
    return FEEDS[feed].stream(spark, f"{config.extract_dir}/{feed}", files_per_batch)


def stream_receipt_totals(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Upsert new header files into the receipt table and return the weekly totals per site."""
    output_dir = Outputs(spark, config).path("receipt_stream")
    upserter = ReceiptUpserter(output_dir)
    process_available_batches(
        _read_feed_stream(spark, "receipt_headers", config, files_per_batch),
        upserter.apply,
        f"{output_dir}/checkpoint",
    )
    return upserter.totals_until(spark, config.as_of)


def stream_weekly_clips(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Add new app events to the stored clip counts per member and fiscal week, and return the updated counts."""
    tables = Tables(spark, data_dir, config)
    output_dir = Outputs(spark, config).path("clip_stream")
    tables.pin("accounts")
    counter = ClipCounter(output_dir, tables.accounts, config.as_of)
    clips = counter.clips(
        _read_feed_stream(spark, "coupon_events", config, files_per_batch)
    )
    process_available_batches(clips, counter.apply, f"{output_dir}/checkpoint")
    return counter.counts.read(spark).drop("month")
