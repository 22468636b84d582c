"""Co-partition receipt lines and their headers, so that a load shuffles its widest table only once.

Each week gets a contiguous range proportional to its line count, and the full range is split into equal buckets. A
receipt is hashed to a position within its week. Deduplication, the header join and the write by week then all run
within each bucket: tasks are balanced, and the file count is at most the number of weeks plus buckets.

Receipts large enough to cause skew are handled separately. Their lines are hashed individually, and their header is
replicated to every bucket of the week.
"""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from tillwise.codes import PURCHASE_DATE_COL, RECEIPT_COL
from tillwise.functions.hashing import uniform
from tillwise.functions.numbers import array_literal
from tillwise.functions.weeks import week_end_date, lookback_start_date
from tillwise.loading import conform
from tillwise.loading.conform import FIRST_LINE_DAY
from tillwise.operators.rows import union_all

BUCKET = "_bucket"
LINES_PER_BUCKET = 2_000_000
SAMPLE_FRACTION = 0.02

# A receipt is a hot key if it exceeds this fraction of a bucket. Only the `MAX_HOT_RECEIPTS` largest are checked.
HOT_KEY_FRACTION = 0.25
MAX_HOT_RECEIPTS = 1000

# Broadcast the item table up to this many rows. Joining a larger one reshuffles the lines out of their buckets.
MAX_BROADCAST_ITEMS = 200_000

FIRST_SUNDAY = lookback_start_date(week_end_date(FIRST_LINE_DAY))


def _week_number(last_day: date) -> Column:
    """Return the zero-based week index. Dates after `last_day` are clamped to the last week."""
    return (
        datediff(least(PURCHASE_DATE_COL, lit(last_day)), lit(FIRST_SUNDAY)) / 7
    ).cast("int")


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return df.where(
        (col(PURCHASE_DATE_COL) >= FIRST_LINE_DAY) & col(RECEIPT_COL).isNotNull()
    )


@dataclass(frozen=True)
class ReceiptBuckets:
    """A partitioning of receipts into `count` buckets.

    `week_starts` holds the start offset, in buckets, of each week up to `last_day`, followed by the final end offset.
    """

    count: int
    last_day: date
    week_starts: tuple[float, ...]
    hot_receipts: tuple[int, ...]

    @classmethod
    def fitted_to(
        cls,
        sample: DataFrame,
        last_day: date,
        lines_per_bucket: int = LINES_PER_BUCKET,
        share: float = 1,
    ) -> Self:
        """Size the buckets from a sample of the raw lines, where `share` is the sampling fraction.

        An unrepresentative sample skews the buckets but does not affect results. Only weekly totals and the largest
        receipts are collected to the driver.
        """
        week = _week_number(last_day).alias("week")
        receipt_sizes = (
            _filter_valid_rows(sample)
            .groupBy(RECEIPT_COL, week)
            .agg(F.count("*").alias("lines"))
        )
        week_sizes = receipt_sizes.groupBy("week").agg(F.sum("lines").alias("lines"))
        size_rows = union_all(
            [receipt_sizes.orderBy(desc("lines")).limit(MAX_HOT_RECEIPTS), week_sizes]
        ).collect()

        lines_by_week = {
            row.week: row.lines for row in size_rows if row[RECEIPT_COL] is None
        }
        total_lines = max(sum(lines_by_week.values()), 1)
        num_buckets = max(
            ceil(total_lines / share / lines_per_bucket),
            sample.sparkSession.sparkContext.defaultParallelism,
        )
        offsets = accumulate(
            (
                lines_by_week.get(week, 0)
                for week in range((last_day - FIRST_SUNDAY).days // 7 + 1)
            ),
            initial=0,
        )
        hot_receipts = {
            row[RECEIPT_COL]
            for row in size_rows
            if row.lines > HOT_KEY_FRACTION * total_lines / num_buckets
        } - {None}
        return cls(
            num_buckets,
            last_day,
            tuple(offset * num_buckets / total_lines for offset in offsets),
            tuple(sorted(hot_receipts)),
        )

    def _bucket(self, week_fraction: Column | float) -> Column:
        starts = array_literal(self.week_starts, "double")
        week = _week_number(self.last_day)
        position = starts[week] + (starts[week + 1] - starts[week]) * week_fraction
        return least(position.cast("int"), lit(self.count - 1))

    def _placed(self, df: DataFrame, hot_bucket: Column) -> DataFrame:
        df = _filter_valid_rows(df)
        receipt_bucket = self._bucket(uniform(0, "bucket", RECEIPT_COL))
        bucketed = df.withColumn(BUCKET, receipt_bucket)
        if self.hot_receipts:
            is_hot = col(RECEIPT_COL).isin(*self.hot_receipts)
            # Duplicates of a line would all hash to the same bucket, so deduplicate them before repartitioning.
            bucketed = bucketed.where(~is_hot).union(
                df.where(is_hot).distinct().withColumn(BUCKET, hot_bucket)
            )
        return bucketed.repartitionById(self.count, BUCKET)

    def lines(
        self, raw_lines: DataFrame, receipts: DataFrame, items: DataFrame
    ) -> DataFrame:
        """Return the same rows as `conform.lines`, with one partition per bucket."""
        lines = self._placed(
            raw_lines, self._bucket(uniform(0, "bucket", *raw_lines.columns))
        )
        headers = self._placed(
            receipts, explode(sequence(self._bucket(0.0), self._bucket(1.0)))
        )
        if items.count() <= MAX_BROADCAST_ITEMS:
            items = broadcast(items)
        return conform.join_lines_to_receipts(
            lines.distinct(), headers.hint("shuffle_hash"), items, BUCKET
        ).drop(BUCKET)
