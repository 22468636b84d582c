"""Weekly coupon clip counts per member, updated incrementally from app events."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from tillwise.codes import MEMBER_COL, WEEK_COL
from tillwise.features.coupons import is_clip
from tillwise.loading import conform
from tillwise.streaming.table import StreamedTable, BatchTransaction

CLIP_COUNTS_SCHEMA = (
    "mbrshp_sid bigint, week_end date, clips bigint, last_clip date, month date"
)


class ClipCounter:
    """Adds each micro-batch to the stored counts, rewriting only affected months. Late events are never dropped."""

    def __init__(self, folder: str, accounts: DataFrame, as_of: date):
        self.accounts = accounts
        self.as_of = as_of
        self.counts = StreamedTable(
            f"{folder}/weekly_clips", CLIP_COUNTS_SCHEMA, "month"
        )

    def clips(self, events: DataFrame) -> DataFrame:
        """Return one row per clip and member matched by user code. `events` may be a streaming DataFrame."""
        return conform.clips(events.where(is_clip()), self.accounts, self.as_of).select(
            MEMBER_COL,
            WEEK_COL,
            lit(1).cast("bigint").alias("clips"),
            col("event_date").alias("last_clip"),
            trunc(WEEK_COL, "month").alias("month"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of `clips` rows to the counts, skipping a replayed batch that is already committed."""
        txn = BatchTransaction(batch_df.sparkSession, self.counts, batch_id)
        if not txn.is_published:
            grouped_clips = (
                txn.rows_for(batch_df)
                .unionByName(batch_df)
                .groupBy(MEMBER_COL, WEEK_COL, "month")
            )
            txn.stage(
                grouped_clips.agg(
                    F.sum("clips").alias("clips"), F.max("last_clip").alias("last_clip")
                )
            )
            txn.publish()
