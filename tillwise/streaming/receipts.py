"""A receipt table and weekly site totals, updated incrementally from receipt header files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    struct,
    when,
)

from tillwise.codes import PURCHASE_DATE_COL, MEMBER_COL, RECEIPT_COL, WEEK_COL
from tillwise.functions.numbers import as_money, sum_or_zero
from tillwise.functions.weeks import week_end
from tillwise.loading.conform import FIRST_RECEIPT_DAY
from tillwise.operators.rows import union_labelled
from tillwise.sources.schemas import RECEIPT_HEADERS
from tillwise.streaming.table import StreamedTable, BatchTransaction

WEEKLY_SITE_TOTALS_SCHEMA = "site_nbr bigint, week_end date, receipts bigint, shoppers bigint, total_sales decimal(18,2)"


def weekly_site_totals(receipts: DataFrame) -> DataFrame:
    return (
        receipts.where(col("site_nbr").isNotNull())
        .groupBy("site_nbr", WEEK_COL)
        .agg(
            count("*").alias("receipts"),
            count_distinct(MEMBER_COL).alias("shoppers"),
            as_money(sum_or_zero("tot_sales_amt")).alias("total_sales"),
        )
    )


def _filter_and_add_week_end(df: DataFrame) -> DataFrame:
    return df.where(col(PURCHASE_DATE_COL) >= FIRST_RECEIPT_DAY).withColumn(
        WEEK_COL, week_end(PURCHASE_DATE_COL)
    )


class ReceiptUpserter:
    """Maintains one deduplicated header per receipt, and the weekly site totals derived from them.

    State is kept in the stored table, so late rows are never dropped. Corrections can change a receipt's date,
    so the table is partitioned by ID range; IDs increase over time, so each batch affects few partitions.
    An index from week to ID ranges enables partition pruning when totals are recomputed.
    """

    def __init__(
        self, folder: str, ids_per_range: int = 10_000_000, num_ranges: int = 8192
    ):
        self.id_range = pmod(
            expr(f"{RECEIPT_COL} div {ids_per_range}"), lit(num_ranges)
        ).cast("int")
        self.receipts = StreamedTable(
            f"{folder}/receipts", f"{RECEIPT_HEADERS}, id_range int", "id_range"
        )
        self.totals = StreamedTable(
            f"{folder}/weekly_site_totals", WEEKLY_SITE_TOTALS_SCHEMA
        )
        self.week_ranges = StreamedTable(
            f"{folder}/week_ranges", "week_end date, id_range int"
        )

    def totals_until(self, spark: SparkSession, as_of: date) -> DataFrame:
        """Return totals for weeks ending on or before `as_of`, a Saturday. Later weeks stay stored for future runs."""
        return self.totals.read(spark).where(col(WEEK_COL) <= as_of)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch. Receipts are committed last, so the totals never lag behind them.

        If the job fails before that commit, the replayed batch detects the same changes and recomputes the same weeks.
        """
        receipts_txn, index_txn, totals_txn = (
            BatchTransaction(batch_df.sparkSession, table, batch_id)
            for table in (self.receipts, self.week_ranges, self.totals)
        )
        if receipts_txn.is_published:
            return
        merged = receipts_txn.stage(self._merge(batch_df, receipts_txn))
        changes = _filter_and_add_week_end(
            merged.select(explode("changed_days").alias(PURCHASE_DATE_COL), "id_range")
        )
        index_entries = union_labelled(
            "changed", {False: index_txn.rows(), True: changes}
        )
        week_ranges = index_txn.stage(
            index_entries.groupBy(WEEK_COL, "id_range").agg(
                bool_or("changed").alias("changed")
            )
        )

        # Distinct shopper counts are not additive, so recompute the changed weeks and keep the rest.
        changed_weeks = week_ranges.where("changed").select(WEEK_COL)
        candidate_receipts = _filter_and_add_week_end(
            receipts_txn.rows_for(
                week_ranges.join(changed_weeks, WEEK_COL, "left_semi")
            )
        )
        recomputed_totals = weekly_site_totals(
            candidate_receipts.join(changed_weeks, WEEK_COL, "left_semi")
        )
        totals_txn.stage(
            totals_txn.rows()
            .join(changed_weeks, WEEK_COL, "left_anti")
            .unionByName(recomputed_totals)
        )
        for txn in (index_txn, totals_txn, receipts_txn):
            txn.publish()

    def _merge(self, batch_df: DataFrame, receipts_txn: BatchTransaction) -> DataFrame:
        """Merge a batch into the affected partitions. `changed_days` holds a changed receipt's old and new dates."""
        incoming = batch_df.where(col(RECEIPT_COL).isNotNull()).withColumn(
            "id_range", self.id_range
        )
        header = struct(
            *(column for column in batch_df.columns if column != RECEIPT_COL)
        )
        header_versions = union_labelled(
            "_stored", {True: receipts_txn.rows_for(incoming), False: incoming}
        )
        merged = header_versions.groupBy(RECEIPT_COL, "id_range").agg(
            F.max(header).alias("new"), F.max(when(col("_stored"), header)).alias("old")
        )
        changed_days = when(
            ~col("new").eqNullSafe(col("old")),
            array(f"old.{PURCHASE_DATE_COL}", f"new.{PURCHASE_DATE_COL}"),
        )
        return merged.select(
            RECEIPT_COL, "new.*", "id_range", changed_days.alias("changed_days")
        )
