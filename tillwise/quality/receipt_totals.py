"""Reconciliation of each receipt's line and payment totals against its header total."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tillwise.codes import RECEIPT_COL, WEEK_COL
from tillwise.functions.numbers import first_match, as_money, sum_or_zero
from tillwise.loading.receipt_store import PART, PARTS

REPORT_KEYS = (WEEK_COL, "site_nbr")
COUNTS = ("receipts", "lines", "tenders")
AMOUNTS = ("header_sales", "line_sales", "tendered")


def _reconciliation_status(tolerance: Decimal) -> Column:
    def differs_from_header(amount_col: str) -> Column:
        return F.abs(col(amount_col) - col("header_sales")) > tolerance

    return first_match(
        (col("header_sales").isNull(), "no_total"),
        (col("lines") == 0, "no_lines"),
        (col("tenders") == 0, "no_tenders"),
        (
            differs_from_header("line_sales") & differs_from_header("tendered"),
            "both_differ",
        ),
        (differs_from_header("line_sales"), "lines_differ"),
        (differs_from_header("tendered"), "tenders_differ"),
        otherwise="balanced",
    )


def build_reconciliation_report(
    part_totals_df: DataFrame, tolerance: Decimal
) -> DataFrame:
    """Aggregate receipt counts and amounts by week, site and `status` (the first check a receipt fails).

    Single-part receipts are classified map-side. Only subtotals and partial sums of skewed receipts are shuffled.
    """
    is_first_part = col(PART) == 0
    is_single_part = col(PARTS) == 1
    header_metrics = {
        "receipts": is_first_part.cast("int"),
        "header_sales": when(is_first_part, col("tot_sales_amt")),
    }
    single_part_status = when(is_single_part, _reconciliation_status(tolerance)).alias(
        "judged"
    )
    subtotals_df = (
        part_totals_df.withColumns(header_metrics)
        .groupBy(
            *REPORT_KEYS, single_part_status, when(~is_single_part, col(RECEIPT_COL))
        )
        .agg(*(F.sum(name).alias(name) for name in (*COUNTS, *AMOUNTS)))
    )
    return subtotals_df.groupBy(
        *REPORT_KEYS,
        coalesce("judged", _reconciliation_status(tolerance)).alias("status")
    ).agg(
        *(sum_or_zero(name).alias(name) for name in COUNTS),
        *(as_money(sum_or_zero(name)).alias(name) for name in AMOUNTS)
    )
