"""Reconciliation of loaded sales and payments against control totals from an external system."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    dayofmonth,
    explode,
    lit,
    stack,
    when,
)

from tillwise.codes import (
    PURCHASE_DATE_COL,
    FUEL_CHANNEL,
    MEMBER_COL,
    RECEIPT_COL,
    WEEK_COL,
)
from tillwise.functions.lines import is_non_fuel_channel
from tillwise.functions.numbers import (
    decimal_literal,
    exceeds_relative_tolerance,
    first_match,
    flag,
    as_money,
    sum_or_zero,
)
from tillwise.functions.weeks import in_date_range

# Relative tolerance for each grain; smaller groups are noisier.
TOLERANCES = {"day": 0.1, "day_site": 0.15, "day_tender": 0.15, "member": 0.1}
RECEIPT_GRAINS = ("day", "day_site", "member")


def _grain_key(grain: str) -> Column:
    """Return the grouping key for `grain`. Day-level keys are null on the first of each month, to exclude it."""
    day = when(
        dayofmonth(PURCHASE_DATE_COL) != 1, col(PURCHASE_DATE_COL).cast("string")
    )
    return {
        "day": day,
        "day_site": concat(day, lit("|"), col("site_nbr").cast("string")),
        "day_tender": concat(day, lit("|"), "tender_type_cd"),
        "member": col(MEMBER_COL).cast("string"),
    }[grain]


def explode_by_grain(
    df: DataFrame, as_of: date, grains: Sequence[str] = RECEIPT_GRAINS
) -> DataFrame:
    """Explode each row from the past year into one row per `grain`, with its grouping key in `subject`."""
    stack_args = [expr for grain in grains for expr in (lit(grain), _grain_key(grain))]
    past_year_df = df.where(in_date_range(as_of - timedelta(days=365), as_of))
    return past_year_df.select(
        "*", stack(lit(len(grains)), *stack_args).alias("grain", "subject")
    ).dropna(subset="subject")


def explode_by_scope(df: DataFrame) -> DataFrame:
    """Explode `explode_by_grain` output into one row per applicable `scope`. The member grain is non-fuel only."""
    channel = first_match(
        (col("sales_channel_id") == FUEL_CHANNEL, "fuel"),
        (is_non_fuel_channel(), "non_fuel"),
    )
    scoped_df = df.withColumn("scope", explode(array(lit("all"), channel))).dropna(
        subset="scope"
    )
    return scoped_df.where((col("grain") != "member") | (col("scope") == "non_fuel"))


def line_totals(lines_df: DataFrame, as_of: date) -> DataFrame:
    per_receipt_df = lines_df.groupBy(
        RECEIPT_COL,
        PURCHASE_DATE_COL,
        WEEK_COL,
        MEMBER_COL,
        "site_nbr",
        "sales_channel_id",
    ).agg(F.sum("amount").alias("sales"), count("*").alias("lines"))
    return (
        explode_by_scope(explode_by_grain(per_receipt_df, as_of))
        .groupBy("grain", "subject", "scope")
        .agg(
            as_money(sum_or_zero("sales")).alias("line_sales"),
            count("*").alias("line_receipts"),
            F.sum("lines").alias("line_count"),
        )
    )


def payment_totals(payments_df: DataFrame, as_of: date) -> DataFrame:
    """Aggregate payments at each grain. The member grain uses the receipt's member, regardless of who paid."""
    exploded_df = explode_by_grain(
        payments_df.withColumn(MEMBER_COL, col("receipt_mbrshp_sid")),
        as_of,
        list(TOLERANCES),
    )
    return exploded_df.groupBy("grain", "subject").agg(
        as_money(sum_or_zero("sales_pymt_amt")).alias("paid_amount"),
        count("*").alias("payments"),
        count_distinct(RECEIPT_COL).alias("paid_receipts"),
    )


def compare_totals(
    control_df: DataFrame,
    loaded_df: DataFrame,
    column_pairs: Sequence[tuple[str, str]],
    members_df: DataFrame,
    as_of: date,
) -> DataFrame:
    """Join control and loaded totals on their common columns, and flag `column_pairs` that differ beyond tolerance.

    A total missing on either side is treated as 0, so it shows up as a mismatch. Expired members are excluded.
    """
    join_keys = [column for column in control_df.columns if column in loaded_df.columns]
    active_members_df = members_df.where(col("mbrshp_exp_dt") >= as_of).select(
        lit("member").alias("grain"),
        _grain_key("member").alias("subject"),
        lit(True).alias("_active"),
    )
    joined_df = control_df.join(loaded_df, join_keys, "full").fillna(0)
    filtered_df = joined_df.join(active_members_df, ["grain", "subject"], "left").where(
        (col("grain") != "member") | col("_active")
    )
    tolerance = first_match(
        *(
            (col("grain") == grain, decimal_literal(limit))
            for grain, limit in TOLERANCES.items()
        )
    )
    is_mismatch = reduce(
        or_,
        (
            exceeds_relative_tolerance(expected, actual, tolerance)
            for expected, actual in column_pairs
        ),
    )
    return filtered_df.select(*joined_df.columns, flag(is_mismatch).alias("mismatch"))
