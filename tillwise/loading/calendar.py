"""Build the fiscal calendar and select the members of the member panel."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, lit

from tillwise.codes import LOOKBACK_WEEKS, MEMBER_COL, WEEK_COL
from tillwise.functions.weeks import week_end_date, lookback_start_date, week_end
from tillwise.operators.panel import Panel

LAPSE_GRACE_DAYS = 90


def week_columns() -> list[Column]:
    """Return columns for the week start (Sunday) and the end (Saturday) of each lookback window's oldest week."""
    anchors = [
        date_sub(WEEK_COL, 7 * (weeks - 1)).alias(f"anchor_{weeks}w")
        for weeks in LOOKBACK_WEEKS
    ]
    return [date_sub(WEEK_COL, 6).alias("week_start"), *anchors]


def build_fiscal_calendar(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per day of the full fiscal weeks that cover a date range."""
    calendar_start = lookback_start_date(week_end_date(start_date))
    day_offsets = spark.range(
        (week_end_date(end_date) - calendar_start).days + 1, numPartitions=1
    )
    dates = day_offsets.select(
        date_add(lit(calendar_start), col("id").cast("int")).alias("day")
    )
    return dates.withColumn(WEEK_COL, week_end("day")).select("*", *week_columns())


def select_panel_members(
    receipts: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Return all shoppers, even if missing from the member master, plus members active or within the grace period."""
    shoppers = receipts.where(col(MEMBER_COL).isNotNull()).select(
        MEMBER_COL, lit(1).alias("is_shopper")
    )
    eligible_members = members.where(
        col("mbrshp_exp_dt") >= as_of - timedelta(days=LAPSE_GRACE_DAYS)
    )
    panel_members = shoppers.unionByName(
        eligible_members.select(MEMBER_COL, lit(0).alias("is_shopper"))
    )
    return panel_members.groupBy(MEMBER_COL).agg(
        F.max("is_shopper").alias("is_shopper")
    )


def build_member_week_spine(panel: Panel) -> DataFrame:
    return panel.rows().select(MEMBER_COL, WEEK_COL, *week_columns(), "is_shopper")
