"""Infer each site's product assortment from its receipt lines."""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc, unix_date

from tillwise.codes import PURCHASE_DATE_COL, LEVELS, WEEK_COL
from tillwise.functions.lines import has_code, is_fuel, explode_level_codes
from tillwise.functions.numbers import first_match, flag, as_money, sum_or_zero
from tillwise.functions.weeks import in_date_range, in_week_range
from tillwise.operators.fanout import cross_join_catalogue, repartition_for_fanout

SITE = "site_nbr"

# Yearly sales above which a site is considered to carry a product code, by product level.
ASSORTMENT_SALES_THRESHOLDS = {"AH4": 2000, "AH5": 2000, "ARTICLE": 500, "BRAND": 200}
MONTHLY_ASSORTMENT_SALES_THRESHOLDS = {
    level: yearly // 12 for level, yearly in ASSORTMENT_SALES_THRESHOLDS.items()
}


def get_distinct_sites(receipts: DataFrame) -> DataFrame:
    return receipts.select(SITE).dropna().distinct()


def find_fuel_start_weeks(
    lines: DataFrame, threshold: int = 10_000, window_weeks: int = 5
) -> DataFrame:
    """Return each site's first fuel-selling week in which rolling fuel sales reach the threshold.

    The threshold filters out occasional fuel lines recorded at sites without pumps.
    """
    weekly_sales = (
        lines.where(is_fuel() & (col("amount") > 0))
        .groupBy(SITE, WEEK_COL)
        .agg(F.sum("amount").alias("sales"))
    )
    rolling_window = (
        Window.partitionBy(SITE)
        .orderBy(unix_date(WEEK_COL))
        .rangeBetween(-7 * (window_weeks - 1), 0)
    )
    qualifying_weeks = weekly_sales.withColumn(
        "sales", F.sum("sales").over(rolling_window)
    ).where(col("sales") >= threshold)
    return qualifying_weeks.groupBy(SITE).agg(F.min(WEEK_COL).alias("first_fuel_week"))


def _aggregate_net_sales(
    lines: DataFrame, keys: list[str], levels: Iterable[str]
) -> DataFrame:
    per_product = lines.groupBy(*keys, *(LEVELS[level] for level in levels)).agg(
        F.sum("amount").alias("sales")
    )
    per_level = per_product.select(*keys, "sales", explode_level_codes(levels)).where(
        has_code()
    )
    return per_level.groupBy(*keys, "level", "code").agg(
        as_money(sum_or_zero("sales")).alias("sales")
    )


def yearly_site_sales(
    lines: DataFrame, as_of: date, levels: Iterable[str] = LEVELS
) -> DataFrame:
    """Aggregate the past year's net sales by site, level and code."""
    return _aggregate_net_sales(
        lines.where(in_week_range(as_of - timedelta(days=365), as_of)), [SITE], levels
    )


def monthly_site_sales(lines: DataFrame, as_of: date) -> DataFrame:
    """Aggregate net sales by site, level and code for each of the last twelve complete calendar months."""
    end_exclusive = (as_of + timedelta(days=1)).replace(day=1)
    past_year_lines = lines.where(
        in_date_range(
            end_exclusive.replace(year=end_exclusive.year - 1),
            end_exclusive - timedelta(days=1),
        )
    )
    return _aggregate_net_sales(
        past_year_lines.withColumn("month", trunc(PURCHASE_DATE_COL, "month")),
        [SITE, "month"],
        LEVELS,
    )


def is_carried(thresholds: Mapping[str, int] = ASSORTMENT_SALES_THRESHOLDS) -> Column:
    return col("sales") > first_match(
        *((col("level") == level, threshold) for level, threshold in thresholds.items())
    )


def build_assortment(
    site_sales: DataFrame,
    outlets: DataFrame,
    thresholds: Mapping[str, int] = ASSORTMENT_SALES_THRESHOLDS,
) -> DataFrame:
    """Return sales and a `carried` flag for every combination of code and outlet (site or site-month)."""
    grid = cross_join_catalogue(
        repartition_for_fanout(site_sales.select("level", "code"), "code").distinct(),
        outlets,
    )
    filled = grid.join(site_sales, [*outlets.columns, "level", "code"], "left").fillna(
        0, "sales"
    )
    return filled.withColumn("carried", flag(is_carried(thresholds)))
