"""Household sales metrics per product group, category, article and brand."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    element_at,
    lit,
    when,
    year,
)

from tillwise.codes import (
    PURCHASE_DATE_COL,
    LEVELS,
    MEMBER_COL,
    RESELLER_YEARLY_SPEND,
    WEEK_COL,
)
from tillwise.functions.lines import has_code, explode_level_codes
from tillwise.functions.members import is_house_account
from tillwise.functions.numbers import clamp, as_money, safe_divide, sum_or_zero
from tillwise.functions.weeks import in_week_range
from tillwise.operators.fanout import repartition_for_fanout, tasks_for_rows
from tillwise.session import run_in_parallel, shared_property
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

CODE_KEY = ["level", "code"]
DAYS_IN_MONTH = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]
HISTORY_DAYS = 5 * 365
LINES_PER_TASK = 100_000
TOP_SHOPPER_COUNT = 100

# Weights for blending seasonality and purchase cycle wherever they adjust a score.
SEASON_WEIGHT = 0.8
CYCLE_WEIGHT = 0.2


def shoppers(
    trip_lines: DataFrame,
    members: DataFrame,
    yearly_spend_cap: int = RESELLER_YEARLY_SPEND,
) -> DataFrame:
    """Count `lines` per shopper and flag `is_household`: a member, not a house account, under the spend cap every year."""
    yearly_totals = trip_lines.groupBy(MEMBER_COL, year(PURCHASE_DATE_COL)).agg(
        sum_or_zero("amount").alias("spend"), count("*").alias("lines")
    )
    totals = yearly_totals.groupBy(MEMBER_COL).agg(
        F.max("spend").alias("best_year"), F.sum("lines").alias("lines")
    )
    is_household = (col("best_year") < yearly_spend_cap) & ~is_house_account()
    return totals.join(members, MEMBER_COL, "left").select(
        MEMBER_COL, "lines", is_household.alias("is_household")
    )


def _explode_by_code(
    lines: DataFrame, levels: Iterable[str], *columns: str
) -> DataFrame:
    return lines.select(*columns, explode_level_codes(levels)).where(has_code())


def with_scaled_index(
    df: DataFrame,
    name: str,
    index_column: str,
    by: Sequence[str],
    low: float = 0.1,
    high: float = 1.5,
) -> DataFrame:
    """Add column `name`: the index clamped to [`low`, `high`] and rescaled to a mean of 1 within each `by` group.

    There are few groups and one can contain every article, so the means use an aggregate and join instead of a window.
    """
    df = materialize(df)
    clamped_index = clamp(index_column, low, high)
    means = df.groupBy(*by).agg(avg(clamped_index).alias("_mean"))
    return df.join(means, list(by), "left").select(
        *df.columns, (clamped_index / col("_mean")).alias(name)
    )


def median_scaled_index(
    index_column: str, median: float | None, low: float = 0.05, high: float = 1.75
) -> Column:
    """Divide an index by its median, then clamp the result to [`low`, `high`]."""
    return clamp(safe_divide(index_column, lit(median)), low, high)


def volumes(
    lines: DataFrame, total_buyers: Column, levels: Iterable[str] = LEVELS
) -> DataFrame:
    """Compute buyers, trips (distinct member-days), units, sales, their ratios and buyer penetration per code."""
    sum_columns = ("qty_in_units", "amount", "normal_prc_amt", "sales_qty")
    per_buyer = (
        _explode_by_code(lines, levels, MEMBER_COL, PURCHASE_DATE_COL, *sum_columns)
        .groupBy(*CODE_KEY, MEMBER_COL)
        .agg(
            count_distinct(PURCHASE_DATE_COL).alias("trips"),
            *(F.sum(column).alias(column) for column in sum_columns),
        )
    )
    totals = per_buyer.groupBy(*CODE_KEY).agg(
        count("*").alias("buyers"),
        F.sum("trips").alias("trips"),
        sum_or_zero("qty_in_units").alias("units"),
        as_money(sum_or_zero("amount")).alias("sales"),
        safe_divide(sum_or_zero("normal_prc_amt"), F.sum("sales_qty")).alias(
            "unit_price"
        ),
    )
    return totals.withColumns(
        {
            "units_per_trip": safe_divide("units", "trips"),
            "units_per_buyer": safe_divide("units", "buyers"),
            "trips_per_buyer": safe_divide("trips", "buyers"),
            "penetration": safe_divide("buyers", total_buyers),
        }
    )


def monthly_buyers(lines: DataFrame, levels: Iterable[str] = LEVELS) -> DataFrame:
    exploded_lines = _explode_by_code(
        lines.withColumn("month", F.month(PURCHASE_DATE_COL)),
        levels,
        MEMBER_COL,
        "month",
    )
    return exploded_lines.groupBy(*CODE_KEY, "month").agg(
        count_distinct(MEMBER_COL).alias("buyers")
    )


def aggregate_monthly_units(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        year(PURCHASE_DATE_COL).alias("year"),
        F.month(PURCHASE_DATE_COL).alias("month"),
        *LEVELS.values(),
    ).agg(F.sum("qty_in_units").alias("units"))


def seasonality(monthly_units: DataFrame, levels: Iterable[str] = LEVELS) -> DataFrame:
    """Divide each code's daily units per calendar month by its annual daily rate, given `aggregate_monthly_units` output.

    Only years with both January and December data are used; a partial year would bias the index towards its months.
    """
    year_spans = monthly_units.groupBy("year").agg(
        (F.max("month") - F.min("month")).alias("span")
    )
    full_years = monthly_units.join(year_spans.where("span = 11"), "year", "left_semi")
    monthly_totals = (
        _explode_by_code(full_years, levels, "month", "units")
        .groupBy(*CODE_KEY, "month")
        .agg(F.sum("units").alias("units"))
    )
    month_daily_rate = col("units") / element_at(lit(DAYS_IN_MONTH), col("month"))
    year_daily_rate = F.sum("units").over(Window.partitionBy(*CODE_KEY)) / sum(
        DAYS_IN_MONTH
    )
    index_df = monthly_totals.select(
        *CODE_KEY,
        "month",
        safe_divide(month_daily_rate, year_daily_rate).alias("seasonality"),
    )
    return with_scaled_index(
        index_df, "scaled_seasonality", "seasonality", ["level", "month"]
    )


def _compute_mean_purchase_intervals(purchases: DataFrame, *keys: str) -> DataFrame:
    """Average the days between purchases. A member's intervals sum to last date minus first, so no sort is needed."""
    per_buyer = purchases.groupBy(*keys, MEMBER_COL).agg(
        datediff(F.max(PURCHASE_DATE_COL), F.min(PURCHASE_DATE_COL)).alias("days"),
        (count_distinct(PURCHASE_DATE_COL) - 1).alias("gaps"),
    )
    return per_buyer.groupBy(*keys).agg(
        safe_divide(F.sum("days"), F.sum("gaps")).alias("cycle_days")
    )


def cycle_days(lines: DataFrame, levels: Iterable[str] = LEVELS) -> DataFrame:
    """Compute the mean number of days between a member's purchases of each code."""
    return _compute_mean_purchase_intervals(
        _explode_by_code(lines, levels, MEMBER_COL, PURCHASE_DATE_COL), *CODE_KEY
    ).dropna(subset="cycle_days")


def purchase_cycle(lines: DataFrame, levels: Iterable[str] = LEVELS) -> DataFrame:
    """Compute `cycle_days` and its index: the mean purchase interval across all products divided by the code's."""
    index_df = cycle_days(lines, levels).withColumn(
        "cycle_index",
        _compute_mean_purchase_intervals(lines).scalar() / col("cycle_days"),
    )
    return with_scaled_index(index_df, "scaled_cycle", "cycle_index", ["level"])


def pivot_by_month(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Pivot rows per code and month into twelve columns, `<prefix>_1` to `<prefix>_12`."""
    return df.groupBy(*CODE_KEY).agg(
        *(
            F.max(when(col("month") == month, col(column))).alias(f"{prefix}_{month}")
            for month in range(1, 13)
        )
    )


class ProductStatistics:
    """Product metrics for one run. Volumes cover recent weeks; seasonality and purchase cycle use up to five years."""

    def __init__(self, tables: Tables):
        self.tables = tables

    @shared_property
    def _population(self) -> tuple[DataFrame, int]:
        """The household trip lines and an upper bound on the line count per household.

        House accounts and resellers are hot keys, so the largest are filtered out before the join to reduce skew.
        """
        trip_lines = self.tables.purchases.where(col("qty_in_units") > 0).select(
            MEMBER_COL,
            PURCHASE_DATE_COL,
            WEEK_COL,
            *LEVELS.values(),
            "qty_in_units",
            "amount",
            "normal_prc_amt",
            "sales_qty",
        )
        shopper_stats = materialize(shoppers(trip_lines, self.tables.members))
        top_shoppers = shopper_stats.orderBy(desc("lines")).take(TOP_SHOPPER_COUNT)
        filtered_lines = trip_lines.where(
            ~col(MEMBER_COL).isin(
                [row[MEMBER_COL] for row in top_shoppers if not row.is_household]
            )
        )
        max_household_lines = max(
            (
                row.lines
                for row in top_shoppers
                if row.is_household or row is top_shoppers[-1]
            ),
            default=0,
        )
        return (
            materialize(
                filtered_lines.join(
                    shopper_stats.where("is_household"), MEMBER_COL, "left_semi"
                )
            ),
            max_household_lines,
        )

    def _since(self, first_week: date) -> DataFrame:
        lines, _ = self._population
        return lines.where(in_week_range(first_week, self.tables.as_of))

    @property
    def recent(self) -> DataFrame:
        return self._since(self.tables.config.first_week)

    @property
    def history(self) -> DataFrame:
        return self._since(self.tables.config.days_ago(HISTORY_DAYS))

    def _by_member(self, lines: DataFrame, levels: Collection[str]) -> DataFrame:
        """Repartition lines by member once, before exploding by level, unless a household is too large for one task.

        In that case each aggregation shuffles on its own finer-grained keys. A task holds an entry for nearly every
        line and level, so the task count is based on lines times levels.
        """
        _, max_household_lines = self._population
        if max_household_lines > LINES_PER_TASK:
            return lines
        return repartition_for_fanout(
            lines,
            MEMBER_COL,
            tasks=tasks_for_rows(lines.sparkSession, lines.count() * len(levels)),
        )

    def volumes(self, levels: Collection[str] = LEVELS) -> DataFrame:
        return volumes(
            self._by_member(self.recent, levels),
            self.recent.agg(count_distinct(MEMBER_COL)).scalar(),
            levels,
        )

    def monthly_buyers(self, levels: Collection[str] = LEVELS) -> DataFrame:
        return monthly_buyers(self._by_member(self.recent, levels), levels)

    def seasonality(self, levels: Iterable[str] = LEVELS) -> DataFrame:
        return seasonality(materialize(aggregate_monthly_units(self.history)), levels)

    def cycle_days(self, levels: Collection[str] = LEVELS) -> DataFrame:
        return cycle_days(self._by_member(self.history, levels), levels)

    def purchase_cycle(self, levels: Collection[str] = LEVELS) -> DataFrame:
        return purchase_cycle(self._by_member(self.history, levels), levels)

    def indices(self, levels: Collection[str], month: int | None) -> list[DataFrame]:
        """Return two lookups keyed by level and code: `scaled_seasonality` for the given month, and `scaled_cycle`."""

        def build_seasonality_lookup() -> DataFrame:
            month_seasonality = self.seasonality(levels).where(
                col("month") == lit(month)
            )
            return month_seasonality.select(*CODE_KEY, "scaled_seasonality")

        def build_cycle_lookup() -> DataFrame:
            return self.purchase_cycle(levels).select(*CODE_KEY, "scaled_cycle")

        return run_in_parallel(
            self.tables.spark, build_seasonality_lookup, build_cycle_lookup
        )
