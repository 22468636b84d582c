"""The member-by-week panel and its trailing-window calculations.

Events are always aggregated to one row per member and week before repartitioning by member, so even
an account with a third of all receipts causes no skew. Dense rows are then exploded within the
member's partition and are never shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    greatest,
    lag,
    last,
    lead,
    lit,
    map_from_entries,
    sequence,
    stack,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType, DecimalType, DoubleType, IntegralType, LongType

from tillwise.codes import PURCHASE_DATE_COL, MEMBER_COL, WEEK_COL
from tillwise.functions.numbers import zero_if_null
from tillwise.functions.weeks import lookback_start_date
from tillwise.operators.fanout import group_by_high_cardinality, repartition_for_fanout
from tillwise.operators.key_filter import build_bloom_filter
from tillwise.sources.scratch import materialize

KEY = (MEMBER_COL, WEEK_COL)


def window_column_name(measure: str, weeks: int) -> str:
    """Return the column name for a windowed measure, e.g. `spend` for one week and `spend_12w` for twelve."""
    return measure if weeks == 1 else f"{measure}_{weeks}w"


def cumulative_window(*keys: str):
    """Return a window over a member's rows in week order, up to and including the current row."""
    return (
        Window.partitionBy(MEMBER_COL, *keys)
        .orderBy(WEEK_COL)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _sum_type(dtype: DataType) -> DataType:
    if isinstance(dtype, DecimalType):
        return DecimalType(18, dtype.scale)
    return LongType() if isinstance(dtype, IntegralType) else DoubleType()


@dataclass(frozen=True)
class Panel:
    """A panel with one row per member in `ids` and week from `first_week` to `last_week`.

    `ids` contains the member id and any attributes, which are repeated on every row. The `events` passed
    to methods contain a member id, `week_end` and measures, at any grain. `tasks` sets the partition count
    when repartitioning by member; by default it scales with the input size.
    """

    ids: DataFrame
    first_week: date
    last_week: date
    member_filter: Column | None = None
    tasks: int | None = None

    def by_member(self, df: DataFrame) -> DataFrame:
        return repartition_for_fanout(df, MEMBER_COL, tasks=self.tasks)

    def narrow(self) -> Self:
        """Add a Bloom filter that drops other members' events before the shuffle. Use for a small subset of members."""
        ids = materialize(self.ids)
        return replace(self, ids=ids, member_filter=build_bloom_filter(ids, MEMBER_COL))

    def own(self, events: DataFrame) -> DataFrame:
        """Apply the member filter, if any. The result may still include events of members outside the panel."""
        return (
            events if self.member_filter is None else events.where(self.member_filter)
        )

    def bare(self) -> Self:
        """Return the panel without its attribute columns."""
        return replace(self, ids=self.ids.select(MEMBER_COL))

    def with_attributes(self, attributes: DataFrame, *columns: str) -> Self:
        """Add `columns` from `attributes`, which must have at most one row per member."""
        return replace(
            self,
            ids=self.ids.join(
                attributes.select(MEMBER_COL, *columns), MEMBER_COL, "left"
            ),
        )

    def starting_earlier(self, weeks: int) -> Self:
        return replace(self, first_week=self.first_week - timedelta(weeks=weeks))

    def reaches(self, weeks: int = 1) -> Column:
        """Return a predicate for events within the trailing `weeks` of any panel week."""
        return col(WEEK_COL).between(
            self.first_week - timedelta(weeks=weeks - 1), self.last_week
        )

    def within_reach(self, events: DataFrame, weeks: int) -> DataFrame:
        """Filter events to the lookback window. Raw tables have no week column, so a date filter limits their scans."""
        if PURCHASE_DATE_COL in events.columns:
            in_lookback = col(PURCHASE_DATE_COL).between(
                lookback_start_date(self.first_week, weeks), self.last_week
            )
            events = events.where(col(PURCHASE_DATE_COL).isNull() | in_lookback)
        return self.own(events).where(self.reaches(weeks))

    def weeks(self) -> Column:
        return sequence(
            lit(self.first_week), lit(self.last_week), F.expr("interval 7 days")
        )

    def members(self, per_member: DataFrame) -> DataFrame:
        """Left join `ids` to a table with one row per member, using a sort-merge join because its rows may be large."""
        return self.by_member(self.ids).join(
            per_member.hint("merge"), MEMBER_COL, "left"
        )

    def rows(self) -> DataFrame:
        return self.by_member(self.ids).withColumn(WEEK_COL, explode(self.weeks()))

    def densify(self, weekly: DataFrame) -> DataFrame:
        """Expand a table that is unique on member and week to the full panel, with nulls for missing weeks."""
        values = struct(*(column for column in weekly.columns if column not in KEY))
        by_week = map_from_entries(collect_list(struct(WEEK_COL, values)))
        per_member = (
            self.by_member(weekly).groupBy(MEMBER_COL).agg(by_week.alias("_by_week"))
        )
        dense = self.members(per_member).withColumn(WEEK_COL, explode(self.weeks()))
        with_values = dense.withColumn(
            "_found", try_element_at("_by_week", col(WEEK_COL))
        )
        return with_values.select(*self.ids.columns, WEEK_COL, "_found.*")

    def roll(
        self, events: DataFrame, latest: Sequence[str] = (), **spans: Sequence[int]
    ) -> DataFrame:
        """Compute trailing sums per panel row: `spend=[1, 12]` gives `spend` and `spend_12w`, with 0 for empty windows.

        Columns in `latest` get a running maximum over all history. Each sum is the difference
        of two running totals, so a long window costs no more than a short one.
        """
        max_weeks = max(
            (weeks for lengths in spans.values() for weeks in lengths), default=1
        )
        sum_types = {
            measure: _sum_type(events.schema[measure].dataType) for measure in spans
        }
        events = (
            self.own(events).where(col(WEEK_COL) <= self.last_week)
            if latest
            else self.within_reach(events, max_weeks)
        )
        if self.first_week == self.last_week:
            return self._roll_one_week(events, latest, spans, sum_types)

        extended_panel = self.starting_earlier(max_weeks)
        weekly = events.groupBy(
            MEMBER_COL,
            greatest(WEEK_COL, lit(extended_panel.first_week)).alias(WEEK_COL),
        ).agg(
            *(
                F.sum(measure).cast(dtype).alias(measure)
                for measure, dtype in sum_types.items()
            ),
            *(F.max(column).alias(column) for column in latest),
        )
        if max_weeks == 1 and not latest:
            return self.densify(weekly).fillna(0, list(spans))

        running_window = cumulative_window()
        lag_window = Window.partitionBy(MEMBER_COL).orderBy(WEEK_COL)
        running_totals = extended_panel.densify(weekly).withColumns(
            {
                measure: F.sum(zero_if_null(measure)).over(running_window).cast(dtype)
                for measure, dtype in sum_types.items()
            }
            | {column: F.max(column).over(running_window) for column in latest}
        )
        sums = [
            (col(measure) - lag(measure, weeks).over(lag_window))
            .cast(dtype)
            .alias(window_column_name(measure, weeks))
            for measure, dtype in sum_types.items()
            for weeks in spans[measure]
        ]
        return running_totals.select(*self.ids.columns, WEEK_COL, *sums, *latest).where(
            self.reaches()
        )

    def _roll_one_week(
        self,
        events: DataFrame,
        latest: Sequence[str],
        spans: Mapping[str, Sequence[int]],
        sum_types: Mapping,
    ) -> DataFrame:
        """Compute trailing sums for a single-week panel using conditional aggregation."""
        sums = {
            window_column_name(measure, weeks): F.sum(
                when(self.reaches(weeks), col(measure))
            ).cast(dtype)
            for measure, dtype in sum_types.items()
            for weeks in spans[measure]
        }
        totals = events.groupBy(MEMBER_COL).agg(
            *(column.alias(name) for name, column in sums.items()),
            *(F.max(column).alias(column) for column in latest),
        )
        joined = self.ids.join(totals, MEMBER_COL, "left").fillna(0, list(sums))
        return joined.select(
            *self.ids.columns, lit(self.last_week).alias(WEEK_COL), *sums, *latest
        )

    def roll_by(
        self,
        events: DataFrame,
        key: str,
        measure: str,
        weeks: int,
        latest: Sequence[str] = (),
    ) -> DataFrame:
        """Compute a trailing sum per member, week and `key`, a dimension column such as site.

        The result is sparse: a key value appears only in weeks whose window contains one of its events. The
        sum changes only when an event enters or leaves the window, so it is computed at those weeks
        and forward-filled to the next change.
        """
        weekly = group_by_high_cardinality(
            self.within_reach(events, weeks), MEMBER_COL, key, WEEK_COL
        ).agg(
            F.sum(measure).alias(measure),
            *(F.max(column).alias(column) for column in latest),
        )
        change_week = date_add(WEEK_COL, when(col("_sign") > 0, 0).otherwise(7 * weeks))
        changes = (
            self.by_member(weekly)
            .withColumn("_sign", explode(lit([1, -1])))
            .withColumn(WEEK_COL, greatest(change_week, lit(self.first_week)))
            .where(col(WEEK_COL) <= self.last_week)
        )
        running_window = cumulative_window(key)
        next_change = lead(WEEK_COL).over(
            Window.partitionBy(MEMBER_COL, key).orderBy(WEEK_COL)
        )
        intervals = changes.withColumns(
            {
                measure: F.sum(col(measure) * col("_sign")).over(running_window),
                "_events": F.sum("_sign").over(running_window),
                "_days": datediff(
                    coalesce(next_change, lit(self.last_week + timedelta(weeks=1))),
                    WEEK_COL,
                ),
            }
            | {column: F.max(column).over(running_window) for column in latest}
        )
        return (
            intervals.where((col("_events") > 0) & (col("_days") > 0))
            .withColumn("_offset", explode(sequence(lit(0), col("_days") - 7, lit(7))))
            .select(
                MEMBER_COL,
                date_add(WEEK_COL, col("_offset")).alias(WEEK_COL),
                key,
                measure,
                *latest,
            )
        )

    def roll_distinct(
        self, events: DataFrame, weeks: int, **exprs: Column
    ) -> DataFrame:
        """Count the distinct non-null values of each named expression over the trailing `weeks` of every panel row.

        Uses a running total of deltas instead of building sets. Each occurrence adds 1 in its own week, or when
        the previous occurrence expires if that is later, and subtracts 1 when it leaves the window.
        """
        projected = self.within_reach(events, weeks).select(
            *KEY, *(expr.alias(name) for name, expr in exprs.items())
        )
        occurrences = (
            projected.unpivot(list(KEY), list(exprs), "_name", "_value")
            .dropna()
            .distinct()
        )
        previous_week = lag(WEEK_COL).over(
            Window.partitionBy(MEMBER_COL, "_name", "_value").orderBy(WEEK_COL)
        )
        intervals = occurrences.withColumn(
            "_from", greatest(WEEK_COL, date_add(previous_week, 7 * weeks))
        )
        deltas = stack(
            lit(2), col("_from"), lit(1), date_add(WEEK_COL, 7 * weeks), lit(-1)
        )
        weekly = (
            intervals.select(MEMBER_COL, "_name", deltas.alias(WEEK_COL, "_change"))
            .where(col(WEEK_COL) <= self.last_week)
            .groupBy(
                MEMBER_COL, greatest(WEEK_COL, lit(self.first_week)).alias(WEEK_COL)
            )
            .agg(
                *(
                    F.sum(when(col("_name") == name, col("_change"))).alias(name)
                    for name in exprs
                )
            )
        )
        return self.densify(weekly).withColumns(
            {
                name: zero_if_null(F.sum(name).over(cumulative_window()))
                for name in exprs
            }
        )

    def in_force(self, versions: DataFrame, effective_col: str) -> DataFrame:
        """As-of join each panel row to the member's latest version effective by the end of that week.

        `versions` must be unique on member and `effective_col`, with the week of that date in `week_end`.
        Versions are forward-filled as whole records, so nulls are never filled from an older version.
        """
        version = struct(
            effective_col,
            *(
                column
                for column in versions.columns
                if column not in (*KEY, effective_col)
            ),
        )
        weekly = (
            self.own(versions)
            .where(col(WEEK_COL) <= self.last_week)
            .groupBy(
                MEMBER_COL, greatest(WEEK_COL, lit(self.first_week)).alias(WEEK_COL)
            )
            .agg(F.max(version).alias("_version"))
        )
        filled = self.densify(weekly).withColumn(
            "_version", last("_version", ignorenulls=True).over(cumulative_window())
        )
        return filled.select(*self.ids.columns, WEEK_COL, "_version.*")
