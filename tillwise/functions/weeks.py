"""Fiscal week helpers. A fiscal week runs from Sunday to Saturday and is identified by its end date."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, date_sub, next_day

from tillwise.codes import PURCHASE_DATE_COL, WEEK_COL
from tillwise.config import SATURDAY
from tillwise.functions.numbers import ColumnOrName


def week_end(day: ColumnOrName) -> Column:
    """Return the Saturday on or after each date in a column."""
    return next_day(date_sub(day, 1), "Sat")


def week_end_date(day: date) -> date:
    """Return the Saturday on or after `day`."""
    return day + timedelta(days=(SATURDAY - day.weekday()) % 7)


def lookback_start_date(last_week: date, weeks: int = 1) -> date:
    """Return the Sunday that starts a lookback window of `weeks` full weeks ending on `last_week`."""
    return last_week - timedelta(days=7 * weeks - 1)


def in_date_range(start_date: date, end_date: date) -> Column:
    """Match purchases in an inclusive date range. The additional week filter enables partition pruning."""
    return col(PURCHASE_DATE_COL).between(start_date, end_date) & col(WEEK_COL).between(
        week_end_date(start_date), week_end_date(end_date)
    )


def in_week_range(first_week: date, last_week: date) -> Column:
    """Match purchases in the full weeks with end dates from `first_week` to `last_week`, inclusive."""
    return in_date_range(lookback_start_date(week_end_date(first_week)), last_week)
