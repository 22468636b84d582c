"""Numeric helpers with the library's conventions: a null condition is false, an empty sum is 0, x / 0 is null."""

import json
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

MONEY_TYPE = "decimal(18,2)"

type ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def zero_if_null(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return zero_if_null(F.sum(value))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    return sum_or_zero(when(condition, as_column(value)))


def as_money(value: ColumnOrName) -> Column:
    return as_column(value).cast(MONEY_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def decimal_literal(number: float | Decimal) -> Column:
    """Build a decimal literal, avoiding floating-point error when a value falls exactly on a threshold."""
    return lit(Decimal(str(number)))


def array_literal(numbers: Sequence[float], element_type: str) -> Column:
    """Build an array literal that is sent to Spark as one value rather than element by element."""
    return from_json(lit(json.dumps(numbers)), f"array<{element_type}>")


def clamp(
    value: ColumnOrName,
    low: Column | float | None = None,
    high: Column | float | None = None,
) -> Column:
    """Clamp a value to optional bounds. Unlike plain `least` and `greatest`, this preserves nulls."""
    clamped = value = as_column(value)
    if low is not None:
        clamped = greatest(clamped, lit(low))
    if high is not None:
        clamped = least(clamped, lit(high))
    return when(value.isNotNull(), clamped)


def exceeds_relative_tolerance(
    a: ColumnOrName, b: ColumnOrName, tolerance: Column
) -> Column:
    """Check whether two numbers differ by more than `tolerance` times their mean."""
    a, b = as_column(a), as_column(b)
    return 2 * F.abs(a - b) > tolerance * F.abs(a + b)


def first_match(*cases: tuple[Column, object], otherwise: object = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching `(condition, value)` pair."""
    if not cases:
        return lit(otherwise)
    case_expr = when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)
