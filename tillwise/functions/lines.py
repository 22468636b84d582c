"""Predicates and helpers for classifying receipt lines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, stack

from tillwise import codes


def is_in_store() -> Column:
    return col("sales_ctgry_cd") == codes.STORE_SALES


def is_fuel() -> Column:
    return col("sales_ctgry_cd") == codes.FUEL_SALES


def is_sold() -> Column:
    """Match sales, excluding returns and voids."""
    return col("sales_qty") > 0


def is_merchandise() -> Column:
    return ~col("mc_cd").isin(*codes.NON_MERCHANDISE_CLASSES)


def is_store_line() -> Column:
    """Match in-store sales of whole units."""
    return is_in_store() & is_sold() & (col("qty_in_units") > 0)


def is_trip_line() -> Column:
    """Match lines that qualify their receipt as a shopping trip."""
    return is_store_line() & is_merchandise()


def is_purchase_line() -> Column:
    """Match in-store merchandise sales, including weighed items of less than one unit."""
    return is_in_store() & is_sold() & is_merchandise()


def is_paid_merchandise() -> Column:
    """Match paid merchandise, including fuel."""
    return is_merchandise() & (col("amount") > 0) & (col("qty_in_units") > 0)


def has_discount(*discount_types: str) -> Column:
    return col("discount_type_cd").isin(*discount_types)


def used_coupon() -> Column:
    """Match lines discounted by a paper or digital coupon that the member presented."""
    return has_discount(codes.PAPER_DISCOUNT, codes.DIGITAL_DISCOUNT)


def is_coupon_tender() -> Column:
    return col("tender_type_cd").isin(*codes.COUPON_TENDERS)


def is_non_fuel_channel() -> Column:
    return col("sales_channel_id").isin(*codes.NON_FUEL_CHANNELS)


def explode_level_codes(levels: Iterable[str] = codes.LEVELS) -> Column:
    """Unpivot each row into one row per product hierarchy level, with columns `level` and `code`."""
    stack_args = [
        arg for level in levels for arg in (lit(level), col(codes.LEVELS[level]))
    ]
    return stack(lit(len(stack_args) // 2), *stack_args).alias("level", "code")


def has_code() -> Column:
    """Match rows whose `code` is neither null nor empty."""
    return col("code") != ""
