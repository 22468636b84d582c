"""Parsers for manually entered text. Malformed values become null rather than failing the job."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    exists,
    greatest,
    length,
    lit,
    lpad,
    nullif,
    regexp_extract,
    split,
    transform,
    trim,
    try_to_date,
    when,
)

from tillwise.codes import CARD_NUMBER_LENGTH
from tillwise.functions.numbers import ColumnOrName, as_column

# Offer sheets format dates as M/d/yyyy without leading zeros, and amounts with an optional dollar sign.
SHEET_DATE_PATTERN = r"\A[1-9][0-9]?/[1-9][0-9]?/[1-9][0-9]{3}\z"
SHEET_AMOUNT_PATTERN = r"\A\$?([0-9]{1,6}(?:\.[0-9]{1,2})?)\z"


def parse_sheet_date(text: ColumnOrName) -> Column:
    return when(
        as_column(text).rlike(SHEET_DATE_PATTERN), try_to_date(text, "M/d/yyyy")
    )


def parse_sheet_amount(text: ColumnOrName) -> Column:
    return regexp_extract(text, SHEET_AMOUNT_PATTERN, 1).try_cast("decimal(11,2)")


def parse_comma_separated(text: ColumnOrName) -> Column:
    """Split a comma-separated string into distinct, trimmed, non-empty values. Null yields an empty array."""
    tokens = transform(split(coalesce(text, lit("")), ","), lambda token: trim(token))
    return array_distinct(array_remove(tokens, ""))


def as_product_code(text: ColumnOrName) -> Column:
    """Return the product code, converting empty strings to null."""
    return nullif(as_column(text), lit(""))


def pad_card_number(card_number: ColumnOrName = "mbrshp_nbr") -> Column:
    """Left-pad a card number with zeros without truncating longer values."""
    return lpad(
        card_number, greatest(length(card_number), lit(CARD_NUMBER_LENGTH)), lit("0")
    )


def contains_any_term(columns: Iterable[str], terms: Iterable[str]) -> Column:
    """Check whether any column contains any term delimited by spaces or string boundaries. Never returns null."""
    alternatives = "|".join(re.escape(term) for term in terms)
    if not alternatives:
        return lit(False)
    pattern = rf"(?:\A| )(?:{alternatives})(?: |\z)"
    return exists(array_compact(array(*columns)), lambda text: text.rlike(pattern))
