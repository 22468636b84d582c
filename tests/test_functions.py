import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr, lit

from tests.builders import table
from tillwise.config import RunConfig
from tillwise.functions.hashing import tiebreak_hash, uniform
from tillwise.functions.numbers import clamp, safe_divide
from tillwise.functions.text import (
    parse_comma_separated,
    contains_any_term,
    pad_card_number,
    parse_sheet_amount,
    parse_sheet_date,
)
from tillwise.functions.weeks import week_end_date, week_end
from tillwise.ranking.messages import renewal_dates


def assert_expression_results(spark, data_type, expression, cases):
    rows = table(spark, f"x {data_type}", zip(cases)).select("x", expression).collect()
    assert dict(rows) == cases


def test_weeks_run_sunday_to_saturday(spark):
    cases = {
        date(2026, 2, 22): date(2026, 2, 28),
        date(2026, 2, 28): date(2026, 2, 28),
        date(2026, 3, 1): date(2026, 3, 7),
    }
    assert_expression_results(spark, "date", week_end("x"), cases | {None: None})
    assert {day: week_end_date(day) for day in cases} == cases


def test_as_of_date_must_be_saturday():
    with pytest.raises(ValueError, match="Saturday"):
        RunConfig(as_of=date(2026, 3, 1))


def test_parse_sheet_date_requires_valid_date_without_leading_zeros(spark):
    invalid = [
        "03/5/2025",
        "2/29/2025",
        "13/1/2025",
        "3/5/25",
        " 3/5/2025",
        "3/5/2025\n",
        "2025-03-05",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        "string",
        parse_sheet_date("x"),
        {"2/29/2024": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_parse_sheet_amount(spark):
    valid = {
        "$1.5": Decimal("1.50"),
        "007": Decimal(7),
        "999999.99": Decimal("999999.99"),
    }
    assert_expression_results(
        spark,
        "string",
        parse_sheet_amount("x"),
        valid
        | dict.fromkeys(["1.", ".5", "1.234", "-1", "1234567", "１", "1\n", None]),
    )


def test_parse_comma_separated_trims_deduplicates_and_drops_blanks(spark):
    assert_expression_results(
        spark,
        "string",
        parse_comma_separated("x"),
        {" 1 ,2,,1, ": ["1", "2"], "": [], None: []},
    )


def test_card_numbers_are_padded_but_never_truncated(spark):
    assert_expression_results(
        spark,
        "string",
        pad_card_number("x"),
        {"61": "00000000061", "1234567890123": "1234567890123", None: None},
    )


def test_terms_match_whole_words_only(spark):
    cases = {
        "PET": True,
        "BIG PET BED": True,
        "COTTON SWABS": True,
        "PETUNIA": False,
        "pet": False,
        "PET\n": False,
        None: False,
    }
    assert_expression_results(
        spark, "string", contains_any_term(["x"], ["PET", "COTTON SWABS"]), cases
    )


def test_clamp_applies_zero_bound_and_preserves_nulls(spark):
    assert_expression_results(
        spark, "int", clamp("x", 0, 5), {-3: 0, 2: 2, 9: 5, None: None}
    )


def test_safe_divide_returns_null_for_zero_divisor(spark):
    assert_expression_results(
        spark, "int", safe_divide(lit(1), "x"), {4: 0.25, 0: None}
    )


def test_tiebreak_hash_is_reproducible_outside_spark(spark):
    df = table(
        spark,
        "experiment_id bigint, cpn_nbr string, mbrshp_sid bigint",
        [(7, "012", 5_000_000_000)],
    )
    assert (
        df.select(tiebreak_hash()).first()[0]
        == hashlib.sha256(b"70125000000000").hexdigest()
    )


def test_random_values_are_uniform_and_independent_across_salts(spark):
    samples_df = spark.range(20_000).select(
        uniform(1, "a", "id").alias("a"), uniform(1, "b", "id").alias("b")
    )
    min_value, max_value, mean, correlation = samples_df.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b")
    ).first()
    assert 0 <= min_value < 0.001 and 0.999 < max_value < 1
    assert abs(mean - 0.5) < 0.01 and abs(correlation) < 0.03


def test_renewal_dates_cross_year_boundary():
    assert renewal_dates(date(2027, 11, 27)) == [date(2028, 1, 31), date(2028, 2, 29)]
