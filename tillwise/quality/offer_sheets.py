"""Checks on the hand-kept offer sheets, made before a campaign spends any time on them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_distinct,
    count_if,
    explode,
    row_number,
    sort_array,
    when,
)

from tillwise.codes import CAMPAIGN_COL, OFFER_COL
from tillwise.functions.numbers import decimal_literal, flag, zero_if_null
from tillwise.functions.text import (
    parse_comma_separated,
    parse_sheet_amount,
    parse_sheet_date,
)


def validate_sheets(
    sheets: DataFrame, items: DataFrame, unpriced_share: float = 0.25
) -> DataFrame:
    """One row per campaign and check, with its `errors`. Every check runs, whatever the others find.

    Any error fails a check, except that `unpriced_share` of the article rows may lack a price.
    """
    start = parse_sheet_date("cpn_start")
    end = parse_sheet_date("cpn_end")
    is_article = col("cpn_type") == "article"
    entry = row_number().over(
        Window.partitionBy(CAMPAIGN_COL, OFFER_COL).orderBy("row_id")
    )
    faults = {
        "missing_number": col(OFFER_COL).isNull(),
        "repeated_number": col(OFFER_COL).isNotNull() & (col("_entry") == 2),
        "bad_amount": parse_sheet_amount("cpn_dollar_off").isNull(),
        "bad_date": start.isNull() | end.isNull(),
        "date_order": start > end,
        "no_price": is_article & col("price_range").isNull(),
    }
    counts = (
        sheets.withColumn("_entry", entry)
        .groupBy(CAMPAIGN_COL)
        .agg(
            count_if(is_article).alias("_articles"),
            *(count_if(test).alias(name) for name, test in faults.items())
        )
    )
    unknown = (
        sheets.select(
            CAMPAIGN_COL,
            explode(parse_comma_separated("article_list")).alias("article_nbr"),
        )
        .join(items, "article_nbr", "left_anti")
        .groupBy(CAMPAIGN_COL)
        .agg(count_distinct("article_nbr").alias("unknown_article"))
    )
    findings = counts.join(unknown, CAMPAIGN_COL, "left").unpivot(
        [CAMPAIGN_COL, "_articles"],
        [*faults, "unknown_article"],
        "check_name",
        "errors",
    )
    allowed = when(
        col("check_name") == "no_price",
        decimal_literal(unpriced_share) * col("_articles"),
    ).otherwise(0)
    errors = zero_if_null("errors")
    return findings.select(
        CAMPAIGN_COL,
        "check_name",
        errors.alias("errors"),
        flag(errors <= allowed).alias("passed"),
    )


def summarize_findings(findings: DataFrame) -> DataFrame:
    """One row per campaign: PASS or FAIL, and which checks failed."""
    failed = sort_array(collect_list(when(col("passed") == 0, col("check_name"))))
    return findings.groupBy(CAMPAIGN_COL).agg(
        when(F.min("passed") == 1, "PASS").otherwise("FAIL").alias("verdict"),
        array_join(failed, ", ").alias("failed_checks"),
    )
