"""Jobs that profile products and determine their promotion eligibility."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit

from tillwise.categories import exclusions
from tillwise.categories.metrics import CODE_KEY, ProductStatistics, pivot_by_month
from tillwise.codes import LEVELS, YEAR_WEEKS
from tillwise.config import DEFAULTS, RunConfig
from tillwise.functions.lines import is_in_store
from tillwise.functions.numbers import flag
from tillwise.functions.weeks import in_date_range, lookback_start_date
from tillwise.operators.rows import left_join_all, union_all
from tillwise.session import run_in_parallel
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

MONTHS = range(1, 13)


def category_metrics(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute buyers, trips, units, sales and penetration at all four product levels."""
    return ProductStatistics(Tables(spark, data_dir, config)).volumes()


def category_seasonality(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute the seasonality index and recent buyer count per product code and calendar month."""
    statistics = ProductStatistics(Tables(spark, data_dir, config))
    buyers = statistics.monthly_buyers()
    return (
        statistics.seasonality()
        .join(buyers, [*CODE_KEY, "month"], "left")
        .fillna(0, "buyers")
    )


def category_purchase_cycle(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compute how often members repurchase each product code."""
    return ProductStatistics(Tables(spark, data_dir, config)).purchase_cycle()


def inherit_exclusions(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Propagate promotion exclusions down the product hierarchy, from group to category, article and brand."""
    tables = Tables(spark, data_dir, config)
    return exclusions.resolve_inherited_exclusions(tables.items, tables.rules).drop(
        "season_months"
    )


def brand_exclusions(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Classify brands by promotion eligibility, and write the new rules and the unmatched brands."""
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    in_last_year = in_date_range(
        lookback_start_date(config.as_of, YEAR_WEEKS), config.as_of
    )
    sales_lines = tables.lines.where(in_last_year & is_in_store() & (col("amount") > 0))
    sales, excluded_codes = run_in_parallel(
        spark,
        lambda: materialize(
            sales_lines.groupBy("article_nbr").agg(F.sum("amount").alias("sales"))
        ),
        lambda: materialize(
            exclusions.resolve_inherited_exclusions(tables.items, tables.rules)
        ),
    )
    classified_brands = outputs.table(
        "brand_verdicts",
        exclusions.classify_brands(
            tables.current_items, sales, excluded_codes, tables.rules
        ),
    )
    run_in_parallel(
        spark,
        partial(
            outputs.table,
            "brand_exclusion_rules",
            exclusions.build_brand_rules(
                classified_brands, excluded_codes, tables.rules
            ),
        ),
        partial(
            outputs.csv,
            "unmatched_brands",
            classified_brands.where(col("verdict") == "unmatched"),
        ),
    )
    return classified_brands


def category_profile(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    levels: Sequence[str] = tuple(LEVELS),
    first_week: date | str | None = None,
    last_week: date | str | None = None,
) -> DataFrame:
    """Write the full profile of each code sold in a week range (default: the panel's) and return its main columns.

    Each level is written to its own Parquet and CSV directories, and a dated copy is archived.
    """
    config = config.covering(first_week, last_week)
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    statistics = ProductStatistics(tables)
    article_hierarchy = tables.current_items.select(
        lit("ARTICLE").alias("level"),
        col("article_nbr").alias("code"),
        "ah4_cd",
        "ah5_cd",
        "brand",
    )
    lookups = (
        pivot_by_month(statistics.monthly_buyers(levels), "buyers", "buyers"),
        pivot_by_month(statistics.seasonality(levels), "scaled_seasonality", "season"),
        statistics.purchase_cycle(levels),
        exclusions.resolve_inherited_exclusions(tables.items, tables.rules),
        article_hierarchy,
    )
    profile = left_join_all(statistics.volumes(levels), lookups, CODE_KEY).withColumns(
        {
            "excluded": flag(col("rule_id").isNotNull()),
            "season_months": array_join("season_months", ","),
        }
    )
    profile = materialize(profile.fillna(0, [f"buyers_{month}" for month in MONTHS]))

    def write_level(level: str) -> DataFrame:
        level_profile = outputs.table(
            f"category_profile/{level}", profile.where(col("level") == level)
        )
        outputs.csv(f"category_profile_csv/{level}", level_profile)
        outputs.archive(f"category_profile/{level}")
        return level_profile

    written_df = union_all(
        run_in_parallel(spark, *(partial(write_level, level) for level in levels))
    )
    return written_df.select(
        *CODE_KEY,
        "buyers",
        "trips",
        "sales",
        "penetration",
        *(f"season_{month}" for month in MONTHS),
        "cycle_days",
        "scaled_cycle",
        "excluded",
        "exclusion_type",
    )
