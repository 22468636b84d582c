"""Check that test and control groups are balanced and match their planned sizes."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    lower,
    stddev_samp,
    when,
)

from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, PLACEMENT_KEY
from tillwise.functions.numbers import decimal_literal, flag, safe_divide
from tillwise.operators.rows import melt

# Means that must be balanced between test and control cells, mapped to their source columns.
COMPARISON_METRICS = {
    "mean_trips": "trips_52w",
    "mean_spend_4w": "store_spend_4w",
    "mean_spend_12w": "store_spend_12w",
    "mean_spend_52w": "store_spend_52w",
}
BALANCE_TOLERANCE = 0.05
SIZE_TOLERANCE = 0.25
SIZE_TOLERANCE_MEMBERS = 100_000

# Cells whose names contain these keywords target low spenders.
LOW_SPEND_CELLS = ("basket", "trial")


def count_placement_slots(assignments_df: DataFrame) -> DataFrame:
    """Count the total slots (`slots`) and mailed slots (`impressions`) for each placement."""
    return assignments_df.groupBy(*PLACEMENT_KEY).agg(
        count("*").alias("slots"), count_if(col("mail_flag") == 1).alias("impressions")
    )


def _mean(column: Column) -> Column:
    return safe_divide(F.sum(column), count(column))


def cell_comparison(placements_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Aggregate size and past behaviour per cell from `count_placement_slots` output joined with behaviour metrics.

    Behaviour metrics cover mailed members only, except in forced-out cells, which have none and use all members.
    """
    config_cols = ("cell_name", "ctrl_flag", "estimated_share", "force_flag")
    is_mailed = col("impressions") > 0

    def value_if_in_scope(source_col: str) -> Column:
        return when(is_mailed | (col("force_flag") == "out"), col(source_col))

    joined_df = placements_df.join(
        cells_df.select("cell_id", *config_cols), "cell_id", "left"
    )
    cell_stats_df = joined_df.groupBy(CAMPAIGN_COL, "cell_id", *config_cols).agg(
        count("*").alias("placements"),
        count_if(~is_mailed).alias("holdouts"),
        F.sum("impressions").alias("impressions"),
        *(
            _mean(value_if_in_scope(source_col)).alias(metric)
            for metric, source_col in COMPARISON_METRICS.items()
        ),
        stddev_samp(value_if_in_scope("store_spend_52w")).alias("stdev_spend_52w"),
    )
    campaign_window = Window.partitionBy(CAMPAIGN_COL)

    def is_balanced(metric: str) -> Column:
        test_mean, control_mean = (
            avg(when(col("ctrl_flag") == arm, col(metric))).over(campaign_window)
            for arm in (0, 1)
        )
        return F.abs(test_mean - control_mean) < BALANCE_TOLERANCE * F.abs(control_mean)

    expected_size = col("estimated_share") * F.sum("placements").over(campaign_window)
    size_deviation = F.abs(col("placements") - expected_size)
    return cell_stats_df.withColumns(
        {
            "size_ok": flag(
                (size_deviation <= decimal_literal(SIZE_TOLERANCE) * expected_size)
                & (size_deviation <= SIZE_TOLERANCE_MEMBERS)
            ),
            "balanced": flag(reduce(and_, map(is_balanced, COMPARISON_METRICS))),
        }
    )


def check_cell_balance(comparison_df: DataFrame) -> DataFrame:
    """Return a pass/fail row for each check on `cell_comparison` output. Checks with no data to compare pass."""

    def has_lower_spend(keyword: str) -> Column:
        matches_keyword = coalesce(lower("cell_name").contains(keyword), lit(False))
        matching_spend, other_spend = (
            avg(when(condition, col("mean_spend_52w")))
            for condition in (matches_keyword, ~matches_keyword)
        )
        return matching_spend < other_spend

    checks = {
        "cell_sizes": F.min("size_ok") == 1,
        "test_matches_control": F.min("balanced") == 1,
    }
    checks |= {
        f"{keyword}_cells_spend_less": has_lower_spend(keyword)
        for keyword in LOW_SPEND_CELLS
    }
    results_df = comparison_df.agg(
        *(
            coalesce(condition, lit(True)).alias(name)
            for name, condition in checks.items()
        )
    )
    return melt(
        results_df,
        [],
        {name: flag(col(name)) for name in checks},
        "check_name",
        "passed",
    )


def build_decile_report(placements_df: DataFrame) -> DataFrame:
    """Aggregate mailed and holdout placements by `band`. `spend_rises` flags mean spend above the previous decile's."""
    band_stats_df = placements_df.groupBy(
        "band", flag(col("impressions") > 0).alias("mail_flag")
    ).agg(
        count("*").alias("placements"),
        F.sum("slots").alias("slots"),
        _mean(col("trips_52w")).alias("mean_trips"),
        _mean(col("store_spend_52w")).alias("mean_spend"),
        safe_divide(F.sum("store_spend_52w"), F.sum("trips_52w")).alias("basket"),
        F.min("mbrshp_exp_dt").alias("first_expiry"),
        F.max("mbrshp_exp_dt").alias("last_expiry"),
    )
    decile_spend = when(col("band") > 0, col("mean_spend"))
    previous_decile_spend = lag(decile_spend).over(
        Window.partitionBy("mail_flag").orderBy("band")
    )
    return band_stats_df.withColumn(
        "spend_rises", flag(col("mean_spend") > previous_decile_spend)
    )


def compute_longitudinal_overlap(
    assignments_df: DataFrame, cells_df: DataFrame
) -> DataFrame:
    """Count the members retained, dropped and added in each study cell relative to the study's previous cell."""
    study_cells_df = cells_df.select(
        "cell_id", CAMPAIGN_COL, "longitudinal_id"
    ).dropna()
    cell_members_df = (
        assignments_df.join(study_cells_df, "cell_id", "left_semi")
        .select("cell_id", MEMBER_COL)
        .distinct()
    )
    prior_campaigns_window = (
        Window.partitionBy("longitudinal_id")
        .orderBy(CAMPAIGN_COL)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    waves_df = study_cells_df.join(
        cell_members_df.select("cell_id").distinct(), "cell_id"
    ).select(
        "cell_id",
        "longitudinal_id",
        F.max("cell_id").over(prior_campaigns_window).alias("previous_cell_id"),
        (count("*").over(prior_campaigns_window) + 1).cast("int").alias("touches"),
    )
    exploded_df = waves_df.withColumn(
        "roster", explode(array("cell_id", "previous_cell_id"))
    )
    is_current_cell = col("roster") == col("cell_id")
    member_flags_df = (
        exploded_df.join(
            cell_members_df.withColumnRenamed("cell_id", "roster"), "roster"
        )
        .groupBy(*waves_df.columns, MEMBER_COL)
        .agg(
            bool_or(is_current_cell).alias("now"),
            bool_or(~is_current_cell).alias("before"),
        )
    )
    in_current = col("now")
    in_previous = col("before")
    count_conditions = {
        "current_members": in_current,
        "previous_members": in_previous,
        "kept": in_current & in_previous,
        "dropped": ~in_current,
        "added": ~in_previous,
    }
    return member_flags_df.groupBy(*waves_df.columns).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        )
    )
