"""Drift and outlier detection against source data, previous runs and historical baselines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    datediff,
    dayofweek,
    explode,
    greatest,
    lit,
    stddev_samp,
)

from tillwise.codes import PURCHASE_DATE_COL, WEEK_COL
from tillwise.functions.numbers import (
    decimal_literal,
    flag,
    as_money,
    safe_divide,
    sum_or_zero,
)
from tillwise.operators.rows import melt, union_all, union_labelled

MIN_STDDEV = 0.001


def fact_aggregates(
    facts: Mapping[str, DataFrame], amount_cols: Mapping[str, str]
) -> DataFrame:
    """Compute the row count and total amount of each fact table, as (`stage`, `metric`, `value`) rows."""
    totals_df = union_labelled(
        "stage",
        {
            stage: df.agg(
                as_money(count("*")).alias("rows"),
                as_money(sum_or_zero(amount_cols[stage])).alias("amount"),
            )
            for stage, df in facts.items()
        },
    )
    return totals_df.unpivot("stage", ["rows", "amount"], "metric", "value")


def compute_aggregate_drift(
    current_df: DataFrame, baselines: Mapping[str, DataFrame], tolerance: float = 0.05
) -> DataFrame:
    """Compare each aggregate with every named baseline and check the relative change against `tolerance`."""
    baseline_df = union_labelled("baseline", baselines).withColumnRenamed(
        "value", "baseline_value"
    )
    abs_diff = F.abs(col("value") - col("baseline_value"))
    abs_baseline = F.abs("baseline_value")
    return current_df.join(baseline_df, ["stage", "metric"]).select(
        "stage",
        "metric",
        "baseline",
        "value",
        "baseline_value",
        safe_divide(abs_diff, abs_baseline).alias("drift"),
        flag(abs_diff <= decimal_literal(tolerance) * abs_baseline).alias("passed"),
    )


def detect_outlier_days(
    df: DataFrame,
    metrics: Mapping[str, Column],
    tolerance: float = 0.3,
    recent_days: int = 7,
    baseline_days: int = 365,
) -> DataFrame:
    """Flag recent trading days that deviate from their weekday mean. Days without rows are skipped, not counted as zero."""
    daily_df = df.groupBy(PURCHASE_DATE_COL).agg(
        *(as_money(metric).alias(name) for name, metric in metrics.items())
    )
    age_days = datediff(
        F.max(PURCHASE_DATE_COL).over(Window.partitionBy("metric")), PURCHASE_DATE_COL
    )
    long_df = daily_df.unpivot(
        PURCHASE_DATE_COL, list(metrics), "metric", "value"
    ).withColumn("_age", age_days)
    weekday_window = Window.partitionBy("metric", dayofweek(PURCHASE_DATE_COL))
    baseline_df = long_df.where(col("_age") < baseline_days).withColumns(
        {
            "_sum": F.sum("value").over(weekday_window),
            "_days": count("*").over(weekday_window).cast("int"),
        }
    )
    scaled_diff = F.abs(col("value") * col("_days") - col("_sum"))
    abs_total = F.abs("_sum")
    return baseline_df.where(col("_age") < recent_days).select(
        "metric",
        PURCHASE_DATE_COL,
        "value",
        safe_divide("_sum", "_days").alias("weekday_mean"),
        safe_divide(scaled_diff, abs_total).alias("deviation"),
        flag(
            (abs_total > 0) & (scaled_diff > decimal_literal(tolerance) * abs_total)
        ).alias("is_outlier"),
    )


def detect_outlier_weeks(
    panel: DataFrame, features: Sequence[str], z_threshold: float = 3.0
) -> DataFrame:
    """Flag outlier weeks by the absolute z-score of each feature's weekly mean and fraction of zeros."""
    weekly_df = panel.groupBy(WEEK_COL).agg(
        *(
            create_map(
                lit("mean"),
                safe_divide(F.sum(name), count("*")),
                lit("zeros"),
                avg(flag(col(name) == 0)),
            ).alias(name)
            for name in features
        )
    )
    long_df = weekly_df.unpivot(
        WEEK_COL, list(features), "feature", "_statistics"
    ).select("feature", WEEK_COL, explode("_statistics").alias("statistic", "value"))
    series_window = Window.partitionBy("feature", "statistic")
    stddev = greatest(stddev_samp("value").over(series_window), lit(MIN_STDDEV))
    z_score = F.abs(col("value") - avg("value").over(series_window)) / stddev
    scored_df = long_df.select(
        "feature", "statistic", WEEK_COL, "value", z_score.alias("z_score")
    )
    return scored_df.withColumn("is_outlier", flag(col("z_score") > z_threshold))


def detect_restated_weeks(
    old_df: DataFrame,
    new_df: DataFrame,
    weeks: DataFrame,
    features: Sequence[str],
    tolerance: float = 0.05,
) -> DataFrame:
    """Compare two builds' feature totals for each week in `weeks`, flagging relative changes above `tolerance`."""

    def compute_weekly_totals(df: DataFrame, value_name: str) -> DataFrame:
        weekly_df = df.groupBy(WEEK_COL).agg(
            *(as_money(F.sum(feature)).alias(feature) for feature in features)
        )
        all_weeks_df = weeks.join(weekly_df, WEEK_COL, "left")
        return melt(
            all_weeks_df,
            [WEEK_COL],
            {feature: col(feature) for feature in features},
            "feature",
            value_name,
        )

    combined_df = union_all(
        [
            compute_weekly_totals(old_df, "old_value"),
            compute_weekly_totals(new_df, "new_value"),
        ]
    )
    comparison_df = combined_df.groupBy("feature", WEEK_COL).agg(
        *(
            as_money(sum_or_zero(name)).alias(name)
            for name in ("old_value", "new_value")
        )
    )
    diff = col("new_value") - col("old_value")
    return comparison_df.withColumns(
        {
            "drift": safe_divide(diff, "old_value"),
            "restated": flag(
                F.abs(diff) > decimal_literal(tolerance) * F.abs("old_value")
            ),
        }
    )
