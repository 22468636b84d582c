"""Offline evaluation of scored slates against members' subsequent purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    first,
    floor,
    inline,
    least,
    lit,
    median,
    min_by,
    row_number,
    sqrt,
    struct,
    when,
)

from tillwise.codes import CAMPAIGN_COL, CATEGORY_COL, MEMBER_COL
from tillwise.functions.numbers import (
    decimal_literal,
    first_match,
    zero_if_null,
    safe_divide,
    sum_or_zero,
    sum_if,
)
from tillwise.operators.rows import top_n
from tillwise.recommender.rules import LAMBDAS, score_order, is_stretch
from tillwise.sources.scratch import materialize


def _is_hit() -> Column:
    return col("future_trips") > 0


def _is_unbought() -> Column:
    return col("past_trips") == 0


def rmse(prediction: Column) -> Column:
    return sqrt(avg(F.pow(prediction.cast("double") - col("future_trips"), 2)))


def hit_rate_curve(
    scores: DataFrame, buckets: int = 500, padding: float = 0.001
) -> DataFrame:
    """Compute the hit rate per equal-width score bucket, for categories the member had not previously purchased."""
    per_score = materialize(
        scores.where(_is_unbought())
        .groupBy("score")
        .agg(count("*").alias("pairs"), count_if(_is_hit()).alias("hits"))
    )
    min_score, max_score = per_score.agg(F.min("score"), F.max("score")).first()
    lower_bound = lit(min_score) - decimal_literal(padding)
    score_range = lit(max_score) + decimal_literal(padding) - lower_bound
    bucket = floor(buckets * (col("score") - lower_bound) / score_range).cast("int")
    curve = per_score.groupBy(bucket.alias("bucket")).agg(
        F.sum("pairs").alias("pairs"), F.sum("hits").alias("hits")
    )
    midpoint = (lower_bound + (col("bucket") + 0.5) * score_range / buckets).cast(
        "double"
    )
    return curve.select(
        "bucket",
        midpoint.alias("midpoint"),
        "pairs",
        "hits",
        safe_divide("hits", "pairs").alias("hit_rate"),
    )


def hit_rate_at(curve: DataFrame, score: float) -> DataFrame:
    """Return the bucket of `curve` whose midpoint is closest to `score`."""
    return curve.orderBy(F.abs(col("midpoint") - score), "bucket").limit(1)


def recommendation_overlap(scores: DataFrame, n: int = 10) -> DataFrame:
    """Summarise the overlap of each member's top `n` new categories with three baselines. Scans `scores` twice.

    `overall` ranks new categories by mean score, `personal` ranks by the member's own scores including categories they
    already buy, and `popular` ranks the categories that are new to them by total trips.
    """
    mean_scores = (
        scores.where(_is_unbought())
        .groupBy(CATEGORY_COL)
        .agg((F.sum("score") / count("*")).alias("mean"))
    )
    overall_top_n = (
        mean_scores.orderBy(desc("mean"), CATEGORY_COL)
        .limit(n)
        .agg(collect_list(CATEGORY_COL))
        .scalar()
    )

    def is_top_n(*order: Column) -> Column:
        return row_number().over(Window.partitionBy(MEMBER_COL).orderBy(*order)) <= n

    new_first = _is_unbought().desc()
    baselines = {
        "overall": array_contains(overall_top_n, col(CATEGORY_COL)),
        "personal": is_top_n(*score_order()),
        "popular": is_top_n(new_first, desc("category_trips"), asc(CATEGORY_COL)),
    }
    recommendations = scores.withColumns(
        baselines | {"picked": _is_unbought() & is_top_n(new_first, *score_order())}
    ).where("picked")
    overlaps = recommendations.groupBy(MEMBER_COL).agg(
        *(count_if(name).alias(name) for name in baselines)
    )
    summaries = [
        struct(
            lit(name).alias("comparison"),
            count("*").alias("member_count"),
            median(name).alias("median_overlap"),
            avg(name).alias("mean_overlap"),
        )
        for name in baselines
    ]
    return overlaps.agg(array(*summaries).alias("rows")).select(inline("rows"))


def ranking_metrics(
    scores: DataFrame, k: int = 5, low_score: float = 0.05
) -> DataFrame:
    """Return one row of error, precision and rank metrics, computed in a single pass over the slate."""
    rank_window = (
        Window.partitionBy(MEMBER_COL)
        .orderBy(*score_order())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = scores.withColumns(
        {
            "rank": row_number().over(rank_window),
            "hits_so_far": count_if(_is_hit()).over(rank_window),
            "first_pick": first(CATEGORY_COL).over(rank_window),
            "first_pick_trips": first("future_trips").over(rank_window),
        }
    )
    score = col("score").cast("double")
    member_stats = ranked.groupBy(MEMBER_COL, "first_pick").agg(
        count("*").alias("pairs"),
        F.sum(F.pow(score - col("future_trips"), 2)).alias("squared_error"),
        F.sum(score).alias("score"),
        count_if(col("score") < decimal_literal(low_score)).alias("low_scores"),
        count_if(_is_hit()).alias("hits"),
        sum_if(_is_hit() & (col("rank") <= k), col("hits_so_far") / col("rank")).alias(
            "precision"
        ),
        count_if(col("future_trips") > col("first_pick_trips")).alias("better"),
    )
    average_precision = safe_divide("precision", least("hits", lit(k)))
    percentile_rank = when(col("hits") > 0, safe_divide("better", col("pairs") - 1))
    top_category_stats = member_stats.groupBy("first_pick").agg(
        count("*").alias("members"),
        *(
            F.sum(column).alias(column)
            for column in ("pairs", "squared_error", "score", "low_scores")
        ),
        F.sum(average_precision).alias("precision"),
        count(average_precision).alias("with_precision"),
        F.sum(percentile_rank).alias("percentile"),
        count(percentile_rank).alias("with_percentile"),
    )
    return top_category_stats.agg(
        sum_or_zero("pairs").alias("pairs"),
        sqrt(safe_divide(F.sum("squared_error"), F.sum("pairs"))).alias("rmse"),
        safe_divide(F.sum("score"), F.sum("pairs")).alias("mean_score"),
        sum_or_zero("low_scores").alias("low_scores"),
        min_by("first_pick", struct(-col("members"), "first_pick")).alias(
            "top_category"
        ),
        zero_if_null(F.max("members")).alias("top_members"),
        safe_divide(F.sum("precision"), F.sum("with_precision")).alias(f"map_at_{k}"),
        safe_divide(F.sum("percentile"), F.sum("with_percentile")).alias(
            "mean_percentile_rank"
        ),
    )


def top_picks(
    scores: DataFrame, lambdas: Sequence[int] = LAMBDAS, n: int = 5
) -> DataFrame:
    """Return the most common top-ranked hook and stretch categories for each lambda.

    Increasing lambda can only turn hooks into stretches, so each member's rows are first reduced to the best
    one per lambda breakpoint, and only those few are exploded across lambdas.
    """
    min_stretch_lambda = first_match(
        *((is_stretch(value), value) for value in sorted(lambdas))
    )
    candidates = scores.groupBy(
        MEMBER_COL, min_stretch_lambda.alias("stretch_from")
    ).agg(F.min(struct(-col("score"), CATEGORY_COL)).alias("best"))
    label = when(col("stretch_from") <= col("lambda_value"), "stretch").otherwise(
        "hook"
    )
    top_categories = (
        candidates.withColumn("lambda_value", explode(lit(list(lambdas))))
        .groupBy(MEMBER_COL, "lambda_value", label.alias("label"))
        .agg(F.min("best")[CATEGORY_COL].alias(CATEGORY_COL))
    )
    counts = top_categories.groupBy("lambda_value", "label", CATEGORY_COL).agg(
        count("*").alias("member_count")
    )
    ranked = top_n(
        counts, n, ["lambda_value", "label"], [desc("member_count"), CATEGORY_COL]
    )
    return ranked.select("lambda_value", "label", "rank", CATEGORY_COL, "member_count")


def compute_backtest_lift(
    placements: DataFrame, cells: DataFrame, focus: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute lift per campaign and `focus`: the mean `outcome` of mailed test placements minus the control mean."""
    is_treated = (col("ctrl_flag") == 0) & (col("mailed") == 1)
    is_control = col("ctrl_flag") == 1
    arms = placements.join(cells.select("cell_id", "ctrl_flag"), "cell_id").where(
        is_treated | is_control
    )
    with_outcomes = arms.join(focus, MEMBER_COL).join(
        outcomes, [CAMPAIGN_COL, MEMBER_COL], "left"
    )
    outcome = zero_if_null("outcome").cast("double")
    means = with_outcomes.groupBy(CAMPAIGN_COL, "focus").agg(
        count_if(is_treated).alias("treated"),
        count_if(is_control).alias("control"),
        avg(when(is_treated, outcome)).alias("treated_mean"),
        avg(when(is_control, outcome)).alias("control_mean"),
    )
    return means.withColumn("lift", col("treated_mean") - col("control_mean"))
