"""Business rules for scored slates: eligibility, score weighting and hook/stretch labelling."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    asc,
    coalesce,
    col,
    count,
    desc,
    lit,
    struct,
    when,
)

from tillwise.categories.metrics import CYCLE_WEIGHT, SEASON_WEIGHT
from tillwise.codes import CATEGORY_COL, MEMBER_COL
from tillwise.features.habits import SENSITIVE_FLAGS
from tillwise.functions.hashing import uniform
from tillwise.functions.numbers import (
    ColumnOrName,
    as_column,
    clamp,
    decimal_literal,
    first_match,
    zero_if_null,
    safe_divide,
)
from tillwise.operators.rows import top_n

LAMBDAS = (1, 3, 5, 10, 15, 20, 30, 40)
DEFAULT_LAMBDA = 10
PROBABILITY_CAP = 0.95

# Exclusion types that apply to every member all year.
ALWAYS_EXCLUDED = ("PURCHASE_CYCLE", "CONTENT", "INVENTORY", "MIXED")


def score_order() -> list[Column]:
    return [desc("score"), asc(CATEGORY_COL)]


def buys_sensitive_subtype(subtype: Column) -> Column:
    """Return the member's keyword flag for a sensitive product subtype, or null for any other subtype."""
    return first_match(
        *(
            (subtype == name, col(flag_col))
            for name, flag_col in SENSITIVE_FLAGS.items()
        )
    )


def with_exclusion_reason(
    slate: DataFrame,
    exclusions: DataFrame,
    member_features: DataFrame,
    site_assortment: DataFrame,
    month: int,
) -> DataFrame:
    """Add a `reason` column with the exclusion reason for each member-category pair, or `ok` if it is eligible.

    `exclusions` is keyed by category, `member_features` holds each member's home site and keyword flags, and
    `site_assortment` lists the categories carried at each home site.
    """
    exclusion_type = col("exclusion_type")
    season_months = array_compact("season_months")
    reason = first_match(
        (exclusion_type.isin(*ALWAYS_EXCLUDED), "always"),
        (
            (exclusion_type == "SEASONAL") & ~array_contains(season_months, month),
            "season",
        ),
        (
            (exclusion_type == "SENSITIVE")
            & (buys_sensitive_subtype(col("exclusion_subtype")) == 0),
            "sensitive",
        ),
        (col("_carried").isNull(), "not_carried"),
        otherwise="ok",
    )
    return (
        slate.join(member_features, MEMBER_COL, "left")
        .join(exclusions, CATEGORY_COL, "left")
        .join(
            site_assortment.withColumn("_carried", lit(True)),
            ["club_of_frequency", CATEGORY_COL],
            "left",
        )
        .select(*slate.columns, reason.alias("reason"))
    )


def negate_if_ineligible(score: Column) -> Column:
    """Negate the score of an ineligible category, so that it stays in the output but ranks last."""
    return when(col("reason") == "ok", score).otherwise(0 - score)


def score_weight(
    season_weight: float = SEASON_WEIGHT, cycle_weight: float = CYCLE_WEIGHT
) -> Column:
    """Return the weighted sum of the seasonality and cycle indices (nulls count as 1), or 1 if both weights are 0."""
    if not season_weight and not cycle_weight:
        return lit(1.0)
    return season_weight * coalesce(
        "scaled_seasonality", lit(1.0)
    ) + cycle_weight * coalesce("scaled_cycle", lit(1.0))


def is_stretch(
    lambda_: float = DEFAULT_LAMBDA,
    relative_trips: ColumnOrName = "relative_trips",
    trips: ColumnOrName = "past_trips",
) -> Column:
    """Return whether a category is a stretch (growth opportunity) rather than a hook (regular purchase). Never null.

    The lower the member's visit probability and the higher `lambda_`, the more trips it takes
    for a category to count as a hook.
    """
    threshold = (
        5
        * lambda_
        * (
            1
            - F.pow(clamp(col("probability").cast("double"), 0.0, PROBABILITY_CAP), 0.2)
        )
    )
    return coalesce(
        (as_column(trips) <= 1) | (threshold >= as_column(relative_trips)), lit(False)
    )


def label(
    lambda_: float = DEFAULT_LAMBDA, relative_trips: str = "relative_trips"
) -> Column:
    return when(is_stretch(lambda_, relative_trips), "stretch").otherwise("hook")


def boosted_score(weight: float = 1.5) -> Column:
    """Boost the score by the member's trips relative to the category's average buyer."""
    return col("score") * (1 + weight * col("buyer_relative_trips"))


@dataclass(frozen=True)
class Filters:
    """Optional recommendation filters: a required label, a minimum score and a maximum share of the member's trips."""

    only_label: str | None = None
    least_score: float | None = None
    most_trip_share: float | None = None

    def admits_history(self) -> Column:
        """Build the predicate for the score-independent filters. The input rows must cover all of a member's trips."""
        label_matches = (
            lit(True) if self.only_label is None else col("label") == self.only_label
        )
        if self.most_trip_share is None:
            return label_matches
        trip_share = zero_if_null(
            safe_divide(
                "past_trips", F.sum("past_trips").over(Window.partitionBy(MEMBER_COL))
            )
        )
        return label_matches & (trip_share <= self.most_trip_share)

    @property
    def admits_unbought(self) -> bool:
        """Whether a category with no trips, which is always a stretch, passes `admits_history`."""
        return self.only_label in (None, "stretch") and (self.most_trip_share or 0) >= 0


def recommend(scores: DataFrame, n: int, **options) -> DataFrame:
    """Return each member's top `n` categories with their `rank`. `options` are `Filters` fields."""
    filters = Filters(**options)
    scores = (
        scores.withColumn("_admitted", filters.admits_history())
        .where("_admitted")
        .drop("_admitted")
    )
    if filters.least_score is not None:
        scores = scores.where(col("score") >= filters.least_score)
    return top_n(scores, n, [MEMBER_COL], score_order())


def pick_popular_near_best(
    candidates: DataFrame, seed: int, num_popular: int = 10, margin: float = 0.05
) -> DataFrame:
    """Sample one frequently recommended category per member, scoring within `margin` of their best such category.

    This limits a mailing to a few print versions without sending every member the same one.
    """
    popular = (
        candidates.groupBy(CATEGORY_COL)
        .count()
        .orderBy(desc("count"), CATEGORY_COL)
        .limit(num_popular)
    )
    near_best = (
        candidates.join(popular, CATEGORY_COL, "left_semi")
        .withColumn("best_score", F.max("score").over(Window.partitionBy(MEMBER_COL)))
        .where(col("score") >= col("best_score") - decimal_literal(margin))
    )
    sampled = near_best.groupBy(MEMBER_COL, "best_score").agg(
        count("*").cast("int").alias("choices"),
        F.min(
            struct(
                uniform(seed, "near best", MEMBER_COL, CATEGORY_COL),
                CATEGORY_COL,
                "score",
            )
        ).alias("drawn"),
    )
    return sampled.select(
        MEMBER_COL, "best_score", "choices", f"drawn.{CATEGORY_COL}", "drawn.score"
    )
