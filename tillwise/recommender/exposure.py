"""Score weighting based on a member's past exposure to each category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tillwise.categories.metrics import median_scaled_index
from tillwise.codes import CAMPAIGN_COL, CATEGORY_COL, MEMBER_COL, OFFER_COL
from tillwise.functions.numbers import zero_if_null
from tillwise.operators.statistics import quantile, cumulative_value_counts
from tillwise.recommender.matrix import Interactions


def count_exposures(
    assignments: DataFrame, coverage: DataFrame, interactions: Interactions
) -> DataFrame:
    """Count `exposures` (distinct mailed offers) per member-category pair in the slate, omitting pairs with none."""
    offer_categories = coverage.select(
        CAMPAIGN_COL, OFFER_COL, col("ah5_cd").alias(CATEGORY_COL)
    ).distinct()
    mailed = (
        assignments.where(col("mail_flag") == 1)
        .select(MEMBER_COL, CAMPAIGN_COL, OFFER_COL)
        .distinct()
    )
    exposures = mailed.join(
        offer_categories.join(interactions.categories, CATEGORY_COL, "left_semi"),
        [CAMPAIGN_COL, OFFER_COL],
    )
    counts = exposures.groupBy(MEMBER_COL, CATEGORY_COL).agg(
        count("*").alias("exposures")
    )
    return counts.join(interactions.matrix.select(MEMBER_COL).distinct(), MEMBER_COL)


def weigh_by_exposure(slate: DataFrame, counts: DataFrame) -> DataFrame:
    """Return `exposures`, `weight` and `weighted_score` for every row of a scored slate. Unexposed pairs get weight 1.

    The median is computed from the sparse counts, so the dense slate is scanned only once.
    """
    median = (
        cumulative_value_counts(counts, value="exposures").agg(quantile(0.5)).first()[0]
    )
    weight = coalesce(median_scaled_index("exposures", median), lit(1.0))
    return slate.join(counts, [MEMBER_COL, CATEGORY_COL], "left").select(
        MEMBER_COL,
        CATEGORY_COL,
        zero_if_null("exposures").alias("exposures"),
        weight.alias("weight"),
        (col("score") * weight).alias("weighted_score"),
    )
