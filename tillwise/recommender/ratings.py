"""Normalise ratings so that they are comparable across categories and members."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_distinct, lit

from tillwise.codes import CATEGORY_COL, LEVELS, MEMBER_COL
from tillwise.functions.numbers import ColumnOrName, clamp, safe_divide
from tillwise.operators.statistics import scale_within_groups

MEASURES = ("units", "sales", "trips", "binary")


@dataclass(frozen=True)
class RatingSpec:
    """Settings for deriving ratings from purchases: a `measure` and its normalisation steps, applied in this order.

    by_cycle: divide by the expected number of purchases given the category's purchase cycle.
    by_member: divide by the member's mean.
    by_size: divide by the category's relative article count.

    If any step is enabled, ratings are then capped, since small divisors produce outliers.
    """

    measure: str
    by_cycle: bool = False
    by_member: bool = False
    by_size: bool = False

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(f"unknown kind of ratings {self.measure!r}")

    @property
    def is_normalised(self) -> bool:
        return self.by_cycle or self.by_member or self.by_size

    @property
    def needs_only_trips(self) -> bool:
        return self.measure in ("trips", "binary")


def measure_column(spec: RatingSpec) -> Column:
    return lit(1) if spec.measure == "binary" else col(spec.measure)


def normalise_by_cycle(
    matrix: DataFrame, cycles: DataFrame, days: int, measure: ColumnOrName = "units"
) -> DataFrame:
    """Compute each pair's `value` as `measure` per expected purchase, so short-cycle categories do not dominate."""
    expected_purchases = days / col("cycle_days")
    normalised = matrix.join(cycles, CATEGORY_COL).select(
        MEMBER_COL,
        CATEGORY_COL,
        safe_divide(measure, expected_purchases).alias("value"),
    )
    return normalised.where(col("value") > 0)


def scale_by_member(values: DataFrame) -> DataFrame:
    """Scale values per member, adding `rating` (mean-scaled), `z_score` and `min_max` columns."""
    methods = {"rating": "mean", "z_score": "z_score", "min_max": "min_max"}
    return values.withColumns(
        {
            name: scale_within_groups("value", [MEMBER_COL], method)
            for name, method in methods.items()
        }
    )


def relative_category_sizes(items: DataFrame, level: str) -> DataFrame:
    """Return each category's article count divided by the mean across categories."""
    code = col(LEVELS[level])
    counts = (
        items.where(code != "")
        .groupBy(code.alias(CATEGORY_COL))
        .agg(count_distinct("article_nbr").alias("articles"))
    )
    return counts.select(
        CATEGORY_COL,
        (col("articles") / counts.agg(avg("articles")).scalar()).alias("size"),
    )


def cap_outliers(
    ratings: DataFrame, column: str, mean_multiplier: float = 3.0
) -> DataFrame:
    """Cap a column at a multiple of its overall mean. Reads `ratings` twice."""
    return ratings.withColumn(
        column, clamp(column, high=mean_multiplier * ratings.agg(avg(column)).scalar())
    )
