"""Member-category purchase data: the sparse interaction matrix and the dense slate used for scoring."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    map_from_entries,
    struct,
    try_element_at,
)

from tillwise.codes import (
    CATEGORY_COL,
    PURCHASE_DATE_COL,
    LEVELS,
    MEMBER_COL,
    RECEIPT_COL,
    YEAR_WEEKS,
)
from tillwise.functions.members import is_tenured
from tillwise.functions.numbers import as_money, zero_if_null, safe_divide, sum_if
from tillwise.functions.weeks import in_date_range, lookback_start_date
from tillwise.operators.fanout import (
    group_by_high_cardinality,
    cross_join_catalogue,
    repartition_for_fanout,
)
from tillwise.session import run_in_parallel
from tillwise.sources.scratch import materialize

# For each level, the category name column and the placeholder values that indicate a missing name.
CATEGORY_NAMES = {
    "AH4": ("ah4_desc", ["UNKNOWN"]),
    "AH5": ("ah5_desc", ["UNKNOWN"]),
    "BRAND": ("brand", ["UNKNOWN", "UNBRANDED"]),
}
HOLDOUT_WEEKS = 13
MAX_CATEGORIES = 1000

# Members with at least this many trips in a category are treated as businesses and excluded from its means.
BUSINESS_TRIPS = 100


@dataclass(frozen=True)
class MatrixSpec:
    """Interaction matrix settings. Training runs from `start` to `end`, followed by a holdout up to `future_end`."""

    start: date
    end: date
    future_end: date
    level: str = "AH5"
    member_types: tuple[int, ...] = (4, 5, 8)
    tenured_only: bool = False
    least_categories: int = 1
    max_categories: int = MAX_CATEGORIES

    @classmethod
    def ending(cls, as_of: date, **options) -> Self:
        """Build a spec with a training year and a holdout quarter ending on `as_of`. Date options may be strings."""
        end = as_of - timedelta(weeks=HOLDOUT_WEEKS)
        defaults = {
            "start": lookback_start_date(end, YEAR_WEEKS),
            "end": end,
            "future_end": as_of,
        }
        return cls(
            **options
            | {
                name: date.fromisoformat(str(options.get(name, day)))
                for name, day in defaults.items()
            }
        )


def aggregate_purchase_pairs(
    purchases: DataFrame, members: DataFrame, spec: MatrixSpec
) -> DataFrame:
    """Aggregate training trips, list-price sales and units, plus holdout trips, per purchased member-category pair."""
    name_col, placeholders = CATEGORY_NAMES[spec.level]
    code = col(LEVELS[spec.level])
    is_past = col("is_past")
    valid_purchases = purchases.where(
        in_date_range(spec.start, spec.future_end)
        & (code != "")
        & ~col(name_col).isin(placeholders)
    )
    categorised = valid_purchases.withColumns(
        {CATEGORY_COL: code, "is_past": col(PURCHASE_DATE_COL) <= spec.end}
    )
    per_receipt = group_by_high_cardinality(
        categorised, MEMBER_COL, CATEGORY_COL, RECEIPT_COL, "is_past"
    ).agg(
        as_money(F.sum("normal_prc_amt")).alias("sales"),
        F.sum("qty_in_units").alias("units"),
    )
    pairs = group_by_high_cardinality(per_receipt, MEMBER_COL, CATEGORY_COL).agg(
        count_if(is_past).alias("trips"),
        as_money(sum_if(is_past, "sales")).alias("sales"),
        sum_if(is_past, "units").alias("units"),
        count_if(~is_past).alias("future_trips"),
    )
    eligible_members = members.where(col("mbrshp_type_id").isin(*spec.member_types))
    if spec.tenured_only:
        eligible_members = eligible_members.where(is_tenured(spec.end))
    if spec.least_categories > 1:
        category_counts = pairs.where(col("trips") > 0).groupBy(MEMBER_COL).count()
        eligible_members = eligible_members.join(
            category_counts.where(col("count") >= spec.least_categories),
            MEMBER_COL,
            "left_semi",
        )
    return pairs.join(eligible_members, MEMBER_COL, "left_semi")


def get_category_names(items: DataFrame, level: str) -> DataFrame:
    name_col, placeholders = CATEGORY_NAMES[level]
    named_items = items.where(~col(name_col).isin(placeholders))
    return named_items.groupBy(col(LEVELS[level]).alias(CATEGORY_COL)).agg(
        F.min(name_col).alias("category_name")
    )


class Interactions:
    """Member-category purchase pairs, limited to the best-selling categories.

    `pairs` is read several times and should be materialized. It needs `sales` only if `max_categories` is exceeded.
    """

    def __init__(self, pairs: DataFrame, max_categories: int = MAX_CATEGORIES):
        self.max_categories = max_categories
        self.pairs, trips = pairs, col("trips")
        totals = self.matrix.groupBy(CATEGORY_COL).agg(
            count("*").alias("buyers"),
            F.sum(trips).alias("category_trips"),
            count_if(trips >= BUSINESS_TRIPS).alias("businesses"),
            sum_if(trips < BUSINESS_TRIPS, trips).alias("household_trips"),
            *(
                [as_money(F.sum("sales")).alias("category_sales")]
                if "sales" in pairs.columns
                else []
            ),
        )
        self.categories, self.member_count = run_in_parallel(
            pairs.sparkSession, partial(materialize, totals), self._count_members
        )
        if self.categories.count() > max_categories:
            self.categories = self.categories.orderBy(
                desc("category_sales"), CATEGORY_COL
            ).limit(max_categories)
            self.pairs = self.pairs.join(
                self.categories, CATEGORY_COL, "left_semi"
            ).select(*pairs.columns)
            self.member_count = self._count_members()

    @property
    def matrix(self) -> DataFrame:
        return self.pairs.where(col("trips") > 0).drop("future_trips")

    def _count_members(self) -> int:
        return self.matrix.select(MEMBER_COL).distinct().count()

    def restricted_to(self, ratings: DataFrame) -> "Interactions":
        """Filter the interactions to the members and categories present in `ratings`."""
        filtered_pairs = self.pairs.join(
            ratings.select(CATEGORY_COL).distinct(), CATEGORY_COL
        ).join(ratings.select(MEMBER_COL).distinct(), MEMBER_COL)
        return Interactions(filtered_pairs, self.max_categories)

    def relative_trips(self, trips: Column, totals: Column) -> Column:
        """Divide `trips` by the category mean across all members. `totals` is a struct of the category's totals."""
        return safe_divide(
            trips * (self.member_count - totals["businesses"]),
            totals["household_trips"],
        )

    def _relative_trips(self, trips: Column) -> dict[str, Column]:
        return {
            "relative_trips": self.relative_trips(
                trips, struct("businesses", "household_trips")
            ),
            "buyer_relative_trips": safe_divide(
                trips * (col("buyers") - col("businesses")), "household_trips"
            ),
        }

    def with_relative_trips(self, pairs: DataFrame) -> DataFrame:
        """Add `relative_trips`, computed from `past_trips` in the same way as in the slate."""
        relative_trips = self._relative_trips(col("past_trips"))[
            "relative_trips"
        ].alias("relative_trips")
        return pairs.join(broadcast(self.categories), CATEGORY_COL).select(
            *pairs.columns, relative_trips
        )

    def slate(
        self,
        category_features: DataFrame | None = None,
        members: DataFrame | None = None,
    ) -> DataFrame:
        """Return the cross product of the matrix's members and categories, partitioned by member.

        `relative_trips` is a member's past trips divided by the category mean across all members;
        `buyer_relative_trips` uses the mean across buyers. Dense rows are expanded from one map per
        member, bounded by the category limit, so they are never shuffled. If `members` is given, the result is
        restricted to those members and includes their columns.
        """
        history = map_from_entries(
            collect_list(struct(CATEGORY_COL, struct("trips", "future_trips")))
        )
        histories = (
            repartition_for_fanout(self.pairs, MEMBER_COL)
            .groupBy(MEMBER_COL)
            .agg(
                history.alias("_history"), bool_or(col("trips") > 0).alias("_in_matrix")
            )
            .where("_in_matrix")
        )
        if members:
            histories = histories.join(members, MEMBER_COL)
        categories = (
            self.categories.join(category_features, CATEGORY_COL, "left")
            if category_features
            else self.categories
        )
        dense_pairs = cross_join_catalogue(
            histories, categories, at_most=self.max_categories
        )
        past_trips = zero_if_null("_own.trips")
        return dense_pairs.withColumn(
            "_own", try_element_at("_history", col(CATEGORY_COL))
        ).select(
            MEMBER_COL,
            CATEGORY_COL,
            past_trips.alias("past_trips"),
            zero_if_null("_own.future_trips").alias("future_trips"),
            *(
                column.alias(name)
                for name, column in self._relative_trips(past_trips).items()
            ),
            "buyers",
            "category_trips",
            *(
                column
                for column in categories.columns
                if column not in self.categories.columns
            ),
            *(members.drop(MEMBER_COL).columns if members else ()),
        )
