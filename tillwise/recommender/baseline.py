"""A deterministic cross-sell score that needs no training, for jobs whose results must be exactly reproducible.

The score increases with a category's popularity and with a member's trips to sibling categories. With n members,
b buyers and g sibling trips, it is (3b + n)(g + 1) / (4n(g + 8)), truncated to four decimal places.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_multiply,
    when,
)

from tillwise.codes import CATEGORY_COL, MEMBER_COL
from tillwise.functions.numbers import decimal_literal, zero_if_null
from tillwise.operators.fanout import repartition_for_fanout
from tillwise.recommender.matrix import Interactions


def get_category_parents(items: DataFrame) -> DataFrame:
    """Return each category's parent product group, using the lowest code if it belongs to several."""
    items_with_parent = items.where(col("ah4_cd") != "")
    return items_with_parent.groupBy(col("ah5_cd").alias(CATEGORY_COL)).agg(
        F.min("ah4_cd").alias("parent")
    )


def _score(member_count: int, buyers: Column, sibling_trips: Column) -> Column:
    """Compute the score with integer arithmetic, falling back to wide decimals on overflow."""

    def scaled_score(dtype: str) -> Column:
        members = lit(member_count).cast(dtype)
        trips = sibling_trips.cast(dtype)
        numerator = try_multiply(2500 * (3 * buyers + members), trips + 1)
        return call_function("div", numerator, try_multiply(members, trips + 8))

    score = coalesce(scaled_score("bigint"), scaled_score("decimal(18,0)")).cast(
        "int"
    ) * decimal_literal(0.0001)
    return score.cast("decimal(5,4)")


def build_baseline_slate(interactions: Interactions, items: DataFrame) -> DataFrame:
    """Return the slate with a baseline `score` for every member-category pair."""
    slate = interactions.slate(get_category_parents(items))
    parent_trips = F.sum("past_trips").over(Window.partitionBy(MEMBER_COL, "parent"))
    sibling_trips = when(
        col("parent").isNotNull(), parent_trips - col("past_trips")
    ).otherwise(0)
    score = _score(interactions.member_count, col("buyers"), col("_siblings"))
    return slate.withColumn("_siblings", sibling_trips).select(
        *slate.columns, score.alias("score")
    )


def _build_trip_maps(purchases: DataFrame) -> DataFrame:
    """Build per-member maps of trips by category and by product group. The category limit bounds the size of both."""
    parent_totals = (
        repartition_for_fanout(purchases, MEMBER_COL)
        .groupBy(MEMBER_COL, "parent")
        .agg(
            F.sum("trips").alias("in_group"),
            collect_list(struct(CATEGORY_COL, "trips")).alias("own"),
        )
    )
    parent_entry = when(col("parent").isNotNull(), struct("parent", "in_group"))
    return parent_totals.groupBy(MEMBER_COL).agg(
        map_from_entries(flatten(collect_list("own"))).alias("_by_category"),
        map_from_entries(collect_list(parent_entry)).alias("_by_parent"),
    )


def with_baseline_list(
    members: DataFrame,
    output_col: str,
    categories: DataFrame,
    interactions: Interactions,
    items: DataFrame,
) -> DataFrame:
    """Add each member's `build_baseline_slate` scores as an array column. `categories` must be small.

    The array is sorted by the first column of `categories`. Each element holds the `score`, the columns of
    `categories`, `past_trips` and `relative_trips`. An element is null if its category is not in the interaction
    matrix, and the whole array is null if the member is not.
    Only purchases are shuffled; the member-category cross join is never expanded into rows.
    """
    parents = get_category_parents(items)
    enriched = categories.join(interactions.categories, CATEGORY_COL, "left").join(
        parents, CATEGORY_COL, "left"
    )
    category_struct = struct(
        *categories.columns, *enriched.drop(*categories.columns).columns
    )
    category_array = enriched.agg(sort_array(collect_list(category_struct))).scalar()

    def with_trips(category: Column) -> Column:
        trips = zero_if_null(try_element_at("_by_category", category[CATEGORY_COL]))
        parent_trips = try_element_at("_by_parent", category["parent"])
        return struct(
            category.alias("category"),
            trips.alias("trips"),
            parent_trips.alias("in_group"),
        )

    def score_category(stats: Column) -> Column:
        category = stats["category"]
        trips = stats["trips"]
        entry = struct(
            _score(
                interactions.member_count,
                category["buyers"],
                zero_if_null(stats["in_group"] - trips),
            ).alias("score"),
            *(category[column].alias(column) for column in categories.columns),
            trips.alias("past_trips"),
            interactions.relative_trips(trips, category).alias("relative_trips"),
        )
        return when(category["buyers"].isNotNull(), entry)

    trip_maps = _build_trip_maps(
        interactions.matrix.join(parents, CATEGORY_COL, "left")
    )
    entries = when(
        col("_by_category").isNotNull(),
        transform(transform("_wanted", with_trips), score_category),
    )
    joined = (
        repartition_for_fanout(members, MEMBER_COL)
        .join(trip_maps.hint("merge"), MEMBER_COL, "left")
        .withColumn("_wanted", category_array)
    )
    return joined.select(*members.columns, entries.alias(output_col))
