"""Shopping habit features over the trailing year: product affinity, preferred site and trip frequency."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    desc,
    flatten,
    get,
    inline,
    max_by,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillwise.codes import PURCHASE_DATE_COL, MEMBER_COL, WEEK_COL, YEAR_WEEKS
from tillwise.features.transactions import build_visits
from tillwise.functions.hashing import text_hash
from tillwise.functions.lines import is_store_line, is_trip_line
from tillwise.functions.numbers import flag, zero_if_null, safe_divide, sum_or_zero
from tillwise.functions.text import as_product_code, contains_any_term
from tillwise.loading.conform import ITEM_KEY
from tillwise.operators.panel import Panel, window_column_name
from tillwise.operators.rows import top_n


@dataclass(frozen=True)
class KeywordRule:
    """An item matches if its descriptions contain at least one `wanted` term and no `barred` term."""

    wanted: tuple[str, ...]
    barred: tuple[str, ...] = ()


# Keywords in the product hierarchy descriptions that identify an item's target audience.
MEN_TERMS = ("MEN", "MENS", "MEN'S")
WOMEN_TERMS = ("WOMEN", "WOMENS", "WOMEN'S")
KEYWORD_RULES = {
    "bought_men": KeywordRule(MEN_TERMS, WOMEN_TERMS),
    "bought_women": KeywordRule(WOMEN_TERMS, MEN_TERMS),
    "bought_pet": KeywordRule(("PET", "PETS", "PET'S"), ("FUNERAL", "URN")),
    "bought_children": KeywordRule(
        (
            "CHILDREN",
            "CHILDREN'S",
            "KID",
            "KIDS",
            "KID'S",
            "GIRL",
            "GIRLS",
            "GIRL'S",
            "BOY",
            "BOYS",
            "BOY'S",
        ),
        ("NEWBORN/INFANT", "CEREAL"),
    ),
    "bought_baby": KeywordRule(
        ("BABY", "BABY'S", "BABIES", "INFANT", "DIAPERS", "NEWBORN"),
        ("RIBS", "COTTON SWABS", "WIPES"),
    ),
}
DESCRIPTION_COLUMNS = ("ah4_desc", "ah5_desc", "ah6_desc")

# Maps each sensitive product category to the flag indicating that a member already buys from it.
SENSITIVE_FLAGS = {
    "BABY": "bought_baby",
    "CHILDREN": "bought_children",
    "PET": "bought_pet",
    "WOMENS": "bought_women",
}


def keyword_affinity(
    panel: Panel,
    lines: DataFrame,
    items: DataFrame,
    rules: Mapping[str, KeywordRule] = KEYWORD_RULES,
) -> DataFrame:
    """Flag the keyword categories bought in the trailing year. Keywords are matched per item, not per line."""
    match_flags = {
        name: flag(
            contains_any_term(DESCRIPTION_COLUMNS, rule.wanted)
            & ~contains_any_term(DESCRIPTION_COLUMNS, rule.barred)
        )
        for name, rule in rules.items()
    }
    matched_items = (
        items.withColumns(match_flags)
        .select(*ITEM_KEY, *rules)
        .where(array_max(array(*rules)) == 1)
    )
    purchases = (
        lines.where(is_store_line())
        .select(MEMBER_COL, WEEK_COL, *ITEM_KEY)
        .join(matched_items, ITEM_KEY)
    )
    counts = panel.roll(purchases, **dict.fromkeys(rules, [YEAR_WEEKS]))
    flags = (
        flag(col(window_column_name(name, YEAR_WEEKS)) > 0).alias(name)
        for name in rules
    )
    return counts.select(*panel.ids.columns, WEEK_COL, *flags)


def _median_of_sorted(values: Column) -> Column:
    size = F.size(values)
    middle_sum = get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))
    return middle_sum.cast("double") / 2


def basket_rhythm(panel: Panel, lines: DataFrame, weeks: int = YEAR_WEEKS) -> DataFrame:
    """Compute median daily basket value, distinct product groups, trip recency and gaps between trips.

    Lines are first aggregated per member and day, so each collected array is bounded by the number of days.
    """
    line_spend = zero_if_null(when(is_store_line(), col("amount"))) + zero_if_null(
        "reduction_amt"
    )
    group_totals = (
        lines.where(col(MEMBER_COL).isNotNull() & (col(WEEK_COL) <= panel.last_week))
        .groupBy(
            MEMBER_COL,
            PURCHASE_DATE_COL,
            when(is_store_line(), as_product_code("ah4_cd")).alias("group"),
        )
        .agg(
            F.sum(line_spend).alias("basket"),
            F.max(when(is_trip_line(), col(PURCHASE_DATE_COL))).alias("trip"),
        )
    )
    daily_totals = (
        panel.by_member(group_totals)
        .groupBy(MEMBER_COL, PURCHASE_DATE_COL)
        .agg(
            sum_or_zero("basket").cast("decimal(18,2)").alias("basket"),
            F.max("trip").alias("trip"),
            collect_list("group").alias("groups"),
        )
    )
    prior_days_window = (
        Window.partitionBy(MEMBER_COL)
        .orderBy(PURCHASE_DATE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    purchase_history = (
        daily_totals.withColumn(
            "gap", datediff("trip", F.max("trip").over(prior_days_window))
        )
        .groupBy(MEMBER_COL)
        .agg(
            sort_array(
                collect_list(struct("basket", PURCHASE_DATE_COL, "gap", "groups"))
            ).alias("days"),
            collect_list("trip").alias("trips"),
        )
    )

    def filter_recent_days(week: Column) -> Column:
        return F.filter(
            "days",
            lambda day: day[PURCHASE_DATE_COL].between(
                date_sub(week, 7 * weeks - 1), week
            ),
        )

    def build_features(week: Column, recent_days: Column) -> Column:
        return struct(
            week.alias(WEEK_COL),
            zero_if_null(_median_of_sorted(recent_days["basket"])).alias(
                "median_basket"
            ),
            zero_if_null(
                array_size(array_distinct(flatten(recent_days["groups"])))
            ).alias("distinct_groups"),
            array_max(F.filter("trips", lambda trip_date: trip_date <= week)).alias(
                "last_trip"
            ),
            array_min(recent_days["gap"]).alias("min_gap"),
            array_max(recent_days["gap"]).alias("max_gap"),
        )

    weekly_features = zip_with(
        panel.weeks(), transform(panel.weeks(), filter_recent_days), build_features
    )
    return (
        panel.members(purchase_history)
        .select(MEMBER_COL, inline(weekly_features))
        .select(
            MEMBER_COL,
            WEEK_COL,
            "median_basket",
            "distinct_groups",
            "last_trip",
            datediff(WEEK_COL, "last_trip").alias("days_since_last_trip"),
            "min_gap",
            "max_gap",
        )
    )


def most_shopped(panel: Panel, lines: DataFrame, min_units: int = 2) -> DataFrame:
    """Return the top two display categories by net units, breaking ties by latest purchase, then by hash."""
    category_lines = lines.select(
        MEMBER_COL,
        WEEK_COL,
        PURCHASE_DATE_COL,
        "qty_in_units",
        col("mbr_facing_category").alias("category"),
    )
    yearly_units = panel.roll_by(
        category_lines.dropna(subset=[MEMBER_COL, "category"]),
        "category",
        "qty_in_units",
        YEAR_WEEKS,
        [PURCHASE_DATE_COL],
    )
    rank_window = Window.partitionBy(MEMBER_COL, WEEK_COL).orderBy(
        desc("qty_in_units"), desc(PURCHASE_DATE_COL)
    )
    candidates = (
        yearly_units.where(col("qty_in_units") >= min_units)
        .withColumn("merit", F.rank().over(rank_window))
        .where(col("merit") <= 2)
    )
    top_categories = top_n(
        candidates,
        2,
        [MEMBER_COL, WEEK_COL],
        ["merit", text_hash(MEMBER_COL, WEEK_COL, "category")],
    )
    category_columns = (
        max_by("category", when(col("rank") == rank, 1)).alias(name)
        for rank, name in enumerate(("first_category", "second_category"), start=1)
    )
    return panel.densify(
        top_categories.groupBy(MEMBER_COL, WEEK_COL).agg(*category_columns)
    )


def preferred_site(
    panel: Panel, lines: DataFrame, members: DataFrame, fuel_sites: DataFrame
) -> DataFrame:
    """Return the trailing year's most visited site (default: the home site) and whether it sold fuel by that week."""
    site_trips = panel.roll_by(
        build_visits(lines.where(is_trip_line())), "site_nbr", "trips", YEAR_WEEKS
    )
    top_sites = site_trips.groupBy(MEMBER_COL, WEEK_COL).agg(
        F.max(when(col("site_nbr").isNotNull(), struct("trips", "site_nbr"))).alias(
            "best"
        ),
        F.sum("trips").alias("all_trips"),
    )
    member_weeks = panel.with_attributes(members, "club_of_frequency").densify(
        top_sites
    )
    preferred_sites = member_weeks.withColumn(
        "site_nbr", coalesce("best.site_nbr", "club_of_frequency")
    )
    return preferred_sites.join(fuel_sites, "site_nbr", "left").select(
        MEMBER_COL,
        WEEK_COL,
        col("site_nbr").alias("preferred_site"),
        col("best.trips").alias("site_trips"),
        safe_divide("best.trips", "all_trips").alias("site_share"),
        when(
            col("site_nbr").isNotNull(), flag(col("first_fuel_week") <= col(WEEK_COL))
        ).alias("site_has_fuel"),
    )
