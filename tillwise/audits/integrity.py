"""Integrity checks that catch assignment errors before printing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
)

from tillwise.campaigns.layouts import Layouts, get_layout_sizes
from tillwise.categories.exclusions import get_latest_rules
from tillwise.codes import (
    CAMPAIGN_COL,
    CATEGORY_COL,
    MEMBER_COL,
    OFFER_COL,
    PLACEMENT_KEY,
)
from tillwise.functions.lines import has_code, explode_level_codes
from tillwise.functions.numbers import first_match, flag, safe_divide, sum_if
from tillwise.offers.catalogue import compute_article_coverage, explode_offer_articles
from tillwise.recommender.matrix import Interactions
from tillwise.recommender.rules import buys_sensitive_subtype


def with_layout_constraints(assignments: DataFrame, layouts: Layouts) -> DataFrame:
    """Add `due_slots` and `repeat_scope` for `find_integrity_violations`. Requires `layout` and `slot_group`."""
    layout_col = col("layout")
    group_col = col("slot_group")
    universal_cases = (
        ((layout_col == name) & (group_col == group_number), group_number)
        for name, groups in layouts.items()
        for group_number, group in enumerate(groups, start=1)
        if group.universal
    )
    expected_slots = first_match(
        *(
            (layout_col == name, size)
            for name, size in get_layout_sizes(layouts).items()
        )
    )
    return assignments.withColumns(
        {
            "due_slots": expected_slots,
            "repeat_scope": first_match(*universal_cases, otherwise=0),
        }
    )


def find_integrity_violations(
    assignments: DataFrame, offers: DataFrame, cells: DataFrame
) -> DataFrame:
    """Count the members who fail each integrity check, per campaign.

    A member must be in one cell and at most one study, and have a full set of distinct, known offers. The expected
    slot count defaults to the campaign's maximum. If `with_layout_constraints` was applied, it is the size of the
    member's layout instead, and a universal group may duplicate offers from other groups.
    """
    if "due_slots" not in assignments.columns:
        assignments = assignments.withColumns(
            {"due_slots": lit(None).cast("int"), "repeat_scope": lit(0)}
        )
    known_offers = offers.select(CAMPAIGN_COL, OFFER_COL, lit(True).alias("_known"))
    placements = (
        assignments.join(known_offers, [CAMPAIGN_COL, OFFER_COL], "left")
        .groupBy(*PLACEMENT_KEY)
        .agg(
            count("*").alias("slots"),
            (count("*") < F.max("due_slots")).alias("is_short"),
            (count(OFFER_COL) > count_distinct(OFFER_COL, "repeat_scope")).alias(
                "repeats"
            ),
            bool_or((length(OFFER_COL) > 1) & col("_known").isNull()).alias("unknown"),
        )
    )
    violations = {
        "one_cell": count("*") > 1,
        "no_repeat": bool_or("repeats"),
        "known_offer": bool_or("unknown"),
        "one_study": F.min("longitudinal_id") < F.max("longitudinal_id"),
    }
    members = (
        placements.join(cells.select("cell_id", "longitudinal_id"), "cell_id", "left")
        .groupBy(CAMPAIGN_COL, MEMBER_COL)
        .agg(
            F.min("slots").alias("fewest"),
            F.max("slots").alias("most"),
            bool_or("is_short").alias("is_short"),
            *(violation.alias(name) for name, violation in violations.items()),
        )
    )
    by_slot_count = members.groupBy(CAMPAIGN_COL, "fewest", "is_short").agg(
        count("*").alias("members"),
        F.max("most").alias("most"),
        *(count_if(name).alias(name) for name in violations),
    )
    below_campaign_max = col("fewest") < F.max("most").over(
        Window.partitionBy(CAMPAIGN_COL)
    )
    flagged = by_slot_count.withColumn(
        "is_short", coalesce("is_short", below_campaign_max)
    )
    counts = flagged.groupBy(CAMPAIGN_COL).agg(
        sum_if(col("is_short"), "members").alias("slot_count"),
        *(F.sum(name).alias(name) for name in violations),
    )
    check_results = counts.unpivot(
        CAMPAIGN_COL, ["slot_count", *violations], "check_name", "failures"
    )
    return check_results.withColumn("passed", flag(col("failures") == 0))


def with_score_coverage(
    placements: DataFrame,
    adjusted_scores: DataFrame,
    offers: DataFrame,
    current_items: DataFrame,
) -> DataFrame:
    """Flag placements as `unscored` if they have no positive score in any category covered by a category offer.

    `outside_model` flags the subset with no score at all. If there are no category offers, nothing is flagged.
    """
    category_offers = offers.where(col("cpn_type") == "category")
    offered_categories = (
        compute_article_coverage(category_offers, current_items)
        .select(col("ah5_cd").alias(CATEGORY_COL))
        .distinct()
    )
    usable_counts = (
        adjusted_scores.join(
            offered_categories.withColumn("_offered", lit(True)), CATEGORY_COL, "left"
        )
        .groupBy(MEMBER_COL)
        .agg(count_if(col("_offered") & (col("signed_score") > 0)).alias("_usable"))
    )
    is_unscored = (coalesce("_usable", lit(0)) == 0) & lit(
        not category_offers.isEmpty()
    )
    flags = {
        "unscored": is_unscored,
        "outside_model": is_unscored & col("_usable").isNull(),
    }
    return (
        placements.join(usable_counts, MEMBER_COL, "left")
        .withColumns(flags)
        .drop("_usable")
    )


def summarize_score_coverage(flagged_placements: DataFrame) -> DataFrame:
    """Aggregate the output of `with_score_coverage` into counts per cell."""
    counts = flagged_placements.groupBy("cell_id").agg(
        count("*").alias("placements"),
        count_if("unscored").alias("unscored"),
        count_if(col("unscored") & (col("mailed") == 1)).alias("unscored_mailed"),
        count_if("outside_model").alias("outside_model"),
    )
    return counts.withColumn("unscored_share", safe_divide("unscored", "placements"))


def flag_sensitive_articles(
    offers: DataFrame, current_items: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return each offer's articles with `is_sensitive` and `subtypes`, from the rules on their AH4 or AH5 codes."""
    sensitive_rules = get_latest_rules(rules).where(
        col("excludes") & (col("exclusion_type") == "SENSITIVE") & has_code()
    )
    article_codes = current_items.select(
        "article_nbr",
        col("ah5_cd").alias(CATEGORY_COL),
        explode_level_codes(["AH4", "AH5"]),
    )
    article_rules = (
        explode_offer_articles(offers)
        .join(article_codes, "article_nbr")
        .join(sensitive_rules, ["level", "code"], "left")
    )
    return article_rules.groupBy(OFFER_COL, "article_nbr", CATEGORY_COL).agg(
        (count("rule_id") > 0).alias("is_sensitive"),
        collect_set("exclusion_subtype").alias("subtypes"),
    )


def find_sensitive_backfill(
    assignments: DataFrame,
    articles: DataFrame,
    keyword_flags: DataFrame,
    interactions: Interactions,
) -> DataFrame:
    """Find backfill offers on sensitive products assigned to members who do not buy that subtype.

    An offer is exempt if it also covers a non-sensitive modelled category and the member is in the interaction matrix.
    """
    offer_subtypes = (
        articles.select(OFFER_COL, explode("subtypes").alias("subtype"))
        .groupBy(OFFER_COL, "subtype")
        .agg(count("*").alias("articles"))
    )
    non_sensitive = articles.where(~col("is_sensitive")).join(
        interactions.categories, CATEGORY_COL, "left_semi"
    )
    candidates = (
        assignments.where(col("is_backfill") == 1)
        .join(offer_subtypes, OFFER_COL)
        .join(keyword_flags, MEMBER_COL)
        .where(buys_sensitive_subtype(col("subtype")) == 0)
        .join(
            non_sensitive.select(OFFER_COL, lit(True).alias("_mixed")).distinct(),
            OFFER_COL,
            "left",
        )
        .join(
            interactions.matrix.select(
                MEMBER_COL, lit(True).alias("_scored")
            ).distinct(),
            MEMBER_COL,
            "left",
        )
    )
    violations = candidates.where(col("_mixed").isNull() | col("_scored").isNull())
    return violations.select(MEMBER_COL, OFFER_COL, "subtype", "articles").distinct()
