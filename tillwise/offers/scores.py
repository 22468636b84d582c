"""Derive offer scores from category scores, without storing them per member-offer pair.

Each offer has a `TARGETS` array of category indices, and its score is the member's maximum over those categories. Each
member has a `TASTES` array with a category score struct, or null, at each index. Indices are assigned in descending
code order, so the maximum struct has the highest score, with ties broken by the lowest code.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_max,
    array_position,
    array_union,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillwise.codes import CATEGORY_COL, MEMBER_COL, OFFER_COL
from tillwise.functions.numbers import first_match
from tillwise.functions.text import parse_comma_separated
from tillwise.offers.catalogue import explode_offer_articles, explode_offer_products
from tillwise.operators.fanout import cross_join_catalogue
from tillwise.operators.rows import create_literal_table, collect_settings_rows
from tillwise.recommender.baseline import with_baseline_list
from tillwise.recommender.matrix import Interactions

TARGET_KEY = ["level", CATEGORY_COL]
TARGETS, TASTES = "_targets", "_tastes"
SCORE_COLUMNS = ("score", *TARGET_KEY, "past_trips", "relative_trips")


def get_covered_targets(coverage: DataFrame) -> DataFrame:
    """Map each offer to the categories of all the articles it covers."""
    return (
        coverage.select(
            OFFER_COL, lit("AH5").alias("level"), col("ah5_cd").alias(CATEGORY_COL)
        )
        .dropna()
        .distinct()
    )


def get_listed_targets(offers: DataFrame, current_items: DataFrame) -> DataFrame:
    """Map each offer to the categories listed on it or its articles, falling back to product groups."""
    finest_level = when(size(parse_comma_separated("ah5_list")) > 0, "AH5").otherwise(
        "AH4"
    )
    products = explode_offer_products(
        offers.where(col("cpn_type") == "category"), "ah5_list"
    )
    listed = products.where(col("level") == finest_level).select(
        OFFER_COL, "level", col("code").alias(CATEGORY_COL)
    )

    articles = explode_offer_articles(offers.where(col("cpn_type") == "article")).join(
        current_items, "article_nbr"
    )
    level = first_match((col("ah5_cd") != "", "AH5"), (col("ah4_cd") != "", "AH4"))
    code = when(level == "AH5", col("ah5_cd")).otherwise(col("ah4_cd"))
    return listed.union(articles.select(OFFER_COL, level, code)).dropna().distinct()


class TargetIndex:
    """Indexes the categories in a table of distinct offer-target pairs. The product hierarchy bounds the index size."""

    def __init__(self, targets: DataFrame):
        self.targets = targets
        categories = sorted(
            collect_settings_rows(targets.select(CATEGORY_COL, "level").distinct()),
            reverse=True,
        )
        rows = [(index, *target) for index, target in enumerate(categories)]
        self.size = len(rows)
        self.numbers = create_literal_table(
            targets.sparkSession,
            rows,
            f"target int, {CATEGORY_COL} string, level string",
        )

    def with_targets(self, offers: DataFrame) -> DataFrame:
        indexed = self.targets.join(broadcast(self.numbers), TARGET_KEY)
        target_arrays = indexed.groupBy(OFFER_COL).agg(
            sort_array(collect_list("target")).alias(TARGETS)
        )
        return offers.join(target_arrays, OFFER_COL, "left")

    def with_tastes(self, members: DataFrame, scores: DataFrame) -> DataFrame:
        """Add each member's array of indexed category scores. `scores` must be unique on member and category."""
        category_score = struct("score", "target", *SCORE_COLUMNS[1:]).alias("taste")
        entries = collect_list(struct("target", category_score))
        unscored = array_except(sequence(lit(0), lit(self.size - 1)), entries["target"])
        padding = transform(
            unscored,
            lambda index: struct(index.alias("target"), lit(None).alias("taste")),
        )
        indexed = scores.join(broadcast(self.numbers), TARGET_KEY)
        score_arrays = indexed.groupBy(MEMBER_COL).agg(
            sort_array(concat(entries, padding))["taste"].alias(TASTES)
        )
        return members.join(score_arrays.hint("merge"), MEMBER_COL, "left")

    def with_baseline_tastes(
        self, members: DataFrame, interactions: Interactions, items: DataFrame
    ) -> DataFrame:
        """Like `with_tastes`, but use baseline scores computed only for these members and the indexed categories."""
        return with_baseline_list(
            members,
            TASTES,
            self.numbers.select("target", *TARGET_KEY),
            interactions,
            items,
        )


def _max_over_targets(values_by_target: Column) -> Column:
    return array_max(transform(TARGETS, lambda index: values_by_target[index]))


def _with_score_columns(pairs: DataFrame, category_score: Column) -> DataFrame:
    score_columns = {name: col("_taste")[name] for name in SCORE_COLUMNS}
    return (
        pairs.withColumn("_taste", category_score)
        .withColumns(score_columns)
        .drop("_taste", TASTES, TARGETS)
    )


def with_scores(pairs: DataFrame) -> DataFrame:
    """Replace `TASTES` and `TARGETS`, if present, with the `SCORE_COLUMNS` of each pair's highest-scoring category."""
    return (
        _with_score_columns(pairs, _max_over_targets(col(TASTES)))
        if TASTES in pairs.columns
        else pairs
    )


def with_total_score(
    offers: DataFrame, members: DataFrame, offer_count: int
) -> DataFrame:
    """Add each offer's `total_score` across members, aggregated map-side once per distinct set of targets."""
    scores = members.select(col(TASTES)["score"].alias("scores")).dropna()
    pairs = cross_join_catalogue(
        scores, offers.select(TARGETS).dropna().distinct(), at_most=offer_count
    )
    totals = pairs.groupBy(TARGETS).agg(
        F.sum(_max_over_targets(col("scores"))).cast("double").alias("total_score")
    )
    return offers.join(totals, TARGETS, "left").fillna(0, "total_score")


@dataclass(frozen=True)
class TopKOfferSearch:
    """A threshold search for each member's top `k` offers, counting at most `per_category` from each category.

    Scans the member's categories in descending score order, so an offer is first seen at the category that determines
    its score. `admits` is a predicate on a category score struct that decides whether its offers are eligible. Selection
    stops once `k` offers are counted and the score drops below the last selected score, since no remaining offer can
    enter or tie with the top `k`.
    """

    k: int
    per_category: int
    admits: Callable[[Column], Column] = lambda category_score: lit(True)

    def _step(self, state: Column, category_score: Column) -> Column:
        category_offers = get(
            "_offers",
            (array_position("_indexed", category_score["target"]) - 1).cast("int"),
        )
        unseen = array_except(category_offers, state["met"])
        visited = state.withField("met", array_union(state["met"], category_offers))
        selected = (
            visited.withField(
                "picks",
                array_append(
                    state["picks"],
                    struct(category_score["target"], unseen.alias("offers")),
                ),
            )
            .withField(
                "count", state["count"] + least(size(unseen), lit(self.per_category))
            )
            .withField("last_score", category_score["score"].cast("double"))
        )
        is_done = (state["count"] >= self.k) & (
            category_score["score"].cast("double") < state["last_score"]
        )
        return first_match(
            (is_done | category_offers.isNull(), state),
            (self.admits(category_score), selected),
            otherwise=visited,
        )

    def pairs(
        self, members: DataFrame, offers: DataFrame, num_blocks: int = 1
    ) -> DataFrame:
        """Return one row per member and selected offer, with its `SCORE_COLUMNS`.

        An inverted index from categories to offers is cross joined to the members. A large index is split by offer into
        `num_blocks` blocks that are searched independently; the union of their results contains the overall top `k`.
        """
        block = pmod(F.hash(OFFER_COL), lit(num_blocks)).alias("block")
        targets = offers.select(
            OFFER_COL, block, explode(TARGETS).alias("target")
        ).repartition("block")
        entries = collect_list(struct("target", "offers"))
        index = (
            targets.groupBy("block", "target")
            .agg(collect_list(OFFER_COL).alias("offers"))
            .groupBy("block")
            .agg(
                entries["target"].alias("_indexed"), entries["offers"].alias("_offers")
            )
        )
        initial_state = struct(
            array().cast("array<string>").alias("met"),
            array()
            .cast("array<struct<target: int, offers: array<string>>>")
            .alias("picks"),
            lit(0).cast("bigint").alias("count"),
            lit(None).cast("double").alias("last_score"),
        )
        selections = aggregate(
            sort_array(array_compact(TASTES), asc=False), initial_state, self._step
        )["picks"]
        members_with_index = cross_join_catalogue(
            members, index.drop("block"), at_most=num_blocks, block_rows=1
        )
        selected = members_with_index.select(
            *members.columns, explode(selections).alias("_pick")
        )
        selected = selected.withColumn(OFFER_COL, explode("_pick.offers"))
        return _with_score_columns(selected, col(TASTES)[col("_pick.target")]).drop(
            "_pick"
        )
