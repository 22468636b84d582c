"""Build the planned campaign's offers and their per-member features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillwise.campaigns.audience import select_audience
from tillwise.categories.exclusions import resolve_inherited_exclusions
from tillwise.categories.metrics import ProductStatistics
from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, OFFER_COL
from tillwise.functions.weeks import in_date_range
from tillwise.offers import affinity, catalogue
from tillwise.offers.pairs import PLACEHOLDER, SparsePool
from tillwise.offers.scores import TargetIndex, get_covered_targets, get_listed_targets
from tillwise.operators.rows import create_literal_table, union_all
from tillwise.recommender.scoring import (
    SCORED_LEVELS,
    Recommender,
    read_positive_scores,
    predictions_name,
    get_score_outputs,
)
from tillwise.session import run_in_parallel, shared_property
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables, filter_by_campaign

OFFER_TYPES = ("article", "category", "basket")

MEMBER_ATTRIBUTES = ("tenure", "probability", "days_to_expiry")
OFFER_ATTRIBUTES = (
    "cpn_type",
    "cpn_class_id",
    "cpn_dollar_threshold",
    "dollar_off",
    "discount_depth",
)


@dataclass(frozen=True)
class OfferOverrides:
    """Manual overrides from the campaign owner, as lists of offer numbers."""

    kept_despite_bans: Sequence[str] = ()
    heroes: Sequence[str] = ()
    never_backfill: Sequence[str] = ()
    always_backfill: Sequence[str] = ()


def in_past_year(tables: Tables) -> Column:
    return in_date_range(tables.config.days_ago(365), tables.as_of)


class OfferPlan:
    """Offer planning steps for a campaign, each computed lazily and cached.

    seasonal: whether to also weight trips by season and purchase cycle. Required for backfill eligibility.
    scored: whether to attach category scores, from `config.scores_dir` if set and otherwise from the baseline.
    audience: the members to plan for. Defaults to the output of `select_audience` and must have the same columns.
    campaign: the `experiment_id` and `inhome_date` of a campaign to use instead of the planned one.
    """

    def __init__(
        self,
        tables: Tables,
        seasonal: bool = True,
        scored: bool = True,
        audience: DataFrame | None = None,
        overrides: OfferOverrides = OfferOverrides(),
        campaign: Row | None = None,
    ):
        self.tables = tables
        self.seasonal = seasonal
        self.scored = scored
        self.given_audience = audience
        self.overrides = overrides
        self.given_campaign = campaign
        self.statistics = ProductStatistics(tables)

    @property
    def campaign(self) -> Row:
        return self.given_campaign or self.tables.planned_campaign

    @shared_property
    def audience(self) -> DataFrame:
        return (
            materialize(select_audience(self.tables))
            if self.given_audience is None
            else self.given_audience
        )

    @shared_property
    def offers(self) -> DataFrame:
        """The campaign's usable offers."""
        tables = self.tables
        campaign_offers = filter_by_campaign(tables.offers, self.campaign.experiment_id)
        excluded = catalogue.find_excluded_articles(
            campaign_offers, resolve_inherited_exclusions(tables.items, tables.rules)
        )
        offers_with_status = catalogue.build_catalogue(
            campaign_offers, excluded, self.overrides.kept_despite_bans
        )
        return materialize(offers_with_status.where(col("status") == "kept"))

    @shared_property
    def coverage(self) -> DataFrame:
        return materialize(
            catalogue.compute_article_coverage(self.offers, self.tables.current_items)
        )

    @shared_property
    def targets(self) -> DataFrame:
        if not self.seasonal:
            return affinity.offer_targets(self.offers)
        inhome_date = self.campaign.inhome_date
        indices = self.statistics.indices(
            catalogue.PRODUCT_LISTS, inhome_date.month if inhome_date else None
        )
        return materialize(
            affinity.with_season_weight(affinity.offer_targets(self.offers), indices)
        )

    def _offered_product_trips(self) -> DataFrame:
        tables = self.tables
        purchases, coverage = run_in_parallel(
            tables.spark, lambda: tables.purchases, lambda: self.coverage
        )
        covered_purchases = purchases.where(in_past_year(tables)).join(
            coverage, "article_nbr", "left_semi"
        )
        return materialize(
            affinity.count_product_trips(covered_purchases, tables.current_items)
        )

    @shared_property
    def affinity(self) -> DataFrame:
        trips, targets = run_in_parallel(
            self.tables.spark, self._offered_product_trips, lambda: self.targets
        )
        return materialize(affinity.compute_offer_affinity(trips, targets))

    @shared_property
    def usage(self) -> DataFrame:
        return affinity.compute_offer_usage(
            self.tables.purchases.where(in_past_year(self.tables)), self.offers
        )

    @shared_property
    def qualifiers(self) -> DataFrame:
        offer_affinity = self.affinity
        overrides = self.overrides
        sales = self.statistics.recent.groupBy("article_nbr").agg(
            F.sum("amount").alias("sales")
        )
        primary_categories = affinity.find_primary_categories(
            self.offers, self.tables.current_items, sales
        )
        return affinity.compute_offer_eligibility(
            self.offers,
            primary_categories,
            offer_affinity,
            overrides.heroes,
            overrides.never_backfill,
            overrides.always_backfill,
        )

    @shared_property
    def _has_group_scores(self) -> bool:
        return bool(self.tables.config.scores_dir) and get_score_outputs(
            self.tables
        ).has_table(predictions_name("AH4"))

    @shared_property
    def _index(self) -> TargetIndex:
        """The target index. If product groups are scored, offers and articles without a category fall back to them."""
        if self._has_group_scores:
            return TargetIndex(
                get_listed_targets(self.offers, self.tables.current_items)
            )
        return TargetIndex(get_covered_targets(self.coverage))

    def _member_facts(self) -> DataFrame:
        return self.audience.select(MEMBER_COL, *MEMBER_ATTRIBUTES)

    def _pooled_members(self) -> DataFrame:
        tables = self.tables
        if not self.scored:
            return self._member_facts()
        if tables.config.scores_dir:
            scores = read_positive_scores(
                get_score_outputs(tables),
                SCORED_LEVELS if self._has_group_scores else ["AH5"],
            )
            members, index = run_in_parallel(
                tables.spark, self._member_facts, lambda: self._index
            )
            return materialize(index.with_tastes(members, scores))
        members, index, interactions = run_in_parallel(
            tables.spark,
            self._member_facts,
            lambda: self._index,
            lambda: Recommender(tables).interactions,
        )
        return materialize(
            index.with_baseline_tastes(members, interactions, tables.items)
        )

    def _pooled_offers(self) -> DataFrame:
        placeholder = create_literal_table(
            self.tables.spark,
            [(PLACEHOLDER, PLACEHOLDER)],
            f"{OFFER_COL} string, cpn_type string",
        )
        offers = self.offers.where(col("cpn_type").isin(*OFFER_TYPES)).select(
            CAMPAIGN_COL, OFFER_COL, *OFFER_ATTRIBUTES
        )
        return union_all(
            [
                (
                    materialize(self._index.with_targets(offers))
                    if self.scored
                    else offers
                ),
                placeholder,
            ]
        )

    @shared_property
    def pool(self) -> SparsePool:
        """The member-offer pool, built from the audience, the offers and their trip history."""
        members, offers, history = run_in_parallel(
            self.tables.spark,
            self._pooled_members,
            self._pooled_offers,
            lambda: self.affinity,
        )
        return SparsePool.of(members, offers, history)
