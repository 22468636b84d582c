"""Pools of member-offer pairs that let a ranking request only the pairs it needs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count, lit

from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, OFFER_COL
from tillwise.functions.numbers import sum_or_zero
from tillwise.offers.scores import TARGETS, TASTES, TopKOfferSearch, with_scores
from tillwise.operators.fanout import (
    BLOCK_ROWS,
    cross_join_catalogue,
    repartition_for_fanout,
    tasks_for_rows,
)

# Offer number and type of the placeholder row (one per member) that represents a fixed-content slot.
PLACEHOLDER = "placeholder"

PAIR_KEY = [MEMBER_COL, OFFER_COL]
TRIP_COUNTS = ("trips", "adjusted_trips")

# Estimated pairs held per member during ranking. Only used to size partitions; it does not limit results.
PAIRS_PER_MEMBER = 100


def has_trips_or_score(pairs: DataFrame) -> Column:
    """Return a predicate for pairs with a positive trip count or score."""
    return (col("trips") > 0) | (
        col("score") > 0 if "score" in pairs.columns else lit(False)
    )


class Pool(ABC):
    """Logical cross join of members with all offers plus a placeholder. Pairs are returned with all their attributes."""

    @abstractmethod
    def of_type(self, offer_type: str) -> Self:
        """Filter the pool to one offer type, keeping the placeholder."""

    @abstractmethod
    def pairs(self, offer_filter: Column) -> DataFrame:
        """Return all pairs matching `offer_filter`, a predicate on offer columns."""

    @abstractmethod
    def bought(self) -> DataFrame:
        """Return a superset of the pairs that have trips."""

    @abstractmethod
    def candidates(self) -> DataFrame:
        """Return article offer pairs with trips or a positive score, and all pairs of other offer types."""

    def leading(
        self, offer_filter: Column, order: Sequence[Column], k: int
    ) -> DataFrame:
        """Return a superset of each member's top `k` pairs by `order`, which must use only offer columns."""
        return self.pairs(offer_filter)

    def best_scored(self, offer_filter: Column, search: TopKOfferSearch) -> DataFrame:
        """Return a superset of the pairs that the top-k search selects from offers matching `offer_filter`."""
        return self.pairs(offer_filter).where(col("score").isNotNull())

    def by_member(self, df: DataFrame) -> DataFrame:
        """Repartition by member, keeping partitions small enough to rank their pairs."""
        return repartition_for_fanout(df, MEMBER_COL)


@dataclass(frozen=True)
class ExplicitPool(Pool):
    """A pool backed by one row per pair, such as the output of an earlier ranking."""

    rows: DataFrame

    def of_type(self, offer_type: str) -> Self:
        return ExplicitPool(
            self.rows.where(col("cpn_type").isin(offer_type, PLACEHOLDER))
        )

    def pairs(self, offer_filter: Column) -> DataFrame:
        return self.rows.where(offer_filter)

    def bought(self) -> DataFrame:
        return self.rows

    def candidates(self) -> DataFrame:
        return self.rows.where("is_candidate")


@dataclass(frozen=True)
class SparsePool(Pool):
    """A pool stored as members, up to `offer_count` offers, and a `history` of the pairs that have trips.

    Other pairs are generated on demand, after filtering the offers. In a scored pool, members carry their category
    scores and offers their target categories; the category-to-offer index is split into `index_blocks` blocks.
    `withheld` pairs are always excluded, and `most_withheld` bounds their count per member. Members are distributed
    across `tasks` partitions.
    """

    members: DataFrame
    offers: DataFrame
    offer_count: int
    history: DataFrame
    index_blocks: int = 1
    withheld: DataFrame | None = None
    most_withheld: int = 0
    tasks: int | None = None

    @classmethod
    def of(cls, members: DataFrame, offers: DataFrame, history: DataFrame) -> Self:
        """Build a pool, counting offers and members to choose the join strategy and partition count."""
        target_count = array_size(TARGETS) if TARGETS in offers.columns else lit(0)
        offer_count, index_size = offers.agg(
            count("*"), sum_or_zero(target_count)
        ).first()
        tasks = tasks_for_rows(members.sparkSession, members.count() * PAIRS_PER_MEMBER)
        return cls(
            members,
            offers,
            offer_count,
            history,
            index_size // BLOCK_ROWS + 1,
            tasks=tasks,
        )

    @property
    def is_scored(self) -> bool:
        return TASTES in self.members.columns

    def of_type(self, offer_type: str) -> Self:
        return replace(
            self,
            offers=self.offers.where(col("cpn_type").isin(offer_type, PLACEHOLDER)),
        )

    def by_member(self, df: DataFrame) -> DataFrame:
        return repartition_for_fanout(df, MEMBER_COL, tasks=self.tasks)

    def join_pairs(self, pairs: DataFrame, other: DataFrame, how: str) -> DataFrame:
        """Join on member and offer. Unless `other` is broadcast, `pairs` is shuffled to the pool's partition count too."""
        return pairs.join(
            repartition_for_fanout(other, *PAIR_KEY, tasks=self.tasks), PAIR_KEY, how
        )

    def with_member_facts(self, attributes: DataFrame) -> Self:
        return replace(self, members=self.members.join(attributes, MEMBER_COL))

    def withholding(self, excluded_pairs: DataFrame) -> Self:
        """Return the pool without `excluded_pairs`, which must be materialized and deduplicated."""
        max_per_member = (
            excluded_pairs.groupBy(MEMBER_COL).count().agg(F.max("count")).first()[0]
        )
        return replace(self, withheld=excluded_pairs, most_withheld=max_per_member or 0)

    def pairs(self, offer_filter: Column) -> DataFrame:
        return self._with_everyone(self.offers.where(offer_filter))

    def bought(self) -> DataFrame:
        pairs = self.history.join(self.offers, OFFER_COL)
        members = self.members
        if self.is_scored:
            # Category score arrays are far larger in memory than on disk, so they must not be broadcast.
            pairs = self.by_member(pairs)
            members = self.by_member(members).hint("merge")
        return self._finish(with_scores(pairs.join(members, MEMBER_COL)))

    def candidates(self) -> DataFrame:
        """Return candidate pairs. Those without trips get a literal 0, so Spark prunes them when a filter requires trips."""
        zero_counts = {
            column: lit(0.0) for column in TRIP_COUNTS if column in self.history.columns
        }
        unpurchased = self.join_pairs(
            self._paired(self.offers), self.history, "left_anti"
        ).withColumns(zero_counts)
        return (
            self.bought()
            .unionByName(self._finish(unpurchased), allowMissingColumns=True)
            .where("is_candidate")
        )

    def leading(
        self, offer_filter: Column, order: Sequence[Column], k: int
    ) -> DataFrame:
        rank = F.rank().over(Window.partitionBy(CAMPAIGN_COL).orderBy(*order))
        ranked = self.offers.where(offer_filter).withColumn("_place", rank)
        return self._with_everyone(
            ranked.where(col("_place") <= k + self.most_withheld).drop("_place")
        )

    def best_scored(self, offer_filter: Column, search: TopKOfferSearch) -> DataFrame:
        offers = self.offers.where(offer_filter)
        expanded_search = replace(search, k=search.k + self.most_withheld)
        top_pairs = expanded_search.pairs(
            self.by_member(self.members), offers, self.index_blocks
        )
        return self._with_history(
            top_pairs.join(self._shipped(offers.drop(TARGETS)), OFFER_COL), offers
        )

    def _shipped(self, offers: DataFrame) -> DataFrame:
        return offers.hint("broadcast" if self.offer_count <= BLOCK_ROWS else "merge")

    def _paired(self, offers: DataFrame) -> DataFrame:
        return with_scores(
            cross_join_catalogue(
                self.by_member(self.members), offers, at_most=self.offer_count
            )
        )

    def _with_everyone(self, offers: DataFrame) -> DataFrame:
        return self._with_history(self._paired(offers), offers)

    def _with_history(self, pairs: DataFrame, offers: DataFrame) -> DataFrame:
        """Join trip history, then repartition by member, since a history too large to broadcast shuffles the pairs."""
        joined = self.join_pairs(
            pairs, self.history.join(offers, OFFER_COL, "left_semi"), "left"
        )
        return self.by_member(self._finish(joined))

    def _finish(self, pairs: DataFrame) -> DataFrame:
        if self.withheld is not None:
            pairs = self.join_pairs(pairs, self.withheld, "left_anti")
        is_candidate = coalesce(
            (col("cpn_type") != "article") | has_trips_or_score(pairs), lit(False)
        )
        count_columns = [column for column in TRIP_COUNTS if column in pairs.columns]
        return pairs.withColumn("is_candidate", is_candidate).fillna(0, count_columns)
