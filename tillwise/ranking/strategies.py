"""Ranking strategies. Each returns the top `k` rows per member from a pool, so strategies can be composed.

A strategy requests only the member-offer pairs that it could select. All ranking is per member, over at most one row
per offer, and Spark applies the top-`k` limit before the shuffle.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    struct,
    when,
)

from tillwise.codes import (
    CAMPAIGN_COL,
    CATEGORY_COL,
    MEMBER_COL,
    NEW_MEMBER_DAYS,
    OFFER_COL,
)
from tillwise.functions.hashing import tiebreak_hash, text_hash, uniform
from tillwise.functions.numbers import decimal_literal, first_match, flag
from tillwise.offers.pairs import PLACEHOLDER, ExplicitPool, Pool
from tillwise.offers.scores import TopKOfferSearch
from tillwise.operators.rows import first_per_key, top_n, union_all
from tillwise.recommender import rules

THRESHOLD = "cpn_dollar_threshold"

# Sentinel value of `k` that disables truncation.
NO_LIMIT = 2**31 - 1


def tie_break_order() -> list[Column]:
    """Return the shared tie-break order: the member's trips, the offer's mean trips, then a deterministic hash."""
    return [desc("trips"), desc_nulls_last("mean_trips"), tiebreak_hash().desc()]


def _is_not_placeholder() -> Column:
    return col(OFFER_COL) != PLACEHOLDER


def _top_k_per_member(df: DataFrame, k: int, *order: Column) -> DataFrame:
    return top_n(
        df.where(_is_not_placeholder()), k, [MEMBER_COL], [*order, *tie_break_order()]
    )


def _renumber(df: DataFrame, k: int) -> DataFrame:
    return top_n(df, k, [MEMBER_COL], ["rank"])


class Strategy(ABC):
    def rank(self, pool: Pool | DataFrame, k: int) -> DataFrame:
        """Return up to `k` pairs per member with a consecutive `rank` from 1. A DataFrame is wrapped as a pool."""
        return self._rank(pool if isinstance(pool, Pool) else ExplicitPool(pool), k)

    @abstractmethod
    def _rank(self, pool: Pool, k: int) -> DataFrame: ...


@dataclass(frozen=True)
class ByColumns(Strategy):
    """Rank candidates that pass an optional SQL filter by SQL expressions, descending by default, with nulls last."""

    columns: tuple[str, ...] = ()
    where: str = "true"
    ascending: bool = False

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        direction = asc_nulls_last if self.ascending else desc_nulls_last
        order = (direction(expr(column)) for column in self.columns)
        return _top_k_per_member(pool.candidates().where(self.where), k, *order)


@dataclass(frozen=True)
class ByTrips(Strategy):
    """Rank offers on products the member has purchased, by descending trip count."""

    least_trips: float = 0

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        return _top_k_per_member(
            pool.bought().where(
                (col("trips") > 0) & (col("trips") >= self.least_trips)
            ),
            k,
        )


@dataclass(frozen=True)
class Popular(Strategy):
    """Rank backfill-eligible offers, including non-candidates, by the audience's total `trips` or `score`.

    If `measure` is not set, category offers are ranked by score and all others by trips.
    """

    measure: str | None = None

    def popularity(self) -> Column:
        if self.measure:
            return col(f"total_{self.measure}")
        return when(col("cpn_type") == "category", col("total_score")).otherwise(
            col("total_trips")
        )

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        order = self.popularity().desc()
        return _top_k_per_member(
            pool.leading(col("backfill_eligible") == 1, [order], k), k, order
        )


@dataclass(frozen=True)
class ByScore(Strategy):
    """Rank offers by descending score, keeping at most `per_category` per category. Filters apply in the order below.

    offers: a SQL predicate on offer columns.
    where: a SQL predicate on any column of a pair. Its selectivity is unknown, so it forces a scan of all of a
        member's scored offers; without it the search stops at the last rank and its ties.
    label: keep only `hook` or `stretch` categories at lambda `strength`. With `free_for_new`, new members
        bypass this filter because they have too little history, while members with null tenure get no offers.
    share_of_best: keep scores of at least this fraction of the member's highest remaining score.
    rank_limit, least_score: the maximum rank and minimum score to keep.
    shuffle_top: keep this many top offers and randomise their order using `seed`.
    same_rank: `flag` marks the offers that would have the same rank without any filter; `keep` keeps only those.
    """

    offers: str = "true"
    where: str | None = None
    label: str | None = None
    strength: float = rules.DEFAULT_LAMBDA
    free_for_new: bool = True
    share_of_best: float | None = None
    rank_limit: int | None = None
    least_score: float | None = None
    per_category: int = 2
    shuffle_top: int | None = None
    seed: int = 0
    same_rank: str | None = None

    def _has_label(self, category: Column) -> Column:
        if not self.label:
            return lit(True)
        is_stretch = rules.is_stretch(
            self.strength, category["relative_trips"], category["past_trips"]
        )
        matches_label = when(is_stretch, "stretch").otherwise("hook") == self.label
        if not self.free_for_new:
            return matches_label
        return (col("tenure") < NEW_MEMBER_DAYS) | (
            col("tenure").isNotNull() & matches_label
        )

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        member_window = Window.partitionBy(MEMBER_COL)
        search_depth = NO_LIMIT if self.where else max(k, self.shuffle_top or 0)
        df = pool.best_scored(
            expr(self.offers),
            TopKOfferSearch(search_depth, self.per_category, self._has_label),
        )
        df = df.where(self.where or "true").where(
            self._has_label(struct("relative_trips", "past_trips"))
        )
        if self.share_of_best is not None:
            is_near_best = col("score") >= decimal_literal(self.share_of_best) * F.max(
                "score"
            ).over(member_window)
            df = (
                df.withColumn("_near_best", is_near_best)
                .where("_near_best")
                .drop("_near_best")
            )
        df = df.withColumn(
            "rank",
            row_number().over(member_window.orderBy(desc("score"), *tie_break_order())),
        )
        if self.rank_limit is not None:
            df = df.where(col("rank") <= self.rank_limit)
        if self.least_score is not None:
            df = df.where(col("score") >= decimal_literal(self.least_score))
        df = top_n(
            df, self.per_category, [MEMBER_COL, CATEGORY_COL], ["rank"], "_in_category"
        ).drop("_in_category")
        if self.shuffle_top is not None:
            df = _renumber(df, self.shuffle_top).withColumn(
                "rank", uniform(self.seed, "top band", MEMBER_COL, OFFER_COL)
            )
        ranked = _renumber(df, k)
        return (
            self._compare_with_unfiltered(ranked, pool, k) if self.same_rank else ranked
        )

    def _compare_with_unfiltered(
        self, ranked: DataFrame, pool: Pool, k: int
    ) -> DataFrame:
        unfiltered = ByScore(per_category=self.per_category).rank(pool, k)
        joined = ranked.join(
            unfiltered.select(MEMBER_COL, OFFER_COL, col("rank").alias("_usual")),
            [MEMBER_COL, OFFER_COL],
            "left",
        )
        flagged = joined.withColumn(
            "same_rank", flag(col("rank") == col("_usual"))
        ).drop("_usual")
        return (
            _renumber(flagged.where("same_rank = 1"), k)
            if self.same_rank == "keep"
            else flagged
        )


@dataclass(frozen=True)
class Fixed(Strategy):
    """Assign each member the offer of the first matching `(SQL condition, offer)` case, defaulting to `otherwise`."""

    cases: tuple[tuple[str, str], ...] = ()
    otherwise: str | None = None

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        offer = first_match(
            *((expr(condition), offer) for condition, offer in self.cases),
            otherwise=self.otherwise,
        )
        placeholders = pool.pairs(col("cpn_type") == PLACEHOLDER)
        return placeholders.withColumns({OFFER_COL: offer, "rank": lit(1)}).dropna(
            subset=OFFER_COL
        )


@dataclass(frozen=True)
class Random(Strategy):
    """Rank offers in a hash-based pseudorandom order, either per member or `shared` by all members."""

    shared: bool = False

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        order = [
            (
                text_hash(CAMPAIGN_COL, OFFER_COL) if self.shared else tiebreak_hash()
            ).desc()
        ]
        return top_n(
            (
                pool.leading(_is_not_placeholder(), order, k)
                if self.shared
                else pool.pairs(_is_not_placeholder())
            ),
            k,
            [MEMBER_COL],
            order,
        )


@dataclass(frozen=True)
class BasketTier(Strategy):
    """Select offers matching the first `(upper bound, threshold)` tier whose bound exceeds the average basket.

    Members who are unlikely to visit get the first tier, regardless of past spend.
    """

    tiers: tuple[tuple[float, float], ...] = ((50, 50), (400, 100))
    unlikely_under: float = 0.1

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        basket = when(
            col("mail_score") < decimal_literal(self.unlikely_under), 0
        ).otherwise(col("average_basket"))
        target_threshold = first_match(
            *(
                (basket < upper_bound, decimal_literal(threshold))
                for upper_bound, threshold in self.tiers
            )
        )
        is_tier_threshold = col(THRESHOLD).isin(
            [decimal_literal(threshold) for _, threshold in self.tiers]
        )
        return _top_k_per_member(
            pool.pairs(is_tier_threshold).where(col(THRESHOLD) == target_threshold), k
        )


@dataclass(frozen=True)
class HighestThreshold(Strategy):
    """Rank offers by descending spend threshold."""

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        return _top_k_per_member(
            pool.leading(col(THRESHOLD).isNotNull(), [desc(THRESHOLD)], k),
            k,
            desc(THRESHOLD),
        )


@dataclass(frozen=True)
class StretchSpend(Strategy):
    """Rank offers with thresholds above the member's average basket ahead of the rest, closest first in each group."""

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        spend_gap = col(THRESHOLD) - col("average_basket")
        return _top_k_per_member(
            pool.pairs(col(THRESHOLD).isNotNull()),
            k,
            (spend_gap > 0).desc(),
            F.abs(spend_gap),
        )


@dataclass(frozen=True)
class Sql(Strategy):
    """Rank with a custom SQL query over `{pool}` that returns the pool's columns and an optional `position` sort key.

    The query runs on the candidates. With `all_pairs` it runs on every member-offer pair, which is far more expensive.
    """

    query: str
    all_pairs: bool = False

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        pairs = pool.pairs(lit(True)) if self.all_pairs else pool.candidates()
        result = pairs.sparkSession.sql(self.query, pool=pairs)
        return _top_k_per_member(
            result, k, *([asc("position")] if "position" in result.columns else [])
        ).drop("position")


@dataclass(frozen=True)
class Step(Strategy):
    """Wrap a strategy with an optional `offer_type` filter, per-member `limit` and `source` tag."""

    strategy: Strategy
    offer_type: str | None = None
    limit: int | None = None
    source: str | None = None

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        filtered_pool = pool.of_type(self.offer_type) if self.offer_type else pool
        ranked = self.strategy.rank(
            filtered_pool, k if self.limit is None else min(k, self.limit)
        )
        return ranked.withColumn("source", lit(self.source)) if self.source else ranked


@dataclass(frozen=True)
class Chain(Strategy):
    """Apply strategies in sequence, each re-ranking the output of the previous one."""

    steps: tuple[Strategy, ...]

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        for step in self.steps[:-1]:
            pool = step.rank(pool, NO_LIMIT).drop("rank")
        return self.steps[-1].rank(pool, k)


@dataclass(frozen=True)
class Waterfall(Strategy):
    """Concatenate the steps' rankings in order and deduplicate them. `step` records which one supplied an offer."""

    steps: tuple[Strategy, ...]

    def _rank(self, pool: Pool, k: int) -> DataFrame:
        combined = union_all(
            step.rank(pool, k).withColumn("step", lit(n))
            for n, step in enumerate(self.steps, start=1)
        )
        deduplicated = first_per_key(
            pool.by_member(combined), [MEMBER_COL, OFFER_COL], ["step", "rank"]
        )
        return top_n(deduplicated, k, [MEMBER_COL], ["step", "rank"])


STRATEGY_TYPES = {
    "by_columns": ByColumns,
    "by_trips": ByTrips,
    "popular": Popular,
    "by_score": ByScore,
    "fixed": Fixed,
    "random": Random,
    "basket_tier": BasketTier,
    "hardest": HighestThreshold,
    "stretch_spend": StretchSpend,
    "sql": Sql,
    "chain": Chain,
    "waterfall": Waterfall,
}


def _lists_to_tuples(value: object) -> object:
    if isinstance(value, Mapping):
        return as_strategy(value)
    return (
        tuple(map(_lists_to_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def as_strategy(spec: Strategy | Mapping) -> Strategy:
    """Build a strategy from a config mapping containing its `type`, its fields and any `Step` options."""
    if isinstance(spec, Strategy):
        return spec
    fields = {name: _lists_to_tuples(value) for name, value in spec.items()}
    step_options = {
        name: fields.pop(name)
        for name in ("offer_type", "limit", "source")
        if name in fields
    }
    if (strategy_type := fields.pop("type", None)) not in STRATEGY_TYPES:
        raise ValueError(
            f"unknown strategy type {strategy_type!r}; expected one of {sorted(STRATEGY_TYPES)}"
        )
    strategy = STRATEGY_TYPES[strategy_type](**fields)
    return Step(strategy, **step_options) if step_options else strategy
