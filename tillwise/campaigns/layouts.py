"""Define layouts as slot groups, rank their candidate offers and fill them for every member."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
)

from tillwise.codes import MEMBER_COL, OFFER_COL
from tillwise.functions.numbers import flag
from tillwise.offers.pairs import Pool
from tillwise.operators.fanout import repartition_for_fanout
from tillwise.operators.rows import union_all
from tillwise.ranking.strategies import ByTrips, Popular, Step, Strategy, as_strategy

FRONTFILL, BACKFILL = 0, 1


@dataclass(frozen=True)
class SlotGroup:
    """A group of `size` slots, filled from the `frontfill` strategy first and then from the `backfill` strategy.

    Offers are deduplicated within a layout. A `universal` group is exempt: it neither skips nor blocks any offer.
    """

    size: int
    offer_type: str | None = None
    frontfill: Strategy = ByTrips()
    backfill: Strategy | None = Popular()
    universal: bool = False


type Layouts = Mapping[str, Sequence[SlotGroup]]

STANDARD_LAYOUTS: Layouts = {
    "A": (
        SlotGroup(2, "category"),
        SlotGroup(3, "article", ByTrips(least_trips=3)),
        SlotGroup(7, "article"),
    ),
    "B": (SlotGroup(4, "article"), SlotGroup(2, "article", universal=True)),
}


def parse_layouts(spec: Mapping[str, Sequence[SlotGroup | Mapping]]) -> Layouts:
    """Parse layouts from configuration, where each group is a `SlotGroup` or a mapping of its fields."""

    def parse_group(fields: SlotGroup | Mapping) -> SlotGroup:
        if isinstance(fields, SlotGroup):
            return fields
        strategies = {
            name: as_strategy(fields[name])
            for name in ("frontfill", "backfill")
            if fields.get(name)
        }
        return SlotGroup(**{**fields, **strategies})

    return {name: tuple(map(parse_group, groups)) for name, groups in spec.items()}


def get_layout_sizes(layouts: Layouts) -> dict[str, int]:
    return {
        name: sum(group.size for group in groups) for name, groups in layouts.items()
    }


@dataclass(frozen=True)
class _CandidateListSpec:
    """Describes a slot group's frontfill or backfill candidate list."""

    layout: str
    number: int
    is_backfill: int
    group: SlotGroup
    source: Step
    depth: int

    def labels(self) -> list[Column]:
        return [
            lit(self.layout).alias("layout"),
            lit(self.number).alias("slot_group"),
            lit(self.is_backfill).alias("is_backfill"),
        ]


def _build_list_specs(layouts: Layouts) -> list[_CandidateListSpec]:
    """Build the candidate list specs in slot order.

    List depth is the layout size, doubled for backfill, so candidates remain after excluding other groups' offers.
    """
    specs = []
    for name, slot_count in get_layout_sizes(layouts).items():
        for number, group in enumerate(layouts[name], start=1):
            for is_backfill, strategy, depth in (
                (FRONTFILL, group.frontfill, slot_count),
                (BACKFILL, group.backfill, 2 * slot_count),
            ):
                if strategy:
                    specs.append(
                        _CandidateListSpec(
                            name,
                            number,
                            is_backfill,
                            group,
                            Step(strategy, group.offer_type),
                            depth,
                        )
                    )
    return specs


def layout_candidates(pool: Pool, layouts: Layouts) -> DataFrame:
    """Rank candidate offers per member, layout and slot group. A strategy shared between groups runs only once."""
    specs_by_source: dict[Step, list[_CandidateListSpec]] = {}
    for spec in _build_list_specs(layouts):
        specs_by_source.setdefault(spec.source, []).append(spec)

    def rank_candidates(source: Step, specs: list[_CandidateListSpec]) -> DataFrame:
        ranked = source.rank(pool, max(spec.depth for spec in specs))
        spec_cols = inline(
            array(
                *(
                    struct(*spec.labels(), lit(spec.depth).alias("depth"))
                    for spec in specs
                )
            )
        )
        return (
            ranked.select(MEMBER_COL, spec_cols, "rank", OFFER_COL)
            .where(col("rank") <= col("depth"))
            .drop("depth")
        )

    return union_all(
        rank_candidates(source, specs) for source, specs in specs_by_source.items()
    )


def _aggregate_ranked_lists(
    candidates: DataFrame, specs: Sequence[_CandidateListSpec], tasks: int | None
) -> DataFrame:
    """Aggregate to one row per member, with a `lists` column holding each spec's offers in rank order."""
    list_keys = ("layout", "slot_group", "is_backfill")
    ranked_offers = sort_array(collect_list(struct("rank", OFFER_COL)))[OFFER_COL]
    per_list = (
        repartition_for_fanout(candidates, MEMBER_COL, tasks=tasks)
        .groupBy(MEMBER_COL, *list_keys)
        .agg(ranked_offers.alias("offers"))
    )
    offers_by_list = map_from_entries(
        collect_list(struct(struct(*list_keys), "offers"))
    )
    lists = (
        coalesce(try_element_at("by_feed", struct(*spec.labels())), array())
        for spec in specs
    )
    return (
        per_list.groupBy(MEMBER_COL)
        .agg(offers_by_list.alias("by_feed"))
        .select(MEMBER_COL, array(*lists).alias("lists"))
    )


def fill_layouts(
    candidates: DataFrame,
    layouts: Layouts,
    frontfill_first: bool = True,
    lead_slots: int = 2,
    tasks: int | None = None,
) -> DataFrame:
    """Fill every layout for every member, numbering the slots consecutively from 1.

    With `frontfill_first`, all groups are frontfilled before any is backfilled; otherwise each group is
    completed before the next starts. `lead_filled` flags whether the first `lead_slots` slots are all frontfill.
    `tasks` is the pool's task count, since the pool's stored size is a poor estimate of its list lengths.

    Filling is greedy but independent per member, so each member's short candidate lists are aggregated
    into arrays once, and each fill step is an array expression rather than another join.
    """
    specs = _build_list_specs(layouts)
    members = _aggregate_ranked_lists(candidates, specs, tasks)
    offer_lists = {spec: col("lists")[index] for index, spec in enumerate(specs)}
    assigned_cols = {spec: f"taken_{index}" for index, spec in enumerate(specs)}

    fill_order = (
        sorted(specs, key=lambda spec: spec.is_backfill) if frontfill_first else specs
    )
    for step, spec in enumerate(fill_order):
        prior_specs = [
            other for other in fill_order[:step] if other.layout == spec.layout
        ]
        exclusions = [
            assigned_cols[other]
            for other in prior_specs
            if not (other.group.universal or spec.group.universal)
        ]
        available = (
            array_except(offer_lists[spec], concat(*exclusions))
            if exclusions
            else offer_lists[spec]
        )
        filled_count = sum(
            (
                F.size(assigned_cols[other])
                for other in prior_specs
                if other.number == spec.number
            ),
            lit(0),
        )
        members = members.withColumn(
            assigned_cols[spec], F.slice(available, 1, spec.group.size - filled_count)
        )

    def build_slots(spec: _CandidateListSpec) -> Column:
        return transform(
            assigned_cols[spec],
            lambda offer: struct(*spec.labels(), offer.alias(OFFER_COL)),
        )

    layout_slots = array(
        *(
            concat(*(build_slots(spec) for spec in specs if spec.layout == name))
            for name in layouts
        )
    )
    lead_filled = flag(
        F.slice("slots.is_backfill", 1, lead_slots) == lit([FRONTFILL] * lead_slots)
    )
    return (
        members.select(MEMBER_COL, explode(layout_slots).alias("slots"))
        .select(
            MEMBER_COL,
            lead_filled.alias("lead_filled"),
            posexplode("slots").alias("index", "slot"),
        )
        .select(
            MEMBER_COL,
            "slot.layout",
            (col("index") + 1).alias("slot_nbr"),
            "slot.slot_group",
            f"slot.{OFFER_COL}",
            "slot.is_backfill",
            "lead_filled",
        )
    )
