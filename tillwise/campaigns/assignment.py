"""Campaign assignment: fill layouts, assign members to cells and select each member's offers."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit, nullif

from tillwise.campaigns.cells import assign_audience_to_cells
from tillwise.campaigns.layouts import Layouts, fill_layouts, layout_candidates
from tillwise.campaigns.segments import Segment
from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, OFFER_COL
from tillwise.offers.pairs import PLACEHOLDER, SparsePool
from tillwise.ranking.pool import get_basket_features
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

ASSIGNMENTS_PATH = "campaign/assignments"
ALL_LAYOUTS_PATH = "campaign/all_layouts"


def build_slot_candidates(
    tables: Tables, pool: SparsePool, audience: DataFrame, layouts: Layouts
) -> DataFrame:
    """Rank the candidates for each slot group. Basket features are only computed if a group accepts basket offers."""
    if any(
        group.offer_type in ("basket", None)
        for groups in layouts.values()
        for group in groups
    ):
        pool = pool.with_member_facts(
            materialize(get_basket_features(tables, audience))
        )
    return layout_candidates(pool, layouts)


def build_filled_slots(
    tables: Tables,
    pool: SparsePool,
    audience: DataFrame,
    layouts: Layouts,
    frontfill_first: bool = True,
) -> DataFrame:
    """Fill every layout from `build_slot_candidates`, with the task count sized to the pool's member count."""
    return fill_layouts(
        build_slot_candidates(tables, pool, audience, layouts),
        layouts,
        frontfill_first,
        tasks=pool.tasks,
    )


def drop_placeholders(filled_slots: DataFrame) -> DataFrame:
    """Replace placeholder offers with null, keeping their slot rows."""
    return filled_slots.withColumn(OFFER_COL, nullif(OFFER_COL, lit(PLACEHOLDER)))


def select_cell_layout_slots(
    filled_slots: DataFrame, placements: DataFrame, cells: DataFrame
) -> DataFrame:
    """Select each member's filled slots for the layout that their cell uses."""
    member_layouts = placements.join(
        cells.select("cell_id", CAMPAIGN_COL, col("construct_id").alias("layout")),
        "cell_id",
    )
    # Force a sort-merge join: filled slots compress so well that Spark would otherwise broadcast millions of rows.
    slots = member_layouts.join(filled_slots.hint("merge"), [MEMBER_COL, "layout"])
    return slots.select(
        MEMBER_COL,
        "slot_nbr",
        CAMPAIGN_COL,
        "cell_id",
        "layout",
        OFFER_COL,
        "is_backfill",
    )


def assign(
    tables: Tables,
    outputs: Outputs,
    pool: SparsePool,
    audience: DataFrame,
    layouts: Layouts,
    segments: Mapping[str, Segment],
) -> DataFrame:
    """Assign the planned campaign, write its assignments and settings, and return the assignments as written.

    Every layout is filled for every member before cells are sampled. Measurement needs the counterfactual
    layouts, and a segment can require a filled lead slot with `array_contains(led_layouts, 'A')`.
    """
    filled_slots = outputs.table(
        ALL_LAYOUTS_PATH,
        drop_placeholders(build_filled_slots(tables, pool, audience, layouts)),
    )
    lead_filled_layouts = (
        filled_slots.where("lead_filled = 1 and slot_nbr = 1")
        .groupBy(MEMBER_COL)
        .agg(collect_list("layout").alias("led_layouts"))
    )
    placements = assign_audience_to_cells(
        tables, audience.join(lead_filled_layouts, MEMBER_COL, "left"), segments
    )
    settings = {
        "campaign": tables.planned_campaign.experiment_id,
        "layouts": layouts,
        "segments": segments,
    }
    outputs.document("campaign/settings", asdict(tables.config) | settings)
    return outputs.csv(
        ASSIGNMENTS_PATH,
        select_cell_layout_slots(filled_slots, placements, tables.cells),
    )
