"""Assignment of an audience to disjoint test and control cells."""

from collections.abc import Mapping
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, avg, col, count, lit, when

from tillwise.campaigns.balance import (
    NUM_GROUPS,
    Population,
    assign_stratified_groups,
    in_sampled_groups,
    with_balancing_features,
)
from tillwise.campaigns.segments import CELL_SEGMENTS, Segment, condition, past_studies
from tillwise.codes import CAMPAIGN_COL, MEMBER_COL
from tillwise.functions.numbers import first_match, flag
from tillwise.operators.rows import collect_settings_rows, union_all
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


def count_required_groups(cell_size: object, eligible_count: int) -> int:
    """Return the number of groups needed to cover `cell_size`: a fraction if below 1, otherwise a member count."""
    size = Fraction(cell_size)
    return min(
        max(ceil(NUM_GROUPS * (size if size < 1 else size / eligible_count)), 0),
        NUM_GROUPS,
    )


def assign_members_to_cells(
    members: DataFrame, cells: list[Row], segments: Mapping[str, Segment], seed: int
) -> DataFrame:
    """Assign each member a `cell_id`, processing cells in order. Unassigned members are dropped.

    Members of a longitudinal study are first reassigned to its cell. Each cell then takes a stratified sample of
    the unassigned members that match its segment, or all of them if it has no size. Each sample depends on the
    previous ones, so cells are processed sequentially. Only a cell's eligible members are sorted and checkpointed
    for its sample, and they are never collected in one place.
    """

    def matches_segment(cell: Row) -> Column:
        return (
            lit(True)
            if cell.segment_id is None
            else condition(segments.get(cell.segment_id, "false"))
        )

    study_cells = [cell for cell in cells if cell.longitudinal_id is not None]
    returning_cases = [
        (
            matches_segment(cell) & condition({"studies": [cell.longitudinal_id]}),
            cell.cell_id,
        )
        for cell in study_cells
    ]
    study_cell_id = first_match(*returning_cases).cast("bigint")
    members = members.select(
        MEMBER_COL,
        "stratum",
        "sampling_value",
        study_cell_id.alias("cell_id"),
        flag(study_cell_id.isNotNull()).alias("is_returning"),
        array(*map(matches_segment, cells)).alias("admitted"),
    )

    assigned_dfs = []
    is_unassigned = col("cell_id").isNull()
    for index, cell in enumerate(cells):
        assigned_dfs.append(members.where(~is_unassigned))
        members = members.where(is_unassigned)
        is_eligible = col("admitted")[index]
        cell_id = lit(cell.cell_id).cast("bigint")
        if cell.cell_size is not None and (
            eligible_count := members.where(is_eligible).count()
        ):
            is_sampled = in_sampled_groups(
                count_required_groups(cell.cell_size, eligible_count),
                seed,
                f"cell {cell.cell_id}",
            )
            stratified = assign_stratified_groups(
                members.where(is_eligible), eligible_count
            ).withColumn("cell_id", when(is_sampled, cell_id))
            members = members.where(~is_eligible).unionByName(
                stratified.select(*members.columns)
            )
        else:
            members = members.withColumn("cell_id", when(is_eligible, cell_id))
    assigned_dfs.append(members.where(~is_unassigned))
    return union_all(
        df.select(MEMBER_COL, "cell_id", "is_returning", "sampling_value")
        for df in assigned_dfs
    )


def get_prior_studies(tables: Tables) -> DataFrame:
    """Return the studies each member took part in, excluding the planned campaign."""
    other_cells = tables.cells.where(
        col(CAMPAIGN_COL) != lit(tables.planned_campaign.experiment_id)
    )
    return past_studies(tables.raw("offer_assignments"), other_cells)


def assign_audience_to_cells(
    tables: Tables, audience: DataFrame, segments: Mapping[str, Segment] = CELL_SEGMENTS
) -> DataFrame:
    """Assign an audience to the planned campaign's cells."""
    cells = collect_settings_rows(
        tables.of_planned(tables.cells).orderBy(
            asc_nulls_last("sorting_order"), "cell_id"
        )
    )
    members = materialize(
        with_balancing_features(audience, tables).join(
            get_prior_studies(tables), MEMBER_COL, "left"
        )
    )
    return assign_members_to_cells(
        Population(members).members, cells, segments, tables.config.seed
    )


def cell_sizes(placements: DataFrame) -> DataFrame:
    return placements.groupBy("cell_id").agg(
        count("*").alias("members"),
        F.sum("is_returning").alias("returning_members"),
        avg("sampling_value").alias("mean_sampling_value"),
    )
