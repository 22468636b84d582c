"""Select the members to mail within a mail piece budget."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, desc, lit

from tillwise.campaigns.audience import with_mailing_attributes
from tillwise.campaigns.balance import (
    Population,
    assign_stratified_groups_by,
    in_sampled_groups,
    with_balancing_features,
)
from tillwise.campaigns.segments import CELL_SEGMENTS, condition
from tillwise.codes import MEMBER_COL
from tillwise.functions.members import is_trial
from tillwise.functions.numbers import first_match, flag, sum_if
from tillwise.operators.ordering import with_running_total
from tillwise.operators.rows import collect_settings_rows
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


def with_tier(members: DataFrame, own_tier_cells: Sequence[int] = ()) -> DataFrame:
    """Add each member's `tier` and a `reserved` flag for tiers that are selected regardless of budget."""
    reserved_tier = first_match(
        (col("force_flag") == "out", "forced_out"),
        (col("force_flag") == "in", "forced_in"),
        *((col("cell_id") == cell_id, f"cell_{cell_id}") for cell_id in own_tier_cells),
        (condition(CELL_SEGMENTS["new"]) & ~condition(is_trial()), "new"),
        (condition(CELL_SEGMENTS["top"]), "top"),
    )
    decile_tier = concat(lit("decile_"), col("decile").cast("string"))
    return members.withColumns(
        {
            "tier": coalesce(reserved_tier, decile_tier),
            "reserved": reserved_tier.isNotNull(),
        }
    )


def select_within_budget(members: DataFrame, pieces_per_member: float) -> DataFrame:
    """Select all reserved members, plus the top-ranked others that fit in the remaining budget.

    Members who are later held out still count against the budget.
    """
    uses_budget = col("reserved") & (col("tier") != "forced_out")
    member_count, reserved_pieces = members.agg(
        count("*"), sum_if(uses_budget, "pieces")
    ).first()
    remaining_budget = Decimal(str(pieces_per_member)) * member_count - reserved_pieces
    ranked = with_running_total(
        members.where(~col("reserved")),
        ["decile", desc("probability"), MEMBER_COL],
        "pieces",
    )
    return members.where("reserved").unionByName(
        ranked.where(col("running") <= remaining_budget).select(*members.columns)
    )


def build_circulation(
    tables: Tables,
    assignments: DataFrame,
    pieces_per_member: float = 0.9,
    holdout_percent: int = 10,
    own_tier_cells: Sequence[int] = (),
) -> DataFrame:
    """Return one row per member selected from a campaign's assignments, with their tier and `mail_flag`.

    A stratified holdout is sampled from each non-forced tier so that mailing lift can be measured per tier.
    Spend is capped once, across all members. Each cell in `own_tier_cells` becomes a separate reserved tier.
    """
    member_cells = assignments.groupBy(MEMBER_COL).agg(
        F.min("cell_id").alias("cell_id")
    )
    enriched = member_cells.join(tables.members, MEMBER_COL, "left").join(
        tables.cells, "cell_id", "left"
    )
    tiered = with_tier(
        with_mailing_attributes(enriched, tables), own_tier_cells
    ).select(
        MEMBER_COL,
        "cell_id",
        "tier",
        "reserved",
        "pieces",
        "decile",
        "probability",
        "tenure",
    )
    candidates = Population(
        materialize(with_balancing_features(tiered, tables))
    ).members
    selected = materialize(select_within_budget(candidates, pieces_per_member))

    tier_sizes = dict(collect_settings_rows(selected.groupBy("tier").count()))
    tier = col("tier")
    is_holdout = first_match(
        (tier == "forced_out", True),
        (tier == "forced_in", False),
        *(
            (
                tier == name,
                in_sampled_groups(
                    holdout_percent, tables.config.seed, f"holdout {name}"
                ),
            )
            for name in tier_sizes
        ),
    )
    stratified = assign_stratified_groups_by(selected, "tier", tier_sizes)
    return stratified.select(
        MEMBER_COL, "cell_id", "tier", "pieces", flag(~is_holdout).alias("mail_flag")
    )


def apply_circulation(assignments: DataFrame, circulation: DataFrame) -> DataFrame:
    """Filter assignments to the selected members and replace `mail_flag` with the circulation's value."""
    return assignments.drop("mail_flag").join(
        circulation.select(MEMBER_COL, "cell_id", "mail_flag"), [MEMBER_COL, "cell_id"]
    )


def count_pieces_by_tier(circulation: DataFrame) -> DataFrame:
    is_mailed = col("mail_flag") == 1
    return circulation.groupBy("tier").agg(
        count("*").alias("members"),
        sum_if(is_mailed, "pieces").alias("mailed_pieces"),
        sum_if(~is_mailed, "pieces").alias("held_pieces"),
    )
