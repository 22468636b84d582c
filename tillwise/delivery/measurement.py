"""Tables for measuring a campaign's effect."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence

from tillwise.codes import CAMPAIGN_COL, PURCHASE_DATE_COL, MEMBER_COL, OFFER_COL
from tillwise.delivery.register import MEASUREMENT_CELL_COL, CELL_KEY, with_arm_and_band
from tillwise.functions.numbers import first_match
from tillwise.sources.tables import Tables


def compute_campaign_outcomes(
    shopping: DataFrame, campaigns: DataFrame, metric_column: str, window_days: int
) -> DataFrame:
    """Compute each shopper's `outcome` per campaign: a metric summed over `window_days` starting on the in-home date.

    Each campaign is exploded to one row per day, which turns a range join into an equi-join.
    """
    offsets = campaigns.withColumn(
        "_offset", explode(sequence(lit(0), lit(window_days - 1)))
    )
    campaign_dates = offsets.select(
        CAMPAIGN_COL, date_add("inhome_date", col("_offset")).alias(PURCHASE_DATE_COL)
    )
    return (
        shopping.join(campaign_dates, PURCHASE_DATE_COL)
        .groupBy(CAMPAIGN_COL, MEMBER_COL)
        .agg(F.sum(metric_column).alias("outcome"))
    )


def assign_measurement_cells(
    tables: Tables,
    assignments: DataFrame,
    registry: DataFrame,
    versions: Mapping[str, str],
) -> DataFrame:
    """Add each assigned slot's `arm` and the registered measurement cell used to compare mailed and holdout members.

    `versions` maps print versions back to their offer numbers.
    """
    resolved_offer = first_match(
        *(
            (col(OFFER_COL) == version, offer_number)
            for version, offer_number in versions.items()
        ),
        otherwise=col(OFFER_COL)
    )
    joined_df = with_arm_and_band(assignments, tables, registry).join(
        registry, CELL_KEY, "left"
    )
    return joined_df.select(
        CAMPAIGN_COL,
        "cell_id",
        MEMBER_COL,
        "slot_nbr",
        resolved_offer.alias(OFFER_COL),
        "arm",
        MEASUREMENT_CELL_COL,
    )


def select_measured_members(placements: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the distinct members who were mailed or whose cell was forced in or out."""
    flagged_placements = placements.join(
        cells.select("cell_id", "force_flag"), "cell_id", "left"
    )
    return (
        flagged_placements.where(
            (col("mailed") == 1) | col("force_flag").isin("in", "out")
        )
        .select(MEMBER_COL)
        .distinct()
    )


def build_counterfactuals(filled_slots: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the slots each member would have received in every primary cell, regardless of their actual cell."""
    primary_cells = cells.where(col("is_primary") == 1).select(
        CAMPAIGN_COL, "cell_id", col("construct_id").alias("layout")
    )
    return filled_slots.join(primary_cells, "layout").select(
        CAMPAIGN_COL, MEMBER_COL, "cell_id", "slot_nbr", OFFER_COL
    )
