"""Measurement cell registry: one cell per campaign, experiment arm and band of comparable members."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from tillwise.codes import CAMPAIGN_COL, MEMBER_COL
from tillwise.functions.members import WORST_DECILE, is_new
from tillwise.functions.numbers import first_match, zero_if_null
from tillwise.functions.text import parse_sheet_date
from tillwise.operators.rows import (
    left_join_all,
    create_literal_table,
    collect_settings_rows,
)
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import Tables

REGISTRY_PATH = "measurement/cells"
MEASUREMENT_CELL_COL = "measurement_cell_id"
CELL_KEY = [CAMPAIGN_COL, "arm", "band"]
ARMS = ("mailed", "holdout")


def _list_bands(sampled_cells: Sequence[int]) -> list[str]:
    deciles = (f"decile:{decile}" for decile in range(1, WORST_DECILE + 1))
    return [
        *(f"sample_cell:{cell_id}" for cell_id in sorted(set(sampled_cells))),
        "new",
        *deciles,
    ]


def with_arm_and_band(df: DataFrame, tables: Tables, registry: DataFrame) -> DataFrame:
    """Add `arm` and the first matching `band` (sampled cell, new member, decile). Requires a `mail_flag` column."""
    arm = first_match(
        (col("force_flag") == "out", "forced_out"),
        (col("force_flag") == "in", "forced_in"),
        (col("mail_flag") == 1, "mailed"),
        otherwise="holdout",
    )
    band = first_match(
        (col("_sampled"), col("band")),
        (is_new(tables.as_of), "new"),
        otherwise=concat(lit("decile:"), col("mail_decile").cast("string")),
    )
    registered_bands = registry.where(col("arm") == ARMS[0]).select(
        CAMPAIGN_COL, "band", lit(True).alias("_sampled")
    )
    enriched_df = (
        df.withColumn(
            "band", concat(lit("sample_cell:"), col("cell_id").cast("string"))
        )
        .join(registered_bands, [CAMPAIGN_COL, "band"], "left")
        .join(tables.cells.select("cell_id", "force_flag"), "cell_id", "left")
        .join(tables.members, MEMBER_COL, "left")
    )
    return enriched_df.select(*df.columns, arm.alias("arm"), band.alias("band"))


def get_study_cells(tables: Tables) -> dict[int, list[int]]:
    """Map each campaign with assignments to the IDs of its longitudinal study cells."""
    study_cells = collect_settings_rows(
        tables.cells.dropna(subset="longitudinal_id").select(CAMPAIGN_COL, "cell_id")
    )
    return {
        campaign: [
            cell_id
            for cell_campaign, cell_id in study_cells
            if cell_campaign == campaign
        ]
        for campaign in tables.assigned_campaigns
    }


@dataclass(frozen=True)
class CellRegistry:
    """Assigns IDs descending from -1 across all campaigns and runs, so they never collide with each other or real cell IDs."""

    tables: Tables
    out: Outputs

    def add(self, sampled_cells: Mapping[int, Sequence[int]]) -> DataFrame:
        """Append any unregistered campaigns, oldest first, and return the full registry."""
        outputs, min_id_by_campaign = self.out, {}
        if outputs.has_table(REGISTRY_PATH):
            min_id_by_campaign = dict(
                collect_settings_rows(
                    outputs.read(REGISTRY_PATH)
                    .groupBy(CAMPAIGN_COL)
                    .agg(F.min(MEASUREMENT_CELL_COL))
                )
            )
        bands_by_campaign = {
            int(campaign): _list_bands(cells)
            for campaign, cells in sampled_cells.items()
        }
        new_campaigns = sorted(bands_by_campaign.keys() - min_id_by_campaign.keys())
        cell_keys = [
            (campaign, arm, band)
            for campaign in new_campaigns
            for arm in ARMS
            for band in bands_by_campaign[campaign]
        ]
        next_id = min(min_id_by_campaign.values(), default=0) - 1
        cell_rows = [(next_id - offset, *key) for offset, key in enumerate(cell_keys)]
        cells = create_literal_table(
            outputs.spark,
            cell_rows,
            f"{MEASUREMENT_CELL_COL} bigint, {CAMPAIGN_COL} bigint, arm string, band string",
        )
        return outputs.append_partitions(
            REGISTRY_PATH, self._described(cells), CAMPAIGN_COL
        )

    def _described(self, cells: DataFrame) -> DataFrame:
        """Enrich cells with their placement count and their campaign's in-home date and offer validity period."""
        tables = self.tables
        placements = tables.placements.withColumnRenamed("mailed", "mail_flag").join(
            cells, CAMPAIGN_COL, "left_semi"
        )
        counts = with_arm_and_band(placements, tables, cells).groupBy(*CELL_KEY).count()
        validity = tables.offers.groupBy(CAMPAIGN_COL).agg(
            F.min(parse_sheet_date("cpn_start")).alias("cell_start"),
            F.max(parse_sheet_date("cpn_end")).alias("cell_end"),
        )
        return left_join_all(
            cells.join(counts, CELL_KEY, "left"),
            [tables.campaigns, validity],
            [CAMPAIGN_COL],
        ).select(
            *cells.columns,
            "inhome_date",
            zero_if_null("count").alias("placements"),
            "cell_start",
            "cell_end",
        )
