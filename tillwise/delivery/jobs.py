"""Jobs that export a campaign to the print vendor, partners and measurement tables."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwise.campaigns.assignment import build_filled_slots, drop_placeholders
from tillwise.campaigns.layouts import STANDARD_LAYOUTS, Layouts, parse_layouts
from tillwise.codes import CAMPAIGN_COL, MEMBER_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.delivery import feeds, mail, measurement
from tillwise.delivery.register import CellRegistry, get_study_cells
from tillwise.offers.planning import OfferPlan
from tillwise.ranking.pool import personal_pool
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import Tables

RETURNED_FEED = "returned_mail"


def mail_file(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    slots: int = mail.PRINTED_SLOTS,
    parts: int = 1,
) -> DataFrame:
    """Write the print vendor's mail file for every campaign, or only for `config.campaign`, and return its rows.

    `slots` is the number of offer columns on the vendor's form, and `parts` is the maximum file count per campaign.
    """
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    campaigns = tables.assigned_campaigns
    mail.check_mail_file_overwrite(outputs, campaigns)
    assignments = tables.raw("offer_assignments").where(
        col(CAMPAIGN_COL).isin(campaigns)
    )
    return mail.write_mail_files(
        outputs, mail.mail_records(tables, assignments, slots), campaigns, parts
    )


def verify_returned_file(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Reconcile the print vendor's records in `<extract_dir>/returned_mail` against those sent for the last campaign.

    Malformed lines are saved for manual review.
    """
    tables = Tables(spark, data_dir, config)
    returned_records = mail.parse_returned_records(
        spark.read.text(f"{config.extract_dir}/{RETURNED_FEED}")
    )
    Outputs(spark, config).csv(
        "unparsed_returned_lines",
        returned_records.where(~col("parsed")).select("value"),
    )
    return mail.reconcile_returned_records(
        mail.build_sent_records(tables.of_last(tables.raw("offer_assignments"))),
        returned_records,
    )


def app_offer_feed(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Export app campaigns for the coupon partner, with a lookup from its offer codes back to offer numbers.

    Association codes are prefixed with the export date, which is the day after the as-of date.
    """
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    app_offers = tables.offers.join(
        tables.campaigns.where(col("channel") == "APP"), CAMPAIGN_COL, "left_semi"
    )
    partner_codes = outputs.csv(
        "app_feed/offer_codes", feeds.get_partner_codes(app_offers)
    )
    prefix = f"{config.as_of + timedelta(days=1):%y%m%d}"
    feed = feeds.build_app_feed(
        tables.raw("offer_assignments"),
        partner_codes,
        tables.members,
        tables.accounts,
        prefix,
    )
    return outputs.csv("app_feed/offers", feed)


def email_offer_feed(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Export the last campaign's mailed offers for the members who can also be reached by email."""
    tables = Tables(spark, data_dir, config)
    feed = feeds.build_email_feed(
        tables.of_last(tables.assignments), tables.offers, tables.members, tables.emails
    )
    return Outputs(spark, config).csv("email_feed", feed)


def measurement_assignments(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    versions: Mapping[str, str] | None = None,
    sampled_cells: Sequence[int] = (),
) -> DataFrame:
    """Append the last campaign to the measurement table and add its measurement cells to the registry."""
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    cells_by_campaign = (
        {} if tables.last_campaign is None else {tables.last_campaign: sampled_cells}
    )
    registry = CellRegistry(tables, outputs).add(cells_by_campaign)
    assignments = measurement.assign_measurement_cells(
        tables, tables.of_last(tables.assignments), registry, versions or {}
    )
    return tables.of_last(
        outputs.append_partitions("measurement/assignments", assignments, "cell_id")
    ).drop(CAMPAIGN_COL)


def measurement_cell_register(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    campaigns: Mapping[int, Sequence[int]] | None = None,
) -> DataFrame:
    """Add campaigns to the measurement cell registry and return the full registry. Cell IDs are never reused.

    `campaigns` maps each campaign to its sampled cells. It defaults to all campaigns with assignments, using
    their longitudinal study cells as the sampled cells.
    """
    tables = Tables(spark, data_dir, config)
    registry = CellRegistry(tables, Outputs(spark, config))
    return registry.add(
        get_study_cells(tables) if campaigns is None else campaigns
    ).drop("cell_start", "cell_end")


def counterfactual_assignments(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    layouts: Layouts = STANDARD_LAYOUTS,
) -> DataFrame:
    """Write the offers the last campaign's measured members would get in each primary cell of the planned campaign."""
    tables = Tables(spark, data_dir, config)
    layouts = parse_layouts(layouts)
    plan = OfferPlan(tables)
    measured_members = measurement.select_measured_members(
        tables.of_last(tables.placements), tables.cells
    )
    slots = build_filled_slots(tables, personal_pool(plan), plan.audience, layouts)
    filled_slots = drop_placeholders(slots).join(measured_members, MEMBER_COL)
    counterfactuals = measurement.build_counterfactuals(
        filled_slots, tables.of_planned(tables.cells)
    )
    written_df = Outputs(spark, config).append_partitions(
        "measurement/counterfactuals", counterfactuals, "cell_id"
    )
    return tables.of_planned(written_df).drop(CAMPAIGN_COL)
