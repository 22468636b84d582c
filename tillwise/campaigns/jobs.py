"""Jobs for the individual steps of a campaign. `plans.campaign` runs them all in order."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last, lit, size

from tillwise.campaigns import (
    assignment,
    balance,
    cells,
    circulation,
    closures,
    print_order,
    segments,
    sizing,
)
from tillwise.campaigns.audience import (
    select_audience,
    build_mailing_list,
    read_id_lists,
)
from tillwise.campaigns.layouts import STANDARD_LAYOUTS, Layouts, parse_layouts
from tillwise.campaigns.member_data import (
    MEMBER_ATTRIBUTE_COLUMNS,
    STANDARD_SOURCES,
    MemberSource,
    join_member_sources,
)
from tillwise.campaigns.segments import CELL_SEGMENTS, Segment
from tillwise.campaigns.spend_tiers import spend_tier_offers
from tillwise.codes import CAMPAIGN_COL, MEMBER_COL, OFFER_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.features.transactions import compute_activity
from tillwise.functions.numbers import flag, zero_if_null
from tillwise.functions.text import parse_sheet_amount
from tillwise.loading.conform import purchases
from tillwise.offers.catalogue import compute_article_coverage
from tillwise.offers.planning import OfferPlan
from tillwise.operators.sampling import random_arm, sample_exactly
from tillwise.quality.checks import require_unique
from tillwise.ranking.pool import personal_pool
from tillwise.session import run_in_parallel
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

TARGET_SEGMENT: Segment = {
    "any": [
        "past_study = 1",
        {
            "all": [
                "tenured = 1",
                {"not": "expired = 1"},
                {"any": ["fuel_buyer = 1", "roi_positive = 1"]},
            ]
        },
    ]
}

PRINT_POSITIONS = {1: 3, 2: 1, 3: 2}


def build_audience(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    extra_lists: Sequence[str] = (),
) -> DataFrame:
    """Write the campaign's mailing list. `extra_lists` are CSV files of additional member IDs to include."""
    out = Outputs(spark, config)
    out.protect("mailing_list")
    extra_ids = read_id_lists(spark, extra_lists)
    members = materialize(
        build_mailing_list(select_audience(Tables(spark, data_dir, config), extra_ids))
    )
    return out.csv("mailing_list", require_unique(members, [MEMBER_COL]))


def campaign_member_data(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    own_columns: Sequence[str] = MEMBER_ATTRIBUTE_COLUMNS,
    sources: Sequence[MemberSource | Mapping] = STANDARD_SOURCES,
) -> DataFrame:
    """Write one row per audience member, with the attributes in `own_columns` and columns joined from `sources`.

    The default sources add current membership status, recent trips and spend, and the home site's first fuel week.
    """
    tables = Tables(spark, data_dir, config)
    members = join_member_sources(
        select_audience(tables).select(MEMBER_COL, *own_columns), tables, sources
    )
    return Outputs(spark, config).table("campaign/member_data", members)


def evaluate_segments(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    **own_segments: Segment,
) -> DataFrame:
    """Flag audience members by lifecycle stage, location, behaviour, expected ROI and study history.

    Each extra keyword argument defines a segment from those flags or any member column; `target` is the default.
    """
    tables = Tables(spark, data_dir, config)
    activity = compute_activity(tables.receipts, tables.lines)
    members = tables.today(select_audience(tables)).roll(
        activity, trips=[52], store_spend=[52], fuel_trips=[52]
    )
    enriched = members.join(
        segments.past_studies(tables.raw("offer_assignments"), tables.cells),
        MEMBER_COL,
        "left",
    )
    definitions = segments.standard_flags() | (
        own_segments or {"target": TARGET_SEGMENT}
    )
    return segments.with_segments(enriched, definitions).select(
        MEMBER_COL, *definitions
    )


def layout_candidates(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    layouts: Layouts = STANDARD_LAYOUTS,
) -> DataFrame:
    """List each member's frontfill and backfill candidates for every slot group of every layout."""
    plan = OfferPlan(Tables(spark, data_dir, config))
    return assignment.build_slot_candidates(
        plan.tables, personal_pool(plan), plan.audience, parse_layouts(layouts)
    )


def fill_layout_by_group(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    layouts: Layouts = STANDARD_LAYOUTS,
) -> DataFrame:
    """Fill layouts group by group, so an earlier group's backfill takes priority over a later group's frontfill."""
    plan = OfferPlan(Tables(spark, data_dir, config))
    layouts = parse_layouts(layouts)
    filled = assignment.build_filled_slots(
        plan.tables, personal_pool(plan), plan.audience, layouts, frontfill_first=False
    )
    return filled.drop("lead_filled")


def fill_layout_frontfill_first(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    layouts: Layouts = STANDARD_LAYOUTS,
) -> DataFrame:
    """Fill layouts with frontfill offers across all groups before using any backfill."""
    plan = OfferPlan(Tables(spark, data_dir, config))
    return assignment.build_filled_slots(
        plan.tables, personal_pool(plan), plan.audience, parse_layouts(layouts)
    )


def assign_campaign(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    layouts: Layouts = STANDARD_LAYOUTS,
    cell_segments: Mapping[str, Segment] = CELL_SEGMENTS,
) -> DataFrame:
    """Fill every layout for every member, assign the planned campaign's cells and publish the offer assignments."""
    plan = OfferPlan(Tables(spark, data_dir, config))
    out = Outputs(spark, config)
    out.protect(assignment.ASSIGNMENTS_PATH)
    return assignment.assign(
        plan.tables,
        out,
        personal_pool(plan),
        plan.audience,
        parse_layouts(layouts),
        cell_segments,
    )


def reorder_slots(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    positions: Mapping[int, int] = PRINT_POSITIONS,
    cell_messages: Mapping[int, str] | None = None,
) -> DataFrame:
    """Reorder each placement's slots for print, by a fixed permutation and by coupon value, and append a message."""
    tables = Tables(spark, data_dir, config)
    discounts = tables.offers.select(
        CAMPAIGN_COL,
        OFFER_COL,
        parse_sheet_amount("cpn_dollar_off").alias("dollar_off"),
    )
    slots = (
        tables.assignments.join(discounts, [CAMPAIGN_COL, OFFER_COL], "left")
        .join(tables.cells.select("cell_id", "ctrl_flag"), "cell_id", "left")
        .join(tables.members.select(MEMBER_COL, "auto_rnwl_ind"), MEMBER_COL, "left")
        .withColumn("mapped_slot", print_order.permuted_slot_number(positions))
        .withColumn(
            "sorted_slot",
            print_order.sorted_slot_number(
                [desc_nulls_last("dollar_off"), asc("mapped_slot")]
            ),
        )
    )
    return print_order.append_message(
        slots, print_order.closing_message(cell_messages or {})
    )


def balanced_sample(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    balanced_percent: int = 15,
    exact_percent: int = 10,
) -> DataFrame:
    """Split the audience into 100 stratified groups, and flag a balanced sample and an exact-size random sample."""
    tables = Tables(spark, data_dir, config)
    members = materialize(
        balance.with_balancing_features(
            select_audience(tables).select(MEMBER_COL, "tenure", "decile"), tables
        )
    )
    population = balance.Population(members)
    sample_size = population.size * exact_percent // 100
    sampled = sample_exactly(
        members.select(MEMBER_COL), sample_size, [MEMBER_COL], config.seed
    ).withColumn("in_exact", lit(1))
    return (
        balance.assign_stratified_groups(population.members, population.size)
        .join(sampled, MEMBER_COL, "left")
        .select(
            MEMBER_COL,
            "stratum",
            "sampling_value",
            "sample_position",
            "group_nbr",
            flag(
                balance.in_sampled_groups(balanced_percent, config.seed, "sample")
            ).alias("in_balanced"),
            zero_if_null("in_exact").alias("in_exact"),
        )
    )


def assign_cells(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    cell_segments: Mapping[str, Segment] = CELL_SEGMENTS,
) -> DataFrame:
    """Assign the audience to the planned campaign's cells, and report cell sizes and members in multiple studies."""
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    cell_members = out.table(
        "cells/members",
        cells.assign_audience_to_cells(tables, select_audience(tables), cell_segments),
    )
    multi_study_members = cells.get_prior_studies(tables).where(size("studies") > 1)
    run_in_parallel(
        spark,
        partial(out.csv, "cells/sizes", cells.cell_sizes(cell_members)),
        partial(out.table, "cells/members_in_several_studies", multi_study_members),
    )
    return cell_members.drop("sampling_value")


def select_circulation(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, **options
) -> DataFrame:
    """Select the latest campaign's mail recipients within its budget. `options` are passed to `build_circulation`."""
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    slots = tables.of_last(tables.assignments)
    selected = require_unique(
        materialize(circulation.build_circulation(tables, slots, **options)),
        [MEMBER_COL],
    )
    run_in_parallel(
        spark,
        partial(
            out.table,
            "circulation/assignments",
            circulation.apply_circulation(slots, selected),
        ),
        partial(
            out.csv,
            "circulation/pieces_by_tier",
            circulation.count_pieces_by_tier(selected),
        ),
    )
    return selected


def _compute_closure_eligibility(tables: Tables) -> DataFrame:
    offers = closures.collect_closure_offers(tables.of_last(tables.offers))
    return closures.eligibility(
        select_audience(tables),
        offers,
        tables.lines,
        tables.current_items,
        tables.as_of,
    )


def closure_eligibility(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write member eligibility for the latest campaign's closure offers (no recent purchases in their categories)."""
    return Outputs(spark, config).table(
        "closures/eligibility",
        _compute_closure_eligibility(Tables(spark, data_dir, config)),
    )


def assign_closures(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, **options: bool
) -> DataFrame:
    """Allocate closure offers to the latest campaign's mailed slots, and report the result against each quota.

    The job is idempotent: the first run backs up the assignments and every run starts from that backup, so closures
    are never applied twice. `config.force` takes a fresh backup. `options` are passed to `ClosureAllocation`.
    """
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    output_dir = f"closures/{tables.last_campaign}"
    if config.force or not out.has_table(f"{output_dir}/backup"):
        out.table(f"{output_dir}/backup", tables.of_last(tables.assignments))
    allocation = closures.ClosureAllocation(
        out.read(f"{output_dir}/backup"),
        tables.of_last(tables.offers),
        _compute_closure_eligibility(tables),
        **options,
    )
    assignments = out.table(f"{output_dir}/assignments", allocation.run())
    out.document(f"{output_dir}/quotas", allocation.report())
    return assignments.select(
        "cell_id",
        MEMBER_COL,
        "slot_nbr",
        OFFER_COL,
        "original_cpn_nbr",
        "closure_method",
    )


def campaign_sizing(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    start: date | str | None = None,
    end: date | str | None = None,
    days_back: int = 364,
    rates: Mapping[str, float] = sizing.REDEMPTION_RATES,
) -> DataFrame:
    """Forecast the latest campaign's redemptions and coupon budget from its members' prior-year purchases.

    Writes forecasts per offer, cell and home site. A member's offer in multiple cells counts under the lowest cell ID.
    """
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    offers = materialize(tables.of_last(tables.offers))
    mailed = tables.of_last(tables.raw("offer_assignments")).where(
        col("mail_flag") == 1
    )
    member_offers = mailed.groupBy(MEMBER_COL, OFFER_COL).agg(
        F.min("cell_id").alias("cell_id")
    )
    past_purchases = purchases(tables.lines).where(
        sizing.in_replay_window(offers, start, end, days_back, config.as_of)
    )
    backtest = materialize(
        sizing.backtest_offers(
            member_offers,
            offers,
            compute_article_coverage(offers, tables.current_items),
            past_purchases,
        )
    )
    with_home_site = backtest.join(
        tables.members.select(MEMBER_COL, "club_of_frequency"), MEMBER_COL, "left"
    )
    forecast, *_ = run_in_parallel(
        spark,
        partial(
            out.table,
            "sizing/offers",
            sizing.forecast_by_offer(backtest, offers, rates),
        ),
        partial(
            out.table, "sizing/cells", sizing.forecast_by(backtest, "cell_id", rates)
        ),
        partial(
            out.table,
            "sizing/sites",
            sizing.forecast_by(with_home_site, "club_of_frequency", rates),
        ),
    )
    return forecast


def spend_tier_email_test(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    weeks: int = 4,
    test_share: float = 0.8,
) -> DataFrame:
    """Assign email basket offers by average spend per `weeks`-week period, and split members into test and control."""
    tables = Tables(spark, data_dir, config)
    offers = spend_tier_offers(
        tables.today(select_audience(tables)), tables.lines, weeks
    )
    arm = random_arm(
        {"Test": test_share, "Control": 1 - test_share}, [MEMBER_COL], config.seed
    )
    return Outputs(spark, config).csv(
        "spend_tier_email_test", offers.withColumn("arm", arm)
    )
