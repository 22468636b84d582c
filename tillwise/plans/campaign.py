"""End-to-end campaign pipeline, from offer sheets to an audited mail file."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.audits import balance, base, content, integrity
from tillwise.campaigns import assignment, circulation, closures, print_order
from tillwise.campaigns.audience import select_audience, read_id_lists
from tillwise.campaigns.layouts import (
    STANDARD_LAYOUTS,
    Layouts,
    parse_layouts,
    get_layout_sizes,
)
from tillwise.campaigns.segments import CELL_SEGMENTS, Segment
from tillwise.codes import PURCHASE_DATE_COL, LEVELS, MEMBER_COL, RECEIPT_COL, WEEK_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.delivery import mail
from tillwise.offers.exposure import (
    compute_planned_campaign_recency,
    find_suppressed_pairs,
)
from tillwise.offers.pairs import SparsePool
from tillwise.offers.planning import OfferOverrides, OfferPlan
from tillwise.plans.resume import Progress
from tillwise.quality.checks import enforce_checks, require_unique
from tillwise.quality.offer_sheets import validate_sheets
from tillwise.ranking.pool import personal_pool
from tillwise.session import run_in_parallel
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables

POOL_PARTS = ("members", "offers", "history")

# The only columns the stages need from the deduplicated receipt lines.
LINE_COLUMNS = (
    MEMBER_COL,
    RECEIPT_COL,
    PURCHASE_DATE_COL,
    WEEK_COL,
    "site_nbr",
    *LEVELS.values(),
    "ah4_desc",
    "ah5_desc",
    "mc_cd",
    "sales_ctgry_cd",
    "discount_type_cd",
    "amount",
    "extended_unit_prc_amt",
    "normal_prc_amt",
    "reduction_amt",
    "sales_qty",
    "qty_in_units",
)


@dataclass(frozen=True)
class CampaignDesign:
    """Configuration supplied by the campaign owner.

    extra_lists: CSV files of additional member IDs to include in the audience.
    overrides: fields of `OfferOverrides`.
    rest_days: suppression window, in days, for offers similar to one the member already received in print.
    closures: options for `ClosureAllocation`, such as `one_per_category`.
    slot_positions, sort_slots_by: print order settings; see `print_order.apply_print_order`.
    budget: options for `circulation.build_circulation`.
    """

    layouts: Layouts
    cell_segments: Mapping[str, Segment]
    extra_lists: Sequence[str] = ()
    overrides: Mapping[str, Sequence[str]] = field(default_factory=dict)
    rest_days: int | None = None
    closures: Mapping[str, bool] = field(default_factory=dict)
    slot_positions: Mapping[int, int] = field(default_factory=dict)
    sort_slots_by: Sequence[str] = ()
    budget: Mapping = field(default_factory=dict)


@dataclass(frozen=True)
class CampaignRun:
    """Stages of the planned campaign. They exchange data only through persisted outputs, so any can be resumed."""

    tables: Tables
    out: Outputs
    design: CampaignDesign

    def store(self, name: str, df: DataFrame) -> DataFrame:
        return self.out.table(f"campaign/{name}", df)

    def stored(self, name: str) -> DataFrame:
        return self.out.read(f"campaign/{name}")

    def input_checks(self) -> None:
        tables = self.tables
        findings = validate_sheets(
            tables.of_planned(tables.raw("campaign_offers")), tables.items
        )
        enforce_checks(self.store("input_findings", findings), tables.config)

    def audience(self) -> None:
        audience = select_audience(
            self.tables, read_id_lists(self.tables.spark, self.design.extra_lists)
        )
        require_unique(self.store("audience", audience), [MEMBER_COL])

    def offers(self) -> None:
        tables, design = self.tables, self.design
        tables.pin("receipts", "members")
        if not tables.is_stored("lines"):
            tables.use_stored("lines", materialize(tables.lines.select(*LINE_COLUMNS)))
        plan = OfferPlan(
            tables,
            audience=self.stored("audience"),
            overrides=OfferOverrides(**design.overrides),
        )
        pool, _ = run_in_parallel(
            tables.spark, partial(personal_pool, plan), partial(tables.pin, "shopping")
        )
        outputs = {"offers": plan.offers} | {
            f"pool/{part}": getattr(pool, part) for part in POOL_PARTS
        }
        if design.rest_days is not None:
            outputs["pool/resting"] = find_suppressed_pairs(
                pool.offers, compute_planned_campaign_recency(tables), design.rest_days
            )
        run_in_parallel(
            tables.spark,
            *(partial(self.store, name, df) for name, df in outputs.items()),
        )

    def stored_pool(self) -> SparsePool:
        pool = SparsePool.of(*(self.stored(f"pool/{part}") for part in POOL_PARTS))
        return (
            pool
            if self.design.rest_days is None
            else pool.withholding(self.stored("pool/resting"))
        )

    def closure_eligibility(self) -> None:
        tables = self.tables
        offers = closures.collect_closure_offers(self.stored("offers"))
        eligible_df = closures.eligibility(
            self.stored("audience"),
            offers,
            tables.lines,
            tables.current_items,
            tables.as_of,
        )
        self.store("closure_eligibility", eligible_df)

    def assignment(self) -> None:
        audience = self.stored("audience")
        layouts = self.design.layouts
        segments = self.design.cell_segments
        slots = assignment.assign(
            self.tables, self.out, self.stored_pool(), audience, layouts, segments
        )
        join_keys = [MEMBER_COL, "layout", "slot_nbr"]
        slot_groups = self.out.read(assignment.ALL_LAYOUTS_PATH).select(
            *join_keys, "slot_group"
        )
        self.store("assigned", slots.join(slot_groups, join_keys))

    def circulation(self) -> None:
        slots = self.stored("assigned")
        circulation_df = self.store(
            "circulation",
            circulation.build_circulation(self.tables, slots, **self.design.budget),
        )
        self.store("circulated", circulation.apply_circulation(slots, circulation_df))

    def closures(self) -> None:
        inputs = map(self.stored, ("circulated", "offers", "closure_eligibility"))
        allocation = closures.ClosureAllocation(*inputs, **self.design.closures)
        order_args = self.design.slot_positions, self.design.sort_slots_by
        self.store(
            "final_assignments",
            print_order.apply_print_order(
                allocation.run(), self.stored("offers"), *order_args
            ),
        )
        self.out.document("campaign/closure_quotas", allocation.report())

    def mail_file(self) -> None:
        design, tables = self.design, self.tables
        num_slots = max(
            mail.PRINTED_SLOTS,
            *get_layout_sizes(design.layouts).values(),
            *design.slot_positions.values(),
        )
        records = self.store(
            "mail_records",
            mail.mail_records(tables, self.stored("final_assignments"), num_slots),
        )
        mail.write_mail_files(
            self.out, records, [tables.planned_campaign.experiment_id]
        )

    def audit(self) -> None:
        tables, slots, offers = (
            self.tables,
            self.stored("final_assignments"),
            self.stored("offers"),
        )
        slots = integrity.with_layout_constraints(slots, self.design.layouts)

        def compare_cells() -> DataFrame:
            behaviour = base.compute_capped_behaviour(
                tables, trips=[52], store_spend=[4, 12, 52]
            )
            placements = base.with_behaviour(
                balance.count_placement_slots(slots), behaviour
            )
            comparison = self.store(
                "audit/cell_comparison",
                balance.cell_comparison(placements, tables.cells),
            )
            return self.store(
                "audit/cell_checks", balance.check_cell_balance(comparison)
            )

        *findings, _ = run_in_parallel(
            tables.spark,
            compare_cells,
            lambda: self.store(
                "audit/integrity",
                integrity.find_integrity_violations(slots, offers, tables.cells),
            ),
            lambda: self.store(
                "audit/impressions", content.count_offer_impressions(slots, offers)
            ),
        )
        for report in findings:
            enforce_checks(report, tables.config)


def campaign_end_to_end(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    layouts: Layouts = STANDARD_LAYOUTS,
    cell_segments: Mapping[str, Segment] = CELL_SEGMENTS,
    **options,
) -> DataFrame:
    """Run or resume the planned campaign and return its mail records, with enough slot columns for its layouts.

    `options` accepts the remaining `CampaignDesign` fields and options for `circulation.build_circulation`.
    """
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    design_kwargs = {
        f.name: options.pop(f.name) for f in fields(CampaignDesign) if f.name in options
    }
    design_kwargs["budget"] = design_kwargs.get("budget", {}) | options
    design = CampaignDesign(parse_layouts(layouts), cell_segments, **design_kwargs)
    run, progress = CampaignRun(tables, out, design), Progress(
        out, "campaign", data_dir=data_dir, **vars(design)
    )
    if not progress.is_done("closures"):
        mail.check_mail_file_overwrite(out, [tables.planned_campaign.experiment_id])
    steps = (
        [run.input_checks, run.audience],
        [run.offers],
        [run.closure_eligibility, run.assignment],
        [run.circulation],
        [run.closures],
        [run.mail_file, run.audit],
    )
    progress.in_order(*({stage.__name__: stage for stage in step} for step in steps))
    return run.stored("mail_records")
