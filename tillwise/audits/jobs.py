"""Audit jobs for `config.campaign`, defaulting to the latest campaign with assignments."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, desc, lit, when

from tillwise.audits import balance, base, content, integrity, printed
from tillwise.campaigns.audience import select_audience, with_mailing_attributes
from tillwise.campaigns.segments import Segment
from tillwise.codes import MEMBER_COL, OFFER_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.features import families
from tillwise.features.transactions import compute_activity
from tillwise.functions.members import trip_decile, fee_tier, is_new, tenure_days
from tillwise.functions.numbers import first_match
from tillwise.loading.conform import with_account_flag
from tillwise.offers.catalogue import compute_article_coverage
from tillwise.offers.planning import OfferPlan
from tillwise.operators.panel import Panel
from tillwise.operators.statistics import summarize
from tillwise.quality.checks import QualityError, enforce_checks
from tillwise.recommender.scoring import Recommender, apply_business_rules
from tillwise.session import run_in_parallel
from tillwise.sources.delimited import SPLITTABLE_CSV
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables


def _get_current_panel(tables: Tables, members: DataFrame) -> Panel:
    """Return the panel for the as-of week, filtered to the ids in `members`."""
    return tables.today(
        materialize(tables.panel.bare().ids.join(members, MEMBER_COL, "left_semi"))
    )


def _materialize_affinity_ranks(tables: Tables, slots: DataFrame) -> DataFrame:
    plan = OfferPlan(tables, campaign=tables.campaign(tables.last_campaign))
    return materialize(base.rank_offers_by_affinity(plan.affinity, slots))


def _require_same_count(slots: DataFrame, enriched: DataFrame) -> None:
    slot_count, enriched_count = run_in_parallel(
        slots.sparkSession, slots.count, enriched.count
    )
    if slot_count != enriched_count:
        raise QualityError(
            f"enrichment turned {slot_count} assigned slots into {enriched_count}"
        )


def audit_campaign(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    extra_keys: Sequence[str] = (),
    aggregates: Mapping[str, str] | None = None,
    with_affinity: bool = False,
) -> DataFrame:
    """Write the audit base table, a per-member rollup, counts by cell, type and slot, and one example per cell.

    `extra_keys` and the named SQL `aggregates` extend the counts report. `with_affinity` adds the member's trips and
    affinity rank for each slot's offer, as in `audit_offer_affinity`.
    """
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    offers = tables.of_last(tables.offers)
    slots, coverage, category_scores, behaviour = run_in_parallel(
        spark,
        lambda: materialize(tables.of_last(tables.assignments)),
        lambda: materialize(compute_article_coverage(offers, tables.current_items)),
        lambda: Recommender(tables, trips_only=True).scores,
        lambda: base.compute_capped_behaviour(tables, trips=[52], store_spend=[52]),
    )
    enriched = base.build_audit_base(
        slots, offers, base.offer_scores(category_scores, coverage, slots), behaviour
    )
    if with_affinity:
        enriched = enriched.join(
            _materialize_affinity_ranks(tables, slots), [MEMBER_COL, OFFER_COL], "left"
        )
    audit_base = outputs.table("audit/base", enriched)
    counts = base.build_grouped_report(
        audit_base, [*base.COUNT_KEYS, *extra_keys], aggregates or {}
    )
    run_in_parallel(
        spark,
        partial(_require_same_count, slots, audit_base),
        partial(outputs.table, "audit/members", base.aggregate_by_member(audit_base)),
        partial(outputs.csv, "audit/counts", counts),
        partial(
            outputs.csv, "audit/examples", audit_base.where(col("is_example") == 1)
        ),
    )
    return audit_base


def audit_offer_affinity(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Rank offers by each assigned member's purchase history, and report which were and were not assigned.

    Also writes the campaign's slots with their trips and rank, and checks that the row count is unchanged.
    """
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    slots = materialize(tables.of_last(tables.assignments))
    ranks = _materialize_affinity_ranks(tables, slots)
    _require_same_count(
        slots,
        outputs.table(
            "audit/slot_affinity", slots.join(ranks, [MEMBER_COL, OFFER_COL], "left")
        ),
    )
    return base.join_ranks_with_assignments(ranks, slots)


def audit_cell_comparison(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compare cells on size and past behaviour, and write the pass/fail result of each check."""
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    behaviour = base.compute_capped_behaviour(
        tables, trips=[52], store_spend=[4, 12, 52]
    )
    placements = base.with_behaviour(
        balance.count_placement_slots(tables.of_last(tables.assignments)), behaviour
    )
    report = outputs.table(
        "audit/cell_comparison", balance.cell_comparison(placements, tables.cells)
    )
    enforce_checks(
        outputs.csv("audit/cell_checks", balance.check_cell_balance(report)), config
    )
    return report.select(
        "cell_id",
        "placements",
        "holdouts",
        "impressions",
        *balance.COMPARISON_METRICS,
        "stdev_spend_52w",
        "size_ok",
        "balanced",
    )


def audit_decile_report(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Profile mailed and holdout members by decile (band 0 for new members) and check that spend falls by decile."""
    tables = Tables(spark, data_dir, config)
    placements = balance.count_placement_slots(tables.of_last(tables.assignments)).join(
        tables.members, MEMBER_COL, "left"
    )
    banded = placements.withColumn(
        "band", when(is_new(config.as_of), 0).otherwise(trip_decile())
    )
    behaviour = base.compute_capped_behaviour(tables, trips=[52], store_spend=[52])
    return balance.build_decile_report(base.with_behaviour(banded, behaviour))


def audit_audience_funnel(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    by: Sequence[str] = ("stage",),
) -> DataFrame:
    """Profile all members by funnel stage: mailed, holdout, considered or excluded.

    `by` may also include `cell_id` or any column of the member master table.
    """
    tables = Tables(spark, data_dir, config)
    as_of = lit(config.as_of)
    member_placements = (
        tables.of_last(tables.placements)
        .groupBy(MEMBER_COL)
        .agg(F.max("mailed").alias("mailed"), F.min("cell_id").alias("cell_id"))
    )
    audience = select_audience(tables).withColumn("considered", lit(True))
    members = (
        tables.today(tables.members)
        .with_attributes(member_placements, "mailed", "cell_id")
        .with_attributes(audience, "considered")
    )
    stage = first_match(
        (col("mailed") == 1, "mailed"),
        (col("mailed") == 0, "holdout"),
        (col("considered"), "considered"),
        otherwise="excluded",
    )
    measures = {
        "tenure": tenure_days(config.as_of),
        "days_until_exp": datediff("mbrshp_exp_dt", as_of),
        "days_since_renewal": datediff(as_of, "mbrshp_rnwl_dt"),
        "fee": col("mbrshp_fee_inc"),
    }
    annual_activity = members.roll(
        compute_activity(tables.receipts, tables.lines), trips=[52], store_spend=[52]
    )
    enriched = annual_activity.withColumns(measures | {"stage": stage})
    return summarize(
        enriched, [*measures, "trips_52w", "store_spend_52w"], by, p01=0.01, p99=0.99
    ).select(
        *by,
        "measure",
        col("row_count").alias("member_count"),
        (col("row_count") - col("value_count")).alias("null_count"),
        "p01",
        "mean",
        "p99",
    )


def audit_offer_impressions(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Report impressions, backfill share and mean slot for each offer in every campaign."""
    tables = Tables(spark, data_dir, config)
    return content.count_offer_impressions(tables.assignments, tables.offers)


def audit_audience_composition(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    by: Sequence[str] = ("cell_id",),
    **further_tests: Segment,
) -> DataFrame:
    """Report each cell's member composition and the share eligible for each service message.

    Each extra keyword argument adds a share column, e.g. `app_message="has_account = 0 and trips_52w > 0"`.
    """
    tables = Tables(spark, data_dir, config)
    tables.pin("members", "receipts")
    placements = tables.of_last(tables.placements)
    panel = _get_current_panel(tables, placements)
    members = with_mailing_attributes(
        with_account_flag(
            placements.join(tables.members, MEMBER_COL, "left"), tables.accounts
        ),
        tables,
    )
    enriched = (
        tables.today(members)
        .with_attributes(families.status_as_of(tables, panel), "mbrshp_stat_cd")
        .with_attributes(families.preferred_site(tables, panel), "site_has_fuel")
        .roll(
            compute_activity(tables.receipts, tables.lines),
            trips=[52],
            fuel_trips=[52],
            store_spend=[12, 52],
        )
    )
    return content.compute_composition(
        enriched, by, content.build_member_predicates() | further_tests
    )


def audit_savings_content(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Summarise mailed members' annual savings, and write per-member values and the ten most common top categories."""
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    tables.pin("members", "receipts")
    panel = _get_current_panel(
        tables, tables.of_last(tables.placements).where(col("mailed") == 1)
    )
    enriched = (
        panel.with_attributes(
            families.total_savings(tables, panel), "total_savings_52w"
        )
        .with_attributes(families.most_shopped(tables, panel), "first_category")
        .with_attributes(families.status_as_of(tables, panel), "tenure_group")
        .with_attributes(tables.members.withColumn("fee_tier", fee_tier()), "fee_tier")
    )
    member_savings = outputs.table("audit/savings_per_member", enriched.ids)
    category_counts = (
        member_savings.dropna(subset="first_category")
        .groupBy("first_category")
        .agg(count("*").alias("members"))
    )
    outputs.csv(
        "audit/top_categories",
        category_counts.orderBy(desc("members"), "first_category").limit(10),
    )
    return content.summarize_savings(member_savings)


def audit_printed_savings(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    slots: Mapping[str, int] = printed.SLOT_MAP,
    versions: Sequence[str] = printed.VERSIONS_WITH_FIGURES,
) -> DataFrame:
    """Reconcile each member's printed savings, trips and top category against their current values.

    Reads the `printed_mail` file from the extract directory. `slots` maps each figure to its slot, and `versions`
    lists the mail versions that show figures. Writes the comparison and a summary overall, by fee tier and by tenure.
    """
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    tables.pin("members", "receipts")
    mail_file = SPLITTABLE_CSV.read(
        spark, f"{config.extract_dir}/{printed.PRINTED_FEED}"
    )
    printed_figures = materialize(
        printed.parse_printed_figures(mail_file, slots, versions)
    )
    panel = _get_current_panel(tables, printed_figures)
    comparison = outputs.table(
        "audit/printed_savings",
        printed.compare_figures(
            printed_figures, printed.compute_member_figures(tables, panel)
        ),
    )
    enriched = (
        tables.today(comparison)
        .with_attributes(families.status_as_of(tables, panel), "tenure_group")
        .with_attributes(tables.members.withColumn("fee_tier", fee_tier()), "fee_tier")
    )
    outputs.table(
        "audit/printed_savings_summary", printed.summarize_figures(enriched.ids)
    )
    return comparison


def audit_score_coverage(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Count, per cell, the members with no usable score for any of the campaign's category offers.

    The written report also includes `unscored_members`, the distinct count across the whole campaign.
    """
    tables = Tables(spark, data_dir, config)
    placements = tables.of_last(tables.placements)
    offers = tables.of_last(tables.offers)
    flagged_placements = materialize(
        integrity.with_score_coverage(
            placements, apply_business_rules(tables), offers, tables.current_items
        )
    )
    total_unscored = (
        flagged_placements.where("unscored").agg(count_distinct(MEMBER_COL)).scalar()
    )
    report = integrity.summarize_score_coverage(flagged_placements).withColumn(
        "unscored_members", total_unscored
    )
    return (
        Outputs(spark, config)
        .table("audit/score_coverage", report)
        .drop("unscored_members")
    )


def audit_longitudinal_overlap(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Count the members retained, lost and added by each longitudinal study between consecutive campaigns."""
    tables = Tables(spark, data_dir, config)
    return balance.compute_longitudinal_overlap(
        tables.raw("offer_assignments"), tables.cells
    )


def audit_assignment_integrity(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Check every campaign for duplicate placements, duplicate or unknown offers and missing slots."""
    tables = Tables(spark, data_dir, config)
    check_results = integrity.find_integrity_violations(
        tables.assignments, tables.offers, tables.cells
    )
    return enforce_checks(
        Outputs(spark, config).table("audit/integrity", check_results), config
    )


def audit_sensitive_backfill(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write the backfill offers on baby, children's, pet or women's products that were assigned to non-buyers."""
    tables = Tables(spark, data_dir, config)
    offers = tables.of_last(tables.offers)
    slots = tables.of_last(tables.raw("offer_assignments"))
    articles, keyword_flags, interactions = run_in_parallel(
        spark,
        lambda: materialize(
            integrity.flag_sensitive_articles(
                offers, tables.current_items, tables.rules
            )
        ),
        lambda: materialize(
            families.keyword_affinity(tables, tables.today(tables.panel.bare().ids))
        ),
        lambda: Recommender(tables, trips_only=True).interactions,
    )
    violations = integrity.find_sensitive_backfill(
        slots, articles, keyword_flags, interactions
    )
    return Outputs(spark, config).table("audit/sensitive_backfill", violations)
