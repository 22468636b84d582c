"""Data quality jobs. Failed checks are reported, and also raise if `config.stop_on_failure` is set."""

from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.types import StructType

from tillwise import codes
from tillwise.codes import (
    CAMPAIGN_COL,
    PURCHASE_DATE_COL,
    MEMBER_COL,
    OFFER_COL,
    RECEIPT_COL,
    WEEK_COL,
)
from tillwise.config import DEFAULTS, RunConfig
from tillwise.features.transactions import compute_activity
from tillwise.functions.numbers import decimal_literal, flag, sum_or_zero
from tillwise.functions.weeks import in_week_range
from tillwise.loading.calendar import build_fiscal_calendar
from tillwise.loading.stages import load_receipt_store
from tillwise.operators.rows import union_labelled
from tillwise.quality import checks, drift, offer_sheets, reconcile
from tillwise.quality.receipt_totals import build_reconciliation_report
from tillwise.quality.row_match import RowComparison
from tillwise.session import run_in_parallel
from tillwise.sources.outputs import Outputs
from tillwise.sources.schemas import LINE_ROW_CONTROL_SCHEMA, RAW_TABLE_SCHEMAS
from tillwise.sources.tables import Tables

# Key columns and maximum duplicate-key rate for each raw table. A rate of None makes the check report-only.
SOURCE_KEYS = {
    "receipt_headers": ([RECEIPT_COL], 0.05),
    "receipt_lines": ([RECEIPT_COL, "purch_dtl_id"], 0.05),
    "receipt_payments": ([RECEIPT_COL, "purch_pymt_seq_id"], 0.01),
    "item_master": (["gtin_cd", "article_nbr"], 0.05),
    "members": ([MEMBER_COL], 0.05),
    "member_history": ([MEMBER_COL, "eff_dt"], None),
}

# Raw source table and amount column to sum for each loaded fact table.
FACT_SOURCES = {
    "receipts": "receipt_headers",
    "lines": "receipt_lines",
    "payments": "receipt_payments",
}
FACT_AMOUNTS = {
    "receipts": "tot_sales_amt",
    "lines": "extended_unit_prc_amt",
    "payments": "sales_pymt_amt",
}

MONITORED_FEATURES = ("trips", "spend", "store_spend")

# Validation rules for the columns that features depend on, by raw table.
COLUMN_RULES = {
    "receipt_headers": {
        "required": [MEMBER_COL, "site_nbr", PURCHASE_DATE_COL, "tot_sales_amt"],
        "allowed": {"sales_channel_id": [*codes.NON_FUEL_CHANNELS, codes.FUEL_CHANNEL]},
    },
    "receipt_lines": {
        "types": {"article_nbr": "bigint", "gtin_cd": "bigint"},
        "required": [
            PURCHASE_DATE_COL,
            "article_nbr",
            "mc_cd",
            "extended_prc_amt",
            "sales_qty",
            "sales_ctgry_cd",
        ],
        "allowed": {
            "discount_type_cd": [
                codes.PAPER_DISCOUNT,
                codes.DIGITAL_DISCOUNT,
                codes.CLIPLESS_DISCOUNT,
                codes.ECOMMERCE_DISCOUNT,
            ]
        },
    },
    "receipt_payments": {"required": ["tender_type_cd", "sales_pymt_amt"]},
    "members": {
        "types": {"mbrshp_nbr": "bigint"},
        "required": ["mbrshp_nbr", "mbrshp_enr_dt", "mbrshp_exp_dt"],
        "allowed": {"mail_status": ["Y", "C", "N"]},
    },
}

# Foreign keys between raw tables, as (child table, parent table, join keys).
FOREIGN_KEYS = (
    ("receipt_lines", "receipt_headers", [RECEIPT_COL]),
    ("receipt_payments", "receipt_headers", [RECEIPT_COL]),
    ("receipt_lines", "item_master", ["gtin_cd", "article_nbr"]),
    ("receipt_headers", "members", [MEMBER_COL]),
    ("member_history", "members", [MEMBER_COL]),
    ("email_events", "members", ["mbrshp_nbr"]),
    ("offer_assignments", "campaign_cells", ["cell_id"]),
    ("offer_assignments", "campaign_offers", [CAMPAIGN_COL, OFFER_COL]),
)


def _validate_schemas(
    tables: Tables, out: Outputs, table_names: list[str], report_name: str
) -> None:
    source_dfs = run_in_parallel(
        tables.spark, *(partial(tables.as_found, name) for name in table_names)
    )
    differences = {
        name: checks.find_schema_differences(df, RAW_TABLE_SCHEMAS[name])
        for name, df in zip(table_names, source_dfs)
    }
    out.document(report_name, differences)
    if tables.config.stop_on_failure and any(differences.values()):
        raise checks.QualityError(
            f"columns differ from the declared schema: {differences}"
        )


def source_quality_report(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Validate the schema of each raw extract and count its duplicate and conflicting keys."""
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    _validate_schemas(tables, out, list(SOURCE_KEYS), "source_columns")
    uniqueness_results = {
        name: checks.check_key_uniqueness(tables.raw(name), *rule)
        for name, rule in SOURCE_KEYS.items()
    }
    return checks.enforce_checks(
        out.table("source_quality", union_labelled("table_name", uniqueness_results)),
        config,
    )


def check_column_values(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    tolerance: float = 0.05,
) -> DataFrame:
    """Count missing, malformed and unknown values in the raw columns that features depend on."""
    tables = Tables(spark, data_dir, config)
    violations = {
        name: checks.count_column_violations(tables.raw(name), **rules)
        for name, rules in COLUMN_RULES.items()
    }
    passed = flag(col("errors") <= decimal_literal(tolerance) * col("row_count"))
    return checks.enforce_checks(
        union_labelled("table_name", violations).withColumn("passed", passed), config
    )


def check_table_links(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    least_share: float = 0.75,
) -> DataFrame:
    """Check referential integrity by measuring the fraction of each raw table's foreign keys found in the parent."""
    tables = Tables(spark, data_dir, config)
    key_coverage = {
        f"{child} -> {parent}": checks.measure_key_coverage(
            tables.raw(child), tables.raw(parent), keys, least_share
        )
        for child, parent, keys in FOREIGN_KEYS
    }
    return checks.enforce_checks(union_labelled("link", key_coverage), config)


def _loaded_aggregates(tables: Tables) -> DataFrame:
    return drift.fact_aggregates(
        {stage: getattr(tables, stage) for stage in FACT_SOURCES}, FACT_AMOUNTS
    )


def check_aggregate_drift(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    rebuild_prior: bool = True,
) -> DataFrame:
    """Compare each loaded fact table's row count and total amount with its raw source and with the prior run.

    Each run stores its aggregates as the baseline for the next. The first run reconstructs the prior aggregates
    from all but the latest header file; if `rebuild_prior` is False, it only seeds the baseline.
    """
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    latest_extract_date = (
        tables.raw("receipt_headers").agg(F.max("extract_dt")).first()[0]
        or config.as_of
    )
    prior_versions = [
        version
        for version in out.versions("fact_aggregates")
        if version < str(latest_extract_date)
    ]

    builds = {"current": _loaded_aggregates(tables)}
    if prior_versions:
        builds["prior"] = (
            out.read(f"fact_aggregates/{prior_versions[-1]}")
            .where("build = 'current'")
            .drop("build")
        )
    elif rebuild_prior:
        builds["prior"] = _loaded_aggregates(
            tables.known_on(latest_extract_date - timedelta(days=1))
        )
    stored_df = out.table(
        f"fact_aggregates/{latest_extract_date}", union_labelled("build", builds)
    )
    aggregates = {
        name: stored_df.where(col("build") == name).drop("build") for name in builds
    }

    source_df = drift.fact_aggregates(
        {stage: tables.raw(raw) for stage, raw in FACT_SOURCES.items()}, FACT_AMOUNTS
    )
    baselines = {
        "source": source_df,
        "prior": aggregates.get("prior", aggregates["current"]),
    }
    return checks.enforce_checks(
        drift.compute_aggregate_drift(aggregates["current"], baselines), config
    )


def check_outlier_days(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Flag any of the last seven trading days whose receipt count or sales deviate from the weekday's baseline."""
    receipts_df = Tables(spark, data_dir, config).receipts
    return drift.detect_outlier_days(
        receipts_df, {"receipts": count("*"), "sales": sum_or_zero("tot_sales_amt")}
    )


def check_outlier_weeks(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Flag weeks in which trips or spend, aggregated across all members, are outliers."""
    tables = Tables(spark, data_dir, config)
    weekly_df = tables.panel.roll(
        compute_activity(tables.receipts, tables.lines),
        **dict.fromkeys(MONITORED_FEATURES, [1]),
    )
    return drift.detect_outlier_weeks(weekly_df, MONITORED_FEATURES)


def check_cube_restatement(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS, weeks_ago: int = 4
) -> DataFrame:
    """Find closed weeks whose totals changed since an earlier build due to late-arriving or corrected receipts."""
    tables = Tables(spark, data_dir, config)
    last_week = config.days_ago(7 * weeks_ago)

    def build_activity(source: Tables) -> DataFrame:
        in_scope = col(MEMBER_COL).isNotNull() & in_week_range(
            config.first_week, last_week
        )
        return compute_activity(source.receipts, source.lines).where(in_scope)

    prior_df = build_activity(tables.known_on(last_week + timedelta(days=1)))
    weeks_df = (
        build_fiscal_calendar(spark, config.first_week, last_week)
        .where(col("day") == col(WEEK_COL))
        .select(WEEK_COL)
    )
    return drift.detect_restated_weeks(
        prior_df, build_activity(tables), weeks_df, MONITORED_FEATURES
    )


def reconcile_sales(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Reconcile receipt lines against the `sales_control` feed by day, by day and site, and by active member."""
    tables = Tables(spark, data_dir, config)
    column_pairs = [
        ("control_sales", "line_sales"),
        ("control_receipts", "line_receipts"),
    ]
    loaded_df = reconcile.line_totals(tables.lines, config.as_of)
    report_df = reconcile.compare_totals(
        tables.raw("sales_control"),
        loaded_df,
        column_pairs,
        tables.members,
        config.as_of,
    )
    return Outputs(spark, config).table("sales_reconciliation", report_df, "grain")


def reconcile_payments(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Reconcile payments against the `payment_control` feed by day, site, tender type and active member."""
    tables = Tables(spark, data_dir, config)
    column_pairs = [("control_amount", "paid_amount")]
    loaded_df = reconcile.payment_totals(tables.payments, config.as_of)
    report_df = reconcile.compare_totals(
        tables.raw("payment_control"),
        loaded_df,
        column_pairs,
        tables.members,
        config.as_of,
    )
    return Outputs(spark, config).table("payment_reconciliation", report_df, "grain")


def reconcile_receipt_totals(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Count, by week and site, the receipts whose lines or payments are missing or do not sum to the header total.

    `tolerance` is an absolute monetary amount. This job is report-only. It reads the receipt store under
    `config.store_dir`, or builds one in scratch space if there is none.
    """
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    store = tables.receipt_store or load_receipt_store(tables, Outputs(spark))
    return out.table(
        "receipt_totals",
        build_reconciliation_report(store.part_totals(), Decimal(str(tolerance))),
    )


def reconcile_line_rows(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Compare loaded receipt lines with a control extract row by row, and count mismatches per column.

    Uses the `line_row_control` feed if available, and falls back to the deduplicated raw receipt lines.
    """
    tables = Tables(spark, data_dir, config)
    if tables.extract_path("line_row_control"):
        control_df = tables.raw("line_row_control")
    else:
        control_df = (
            tables.raw("receipt_lines")
            .distinct()
            .select(*StructType.fromDDL(LINE_ROW_CONTROL_SCHEMA).names)
        )
    comparison = RowComparison(
        control_df,
        tables.lines.withColumn("extended_prc_amt", col("amount")),
        [RECEIPT_COL, "purch_dtl_id"],
    )
    Outputs(spark, config).table("line_mismatch_examples", comparison.examples())
    return comparison.summary()


def reconcile_payment_rows(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    tolerance: float = 0.1,
    most_mismatches: int = 200,
) -> DataFrame:
    """Compare the past year's payments with the `payment_row_control` feed to find missing or mismatched rows.

    Control rows for older payments are excluded. Writes the comparison, example rows and a report in which
    a column fails if its mismatch count exceeds `most_mismatches`.
    """
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    key_cols = (RECEIPT_COL, "purch_pymt_seq_id", MEMBER_COL)
    # A struct key makes the join null-safe, so rows still match when the payer is null on both sides.
    join_key = struct(*key_cols).alias("tender")
    loaded_df = tables.payments.select(
        join_key,
        PURCHASE_DATE_COL,
        col(OFFER_COL).alias("cpn"),
        col("sales_pymt_amt").alias("amount"),
    )
    is_recent = col(PURCHASE_DATE_COL) >= config.days_ago(365)
    control_df = tables.raw("payment_row_control").select(
        join_key, "control_cpn_nbr", "control_amount"
    )
    recent_control_df = control_df.toDF("tender", "cpn", "amount").join(
        loaded_df.where(~is_recent), "tender", "left_anti"
    )
    comparison = RowComparison(
        recent_control_df, loaded_df.where(is_recent), ["tender"], tolerance
    )

    mismatch_cols = ("cpn_mismatches", "amount_mismatches")
    per_row_df = comparison.per_row().withColumnsRenamed(
        {"cpn": "control_cpn_nbr", "amount": "control_amount"}
    )
    per_row_df = per_row_df.select(
        "tender.*", "control_cpn_nbr", "control_amount", "matches", *mismatch_cols
    )
    stored_df, _ = run_in_parallel(
        spark,
        partial(out.table, "payment_rows/comparison", per_row_df),
        partial(out.table, "payment_rows/examples", comparison.examples()),
    )
    totals_df = stored_df.agg(
        *(
            sum_or_zero(name).alias(name.removesuffix("_mismatches"))
            for name in mismatch_cols
        )
    )
    report_df = totals_df.unpivot([], totals_df.columns, "column_name", "mismatches")
    report_df = report_df.withColumn(
        "passed", flag(col("mismatches") <= most_mismatches)
    )
    checks.enforce_checks(out.csv("payment_rows/report", report_df), config)
    return stored_df


def check_campaign_inputs(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Validate the manually maintained offer sheets and write a pass/fail result for each campaign."""
    tables = Tables(spark, data_dir, config)
    out = Outputs(spark, config)
    _validate_schemas(tables, out, ["campaign_offers"], "offer_sheet_columns")
    sheets_df = tables.raw("campaign_offers")
    sheets_df = sheets_df if config.campaign is None else tables.of_planned(sheets_df)
    findings_df = out.table(
        "offer_sheet_findings", offer_sheets.validate_sheets(sheets_df, tables.items)
    )
    out.csv("offer_sheet_verdicts", offer_sheets.summarize_findings(findings_df))
    return checks.enforce_checks(findings_df, config)
