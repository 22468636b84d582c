"""Jobs that load one feed or derive one base table. `plans.weekly_load` runs the loads together."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillwise.codes import PURCHASE_DATE_COL, MEMBER_COL, RECEIPT_COL, WEEK_COL
from tillwise.config import DEFAULTS, RunConfig
from tillwise.functions.lines import (
    is_paid_merchandise,
    is_purchase_line,
    is_store_line,
)
from tillwise.functions.numbers import as_money, sum_or_zero
from tillwise.loading import sites, stages
from tillwise.loading.receipt_store import STORE_NAME, ReceiptStore
from tillwise.operators.fanout import cross_join_catalogue
from tillwise.operators.rows import union_all, union_labelled
from tillwise.operators.sampling import sample_share
from tillwise.operators.skew import skew_join
from tillwise.quality.gate import publish
from tillwise.session import run_in_parallel, new_session_with_defaults
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize
from tillwise.sources.tables import Tables
from tillwise.sources.versions import read_table


def load_receipts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load receipt headers: one row per receipt, with corrections applied and the fiscal week added."""
    return stages.load_receipts(
        Tables(spark, data_dir, config), Outputs(spark, config)
    ).drop("extract_dt")


def conform_receipt_lines(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load receipt lines, enriched with member, site, fiscal week and product hierarchy."""
    return stages.load_lines(
        Tables(spark, data_dir, config), Outputs(spark, config)
    ).select(
        RECEIPT_COL,
        "purch_dtl_id",
        PURCHASE_DATE_COL,
        WEEK_COL,
        MEMBER_COL,
        "site_nbr",
        "article_nbr",
        "ah4_cd",
        "ah5_cd",
        "sales_ctgry_cd",
        "discount_type_cd",
        "qty_in_units",
        "amount",
        "reduction_amt",
    )


def _matched_lines(store: ReceiptStore, tables: Tables) -> DataFrame:
    return store.lines(tables.items).select(
        RECEIPT_COL,
        "purch_dtl_id",
        PURCHASE_DATE_COL,
        WEEK_COL,
        MEMBER_COL,
        "site_nbr",
        "sales_channel_id",
        "article_nbr",
        "ah5_cd",
        "amount",
    )


def store_receipts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Write receipts, lines and payments to a co-bucketed store, and return its lines joined to their receipts.

    Point downstream jobs at the output with `config.store_dir`.
    """
    tables = Tables(spark, data_dir, config)
    return _matched_lines(
        stages.load_receipt_store(tables, Outputs(spark, config)), tables
    )


def append_receipts(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Append an incremental batch of headers, lines and payments to the store, and return all matched lines.

    The batch is the run's three raw tables, usually one week's files in `config.extract_dir`. It may duplicate, correct
    or complete earlier batches, and appending is idempotent. The store is located under `config.output_dir`.
    """
    tables = Tables(spark, data_dir, config)
    path = Outputs(spark, config).path(STORE_NAME)
    return _matched_lines(
        ReceiptStore(spark, path, config.as_of).append(tables.delivery), tables
    )


def conform_payments(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load payments, each with its receipt's date and fiscal week."""
    payments = stages.load_payments(
        Tables(spark, data_dir, config), Outputs(spark, config)
    )
    return payments.drop("site_nbr", "receipt_mbrshp_sid")


def load_item_brands(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load the item master, assign brand codes and flag each article's current item."""
    return stages.load_items(
        Tables(spark, data_dir, config), Outputs(spark, config)
    ).select(
        "gtin_cd",
        "article_nbr",
        "article_desc",
        "ah4_cd",
        "ah5_cd",
        "brand",
        "brand_cd",
        "is_current",
    )


def load_members(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load the member master, with one census tract per member and an app account flag."""
    return stages.load_members(
        Tables(spark, data_dir, config), Outputs(spark, config)
    ).select(
        MEMBER_COL,
        "mbrshp_nbr",
        "mbrshp_type_id",
        "mbrshp_fee_inc",
        "mbrshp_enr_dt",
        "mbrshp_exp_dt",
        "rwds_mbr_ind",
        "home_zip_cd",
        "tract",
        "club_distance",
        "rival_distance",
        "has_account",
    )


def clean_member_history(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load membership history as one valid version per member and effective date."""
    return stages.load_history(Tables(spark, data_dir, config), Outputs(spark, config))


def load_awards(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load reward certificates with the fiscal week in which they were issued."""
    return stages.load_awards(Tables(spark, data_dir, config), Outputs(spark, config))


def load_email_events(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load email events, resolve their card numbers to members and assign each an id."""
    return stages.load_emails(
        Tables(spark, data_dir, config), Outputs(spark, config)
    ).select(
        "email_id",
        MEMBER_COL,
        "mbrshp_nbr",
        "mail_id",
        "email_subject",
        "first_send_date",
        "first_open_date",
        "open_total",
        "click_total",
        WEEK_COL,
    )


def load_coupon_clips(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Load the app's coupon events and resolve their user codes to members."""
    clips = stages.load_clips(Tables(spark, data_dir, config), Outputs(spark, config))
    return clips.select(
        MEMBER_COL, "eventtype", "offerid", "event_date", "offeractivedate", WEEK_COL
    )


def member_week_spine(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Publish the fiscal calendar and the dense member-by-week spine that features are joined to."""
    return stages.load_spine(Tables(spark, data_dir, config), Outputs(spark, config))


def qualifying_lines(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Publish three overlapping subsets of lines, excluding returns, and report their weekly totals.

    The lines are partitioned by week once, and each subset is written without another shuffle. Only lines from a
    receipt store, whose buckets span all weeks, are shuffled for each subset.
    """
    session = new_session_with_defaults(spark, stages.WRITE_SETTINGS)
    tables = Tables(session, data_dir, config)
    outputs = Outputs(session, config)
    tables.pin_lines_by_week()
    predicates = {
        "store": is_store_line(),
        "with_fuel": is_paid_merchandise(),
        "purchase": is_purchase_line(),
    }

    def publish_subset(kind: str, predicate: Column) -> DataFrame:
        spec = replace(stages.LINES, name=f"{kind}_lines")
        publish(
            outputs, spec, tables.lines.where(predicate), arranged=not config.store_dir
        )
        return read_table(spark, outputs.path(spec.name))

    subsets = run_in_parallel(
        spark,
        *(
            partial(publish_subset, kind, predicate)
            for kind, predicate in predicates.items()
        ),
    )
    return (
        union_labelled("kind", dict(zip(predicates, subsets)))
        .groupBy("kind", WEEK_COL)
        .agg(
            count("*").alias("line_count"),
            count_distinct(RECEIPT_COL).alias("receipts"),
            as_money(sum_or_zero("amount")).alias("amount"),
            sum_or_zero("qty_in_units").alias("units"),
        )
    )


def site_fuel_start(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Publish the site table, with each site's first week of significant fuel sales."""
    tables = Tables(spark, data_dir, config)
    sites_df = sites.get_distinct_sites(tables.receipts).join(
        sites.find_fuel_start_weeks(tables.lines), sites.SITE, "left"
    )
    return Outputs(spark, config).table("sites", sites_df)


def site_assortment(
    spark: SparkSession, data_dir: str, config: RunConfig = DEFAULTS
) -> DataFrame:
    """Infer which groups, categories, articles and brands each site carries from a year of sales."""
    tables = Tables(spark, data_dir, config)
    sales, sites_df = run_in_parallel(
        spark,
        lambda: materialize(sites.yearly_site_sales(tables.lines, config.as_of)),
        lambda: materialize(sites.get_distinct_sites(tables.receipts)),
    )
    return Outputs(spark, config).table(
        "site_assortment", sites.build_assortment(sales, sites_df)
    )


def site_assortment_by_month(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    thresholds: Mapping[str, int] = sites.MONTHLY_ASSORTMENT_SALES_THRESHOLDS,
) -> DataFrame:
    """Publish the site assortment for each of the last twelve full months, to identify seasonal products.

    `thresholds` are the monthly sales, by hierarchy level, above which a code counts as carried. They default to
    one twelfth of the yearly thresholds.
    """
    tables = Tables(spark, data_dir, config)
    sales = materialize(sites.monthly_site_sales(tables.lines, config.as_of))
    site_months = materialize(
        cross_join_catalogue(
            sites.get_distinct_sites(tables.receipts), sales.select("month").distinct()
        )
    )
    return Outputs(spark, config).table(
        "site_assortment_by_month",
        sites.build_assortment(sales, site_months, thresholds),
    )


def sample_members_cascade(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULTS,
    share: float = 0.05,
    reuse: bool = False,
) -> DataFrame:
    """Sample members for development, filter the related tables to that sample, and count each member's rows.

    With `reuse`, a sample stored by an earlier run is kept and only the related tables are rebuilt.
    """
    tables = Tables(spark, data_dir, config)
    outputs = Outputs(spark, config)
    reuse_sample = reuse and outputs.has_table("sample/members")

    def apply_sampling(df: DataFrame) -> DataFrame:
        """Pre-filter rows for a new sample. It depends only on member id, so most can be dropped before the join."""
        return (
            df if reuse_sample else sample_share(df, share, [MEMBER_COL], config.seed)
        )

    members = (
        outputs.read("sample/members")
        if reuse_sample
        else outputs.table("sample/members", apply_sampling(tables.members))
    )

    def write_sampled_table(name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        sampled = skew_join(
            materialize(apply_sampling(df)),
            members.select(MEMBER_COL),
            MEMBER_COL,
            "left_semi",
        )
        stored = outputs.table(f"sample/{name}", sampled, *partition_by)
        return stored.select(MEMBER_COL, lit(1).alias(name))

    row_markers = run_in_parallel(
        spark,
        partial(write_sampled_table, "receipts", tables.receipts, WEEK_COL),
        partial(write_sampled_table, "lines", tables.lines, WEEK_COL),
        partial(write_sampled_table, "payments", tables.payments, WEEK_COL),
        partial(
            write_sampled_table, "history_rows", tables.raw("member_history").distinct()
        ),
    )
    combined = union_all([members.select(MEMBER_COL), *row_markers])
    return combined.groupBy(MEMBER_COL).agg(
        *(count(name).alias(name) for name in combined.columns[1:])
    )
