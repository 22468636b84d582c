"""Weekly load stages. Each conforms one feed, then validates, archives and publishes it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.codes import MEMBER_COL, RECEIPT_COL, WEEK_COL, YEAR_WEEKS
from tillwise.loading import calendar, conform
from tillwise.loading.buckets import SAMPLE_FRACTION, ReceiptBuckets
from tillwise.loading.receipt_store import STORE_NAME, ReceiptStore
from tillwise.quality.gate import Source, TableSpec, publish
from tillwise.session import SHUFFLE_CLEANUP_SETTINGS, run_in_parallel
from tillwise.sources import schemas
from tillwise.sources.outputs import Outputs
from tillwise.sources.tables import Tables

BY_WEEK = (WEEK_COL,)

# Concurrent writers let a task keep one file open per week partition, which avoids sorting and spilling wide rows.
WRITE_SETTINGS = SHUFFLE_CLEANUP_SETTINGS | {
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.files.maxPartitionBytes": "32m",
}

RECEIPTS = TableSpec(
    "receipts",
    schemas.RECEIPT_HEADERS,
    (RECEIPT_COL,),
    amount="tot_sales_amt",
    partition_by=BY_WEEK,
)
LINES = TableSpec(
    "lines",
    schemas.RECEIPT_LINES_SCHEMA,
    (RECEIPT_COL, "purch_dtl_id"),
    0.05,
    "extended_unit_prc_amt",
    partition_by=BY_WEEK,
)
PAYMENTS = TableSpec(
    "payments",
    schemas.RECEIPT_PAYMENTS_SCHEMA,
    (RECEIPT_COL, "purch_pymt_seq_id"),
    0.01,
    "sales_pymt_amt",
    partition_by=BY_WEEK,
)
ITEMS = TableSpec("items", schemas.ITEM_MASTER_SCHEMA, tuple(conform.ITEM_KEY))
MEMBERS = TableSpec("members", schemas.MEMBER_MASTER_SCHEMA, (MEMBER_COL,))
GEOGRAPHY = TableSpec("geography", schemas.TRACT_SCHEMA, (MEMBER_COL,))
ACCOUNTS = TableSpec(
    "accounts", "mbrshp_sid bigint, usercode string", (MEMBER_COL, "usercode")
)
HISTORY = TableSpec(
    "history", "mbrshp_sid bigint, eff_dt date, exp_dt date", (MEMBER_COL, "eff_dt")
)
AWARDS = TableSpec(
    "awards",
    schemas.AWARD_SCHEMA,
    (MEMBER_COL, "cert_nbr"),
    0.05,
    "amount",
    partition_by=BY_WEEK,
)
EMAILS = TableSpec(
    "emails",
    schemas.EMAIL_EVENTS_SCHEMA,
    partition_by=("first_send_date",),
    row_id="email_id",
)
CLIPS = TableSpec("clips", schemas.COUPON_EVENTS_SCHEMA, partition_by=BY_WEEK)
SPINE = TableSpec(
    "spine",
    "mbrshp_sid bigint, week_end date",
    (MEMBER_COL, WEEK_COL),
    partition_by=BY_WEEK,
)


def load_receipts(tables: Tables, out: Outputs) -> DataFrame:
    source = Source(tables.raw("receipt_headers"), RECEIPTS)
    return publish(out, RECEIPTS, conform.receipts(source.rows, tables.as_of), source)


def load_lines(tables: Tables, out: Outputs) -> DataFrame:
    sample = tables.raw_sample("receipt_lines", SAMPLE_FRACTION)
    source = Source(tables.raw("receipt_lines"), LINES)
    buckets = ReceiptBuckets.fitted_to(sample, tables.as_of, share=SAMPLE_FRACTION)
    return publish(
        out,
        LINES,
        buckets.lines(source.rows, tables.receipts, tables.items),
        source,
        arranged=True,
    )


def load_receipt_store(tables: Tables, out: Outputs) -> ReceiptStore:
    return ReceiptStore(out.spark, out.path(STORE_NAME), tables.as_of).load(
        tables.delivery
    )


def load_payments(tables: Tables, out: Outputs) -> DataFrame:
    source = Source(tables.raw("receipt_payments"), PAYMENTS)
    return publish(
        out, PAYMENTS, conform.payments(source.rows, tables.receipts), source
    )


def load_items(tables: Tables, out: Outputs) -> DataFrame:
    brands = out.table("brands", conform.build_brand_lookup(tables.items))
    source = Source(tables.raw("item_master"), ITEMS)
    return publish(
        out, ITEMS, conform.enrich_items(conform.items(source.rows), brands), source
    )


def load_members(tables: Tables, out: Outputs) -> DataFrame:
    """Publish the member, geography and app account tables, and return them joined."""
    source = Source(tables.raw("member_master"), MEMBERS)
    members, geography, accounts = run_in_parallel(
        tables.spark,
        partial(publish, out, MEMBERS, conform.members(source.rows), source),
        partial(publish, out, GEOGRAPHY, tables.geography),
        partial(publish, out, ACCOUNTS, tables.accounts),
    )
    return conform.with_account_flag(
        members.join(geography, MEMBER_COL, "left"), accounts
    )


def load_history(tables: Tables, out: Outputs) -> DataFrame:
    return publish(out, HISTORY, tables.history)


def load_awards(tables: Tables, out: Outputs) -> DataFrame:
    return publish(out, AWARDS, tables.awards)


def load_emails(tables: Tables, out: Outputs) -> DataFrame:
    emails = publish(out, EMAILS, tables.emails)
    out.table("opened_emails", emails.where(col(WEEK_COL).isNotNull()), WEEK_COL)
    return emails


def load_clips(tables: Tables, out: Outputs) -> DataFrame:
    return publish(out, CLIPS, tables.clips)


def load_spine(tables: Tables, out: Outputs) -> DataFrame:
    """Publish the member-week spine and a fiscal calendar that also covers its longest lookback window."""
    extended_panel = tables.panel.starting_earlier(YEAR_WEEKS)
    out.table(
        "calendar",
        calendar.build_fiscal_calendar(
            tables.spark, extended_panel.first_week, extended_panel.last_week
        ),
    )
    return publish(out, SPINE, calendar.build_member_week_spine(tables.panel))
