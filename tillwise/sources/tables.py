"""The conformed tables that all jobs read."""

from collections.abc import Callable, Mapping
from copy import copy
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from tillwise.codes import (
    CAMPAIGN_COL,
    PURCHASE_DATE_COL,
    MEMBER_COL,
    RECEIPT_COL,
    WEEK_COL,
)
from tillwise.config import DEFAULTS, RunConfig
from tillwise.features.transactions import compute_activity
from tillwise.loading import calendar, conform
from tillwise.loading.buckets import LINES_PER_BUCKET, SAMPLE_FRACTION, ReceiptBuckets
from tillwise.loading.receipt_store import STORE_NAME, ReceiptBatch, ReceiptStore
from tillwise.operators.fanout import (
    estimate_stored_bytes,
    get_bytes_per_task,
    get_rows_per_task,
)
from tillwise.operators.key_filter import build_bloom_filter
from tillwise.operators.panel import Panel
from tillwise.operators.rows import collect_settings_rows
from tillwise.session import run_in_parallel, shared_property
from tillwise.sources import files, schemas
from tillwise.sources.delimited import FEEDS
from tillwise.sources.scratch import materialize
from tillwise.sources.versions import read_table

POS_TABLES = ("receipts", "lines", "payments")
LOADED_TABLES = (
    *POS_TABLES,
    "items",
    "members",
    "geography",
    "accounts",
    "history",
    "awards",
    "emails",
    "clips",
)


class Tables:
    """Lazy, conformed views over a directory of raw Parquet tables.

    If `config.loaded_dir` is set, tables persisted by the weekly load are read from there instead, so
    deduplication and the line-to-receipt join run once a week rather than once per job. If `config.store_dir`
    is set, the `POS_TABLES` are read from the receipt store, where they can be joined without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: RunConfig = DEFAULTS,
        given: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        self.as_of = config.as_of
        self._given = dict(given or {})
        self._stored: set[str] = set()

    def raw_path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def extract_path(self, name: str) -> str | None:
        """Return the directory of a feed's delimited files, or None if this run has none."""
        path = f"{self.config.extract_dir}/{name}"
        return (
            path
            if self.config.extract_dir
            and name in FEEDS
            and files.exists(self.spark, path)
            else None
        )

    def raw(self, name: str) -> DataFrame:
        """Read a raw table, preferring the caller's `given` override, then its delimited feed, then Parquet."""
        if name in self._given:
            return self._given[name]
        if path := self.extract_path(name):
            return FEEDS[name].read(self.spark, path)
        if name in conform.MEMBER_EXTRACTS:
            return conform.MEMBER_EXTRACTS[name](self.raw("members"))
        if name not in schemas.RAW_TABLE_SCHEMAS:
            raise FileNotFoundError(
                f"no {name} feed in the extract folder {self.config.extract_dir}"
            )
        return self.spark.read.schema(schemas.RAW_TABLE_SCHEMAS[name]).parquet(
            self.raw_path(name)
        )

    def raw_sample(self, name: str, fraction: float) -> DataFrame:
        """Sample roughly `fraction` of a raw table to plan partitioning. The sample depends on the file layout."""
        if name not in self._given and (path := self.extract_path(name)):
            return FEEDS[name].sample(self.spark, path, fraction)
        return self.raw(name).sample(fraction, seed=0)

    def as_found(self, name: str) -> DataFrame:
        """Read a raw table with its actual schema, for comparison with the declared schema."""
        has_override_or_feed = name in self._given or self.extract_path(name)
        return (
            self.raw(name)
            if has_override_or_feed
            else self.spark.read.parquet(self.raw_path(name))
        )

    def known_on(self, cutoff_date: date) -> "Tables":
        """Return a point-in-time view using only receipt headers extracted on or before `cutoff_date`."""
        headers = self.raw("receipt_headers").where(col("extract_dt") <= cutoff_date)
        config = replace(self.config, loaded_dir=None, store_dir=None)
        return Tables(
            self.spark,
            self.data_dir,
            config,
            self._given | {"receipt_headers": headers},
        )

    def of_panel(self, panel: Panel) -> "Tables":
        """Return tables for processing only a small panel. Lines of other members may be omitted.

        Raw lines have no member ID, so they are filtered by receipt before deduplication.
        """
        if self.is_stored("lines"):
            return self
        receipts = materialize(panel.own(self.receipts))
        lines = self.raw("receipt_lines").where(
            build_bloom_filter(receipts, RECEIPT_COL)
        )
        panel_tables = copy(self)
        panel_tables.lines, panel_tables._stored = conform.lines(
            lines, receipts, self.items
        ), self._stored | {"lines"}
        return panel_tables

    def is_stored(self, name: str) -> bool:
        published_tables = (
            LOADED_TABLES
            if self.config.loaded_dir
            else POS_TABLES if self.config.store_dir else ()
        )
        return name in self._stored or name in published_tables

    def use_stored(self, name: str, df: DataFrame) -> None:
        """Use a materialized copy for subsequent reads of a conformed table."""
        setattr(self, name, df)
        self._stored.add(name)

    def pin(self, *names: str) -> None:
        """Materialize conformed tables once, before a job that reads them repeatedly."""

        def materialize_table(name: str) -> None:
            self.use_stored(name, materialize(getattr(self, name)))

        run_in_parallel(
            self.spark,
            *(
                partial(materialize_table, name)
                for name in names
                if not self.is_stored(name)
            ),
        )

    def pin_lines_by_week(self) -> None:
        """Materialize the lines with a single shuffle, into files that each cover a contiguous range of weeks."""
        if not self.is_stored("lines"):
            self.use_stored(
                "lines", materialize(self._lines_in_buckets(LINES_PER_BUCKET))
            )

    def _lines_in_buckets(self, lines_per_bucket: int) -> DataFrame:
        sample = self.raw_sample("receipt_lines", SAMPLE_FRACTION)
        buckets = ReceiptBuckets.fitted_to(
            sample, self.as_of, lines_per_bucket, SAMPLE_FRACTION
        )
        return buckets.lines(self.raw("receipt_lines"), self.receipts, self.items)

    def _conformed_lines(self) -> DataFrame:
        """Conform the lines, bucketing input too large for one task because deduplication holds it in memory."""
        raw_lines = self.raw("receipt_lines")
        if estimate_stored_bytes(raw_lines) > get_bytes_per_task(self.spark):
            return self._lines_in_buckets(get_rows_per_task(self.spark))
        return conform.lines(raw_lines, self.receipts, self.items)

    def _loaded(self, name: str, build_table: Callable[[], DataFrame]) -> DataFrame:
        return (
            read_table(self.spark, f"{self.config.loaded_dir}/{name}")
            if self.config.loaded_dir
            else build_table()
        )

    @property
    def delivery(self) -> ReceiptBatch:
        return ReceiptBatch(
            self.raw("receipt_headers"),
            self.raw("receipt_lines"),
            self.raw("receipt_payments"),
        )

    @shared_property
    def receipt_store(self) -> ReceiptStore | None:
        """The store under `config.store_dir`, if any. A run reads one snapshot, unaffected by concurrent appends."""
        if not self.config.store_dir:
            return None
        store = ReceiptStore(
            self.spark, f"{self.config.store_dir}/{STORE_NAME}", self.as_of
        )
        if not store.is_current:
            raise FileNotFoundError(
                f"{self.config.store_dir} holds no receipt store that reaches {self.as_of}"
            )
        return store

    @shared_property
    def receipts(self) -> DataFrame:
        if self.receipt_store:
            return self.receipt_store.receipts()
        return self._loaded(
            "receipts",
            lambda: conform.receipts(self.raw("receipt_headers"), self.as_of),
        )

    @shared_property
    def lines(self) -> DataFrame:
        if self.receipt_store:
            return self.receipt_store.lines(self.items)
        return self._loaded("lines", self._conformed_lines)

    @property
    def lines_with_repeats(self) -> DataFrame:
        """Lines that may contain duplicates, for duplicate-insensitive results such as flags and distinct counts.

        Skipping deduplication avoids the widest shuffle and allows column pruning in the scan.
        """
        if self.is_stored("lines"):
            return self.lines
        return conform.join_lines_to_receipts(
            self.raw("receipt_lines"), self.receipts, self.items
        )

    @shared_property
    def purchases(self) -> DataFrame:
        """A narrow projection of the purchase lines that is cheap to read repeatedly."""
        purchases = conform.purchases(self.lines)
        return purchases if self.is_stored("lines") else materialize(purchases)

    @shared_property
    def shopping(self) -> DataFrame:
        """Member trips and spend from `compute_activity`, used for campaign balancing, profiling and auditing."""
        measures = ("trips", "last_trip", "spend", "store_spend")
        return compute_activity(self.receipts, self.lines).select(
            MEMBER_COL, PURCHASE_DATE_COL, WEEK_COL, *measures
        )

    @shared_property
    def payments(self) -> DataFrame:
        if self.receipt_store:
            return self.receipt_store.payments()
        return self._loaded(
            "payments",
            lambda: conform.payments(self.raw("receipt_payments"), self.receipts),
        )

    @shared_property
    def items(self) -> DataFrame:
        return self._loaded("items", lambda: conform.items(self.raw("item_master")))

    @shared_property
    def current_items(self) -> DataFrame:
        return conform.current_items(self.items)

    @shared_property
    def members(self) -> DataFrame:
        return self._loaded(
            "members", lambda: conform.members(self.raw("member_master"))
        )

    @shared_property
    def geography(self) -> DataFrame:
        return self._loaded(
            "geography", lambda: conform.geography(self.raw("member_tracts"))
        )

    @shared_property
    def accounts(self) -> DataFrame:
        return self._loaded(
            "accounts", lambda: conform.accounts(self.raw("member_usercodes"))
        )

    @shared_property
    def history(self) -> DataFrame:
        return self._loaded(
            "history", lambda: conform.history(self.raw("member_history"))
        )

    @shared_property
    def awards(self) -> DataFrame:
        return self._loaded(
            "awards", lambda: conform.awards(self.raw("member_awards"), self.as_of)
        )

    @shared_property
    def emails(self) -> DataFrame:
        return self._loaded(
            "emails", lambda: conform.emails(self.raw("email_events"), self.members)
        )

    @shared_property
    def clips(self) -> DataFrame:
        return self._loaded(
            "clips",
            lambda: conform.clips(self.raw("coupon_events"), self.accounts, self.as_of),
        )

    @shared_property
    def panel(self) -> Panel:
        """The panel of all shoppers and recent members, covering the weeks for which features are built."""
        member_ids = calendar.select_panel_members(
            self.receipts, self.members, self.as_of
        )
        return Panel(member_ids, self.config.first_week, self.as_of)

    def today(self, ids: DataFrame) -> Panel:
        """Return a panel of the given IDs covering only the as-of week."""
        return Panel(ids, self.as_of, self.as_of)

    @shared_property
    def rules(self) -> DataFrame:
        return self.raw("exclusion_rules")

    @shared_property
    def offers(self) -> DataFrame:
        return conform.offers(self.raw("campaign_offers"))

    @shared_property
    def cells(self) -> DataFrame:
        return self.raw("campaign_cells")

    @shared_property
    def campaigns(self) -> DataFrame:
        return conform.campaigns(self.cells)

    @shared_property
    def assignments(self) -> DataFrame:
        return self.raw("offer_assignments").distinct()

    @shared_property
    def placements(self) -> DataFrame:
        return conform.placements(self.raw("offer_assignments"))

    @shared_property
    def planned_campaign(self) -> Row:
        """The `experiment_id` and `inhome_date` of the campaign being planned; nulls if there is none."""
        cells = (
            self.cells
            if self.config.campaign is None
            else filter_by_campaign(self.cells, self.config.campaign)
        )
        sorted_cells = cells.select(CAMPAIGN_COL, "inhome_date").orderBy(
            desc(CAMPAIGN_COL), asc_nulls_last("inhome_date")
        )
        return sorted_cells.first() or Row(experiment_id=None, inhome_date=None)

    def campaign(self, campaign_id: int | None) -> Row:
        """Return a campaign's `experiment_id` and earliest `inhome_date`, which is null if it has no cells."""
        inhome_date = (
            filter_by_campaign(self.cells, campaign_id)
            .agg(F.min("inhome_date"))
            .first()[0]
        )
        return Row(experiment_id=campaign_id, inhome_date=inhome_date)

    @shared_property
    def last_campaign(self) -> int | None:
        """The latest campaign with assignments, unless overridden by `config.campaign`."""
        if self.config.campaign is not None:
            return self.config.campaign
        latest_row = (
            self.raw("offer_assignments")
            .select(CAMPAIGN_COL)
            .orderBy(desc(CAMPAIGN_COL))
            .first()
        )
        return latest_row[CAMPAIGN_COL] if latest_row else None

    @shared_property
    def assigned_campaigns(self) -> list[int]:
        """All campaigns with assignments, oldest first, unless overridden by `config.campaign`."""
        if self.config.campaign is not None:
            return [self.config.campaign]
        return sorted(
            row[CAMPAIGN_COL]
            for row in collect_settings_rows(
                self.raw("offer_assignments").select(CAMPAIGN_COL).distinct()
            )
        )

    def of_planned(self, df: DataFrame) -> DataFrame:
        return filter_by_campaign(df, self.planned_campaign.experiment_id)

    def of_last(self, df: DataFrame) -> DataFrame:
        return filter_by_campaign(df, self.last_campaign)


def filter_by_campaign(df: DataFrame, campaign_id: int | None) -> DataFrame:
    return df.where(col(CAMPAIGN_COL) == lit(campaign_id))
