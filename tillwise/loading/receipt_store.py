"""Co-bucketed storage for receipt headers, lines and payments, so that they join without a shuffle.

Lines and payments are stored raw and joined to their headers at read time. A late or corrected header can therefore
include them, reassign them to another member or invalidate them without rewriting any of them.

The bucket key is the receipt ID plus a salt, `PART`. Most receipts have one part. A skewed receipt is split into many,
each with a copy of the header, so it is distributed across tasks on both write and read.

Each table consists of a few *segments*: identically bucketed folders that are read in one scan. Each batch appends its
new rows as another segment, so a weekly load writes about a week of data regardless of the size of the history.
"""

import posixpath
from collections.abc import Sequence
from datetime import date
from functools import partial
from math import ceil
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    datediff,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwise.codes import PURCHASE_DATE_COL, MEMBER_COL, RECEIPT_COL
from tillwise.functions.numbers import sum_or_zero
from tillwise.loading import conform
from tillwise.operators.key_filter import build_bloom_filter
from tillwise.operators.rows import union_all, winning_rows
from tillwise.session import run_in_parallel
from tillwise.sources.bucketed import BucketSpec
from tillwise.sources.scratch import materialize, release_materialized_tables
from tillwise.sources.versions import VersionedFolder

STORE_NAME = "receipt_store"
PART, PARTS = "receipt_part", "receipt_parts"
KEY = (RECEIPT_COL, PART)

ROWS_PER_BUCKET = 2_000_000
MAX_BUCKETS = 100_000

# A receipt is salted if it exceeds 1 / PARTS_PER_BUCKET of a bucket. This bounds the number of skewed receipts.
PARTS_PER_BUCKET = 8

# The size ratio that consecutive segments must exceed, and the bucket overfill factor that triggers rebucketing.
GROWTH_FACTOR = 2


class ReceiptBatch(NamedTuple):
    """Raw rows ingested together. A receipt's rows may span batches, and any row may be redelivered."""

    headers: DataFrame
    lines: DataFrame
    payments: DataFrame


def _union_receipt_ids(*tables: DataFrame) -> DataFrame:
    return union_all(df.select(RECEIPT_COL) for df in tables).dropna()


def _compute_bucket_count(rows: int, rows_per_bucket: int) -> int:
    return min(ceil(rows / rows_per_bucket), MAX_BUCKETS)


def _find_skewed_receipts(
    receipt_ids: DataFrame, rows: int, num_buckets: int
) -> DataFrame:
    rows_per_part = max(ceil(rows / num_buckets / PARTS_PER_BUCKET), 1)
    part_counts = receipt_ids.groupBy(RECEIPT_COL).agg(
        F.ceil(count("*") / rows_per_part).cast("int").alias(PARTS)
    )
    return part_counts.where(col(PARTS) > 1)


def _in_parts(rows: DataFrame, skewed: DataFrame) -> DataFrame:
    """Salt skewed receipts by row hash. Their rows are deduplicated first, as duplicates would hash to the same part."""
    rows = rows.where(col(RECEIPT_COL).isNotNull())
    unsalted = rows.join(broadcast(skewed), RECEIPT_COL, "left_anti").withColumn(
        PART, lit(0)
    )
    salt = pmod(xxhash64(*rows.columns), col(PARTS)).cast("int")
    return unsalted.unionByName(
        rows.join(broadcast(skewed), RECEIPT_COL)
        .distinct()
        .withColumn(PART, salt)
        .drop(PARTS)
    )


def _replicate_headers_across_parts(headers: DataFrame, skewed: DataFrame) -> DataFrame:
    deduplicated = winning_rows(
        headers.where(col(RECEIPT_COL).isNotNull()), [RECEIPT_COL]
    )
    with_part_counts = deduplicated.join(broadcast(skewed), RECEIPT_COL, "left").fillna(
        1, PARTS
    )
    return with_part_counts.withColumn(PART, explode(sequence(lit(0), col(PARTS) - 1)))


def _batch_key_filter(batch: ReceiptBatch) -> Column:
    """Build a range and Bloom filter on the batch's receipt IDs. Files are sorted by ID, so the range enables data skipping."""
    receipt_ids = materialize(_union_receipt_ids(*batch).distinct())
    min_id, max_id = receipt_ids.agg(F.min(RECEIPT_COL), F.max(RECEIPT_COL)).first()
    predicate = col(RECEIPT_COL).between(lit(min_id), lit(max_id)) & build_bloom_filter(
        receipt_ids, RECEIPT_COL
    )
    release_materialized_tables(receipt_ids)
    return predicate


def _select_new_rows(rows: DataFrame, stored: DataFrame) -> DataFrame:
    return materialize(
        rows.where(col(RECEIPT_COL).isNotNull())
        .distinct()
        .subtract(stored.select(*rows.columns))
    )


def _join_on_receipt_and_day(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on bucket key and purchase date. Dates are compared with `datediff` because an extra join key forces a shuffle."""
    aliases = {name: f"_{name}" for name in (*KEY, PURCHASE_DATE_COL)}
    conditions = [
        *(col(name) == col(aliases[name]) for name in KEY),
        datediff(PURCHASE_DATE_COL, aliases[PURCHASE_DATE_COL]) == 0,
    ]
    return left.join(
        right.withColumnsRenamed(aliases).hint("merge"), conditions, how
    ).drop(*aliases.values())


class ReceiptStore:
    """Header, line and payment tables under one path, exposing receipts dated up to `as_of`.

    A single manifest lists all segments, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, path: str, as_of: date):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.as_of = as_of

    @property
    def is_current(self) -> bool:
        """Whether the store has been loaded for the as-of date or later."""
        return self.folder.exists and self.folder.manifest()["as_of"] >= str(self.as_of)

    def load(self, batch: ReceiptBatch, rows_per_bucket: int = ROWS_PER_BUCKET) -> Self:
        """Overwrite the store with a batch, including lines and payments whose header has not arrived yet."""
        return self._deal(
            batch, {"as_of": str(self.as_of), "rows_per_bucket": rows_per_bucket}
        )

    def append(
        self, batch: ReceiptBatch, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> Self:
        """Append a batch. Reads then match a full load of all batches, regardless of their order or overlap.

        The batch is only compared with stored rows for its own receipts. `rows_per_bucket` only applies to a new store.
        """
        if not self.folder.exists:
            return self.load(batch, rows_per_bucket)
        manifest = self.folder.manifest()
        manifest["as_of"] = max(manifest["as_of"], str(self.as_of))
        stored = ReceiptBatch(*map(self._table, ReceiptBatch._fields))
        key_filter = _batch_key_filter(batch)
        matched = ReceiptBatch(*(df.where(key_filter) for df in stored))
        lines, payments = run_in_parallel(
            self.spark,
            partial(_select_new_rows, batch.lines, matched.lines),
            partial(_select_new_rows, batch.payments, matched.payments),
        )
        stored_count = sum(
            segment["rows"]
            for name in ("lines", "payments")
            for segment in manifest["tables"][name]["segments"]
        )
        total_count = stored_count + _union_receipt_ids(lines, payments).count()
        if (
            _compute_bucket_count(total_count, manifest["rows_per_bucket"])
            >= GROWTH_FACTOR * manifest["buckets"]
        ):
            table_pairs = zip(stored, (batch.headers, lines, payments))
            self._deal(
                ReceiptBatch(
                    *(
                        old.drop(PART, PARTS).unionByName(new)
                        for old, new in table_pairs
                    )
                ),
                manifest,
            )
        else:
            # A receipt's part count never decreases, so its stored rows do not need to move when it grows.
            batch_skewed = _find_skewed_receipts(
                _union_receipt_ids(matched.lines, matched.payments, lines, payments),
                total_count,
                manifest["buckets"],
            )
            skewed = self._keep_hot(
                manifest,
                self._hot(manifest)
                .union(batch_skewed)
                .groupBy(RECEIPT_COL)
                .agg(F.max(PARTS).alias(PARTS)),
            )
            combined_headers = matched.headers.drop(PART, PARTS).unionByName(
                batch.headers
            )
            headers = _select_new_rows(
                _replicate_headers_across_parts(combined_headers, skewed),
                matched.headers,
            )
            row_counts = run_in_parallel(
                self.spark, headers.count, lines.count, payments.count
            )
            self._publish(
                manifest,
                (headers, _in_parts(lines, skewed), _in_parts(payments, skewed)),
                row_counts,
            )
            release_materialized_tables(headers)
        release_materialized_tables(lines, payments)
        return self

    def receipts(self) -> DataFrame:
        """Return the same rows as `conform.receipts`."""
        return self._receipt_parts().where(col(PART) == 0).drop(PART, PARTS)

    def lines(self, items: DataFrame) -> DataFrame:
        """Return the same rows as `conform.lines`."""
        headers = self._receipt_parts().select(
            *KEY, PURCHASE_DATE_COL, MEMBER_COL, "site_nbr", "sales_channel_id"
        )
        return conform.join_items(
            _join_on_receipt_and_day(self._usable_lines(), headers, "inner").drop(PART),
            items,
        )

    def payments(self) -> DataFrame:
        """Return the same rows as `conform.payments`."""
        return conform.join_payments_to_receipts(
            self._table("payments"), self._receipt_parts().hint("merge"), PART
        ).drop(PART)

    def part_totals(self) -> DataFrame:
        """Return each part's header with the count and total of its `lines` and `tenders`, defaulting to zero."""
        line_totals = (
            self._usable_lines()
            .groupBy(*KEY, PURCHASE_DATE_COL)
            .agg(
                count("*").alias("lines"),
                sum_or_zero(conform.line_amount()).alias("line_sales"),
            )
        )
        payment_totals = (
            self._table("payments")
            .groupBy(*KEY)
            .agg(
                count("*").alias("tenders"),
                sum_or_zero("sales_pymt_amt").alias("tendered"),
            )
        )
        joined = _join_on_receipt_and_day(
            self._receipt_parts(), line_totals, "left"
        ).join(payment_totals.hint("merge"), list(KEY), "left")
        return joined.fillna(0, ["lines", "line_sales", "tenders", "tendered"])

    def _receipt_parts(self) -> DataFrame:
        """Deduplicate headers before filtering by date, so a correction that invalidates a receipt supersedes the original."""
        headers = self._table("headers")
        needs_dedup = len(self.folder.manifest()["tables"]["headers"]["segments"]) > 1
        return conform.filter_valid_receipt_dates(
            winning_rows(headers, KEY) if needs_dedup else headers, self.as_of
        )

    def _usable_lines(self) -> DataFrame:
        return self._table("lines").where(
            col(PURCHASE_DATE_COL) >= conform.FIRST_LINE_DAY
        )

    def _hot(self, manifest: dict) -> DataFrame:
        return self.spark.read.schema(f"{RECEIPT_COL} bigint, {PARTS} int").parquet(
            f"{self.folder.path}/{manifest['hot']}"
        )

    def _keep_hot(self, manifest: dict, skewed: DataFrame) -> DataFrame:
        """Write the skewed receipts, record their folder in the pending manifest, and read them back."""
        skewed.write.parquet(path := self.folder.unused_path())
        manifest["hot"] = posixpath.basename(path)
        return self._hot(manifest)

    def _table(self, name: str) -> DataFrame:
        manifest = self.folder.manifest()
        return self._read(manifest, **manifest["tables"][name])

    def _read(self, manifest: dict, schema: str, segments: Sequence[dict]) -> DataFrame:
        folders = [segment["folder"] for segment in segments]
        return BucketSpec(manifest["buckets"], KEY).read(
            self.spark, self.folder.path, folders, schema
        )

    def _deal(self, batch: ReceiptBatch, settings: dict) -> Self:
        """Choose a bucket count for the batch and publish it as the only segment of each table."""
        receipt_ids = _union_receipt_ids(batch.lines, batch.payments)
        row_count = receipt_ids.count()
        min_buckets = min(self.spark.sparkContext.defaultParallelism, MAX_BUCKETS)
        manifest = settings | {
            "buckets": max(
                _compute_bucket_count(row_count, settings["rows_per_bucket"]),
                min_buckets,
            ),
            "tables": {},
        }
        skewed = self._keep_hot(
            manifest, _find_skewed_receipts(receipt_ids, row_count, manifest["buckets"])
        )
        detail_tables = _in_parts(batch.lines, skewed), _in_parts(
            batch.payments, skewed
        )
        self._publish(
            manifest,
            (_replicate_headers_across_parts(batch.headers, skewed), *detail_tables),
        )
        return self

    def _with_segment(
        self, manifest: dict, name: str, rows: DataFrame, row_count: int
    ) -> dict:
        """Write `rows` as a new segment, compacting it with any recent segments of similar size.

        Segment sizes decrease geometrically, so there are few of them and a row is only rewritten into a much larger one.
        """
        table = manifest["tables"].get(name) or {
            "schema": ", ".join(map(" ".join, rows.dtypes)),
            "segments": [],
        }
        retained, to_compact = list(table["segments"]), []
        if retained and not row_count:
            return table
        while retained and retained[-1]["rows"] <= GROWTH_FACTOR * row_count:
            to_compact.append(retained.pop())
            row_count += to_compact[-1]["rows"]
        if to_compact:
            rows = self._read(manifest, table["schema"], to_compact).unionByName(rows)
            rows = winning_rows(rows, KEY) if name == "headers" else rows
        BucketSpec(manifest["buckets"], KEY).write_distinct(
            rows, path := self.folder.unused_path()
        )
        written_count = self.spark.read.schema(table["schema"]).parquet(path).count()
        return table | {
            "segments": [
                *retained,
                {"folder": posixpath.basename(path), "rows": written_count},
            ]
        }

    def _publish(
        self,
        manifest: dict,
        tables: Sequence[DataFrame],
        row_counts: Sequence[int] = (0, 0, 0),
    ) -> None:
        writes = (
            partial(self._with_segment, manifest, *args)
            for args in zip(ReceiptBatch._fields, tables, row_counts)
        )
        self.folder.switch_to(
            manifest
            | {
                "tables": dict(
                    zip(ReceiptBatch._fields, run_in_parallel(self.spark, *writes))
                )
            }
        )
