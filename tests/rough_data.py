"""Generate a test copy of the raw tables with synthetic data quality issues, within the limits of the input contract."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.sources.schemas import RAW_TABLE_SCHEMAS

NON_NULL_COLUMNS = {
    "receipt_headers": ("purch_hdr_id", "extract_dt"),
    "receipt_lines": ("purch_hdr_id", "purch_dtl_id"),
    "receipt_payments": ("purch_hdr_id", "purch_pymt_seq_id"),
    "item_master": ("gtin_cd", "article_nbr"),
    "members": ("mbrshp_sid",),
    "member_history": ("mbrshp_hist_sid", "mbrshp_sid"),
    "campaign_offers": ("row_id", "experiment_id", "cpn_type"),
    "campaign_cells": ("cell_id", "experiment_id"),
    "offer_assignments": (
        "mbrshp_sid",
        "experiment_id",
        "cell_id",
        "slot_nbr",
        "is_backfill",
        "mail_flag",
    ),
    "exclusion_rules": ("rule_id",),
}
NO_DUPLICATE_TABLES = ("campaign_offers", "campaign_cells", "exclusion_rules")
NO_CONFLICT_TABLES = ("member_history", "offer_assignments")
EDGE_CASE_STRINGS = ("", " ", 'a "b", c|d', "it's \\", "two\nlines", "é🛒")


def _corrupt_row(
    row: dict, donor_row: dict, columns: list[str], rate: float, rng: random.Random
) -> dict:
    """Return a copy of the row with random values replaced by nulls, donor row values or edge-case strings."""
    corrupted = dict(row)
    for column in columns:
        if rng.random() < rate:
            edge_case = (
                rng.choice(EDGE_CASE_STRINGS) if isinstance(row[column], str) else None
            )
            corrupted[column] = rng.choice([None, donor_row[column], edge_case])
    return corrupted


def write_dirty_data(
    source_dir: str, target_dir: Path, seed: int = 7, rate: float = 0.02
) -> None:
    rng = random.Random(seed)
    for name in RAW_TABLE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows, nullable_columns = table.to_pylist(), [
            c for c in table.column_names if c not in NON_NULL_COLUMNS.get(name, ())
        ]
        if name in NO_CONFLICT_TABLES:
            rows = list({tuple(row.values()): row for row in rows}.values())
        rows = [
            _corrupt_row(row, rng.choice(rows), nullable_columns, rate, rng)
            for row in rows
        ]
        if name == "receipt_headers":
            hot_key = rng.choice(
                [row["mbrshp_sid"] for row in rows if row["mbrshp_sid"]]
            )
            rows = [
                row | {"mbrshp_sid": hot_key} if rng.random() < 0.1 else row
                for row in rows
            ]
        if name not in NO_DUPLICATE_TABLES:
            duplicates = rng.choices(rows, k=len(rows) // 30)
            if name not in NO_CONFLICT_TABLES:
                duplicates += [
                    _corrupt_row(row, rng.choice(rows), nullable_columns, 0.2, rng)
                    for row in duplicates + [rows[0]] * 40
                ]
            rows += duplicates
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
