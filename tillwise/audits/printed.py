"""Reconciliation of the figures printed on members' mailings against their current values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillwise.audits.content import explode_breakdowns
from tillwise.codes import MEMBER_COL, WEEK_COL
from tillwise.features import families
from tillwise.features.transactions import build_visits
from tillwise.functions.members import tenure_days
from tillwise.functions.numbers import flag
from tillwise.operators.panel import Panel
from tillwise.operators.rows import winning_rows
from tillwise.operators.statistics import summarize
from tillwise.sources.tables import Tables

PRINTED_FEED = "printed_mail"

# Savings mailing format: each field's slot, each figure's data type, and the versions that show figures.
SLOT_MAP = {
    "version": 13,
    "savings": 15,
    "trips": 18,
    "category": 19,
    "fuel_trips": 20,
    "tenure": 21,
}
FIGURES = {
    "savings": "bigint",
    "trips": "bigint",
    "fuel_trips": "bigint",
    "category": "string",
    "tenure": "int",
}
VERSIONS_WITH_FIGURES = ("A", "B")


def compute_member_figures(tables: Tables, panel: Panel) -> DataFrame:
    """Compute the `FIGURES` columns for each member of a single-week panel."""
    enriched = (
        panel.with_attributes(
            families.total_savings(tables, panel), "total_savings_52w"
        )
        .with_attributes(families.most_shopped(tables, panel), "first_category")
        .with_attributes(tables.members, "mbrshp_enr_dt")
        .roll(build_visits(tables.lines_with_repeats), trips=[52], fuel_trips=[52])
    )
    figure_cols = (
        "total_savings_52w",
        "trips_52w",
        "fuel_trips_52w",
        "first_category",
        tenure_days(col(WEEK_COL)),
    )
    return enriched.select(MEMBER_COL, *figure_cols).toDF(MEMBER_COL, *FIGURES)


def parse_printed_figures(
    mail_file: DataFrame, slots: Mapping[str, int], versions: Sequence[str]
) -> DataFrame:
    """Parse a string-typed mail file into one row per member for the given versions. Malformed numbers become null."""
    parsed = mail_file.select(
        col(MEMBER_COL).cast("bigint"),
        col(f"cpn{slots['version']}").alias("version"),
        *(
            col(f"cpn{slots[name]}").try_cast(dtype).alias(f"printed_{name}")
            for name, dtype in FIGURES.items()
        ),
    )
    return winning_rows(parsed.where(col("version").isin(list(versions))), [MEMBER_COL])


def compare_figures(printed: DataFrame, current: DataFrame) -> DataFrame:
    joined = printed.join(
        current.withColumnsRenamed({name: f"cube_{name}" for name in FIGURES}),
        MEMBER_COL,
        "left",
    )
    return joined.select(
        MEMBER_COL,
        "version",
        *(f"{prefix}_{name}" for name in FIGURES for prefix in ("printed", "cube")),
        (col("printed_savings") - col("cube_savings"))
        .cast("decimal(18,4)")
        .alias("savings_gap"),
        flag(~col("printed_category").eqNullSafe(col("cube_category"))).alias(
            "category_differs"
        ),
    )


def summarize_figures(comparison: DataFrame) -> DataFrame:
    """Compute null count, mean, p01 and p99 of each printed and current number: overall, by fee tier and by tenure."""
    numeric_cols = [
        f"{prefix}_{name}"
        for name, dtype in FIGURES.items()
        if dtype != "string"
        for prefix in ("printed", "cube")
    ]
    summary = summarize(
        explode_breakdowns(comparison, numeric_cols),
        numeric_cols,
        ["breakdown", "bucket"],
        p01=0.01,
        p99=0.99,
    )
    null_count = (col("row_count") - col("value_count")).alias("null_count")
    return summary.select(
        "breakdown", "bucket", "measure", null_count, "mean", "p01", "p99"
    )
