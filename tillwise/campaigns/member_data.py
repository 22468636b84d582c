"""Build the member table used for campaign segmentation by joining additional sources to the audience."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillwise.codes import MEMBER_COL
from tillwise.features.transactions import compute_activity
from tillwise.loading.sites import SITE, find_fuel_start_weeks
from tillwise.operators.rows import enrich, lowest_hash_rows
from tillwise.sources.tables import Tables
from tillwise.sources.versions import read_parquet


def _get_effective_history(tables: Tables) -> DataFrame:
    return tables.raw("member_history").where(
        lit(tables.as_of).between(col("eff_dt"), col("exp_dt"))
    )


def _compute_recent_activity(tables: Tables) -> DataFrame:
    members = tables.today(tables.members.select(MEMBER_COL))
    return members.roll(
        compute_activity(tables.receipts, tables.lines),
        trips=[12, 26, 52],
        spend=[12, 26, 52],
    )


def _get_home_site_fuel_start(tables: Tables) -> DataFrame:
    return find_fuel_start_weeks(tables.lines).withColumnRenamed(
        SITE, "club_of_frequency"
    )


DERIVED_TABLES: Mapping[str, Callable[[Tables], DataFrame]] = {
    "history_in_force": _get_effective_history,
    "recent_shopping": _compute_recent_activity,
    "home_site_fuel": _get_home_site_fuel_start,
}


@dataclass(frozen=True)
class MemberSource:
    """A lookup source whose `columns` are joined on `keys`. `table` is a `DERIVED_TABLES` key or a Parquet path."""

    table: str
    keys: Sequence[str]
    columns: Sequence[str]
    defaults: Mapping[str, object] = field(default_factory=dict)

    def attach(self, members: DataFrame, tables: Tables) -> DataFrame:
        """Join the source columns to `members`, filling nulls in any that already exist.

        The source is deduplicated on the join keys, so the join never duplicates a member.
        """
        build_table = DERIVED_TABLES.get(self.table)
        lookup = (
            build_table(tables)
            if build_table
            else read_parquet(tables.spark, self.table)
        )
        return enrich(
            members,
            lookup.select(*self.keys, *self.columns),
            self.keys,
            self.defaults,
            lowest_hash_rows,
        )


MEMBER_ATTRIBUTE_COLUMNS = ("rwds_mbr_ind", "club_of_frequency")
STANDARD_SOURCES = (
    MemberSource(
        "history_in_force",
        [MEMBER_COL],
        ["mbrshp_stat_cd", *MEMBER_ATTRIBUTE_COLUMNS],
        {"mbrshp_stat_cd": "UNKNOWN"},
    ),
    MemberSource(
        "recent_shopping",
        [MEMBER_COL],
        ["trips_52w", "spend_26w"],
        {"trips_52w": 0, "spend_26w": 0},
    ),
    MemberSource("home_site_fuel", ["club_of_frequency"], ["first_fuel_week"]),
)


def join_member_sources(
    members: DataFrame, tables: Tables, sources: Sequence[MemberSource | Mapping]
) -> DataFrame:
    """Join the sources in order, so a later source can use a column from an earlier one as its join key."""
    sources = [
        source if isinstance(source, MemberSource) else MemberSource(**source)
        for source in sources
    ]
    columns = [
        MEMBER_COL,
        *(column for source in sources for column in source.columns),
        *members.columns,
    ]
    for source in sources:
        members = source.attach(members, tables)
    return members.select(*dict.fromkeys(columns))
