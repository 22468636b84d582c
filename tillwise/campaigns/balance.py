"""Stratified sampling: split members into balanced groups, then sample whole groups."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, datediff, desc, least, lit, when

from tillwise.codes import MEMBER_COL, NEW_MEMBER_DAYS, WEEK_COL
from tillwise.functions.hashing import text_hash
from tillwise.functions.numbers import clamp, first_match, zero_if_null
from tillwise.operators.ordering import with_global_row_number
from tillwise.operators.sampling import draw_groups, serpentine_group
from tillwise.operators.statistics import discrete_quantile, cumulative_value_counts
from tillwise.sources.tables import Tables

NUM_GROUPS = 100
SPEND_CAP_QUANTILE = 0.99


def with_balancing_features(members: DataFrame, tables: Tables) -> DataFrame:
    """Add the features used to balance groups: `stratum`, `recent_spend` and `days_away`.

    New members have no meaningful decile and form a separate stratum.
    """
    recent_activity = tables.today(members).roll(
        tables.shopping, ["last_trip"], spend=[26]
    )
    return recent_activity.select(
        *members.columns,
        when(col("tenure") >= NEW_MEMBER_DAYS, col("decile"))
        .otherwise(0)
        .alias("stratum"),
        clamp("spend_26w", low=0).alias("recent_spend"),
        zero_if_null(clamp(datediff(WEEK_COL, "last_trip"), high=365)).alias(
            "days_away"
        ),
    )


class Population:
    """Members from `with_balancing_features` with a `sampling_value`: capped spend rounded up, minus `days_away / 365`."""

    def __init__(self, members: DataFrame):
        spend_distribution = cumulative_value_counts(members, value="recent_spend")
        spend_cap, self.size = spend_distribution.agg(
            discrete_quantile(SPEND_CAP_QUANTILE), zero_if_null(F.max("overall"))
        ).first()
        sampling_value = (
            ceil(least("recent_spend", lit(spend_cap))) - col("days_away") / 365
        )
        self.members = members.withColumn("sampling_value", sampling_value)


def assign_stratified_groups(
    members: DataFrame,
    size: Column | int,
    partition_cols: Sequence[Column] = (),
    offset: Column | int = 0,
) -> DataFrame:
    """Sort members by stratum and sampling value, and assign `group_nbr` 1 to 100 in serpentine order.

    The member count `size` salts the tie-break hash, so that successive samples from a shrinking audience differ. With
    `partition_cols`, partitions are sorted consecutively, each with its own `size` and `offset` (preceding row count).
    """
    sort_keys = [
        *partition_cols,
        col("stratum"),
        desc("sampling_value"),
        text_hash(MEMBER_COL, lit("||"), lit(size)),
    ]
    position = col("sample_position") - 1 - offset
    numbered = with_global_row_number(members, sort_keys, "sample_position")
    return numbered.withColumns(
        {
            "sample_position": position,
            "group_nbr": serpentine_group(position, NUM_GROUPS),
        }
    )


def assign_stratified_groups_by(
    members: DataFrame, partition_col: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Assign groups separately per `partition_col` value in a single sort, given each value's row count in `sizes`."""

    def lookup_by_partition(values: Iterable[int]) -> Column:
        return first_match(
            *((col(partition_col) == key, value) for key, value in zip(sizes, values)),
            otherwise=0,
        )

    offset = lookup_by_partition(accumulate(sizes.values(), initial=0))
    return assign_stratified_groups(
        members, lookup_by_partition(sizes.values()), [offset], offset
    )


def in_sampled_groups(group_count: int, seed: int, purpose: str) -> Column:
    """Return a predicate for whether `group_nbr` is among the `group_count` groups sampled for `purpose`."""
    return col("group_nbr").isin(draw_groups(group_count, NUM_GROUPS, seed, purpose))
