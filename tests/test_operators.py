import random
from collections import Counter
from itertools import accumulate, product
from math import ceil

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, desc_nulls_last

from tests.builders import table, collect_sorted_rows
from tillwise.operators import rows, statistics
from tillwise.operators.fanout import cross_join_catalogue
from tillwise.operators.ordering import (
    global_top_n,
    with_running_total,
    with_global_row_number,
)
from tillwise.operators.skew import skew_join

SCHEMA = "id int, part string, value int"


@pytest.fixture(scope="module")
def skewed():
    """Return rows skewed on `part`, with a hot key, a null key and a key whose values are all null."""
    rng = random.Random(3)
    values = [None, 0, 0, 0, *range(-20, 60)]
    records = [
        (n, rng.choice(["hot"] * 8 + ["cold", None]), rng.choice(values))
        for n in range(400)
    ]
    return rng.sample([*records, (400, "empty", None)], 401)


def test_deduplication_keeps_max_row_with_nulls_ranked_lowest(spark):
    df = table(
        spark,
        SCHEMA,
        [(1, None, 9), (1, "a", None), (1, "a", 1), (1, "a", 1), (2, None, None)],
    )
    assert collect_sorted_rows(rows.winning_rows(df, ["id"])) == [
        (1, "a", 1),
        (2, None, None),
    ]


def test_enrich_does_not_fan_out_and_only_fills_nulls(spark):
    df = table(spark, "id int, part string", [(1, "own"), (2, None), (3, None)])
    source_df = table(spark, SCHEMA, [(1, "a", 1), (1, "b", 2), (2, "c", None)])
    assert collect_sorted_rows(rows.enrich(df, source_df, ["id"], {"value": 0})) == [
        (1, "own", 2),
        (2, "c", 0),
        (3, None, 0),
    ]


def test_skew_join_matches_regular_join_with_hot_key(unmerged):
    fact_df = unmerged.range(3000).selectExpr(
        "id", "nullif(if(id % 3 > 0, 7, id), 9) AS key"
    )
    lookup_df = unmerged.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        skew_join(fact_df, lookup_df, "key", "left")
    ) == collect_sorted_rows(fact_df.join(lookup_df, "key", "left"))


def test_collect_settings_rows_rejects_table_over_row_limit(unmerged):
    assert len(rows.collect_settings_rows(unmerged.range(6))) == 6
    unmerged.conf.set(rows.MAX_SETTINGS_ROWS_KEY, "5")
    with pytest.raises(ValueError, match="at most 5 rows"):
        rows.collect_settings_rows(unmerged.range(6))


@pytest.mark.parametrize("block_rows", [100, 3])
def test_cross_join_catalogue_returns_cartesian_product(unmerged, block_rows):
    entries = ["a", "a", "b", None, *"cdefghi"]
    joined_df = cross_join_catalogue(
        unmerged.range(20),
        table(unmerged, "entry string", zip(entries)),
        block_rows=block_rows,
    )
    assert Counter(collect_sorted_rows(joined_df)) == Counter(
        product(range(20), entries)
    )


def test_cross_join_with_empty_catalogue_returns_no_rows(spark):
    assert cross_join_catalogue(
        spark.range(3), table(spark, "entry string", [])
    ).isEmpty()


def test_global_row_numbers_are_contiguous_across_partitions(unmerged, skewed):
    numbered_df = with_global_row_number(
        table(unmerged, SCHEMA, skewed), [desc_nulls_last("value"), "id"]
    )
    sorted_rows = sorted(
        skewed, key=lambda row: (row[2] is None, -(row[2] or 0), row[0])
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df, "position", "id") == [
        (n, row[0]) for n, row in enumerate(sorted_rows, start=1)
    ]


@pytest.mark.parametrize("by", [[], ["part"]])
def test_running_totals_accumulate_across_range_partitions(unmerged, skewed, by):
    totals_df = with_running_total(
        table(unmerged, SCHEMA, skewed), ["id"], col("id") % 3, by
    )
    expected = []
    for group_key in {row[1] if by else "" for row in skewed}:
        ids = sorted(row[0] for row in skewed if not by or row[1] == group_key)
        running_totals = list(accumulate(n % 3 for n in ids))
        expected += [
            (n, running_total, running_totals[-1])
            for n, running_total in zip(ids, running_totals)
        ]
    assert collect_sorted_rows(totals_df, "id", "running", "overall") == sorted(
        expected
    )


@pytest.mark.parametrize("top_k_limit", [1000, 5])
def test_global_top_n_returns_same_rows_above_and_below_top_k_limit(
    unmerged, skewed, top_k_limit
):
    top_df = global_top_n(
        table(unmerged, SCHEMA, skewed), [desc("id")], 150, top_k_limit
    )
    assert collect_sorted_rows(top_df, "id") == list(zip(range(251, 401)))


def test_summary_statistics_are_exact(unmerged, skewed):
    summary_df = statistics.summarize(
        table(unmerged, SCHEMA, skewed),
        ["value"],
        ["part"],
        p01=0.01,
        median=0.5,
        p99=0.99,
    )
    stats_by_group = {row.part: row for row in summary_df.collect()}
    assert (
        stats_by_group["empty"].row_count,
        stats_by_group["empty"].value_count,
        stats_by_group["empty"].median,
    ) == (1, 0, None)
    for group_key in ("hot", "cold", None):
        values = [
            value for _, key, value in skewed if key == group_key and value is not None
        ]
        row = stats_by_group[group_key]
        assert [row.p01, row.median, row.p99] == pytest.approx(
            np.quantile(values, [0.01, 0.5, 0.99])
        )
        assert (row.mean, row.stdev) == pytest.approx(
            (np.mean(values), np.std(values, ddof=1))
        )


def test_cap_at_quantile_uses_observed_value_and_preserves_nulls(unmerged, skewed):
    values = sorted(value for *_, value in skewed if value is not None)
    cap = values[ceil(0.75 * len(values)) - 1]
    capped_df = statistics.cap_at_quantile(
        table(unmerged, SCHEMA, skewed), ["value"], 0.75
    )
    assert collect_sorted_rows(capped_df, "id", "value") == sorted(
        (n, value and min(value, cap)) for n, _, value in skewed
    )


def test_impute_mean_fills_missing_values_and_falls_back_to_zero(spark):
    ages = table(spark, "age int", [(20,), (40,), (0,), (None,)])
    assert collect_sorted_rows(statistics.impute_mean(ages, "age", sentinel=0)) == [
        (20,),
        (30,),
        (30,),
        (40,),
    ]
    assert collect_sorted_rows(
        statistics.impute_mean(ages.where("age is null"), "age")
    ) == [(0,)]
