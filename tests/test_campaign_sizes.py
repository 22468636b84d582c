"""Tests for per-task data volume during offer ranking and assignment."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import table, collect_sorted_rows
from tests.running import get_physical_plan
from tillwise.campaigns.assignment import select_cell_layout_slots
from tillwise.operators.fanout import TASK_ROWS_SETTING
from tillwise.ranking.pool import build_pool_without_history
from tillwise.ranking.strategies import Random, Waterfall
from tillwise.sources.scratch import materialize


@pytest.mark.parametrize("members", [800, 2400])
def test_ranking_partition_size_is_bounded_regardless_of_compression(spark, members):
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "10000")
    offers_df = table(
        session,
        "experiment_id int, cpn_nbr string, cpn_type string",
        [(7, "o1", "article")],
    )
    pool = build_pool_without_history(
        materialize(session.range(members).toDF("mbrshp_sid")), offers_df
    )
    ranked_df = Waterfall((Random(), Random(shared=True))).rank(pool, 2)
    partition_sizes = [
        size for _, size in ranked_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == members and max(partition_sizes) < 150


def test_member_slots_are_not_broadcast(spark):
    slots_df = spark.range(40).selectExpr(
        "id div 2 as mbrshp_sid",
        "if(id % 2 = 0, 'A', 'B') as layout",
        "1 as slot_nbr",
        "string(id) as cpn_nbr",
        "0 as is_backfill",
    )
    member_cells_df = spark.range(20).selectExpr("id as mbrshp_sid", "5 as cell_id")
    cells_df = table(
        spark, "cell_id int, experiment_id int, construct_id string", [(5, 7, "B")]
    )
    selected_df = select_cell_layout_slots(
        materialize(slots_df), member_cells_df, cells_df
    )
    assert "BroadcastHashJoin [mbrshp_sid" not in get_physical_plan(selected_df)
    assert collect_sorted_rows(selected_df, "mbrshp_sid", "cpn_nbr") == [
        (member, str(2 * member + 1)) for member in range(20)
    ]
