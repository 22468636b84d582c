"""Connected components using alternating small-star and large-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from tillwise.llm.common.storage import store
from tillwise.operators.skew import skew_join
from tillwise.sources.scratch import release_materialized_tables


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest node among them."""
    joined = skew_join(edges, lowest.withColumnRenamed("node", "high"), "high")
    return joined.select(
        explode(array("high", "low")).alias("high"), col("lowest").alias("low")
    )


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return skew_join(edges, lowest.withColumnRenamed("node", "low"), "low").select(
        "high", col("lowest").alias("low")
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` (the smallest reachable id) for an edge list with two id columns.

    The smallest id of each component is omitted. The edge count never grows, the number of iterations is
    logarithmic in the longest path, and no node's adjacency list is ever collected in one place.
    """
    id_cols = pairs.columns
    edges = store(
        pairs.select(
            greatest(*id_cols).alias("high"), least(*id_cols).alias("low")
        ).where("high > low")
    )
    for step in cycle((_small_star, _large_star)):
        symmetric = edges.union(edges.select("low", "high")).toDF("node", "other")
        node_stats = store(
            symmetric.groupBy("node").agg(
                F.min("other").alias("first"), F.max("other").alias("last")
            )
        )
        if node_stats.where("first < node AND first < last").isEmpty():
            release_materialized_tables(edges)
            return (
                node_stats.where("first < node")
                .select("node", "first")
                .toDF("doc_id", "component_id")
            )
        lowest = node_stats.select("node", least("node", "first").alias("lowest"))
        previous_edges = edges
        edges = store(step(edges, lowest).where("high > low").distinct())
        release_materialized_tables(previous_edges, node_stats)
