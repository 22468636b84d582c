"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned by the sort key. Each partition is numbered or summed independently and then offset by
the preceding partitions, so only one subtotal per partition is collected. A checkpoint fixes the boundaries,
so both passes see the same partitions even if an executor is lost between them. The sort key must be unique
for the result to be deterministic.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillwise.functions.numbers import ColumnOrName, as_column, array_literal
from tillwise.sources.scratch import checkpoint

TOP_K_LIMIT = 10_000

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
ROW_INDEX_MASK = (1 << 33) - 1


def _compute_partition_offsets(
    partitioned: DataFrame, subtotal: Column
) -> tuple[Column, int]:
    """Return each row's offset (the total of all preceding partitions) and the grand total."""
    subtotals = dict(partitioned.groupBy("_range").agg(subtotal).collect())
    offsets = list(
        accumulate(
            (subtotals.get(index, 0) for index in range(max(subtotals, default=0) + 1)),
            initial=0,
        )
    )
    return array_literal(offsets, "bigint")[col("_range")], offsets[-1]


def with_global_row_number(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Add a consecutive global row number, starting at 1."""
    row_index = monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    partitioned = checkpoint(
        sorted_df.withColumns({"_range": spark_partition_id(), "_row": row_index})
    )
    offset, _ = _compute_partition_offsets(partitioned, count("*"))
    return partitioned.withColumn(output_col, offset + col("_row") + 1).drop(
        "_range", "_row"
    )


def with_running_total(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    weight: ColumnOrName,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of an integer `weight`, and `overall`, the group total.

    Groups are range-partitioned too, so a heavily skewed group is still distributed across many tasks.
    """
    range_id = (
        struct(spark_partition_id().alias("_index"), *group_keys)
        if group_keys
        else spark_partition_id()
    )
    partitioned = checkpoint(
        df.repartitionByRange(*group_keys, *order).withColumns(
            {"_range": range_id, "_weight": as_column(weight)}
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumn(
        "_within", F.sum("_weight").over(running_window)
    )
    if group_keys:
        group_window = Window.partitionBy(*(f"_range.{key}" for key in group_keys))
        subtotal = col("_subtotal")
        offsets = (
            partitioned.groupBy("_range")
            .agg(F.sum("_weight").alias("_subtotal"))
            .withColumns(
                {
                    "_before": F.sum(subtotal).over(
                        group_window.orderBy("_range._index")
                    )
                    - subtotal,
                    "overall": F.sum(subtotal).over(group_window),
                }
            )
        )
        with_offsets = local_sums.join(offsets, "_range")
    else:
        offset, grand_total = _compute_partition_offsets(partitioned, F.sum("_weight"))
        with_offsets = local_sums.withColumns(
            {"_before": offset, "overall": lit(grand_total).cast("bigint")}
        )
    return with_offsets.select(
        *df.columns, (col("_before") + col("_within")).alias("running"), "overall"
    )


def global_top_n(
    df: DataFrame, order: Sequence[ColumnOrName], n: int, top_k_limit: int = TOP_K_LIMIT
) -> DataFrame:
    """Return the first `n` rows by `order`. Above `top_k_limit`, filter on row number to avoid a single-task merge."""
    if n <= top_k_limit:
        return df.orderBy(*order).limit(n)
    return (
        with_global_row_number(df, order, "_position")
        .where(col("_position") <= n)
        .drop("_position")
    )
