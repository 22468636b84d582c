"""Cross joins and partition sizing for dense tables that pair every member with every offer, category or site."""

import posixpath
from itertools import groupby
from math import ceil
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from tillwise.sources import files

BLOCK_ROWS = 20_000
SHARDS = 64

# On-disk bytes per task for `repartition_for_fanout`. Rows grow roughly 50x after decompression and fan-out.
TASK_BYTES_SETTING = "spark.tillwise.storedBytesPerTask"
TASK_BYTES = 8 << 20
MEASURED_FILES = 32

# Rows per task when the row count is known. Aggregation uses hundreds of bytes per row, regardless of compression.
TASK_ROWS_SETTING = "spark.tillwise.rowsPerTask"
TASK_ROWS = 500_000


def get_task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count if set, with a minimum of one task per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def get_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))


def tasks_for_rows(spark: SparkSession, row_count: int) -> int:
    """Return a task count large enough to process `row_count` rows within the rows-per-task limit."""
    return max(get_task_count(spark), ceil(row_count / get_rows_per_task(spark)))


def estimate_stored_bytes(df: DataFrame) -> float:
    """Estimate the total size of a DataFrame's input files, sampling in directories that contain many."""
    total_bytes = 0.0
    for _, directory_files in groupby(
        sorted(map(unquote, df.inputFiles())), posixpath.dirname
    ):
        paths = list(directory_files)
        sampled_paths = paths[:: ceil(len(paths) / MEASURED_FILES)]
        total_bytes += len(paths) * fmean(
            files.size(df.sparkSession, path) for path in sampled_paths
        )
    return total_bytes


def repartition_for_fanout(
    df: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by key before a step that multiplies rows.

    Adaptive query execution sizes tasks by their input and would coalesce partitions that are about to grow. Unless
    `tasks` is given, the partition count scales with input file size, so more data means more tasks, not larger ones.
    """
    if tasks is None:
        tasks = max(
            get_task_count(df.sparkSession),
            ceil(estimate_stored_bytes(df) / get_bytes_per_task(df.sparkSession)),
        )
    return df.repartition(tasks, *keys)


def group_by_high_cardinality(df: DataFrame, *keys: str) -> GroupedData:
    """Group by high-cardinality keys that produce nearly as many groups as rows.

    A plain `groupBy` would partially aggregate every group in an input split, then shuffle to a fixed number of tasks.
    Repartitioning first skips the map-side aggregation and gives evenly sized, bounded partitions.
    """
    return repartition_for_fanout(df, *keys).groupBy(*keys)


def cross_join_catalogue(
    df: DataFrame,
    catalogue: DataFrame,
    at_most: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cross join `df` with `catalogue`.

    The catalogue is counted unless `at_most` gives a guaranteed upper bound on its size. Up to
    `block_rows` entries are sent to each task as one array and exploded locally, which preserves the
    partitioning of `df` and avoids shuffling it. A larger catalogue is split into blocks of about that
    size, which are matched to shards of `df` in a sort-merge join.
    """
    catalogue_size = catalogue.count() if at_most is None else at_most
    entries = collect_list(struct(*catalogue.columns))
    if catalogue_size <= block_rows:
        return df.select("*", inline(catalogue.agg(entries).scalar()))

    num_blocks = -(-catalogue_size // block_rows)
    catalogue_blocks = (
        catalogue.groupBy(
            pmod(F.hash(*catalogue.columns), lit(num_blocks)).alias("_block")
        )
        .agg(entries.alias("_entries"))
        .withColumn("_shard", explode(sequence(lit(0), lit(SHARDS - 1))))
    )
    sharded = df.select(
        "*",
        pmod(F.hash(*df.columns), lit(SHARDS)).alias("_shard"),
        explode(sequence(lit(0), lit(num_blocks - 1))).alias("_block"),
    )
    return sharded.join(catalogue_blocks.hint("merge"), ["_block", "_shard"]).select(
        *df.columns, inline("_entries")
    )
