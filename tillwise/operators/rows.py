"""Helpers for deduplicating, joining, unioning and reshaping DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, sha2, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.functions.numbers import ColumnOrName

MAX_SETTINGS_ROWS_KEY = "spark.tillwise.maxSettingsRows"


def winning_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the maximum row. Non-key columns are compared left to right, with nulls lowest.

    Partial aggregation reduces each input partition before the shuffle, so skewed keys stay cheap.
    """
    value_cols = [column for column in df.columns if column not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*value_cols)).alias("_row"))
        .select(*keys, "_row.*")
    )


def lowest_hash_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest hash of all columns to avoid bias towards any value."""
    value_cols = [column for column in df.columns if column not in keys]
    hash_inputs = (
        coalesce(col(name).cast("string"), lit("__null__"))
        for name in (*keys, *value_cols)
    )
    min_hash_row = F.min(
        struct(sha2(concat_ws("||", *hash_inputs), 256).alias("_hash"), *value_cols)
    )
    return (
        df.groupBy(*keys)
        .agg(min_hash_row.alias("_row"))
        .select(*keys, "_row.*")
        .drop("_hash")
    )


def top_n(
    df: DataFrame,
    n: int,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1. Spark applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    return top_n(df, 1, by, order, "_first").drop("_first")


def left_join_all(
    df: DataFrame, dfs: Iterable[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left join several DataFrames onto `df`. Each must be unique on the join keys."""
    return reduce(lambda left, right: left.join(right, list(keys), "left"), dfs, df)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    values: Mapping[str, Column],
    var_name: str,
    value_name: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and named expression. The expressions must share a type."""
    wide_df = df.select(
        *id_cols, *(column.alias(label) for label, column in values.items())
    )
    return wide_df.unpivot(list(id_cols), list(values), var_name, value_name)


def enrich(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping | None = None,
    deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame] = winning_rows,
) -> DataFrame:
    """Left join a lookup table, first deduplicating it on the join keys to prevent fan-out.

    For columns already in `df`, the lookup only fills nulls. `defaults` fills any remaining nulls.
    """
    shared_cols = [
        column
        for column in lookup_df.columns
        if column in df.columns and column not in keys
    ]
    deduped_df = deduplicate(lookup_df, keys).withColumnsRenamed(
        {column: f"_{column}" for column in shared_cols}
    )
    joined_df = df.join(deduped_df, list(keys), "left")
    filled_df = joined_df.withColumns(
        {column: coalesce(column, f"_{column}") for column in shared_cols}
    )
    filled_df = filled_df.drop(*(f"_{column}" for column in shared_cols))
    return filled_df.fillna(dict(defaults)) if defaults else filled_df


def collect_settings_rows(df: DataFrame) -> list[Row]:
    """Collect a small config table, such as a campaign's cells, to the driver. Raise if it exceeds the row limit."""
    limit = int(df.sparkSession.conf.get(MAX_SETTINGS_ROWS_KEY, "10000"))
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(
            f"expected at most {limit} rows with the columns {df.columns}; see {MAX_SETTINGS_ROWS_KEY}"
        )
    return rows


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few literal rows. It needs no Python workers and has a known size."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct_type)), struct_type
    )
