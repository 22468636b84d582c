"""Distributed column statistics: exact quantiles, summaries, outlier capping and scaling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    nullif,
    percentile_approx,
    stddev_samp,
    struct,
    when,
)

from tillwise.functions.numbers import (
    ColumnOrName,
    as_column,
    clamp,
    decimal_literal,
    zero_if_null,
    safe_divide,
)
from tillwise.operators.ordering import with_running_total
from tillwise.operators.rows import melt
from tillwise.sources.scratch import materialize


def cumulative_value_counts(
    df: DataFrame, by: Sequence[str] = (), value: str = "value"
) -> DataFrame:
    """Return each distinct value with its count (`rows`) and cumulative count (`running`).

    Unlike Spark's `percentile`, this never collects all distinct values of a group in a single task.
    Nulls are listed but excluded from the cumulative count. Aggregate the result with `quantile`.
    """
    counts_df = df.groupBy(*by, col(value).alias("value")).agg(count("*").alias("rows"))
    weight = when(col("value").isNotNull(), col("rows")).otherwise(0)
    return with_running_total(counts_df, ["value"], weight, by)


def _value_at(rank: Column) -> Column:
    return F.min(when(col("running") >= rank, col("value")))


def discrete_quantile(probability: float) -> Column:
    """Aggregate `cumulative_value_counts` output to the value at ascending rank ceil(probability * n)."""
    return _value_at(ceil(decimal_literal(probability) * col("overall")))


def quantile(probability: float) -> Column:
    """Aggregate `cumulative_value_counts` output to an exact quantile, using linear interpolation."""
    rank = decimal_literal(probability) * (col("overall") - 1) + 1
    lower = _value_at(floor(rank)).cast("double")
    upper = _value_at(ceil(rank)).cast("double")
    return lower + (upper - lower) * F.max(rank % 1).cast("double")


def summarize(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **quantiles: float
) -> DataFrame:
    """Compute counts, mean, standard deviation, min, max and the named exact quantiles per group and `measure`."""
    keys = [*by, "measure"]
    input_df = materialize(df.select(*by, *columns))
    long_df = melt(
        input_df,
        by,
        {column: col(column).cast("double") for column in columns},
        "measure",
    )
    stats_df = long_df.groupBy(struct(*keys).alias("_group")).agg(
        count("*").alias("row_count"),
        count("value").alias("value_count"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("stdev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
    )
    if quantiles:
        quantile_exprs = (
            quantile(probability).alias(name) for name, probability in quantiles.items()
        )
        stats_df = stats_df.join(
            cumulative_value_counts(long_df, keys)
            .groupBy(struct(*keys).alias("_group"))
            .agg(*quantile_exprs),
            "_group",
        )
    return stats_df.select("_group.*", *stats_df.columns[1:])


def cap_at_quantile(
    df: DataFrame, columns: Sequence[str], probability: float = 0.99
) -> DataFrame:
    """Cap each column at its discrete quantile, the value at ascending rank ceil(probability * n). Scans `df` twice."""
    long_df = melt(df, [], {column: col(column) for column in columns}, "measure")
    caps = dict(
        cumulative_value_counts(long_df, ["measure"])
        .groupBy("measure")
        .agg(discrete_quantile(probability))
        .collect()
    )
    return df.withColumns(
        {
            column: clamp(column, high=caps.get(column)).cast(
                df.schema[column].dataType
            )
            for column in columns
        }
    )


def approximate_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], accuracy: int = 100_000
) -> list:
    """Compute approximate quantiles in one pass. Each is an observed value with rank error at most n / accuracy."""
    quantiles = df.agg(
        percentile_approx(column, list(probabilities), accuracy)
    ).first()[0]
    return quantiles or [None] * len(probabilities)


def bucket_number(value: ColumnOrName, edges: Sequence) -> Column:
    """Return the 1-based bucket index: 1 plus the number of edges strictly below the value."""
    return sum(((as_column(value) > lit(edge)).cast("int") for edge in edges), lit(1))


def impute_mean(df: DataFrame, column: str, sentinel: float | None = None) -> DataFrame:
    """Replace nulls and the missing-value sentinel with the mean of the other values, or 0 if there are none."""
    valid_value = nullif(col(column), lit(sentinel)).cast("double")
    return df.withColumn(
        column, coalesce(valid_value, df.agg(avg(valid_value)).scalar(), lit(0.0))
    )


def scale_within_groups(value: ColumnOrName, by: Sequence[str], method: str) -> Column:
    """Apply `mean`, `z_score` or `min_max` scaling per group, with 0 where undefined. Group sizes must be bounded."""
    value = as_column(value)
    window = Window.partitionBy(*by)
    mean = avg(value).over(window)
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    match method:
        case "mean":
            return zero_if_null(safe_divide(value, mean))
        case "z_score":
            return zero_if_null(
                when(
                    max_value > min_value,
                    safe_divide(value - mean, stddev_samp(value).over(window)),
                )
            )
        case "min_max":
            return zero_if_null(safe_divide(value - min_value, max_value - min_value))
    raise ValueError(f"unknown scaling {method!r}")


def value_shares(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    """Compute the relative frequency (`share`) of each value within its group, including null."""
    counts_df = df.groupBy(*by, column).agg(count("*").alias("rows"))
    return counts_df.withColumn(
        "share", col("rows") / F.sum("rows").over(Window.partitionBy(*by))
    )
