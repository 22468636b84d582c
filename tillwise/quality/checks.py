"""Generic data-quality checks. Each check returns its findings, and the caller decides whether to raise."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from tillwise.config import RunConfig
from tillwise.functions.numbers import decimal_literal, flag, safe_divide, sum_or_zero
from tillwise.operators.rows import union_all


class QualityError(RuntimeError):
    """Raised when a failed data-quality check must stop the run."""


def enforce_checks(findings: DataFrame, config: RunConfig) -> DataFrame:
    """Return `findings` unchanged, or raise if any row has `passed` = 0 and `stop_on_failure` is set."""
    if config.stop_on_failure and (
        failures := findings.where(col("passed") == 0).take(20)
    ):
        raise QualityError(
            "failed checks: " + "; ".join(str(row.asDict()) for row in failures)
        )
    return findings


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `df` unchanged, or raise if it has duplicate keys. Intended for the library's internal invariants."""
    if duplicate := df.groupBy(*keys).count().where(col("count") > 1).first():
        raise QualityError(
            f"expected one row per {', '.join(keys)}, but found {duplicate.asDict()}"
        )
    return df


def find_schema_differences(
    df: DataFrame, expected_schema: str, allow_extra: bool = False
) -> list[str]:
    """Return a message for each column that is missing, has the wrong type or is unexpected."""
    actual_types = {field.name: field.dataType.simpleString() for field in df.schema}
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(expected_schema)
    }
    differences = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    return differences + [
        f"{name} is unexpected"
        for name in actual_types
        if name not in expected_types and not allow_extra
    ]


def check_key_uniqueness(
    df: DataFrame, keys: Sequence[str], tolerance: float | None
) -> DataFrame:
    """Return a one-row summary counting duplicate keys and keys with conflicting rows.

    Passes if the duplicate key count is at most `tolerance` times the row count. Always passes if `tolerance` is None.
    """
    distinct_df = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    key_counts = distinct_df.groupBy(*keys).agg(
        F.sum("_copies").alias("_rows"), count("*").alias("_variants")
    )
    summary_df = key_counts.agg(
        sum_or_zero("_rows").alias("row_count"),
        count_if(col("_rows") > 1).alias("repeated_keys"),
        count_if(col("_variants") > 1).alias("conflicting_keys"),
    )
    within_tolerance = (
        lit(True)
        if tolerance is None
        else col("repeated_keys") <= decimal_literal(tolerance) * col("row_count")
    )
    return summary_df.withColumn("passed", flag(within_tolerance))


def count_column_violations(
    df: DataFrame,
    types: Mapping[str, str] | None = None,
    required: Sequence[str] = (),
    allowed: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Count cast failures, missing required values and disallowed values per column in a single pass."""
    violations: dict[tuple[str, str], Column] = {}
    for name, data_type in (types or {}).items():
        violations[name, "uncastable"] = (
            col(name).isNotNull() & col(name).try_cast(data_type).isNull()
        )
    for name in required:
        violations[name, "missing"] = col(name).isNull()
    for name, values in (allowed or {}).items():
        violations[name, "not_allowed"] = ~col(name).isin(*values)
    findings = [
        struct(
            lit(name).alias("column_name"),
            lit(violation).alias("fault"),
            count_if(condition).alias("errors"),
        )
        for (name, violation), condition in violations.items()
    ]
    summary_df = df.agg(
        array(*findings).alias("_findings"), count("*").alias("row_count")
    )
    return summary_df.select(inline("_findings"), "row_count")


def measure_key_coverage(
    left: DataFrame, right: DataFrame, keys: Sequence[str], min_coverage: float = 1.0
) -> DataFrame:
    """Return a one-row summary of distinct non-null key overlap. Passes if at least `min_coverage` of left keys match."""
    tagged_keys = union_all(
        df.select(*keys, lit(side).alias("_side")).dropna()
        for side, df in ((1, left), (2, right))
    )
    key_presence = tagged_keys.groupBy(*keys).agg(bit_or("_side").alias("_sides"))
    summary_df = key_presence.agg(
        count_if(col("_sides") == 3).alias("matched"),
        count_if(col("_sides") == 1).alias("only_left"),
        count_if(col("_sides") == 2).alias("only_right"),
    )
    left_key_count = col("matched") + col("only_left")
    return summary_df.withColumns(
        {
            "coverage": safe_divide("matched", left_key_count),
            "passed": flag(
                col("matched") >= decimal_literal(min_coverage) * left_key_count
            ),
        }
    )


def measure_group_balance(df: DataFrame, key: str, tolerance: float = 0.0) -> DataFrame:
    """Return a one-row summary counting groups whose relative deviation from the mean group size exceeds `tolerance`."""
    group_sizes = df.groupBy(key).agg(count("*").alias("rows"))
    mean_size = group_sizes.agg(avg("rows")).scalar()
    flagged_df = group_sizes.select(
        "rows",
        (F.abs(col("rows") - mean_size) > tolerance * mean_size).alias("_uneven"),
    )
    summary_df = flagged_df.agg(
        count("*").alias("groups"),
        F.min("rows").alias("fewest_rows"),
        F.max("rows").alias("most_rows"),
        count_if("_uneven").alias("uneven_groups"),
    )
    return summary_df.withColumn("passed", flag(col("uneven_groups") == 0))
