"""Row-by-row comparison of a loaded table with a control extract."""

from collections.abc import Sequence
from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    sequence,
    size,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from tillwise.functions.numbers import (
    decimal_literal,
    exceeds_relative_tolerance,
    sum_or_zero,
    sum_if,
)
from tillwise.operators.ordering import with_running_total
from tillwise.operators.rows import top_n, union_all
from tillwise.session import run_in_parallel
from tillwise.sources.scratch import materialize


def _sides() -> list[Column]:
    return [
        sum_or_zero("_control").alias("_control"),
        sum_or_zero("_loaded").alias("_loaded"),
    ]


class RowComparison:
    """Joins each control row to every loaded row with the same key and counts mismatches per column.

    Unmatched control rows are compared with nulls. Numeric values may differ by `tolerance` times their
    mean; other values must be equal. Keys need not be unique: a key with more than `crowd` control rows is
    treated as skewed, and its pairs are counted from value frequencies to avoid a join explosion.
    """

    def __init__(
        self,
        control_df: DataFrame,
        loaded_df: DataFrame,
        keys: Sequence[str],
        tolerance: float = 0.005,
        crowd: int = 16,
    ):
        self.keys = list(keys)
        self.tolerance = tolerance
        self.columns = [column for column in control_df.columns if column not in keys]
        self.numeric = {
            field.name
            for field in control_df.schema
            if isinstance(field.dataType, NumericType)
        }
        renamed_df = loaded_df.select(
            *keys,
            *(col(column).alias(f"loaded_{column}") for column in self.columns),
            lit(True).alias("_found"),
        )
        self.control, self.loaded = run_in_parallel(
            control_df.sparkSession,
            partial(materialize, control_df),
            partial(materialize, renamed_df),
        )
        key_counts_df = self.control.dropna(subset=self.keys).groupBy(*keys).count()
        self.crowded = materialize(
            key_counts_df.where(col("count") > crowd).drop("count")
        )
        self._has_crowds = not self.crowded.isEmpty()
        self._pairs = materialize(self._ordinary_pairs())

    def _ordinary_sides(self) -> list[DataFrame]:
        return [
            df.join(self.crowded, self.keys, "left_anti")
            for df in (self.control, self.loaded)
        ]

    def _differs(self, column: str) -> Column:
        expected = col(column)
        actual = col(f"loaded_{column}")
        is_unequal = ~expected.eqNullSafe(actual)
        if column in self.numeric:
            return is_unequal & coalesce(
                exceeds_relative_tolerance(
                    expected, actual, decimal_literal(self.tolerance)
                ),
                lit(True),
            )
        return is_unequal

    def _ordinary_pairs(self) -> DataFrame:
        """Return the mismatched pairs for non-skewed keys, with all matching pairs collapsed into a count."""
        control_df, loaded_df = self._ordinary_sides()
        pairs_df = control_df.join(loaded_df, self.keys, "left")
        mismatched_cols = array_compact(
            array(*(when(self._differs(column), column) for column in self.columns))
        )
        flagged_df = pairs_df.withColumns(
            {"_failing": mismatched_cols, "_missing": col("_found").isNull()}
        )
        row_struct = when(
            size("_failing") > 0, struct(*pairs_df.drop("_found").columns)
        )
        return flagged_df.groupBy(
            "_failing", "_missing", row_struct.alias("_row")
        ).count()

    def _ordinary_counts(self) -> DataFrame:
        per_column_df = self._pairs.withColumn(
            "column_name", explode(lit(self.columns))
        )
        return per_column_df.groupBy("column_name").agg(
            sum_or_zero("count").alias("pairs"),
            sum_if(col("_missing"), "count").alias("missing_rows"),
            sum_if(array_contains("_failing", col("column_name")), "count").alias(
                "mismatches"
            ),
        )

    @cached_property
    def _crowded_rows(self) -> DataFrame:
        """All rows with skewed keys, tagged `_control` or `_loaded`. Unmatched keys get one loaded row of nulls."""
        matched_df = self.loaded.join(self.crowded, self.keys, "left_semi")
        unmatched_keys_df = self.crowded.join(
            matched_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        loaded_df = union_all([matched_df, unmatched_keys_df]).withColumnsRenamed(
            {f"loaded_{name}": name for name in self.columns}
        )
        control_df = self.control.join(self.crowded, self.keys, "left_semi")
        tagged_dfs = [
            control_df.withColumn("_control", lit(1)),
            loaded_df.withColumn("_loaded", lit(1)),
        ]
        return materialize(union_all(tagged_dfs))

    def _close_values(self, frequencies_df: DataFrame) -> DataFrame:
        """Count the loaded values within tolerance of each control value, using a running total over the range.

        With tolerance t, b matches a if it lies between a(2 - t)/(2 + t) and a(2 + t)/(2 - t). All three are
        multiplied by (2 + t)(2 - t), which keeps the comparison exact.
        """
        tolerance = Decimal(str(self.tolerance))
        value = col("_value")
        lower_factor = 2 - tolerance
        upper_factor = 2 + tolerance
        bounds = (
            value * decimal_literal(lower_factor * lower_factor),
            value * decimal_literal(upper_factor * upper_factor),
        )
        positions = array(
            least(*bounds),
            value * decimal_literal(lower_factor * upper_factor),
            greatest(*bounds),
        )
        sweep_events = explode(map_from_arrays(lit([-1, 0, 1]), positions)).alias(
            "_end", "_position"
        )
        events_df = frequencies_df.dropna(subset="_value").select("*", sweep_events)
        weight = when(col("_end") == 0, col("_loaded")).otherwise(0)
        cumulative_df = with_running_total(
            events_df, [*self.keys, "_position", "_end"], weight
        )
        return cumulative_df.groupBy(*self.keys, "_value", "_control").agg(
            sum_or_zero(col("_end") * col("running"))
        )

    def _agreeing(self, column: str) -> DataFrame:
        """Count control rows (`_control`) and matching loaded rows (`_agreeing`) per skewed key and column `_value`."""
        counts_df = self._crowded_rows.groupBy(
            *self.keys, col(column).alias("_value")
        ).agg(*_sides())
        if column in self.numeric:
            counts_df = counts_df.where(col("_value").isNull()).union(
                self._close_values(counts_df)
            )
        return counts_df.withColumnRenamed("_loaded", "_agreeing")

    def _crowded_sizes(self) -> DataFrame:
        return self._crowded_rows.groupBy(*self.keys).agg(
            *_sides(), count("_found").alias("matches")
        )

    def _crowded_counts(self) -> list[DataFrame]:
        """Return partial counts per column for skewed keys, where mismatches sum to all pairs minus matching pairs."""
        pair_count = sum_or_zero(col("_control") * col("_loaded"))
        totals_df = self._crowded_sizes().agg(
            pair_count.alias("pairs"),
            pair_count.alias("mismatches"),
            sum_if(col("matches") == 0, "_control").alias("missing_rows"),
        )
        adjustment = (-sum_or_zero(col("_control") * col("_agreeing"))).alias(
            "mismatches"
        )
        adjustment_dfs = (
            self._agreeing(column)
            .agg(adjustment)
            .withColumn("column_name", lit(column))
            for column in self.columns
        )
        return [
            totals_df.withColumn("column_name", explode(lit(self.columns))),
            *adjustment_dfs,
        ]

    def _ordinary_per_row(self) -> DataFrame:
        control_df, loaded_df = self._ordinary_sides()
        pairs_df = (
            control_df.groupBy(*control_df.columns)
            .count()
            .join(loaded_df, self.keys, "left")
        )
        counts_df = pairs_df.groupBy(*control_df.columns, "count").agg(
            count("_found").alias("matches"),
            *(
                count_if(self._differs(column)).alias(f"{column}_mismatches")
                for column in self.columns
            ),
        )
        return counts_df.withColumn("count", explode(sequence(lit(1), "count"))).drop(
            "count"
        )

    def _crowded_per_row(self) -> DataFrame:
        result_df = self.control.join(self._crowded_sizes().drop("_control"), self.keys)
        for column in self.columns:
            # Wrap the value in an array to make the join null-safe.
            match_counts_df = self._agreeing(column).select(
                *self.keys, array("_value").alias("_value"), "_agreeing"
            )
            result_df = result_df.withColumn("_value", array(column)).join(
                match_counts_df, [*self.keys, "_value"]
            )
            result_df = result_df.withColumn(
                f"{column}_mismatches", col("_loaded") - col("_agreeing")
            ).drop("_agreeing")
        return result_df.drop("_value", "_loaded")

    def per_row(self) -> DataFrame:
        """Return each control row with its `matches` count and `<column>_mismatches` counts (1 if unmatched)."""
        result_df = union_all(
            [
                self._ordinary_per_row(),
                *([self._crowded_per_row()] if self._has_crowds else []),
            ]
        )
        mismatch_cols = (f"{column}_mismatches" for column in self.columns)
        return result_df.withColumns(
            {
                name: when(col("matches") > 0, col(name)).otherwise(1)
                for name in mismatch_cols
            }
        )

    def summary(self) -> DataFrame:
        """Return one row per column with the total `pairs`, the `missing_rows` among them, and its `mismatches`."""
        column_names_df = self.control.sparkSession.range(1).select(
            explode(lit(self.columns)).alias("column_name")
        )
        partial_dfs = [
            column_names_df,
            self._ordinary_counts(),
            *(self._crowded_counts() if self._has_crowds else []),
        ]
        agg_exprs = (
            sum_or_zero(name).alias(name)
            for name in ("pairs", "missing_rows", "mismatches")
        )
        return union_all(partial_dfs).groupBy("column_name").agg(*agg_exprs)

    def _crowded_examples(self, column: str, limit: int) -> DataFrame:
        """Return example mismatches for skewed keys, joining only each side's extreme values, which differ most."""

        def select_extremes(df: DataFrame, value_col: str) -> DataFrame:
            skewed_df = df.join(self.crowded, self.keys, "left_semi").distinct()
            sort_key = struct(col(value_col).alias("_value"), *skewed_df.columns)
            extreme_dfs = (
                top_n(skewed_df, limit, self.keys, [ordering])
                for ordering in (sort_key, sort_key.desc())
            )
            return union_all(extreme_dfs).drop("rank").distinct()

        pairs_df = select_extremes(self.control, column).join(
            select_extremes(self.loaded, f"loaded_{column}"), self.keys, "left"
        )
        row_struct = struct(*pairs_df.drop("_found").columns)
        return pairs_df.where(self._differs(column)).select(
            lit(column).alias("column_name"), row_struct.alias("_row")
        )

    def examples(self, max_per_column: int = 5) -> DataFrame:
        """Return example mismatches for each failing column, with control and loaded values side by side."""
        non_skewed_df = self._pairs.select(
            explode("_failing").alias("column_name"), "_row"
        )
        skewed_dfs = (
            self._crowded_examples(column, max_per_column)
            for column in self.columns
            if self._has_crowds
        )
        examples_df = top_n(
            union_all([non_skewed_df, *skewed_dfs]),
            max_per_column,
            ["column_name"],
            ["_row"],
        )
        return examples_df.select("column_name", "_row.*")
