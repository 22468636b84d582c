"""Non-negative matrix factorisation of implicit feedback using alternating least squares (ALS).

The number of members is unbounded but the number of categories is capped, so category factors (`traits`) are sent to
every task while member factors (`tastes`) stay local to the task that solves them. Each task accumulates their
contributions to the categories' normal equations, and only those partial sums are shuffled. An iteration is one scan
of the ratings, regardless of partitioning, and popular categories cause no data skew.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from math import prod
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, struct

from tillwise.codes import CATEGORY_COL, MEMBER_COL
from tillwise.operators.batches import (
    Batches,
    Columns,
    as_list_array,
    split_batches,
    map_arrow,
    sum_arrays,
)
from tillwise.operators.rows import create_literal_table, collect_settings_rows
from tillwise.recommender import equations
from tillwise.recommender.matrix import Interactions
from tillwise.recommender.ratings import RatingSpec
from tillwise.sources.outputs import Outputs
from tillwise.sources.scratch import materialize

# Maximum number of member-category cells that a task holds in one dense block.
BLOCK_CELLS = 1 << 20


@dataclass(frozen=True)
class FactorSettings:
    """ALS hyperparameters. `ratings` selects `normalised` units, or raw `units`, `sales`, `trips` or `binary` input.

    `by_cycle`, `by_member` and `by_size` toggle the individual `RatingSpec` steps. By default, the first two are
    enabled for `normalised` ratings and all are disabled for raw ratings.
    """

    rank: int = 10
    regularisation: float = 0.1
    alpha: float = 1
    iterations: int = 10
    ratings: str = "normalised"
    by_cycle: bool | None = None
    by_member: bool | None = None
    by_size: bool = False

    @property
    def recipe(self) -> RatingSpec:
        is_normalised = self.ratings == "normalised"
        by_cycle, by_member = (
            is_normalised if flag is None else flag
            for flag in (self.by_cycle, self.by_member)
        )
        return RatingSpec(
            "units" if is_normalised else self.ratings,
            by_cycle,
            by_member,
            self.by_size,
        )


@dataclass(frozen=True)
class FactorModel:
    """Member factors (`tastes`) keyed by 64-bit member id, and factors (`traits`) for each of the sorted `categories`.

    Factors are single precision, so their products are exact doubles and a score is the same wherever it is computed.
    """

    tastes: DataFrame
    categories: Sequence[str]
    traits: np.ndarray

    def category_table(self) -> DataFrame:
        rows = zip(self.categories, range(len(self.categories)), self.traits.tolist())
        return create_literal_table(
            self.tastes.sparkSession,
            rows,
            f"{CATEGORY_COL} string, id int, traits array<float>",
        )

    def save(self, out: Outputs, name: str) -> None:
        """Publish member and category factors as one table set, since factors from different fits are incompatible."""
        out.table_set(
            name,
            {"members": self.tastes, "categories": self.category_table().coalesce(1)},
        )

    @classmethod
    def load(cls, out: Outputs, name: str) -> Self:
        tables = out.read_table_set(name)
        rows = sorted(collect_settings_rows(tables["categories"]))
        category_factors = (
            np.array([row.traits for row in rows], np.float32)
            if rows
            else np.empty((0, 1), np.float32)
        )
        return cls(
            tables["members"], [row[CATEGORY_COL] for row in rows], category_factors
        )

    def _score(self) -> Column:
        return sum(
            col("taste")[i].cast("double") * col("traits")[i]
            for i in range(self.traits.shape[1])
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the model's `score` to `pairs`, dropping rows whose member or category was not seen in training."""
        with_factors = pairs.join(self.tastes, MEMBER_COL).join(
            self.category_table(), CATEGORY_COL
        )
        return with_factors.select(*pairs.columns, self._score().alias("score"))

    def slate(
        self, interactions: Interactions, category_features: DataFrame | None = None
    ) -> DataFrame:
        """Score the full slate. Factors are joined before the cross join to avoid shuffling the dense pairs."""
        factors = self.category_table().drop("id")
        features = (
            factors.join(category_features, CATEGORY_COL, "left")
            if category_features
            else factors
        )
        slate = interactions.slate(features, self.tastes)
        return (
            slate.where(col("traits").isNotNull())
            .withColumn("score", self._score())
            .drop("taste", "traits")
        )


def to_dense_matrix(
    sparse_rows: pa.ListArray, field: str, width: int, fill_value: object
) -> np.ndarray:
    """Convert lists of structs to dense matrix rows, placing each struct's `field` at column index `id`."""
    entries = sparse_rows.flatten()
    dense = np.full((len(sparse_rows), width), fill_value)
    row_indices = np.repeat(
        np.arange(len(sparse_rows)), sparse_rows.value_lengths().to_numpy()
    )
    dense[row_indices, entries.field("id").to_numpy()] = entries.field(field).to_numpy(
        zero_copy_only=False
    )
    return dense


@dataclass(frozen=True)
class _FitState:
    """The settings and current category factors of an ALS fit in progress."""

    settings: FactorSettings
    traits: np.ndarray

    @classmethod
    def start(cls, settings: FactorSettings, num_categories: int, seed: int) -> Self:
        initial_factors = np.abs(
            np.random.default_rng(seed).normal(size=(num_categories, settings.rank))
        )
        return cls(
            settings,
            initial_factors / np.linalg.norm(initial_factors, axis=1, keepdims=True),
        )

    @property
    def sums_shape(self) -> tuple[int, int]:
        return equations.sums_shape(*self.traits.shape)

    def _solve(self, sums: np.ndarray) -> np.ndarray:
        return equations.solve_factors(
            sums, self.settings.rank, self.settings.regularisation
        )

    def tastes(self, ratings: np.ndarray) -> np.ndarray:
        return self._solve(
            equations.compute_partial_sums(ratings, self.traits, self.settings.alpha)
        )

    def category_sums(self, ratings: np.ndarray) -> np.ndarray:
        return equations.compute_partial_sums(
            ratings.T, self.tastes(ratings), self.settings.alpha
        )

    def advanced(self, sums: np.ndarray) -> Self:
        return _FitState(self.settings, self._solve(sums.reshape(self.sums_shape)))


def _rating_blocks(
    batches: Batches, fits: Sequence[_FitState]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    num_categories = len(fits[0].traits)
    for block in split_batches(
        batches,
        BLOCK_CELLS // max(num_categories, *(fit.settings.rank**2 for fit in fits)),
    ):
        yield block[MEMBER_COL], to_dense_matrix(
            block["rated"], "rating", num_categories, 0.0
        )


def _category_sums(batches: Batches, fits: Sequence[_FitState]) -> Iterator[np.ndarray]:
    for _, ratings in _rating_blocks(batches, fits):
        yield np.concatenate([fit.category_sums(ratings).ravel() for fit in fits])


def _member_factors(batches: Batches, fit: _FitState) -> Iterator[Columns]:
    for member_ids, ratings in _rating_blocks(batches, [fit]):
        yield {
            MEMBER_COL: member_ids,
            "taste": as_list_array(fit.tastes(ratings).astype(np.float32)),
        }


class TrainingSet:
    """Positive ratings of distinct member-category pairs, materialized as one row per member for reuse across fits."""

    def __init__(self, ratings: DataFrame):
        self.categories = sorted(
            row[CATEGORY_COL]
            for row in collect_settings_rows(ratings.select(CATEGORY_COL).distinct())
        )
        ids = create_literal_table(
            ratings.sparkSession,
            enumerate(self.categories),
            f"id int, {CATEGORY_COL} string",
        )
        rating_list = collect_list(
            struct("id", col("rating").cast("double").alias("rating"))
        ).alias("rated")
        self.baskets = materialize(
            ratings.join(broadcast(ids), CATEGORY_COL)
            .groupBy(MEMBER_COL)
            .agg(rating_list)
        )

    def fit(self, settings: FactorSettings, seed: int) -> FactorModel:
        return self.fit_together([settings], seed)[0]

    def fit_together(
        self, trials: Sequence[FactorSettings], seed: int
    ) -> list[FactorModel]:
        """Fit several models with shared scans. Member factors are recomputed on every read until a model is saved."""
        fits = [
            _FitState.start(settings, len(self.categories), seed) for settings in trials
        ]
        for iteration in range(max(settings.iterations for settings in trials)):
            active_fits = {
                index: fit
                for index, fit in enumerate(fits)
                if iteration < fit.settings.iterations
            }
            end_offsets = np.cumsum(
                [prod(fit.sums_shape) for fit in active_fits.values()]
            )
            sums = sum_arrays(
                self.baskets,
                partial(_category_sums, fits=[*active_fits.values()]),
                (end_offsets[-1],),
            )
            for index, fit_sums in zip(active_fits, np.split(sums, end_offsets)):
                fits[index] = fits[index].advanced(fit_sums)
        return [self._model(fit) for fit in fits]

    def _model(self, fit: _FitState) -> FactorModel:
        member_factors = map_arrow(
            self.baskets,
            partial(_member_factors, fit=fit),
            f"{MEMBER_COL} bigint, taste array<float>",
        )
        return FactorModel(
            member_factors, self.categories, fit.traits.astype(np.float32)
        )
