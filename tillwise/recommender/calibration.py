"""Calibration of scores to purchase probabilities."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, greatest, least, lit, try_divide

from tillwise.functions.numbers import array_literal

STEEPNESS_LIMITS = (0.0, 100.0)
MIDPOINT_LIMITS = (-5.0, 5.0)
GRID_POINTS = 60
REFINEMENTS = 3


def _refine_grid(grid: np.ndarray, best: float, radius: int = 4) -> np.ndarray:
    """Return a finer grid spanning `radius` cells on either side of the best value."""
    index = int(np.searchsorted(grid, best))
    low = grid[max(index - radius, 0)]
    high = grid[min(index + radius, len(grid) - 1)]
    return np.union1d(np.linspace(low, high, GRID_POINTS), [best])


def _explode_values(values: np.ndarray) -> Column:
    return explode(array_literal(values.tolist(), "double"))


@dataclass(frozen=True)
class LogisticCurve:
    """The logistic function m / (1 + exp(-k (x - x0)))."""

    m: float
    k: float
    x0: float

    def __call__(self, x: Column) -> Column:
        return self.m / (1 + exp(-self.k * (x.cast("double") - self.x0)))

    @classmethod
    def fit(cls, points: DataFrame, x: str, y: str) -> Self:
        """Fit by least squares, with m in [0, 1] and k and x0 within their limits. Scans `points` several times.

        For a given k and x0 the optimal m has a closed form, so the grid search covers only those two. It starts
        with a grid that is densest over the data range, then refines it around the best cell.
        """
        x_min, x_max = points.agg(F.min(x), F.max(x)).first()
        if x_min is None:
            return cls(0.0, 0.0, 0.0)
        data_grid = np.linspace(
            *np.clip([x_min, x_max], *MIDPOINT_LIMITS), 2 * GRID_POINTS
        )
        midpoints = np.union1d(
            np.linspace(*MIDPOINT_LIMITS, 2 * GRID_POINTS), data_grid
        )
        steepness = np.union1d(
            np.geomspace(0.05, STEEPNESS_LIMITS[1], GRID_POINTS), STEEPNESS_LIMITS
        )
        for _ in range(REFINEMENTS):
            best = cls._best_on_grid(points, x, y, steepness, midpoints)
            steepness = _refine_grid(steepness, best.k)
            midpoints = _refine_grid(midpoints, best.x0)
        return best

    @classmethod
    def _best_on_grid(
        cls,
        points: DataFrame,
        x: str,
        y: str,
        steepness: np.ndarray,
        midpoints: np.ndarray,
    ) -> Self:
        sigmoid = 1 / (1 + exp(-col("k") * (col(x) - col("x0"))))
        trials = points.withColumn("k", _explode_values(steepness)).withColumn(
            "x0", _explode_values(midpoints)
        )
        sums = (
            trials.withColumn("shape", sigmoid)
            .groupBy("k", "x0")
            .agg(
                F.sum(col("shape") * col(y)).alias("cross"),
                F.sum(col("shape") * col("shape")).alias("square"),
            )
        )
        amplitude = least(greatest(try_divide("cross", "square"), lit(0.0)), lit(1.0))
        loss = col("m") * (col("m") * col("square") - 2 * col("cross"))
        return cls(
            *sums.withColumn("m", amplitude)
            .orderBy(loss, "k", "x0")
            .select("m", "k", "x0")
            .first()
        )
