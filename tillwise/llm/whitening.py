"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Vectors are quantised to integers, whose cross-products are summed and centred in exact arithmetic. The
covariance is therefore independent of partitioning, and a large mean causes no loss of precision.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, size

from tillwise.llm.bit_slices import compute_moments
from tillwise.llm.common.batches import Columns, map_batches, map_partitions
from tillwise.operators.batches import as_matrix, as_list_array, sum_arrays

# Maximum distance of a quantised value from the zero point, so that the difference of two values fits in 64 bits.
MAX_GRID_MAGNITUDE = 2.0**61

# Batches of high-dimensional vectors have few rows. Buffer them into blocks, since each block costs O(width^2).
BLOCK_ROWS = 4096

# Sums are shuffled as signed digits of this many bits, so two billion blocks can be added without overflow.
DIGIT_BITS = 32
DECIMAL_LIMIT = 10**38


@dataclass(frozen=True)
class QuantisationGrid:
    """Quantisation parameters that map a value `c` to the integer floor(`scale` * c) + `zero_point`."""

    scale: float = 4096
    zero_point: int = 0

    def points(
        self, batch: pa.RecordBatch, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the batch's all-finite vectors, and those vectors quantised to integer rows."""
        embeddings = as_matrix(batch["embedding"], width)
        is_finite = np.isfinite(embeddings).all(axis=1)
        limit = MAX_GRID_MAGNITUDE / self.scale
        return (
            is_finite,
            np.floor(embeddings[is_finite].clip(-limit, limit) * self.scale).astype(
                np.int64
            )
            + self.zero_point,
        )


def _most_common_dimension(vectors: DataFrame) -> int:
    width_counts = (
        vectors.groupBy(size("embedding").alias("width")).count().where("width > 0")
    )
    most_common = width_counts.orderBy(desc("count"), desc("width")).first()
    return most_common.width if most_common else 0


def _filter_by_dimension(vectors: DataFrame, width: int) -> DataFrame:
    return vectors.where(size("embedding") == width).select(
        col("vec_id").cast("long"), "embedding"
    )


def _iter_quantised_blocks(
    batches: Iterator[pa.RecordBatch], grid: QuantisationGrid, width: int
) -> Iterator[np.ndarray]:
    """Yield non-empty blocks of quantised finite vectors. All but the last have at least `BLOCK_ROWS` rows."""
    buffer = []
    for batch in batches:
        buffer.append(grid.points(batch, width)[1])
        if sum(map(len, buffer)) >= BLOCK_ROWS:
            block, buffer = np.concatenate(buffer), []
            yield block
    if any(map(len, buffer)):
        yield np.concatenate(buffer)


def _partition_moments(
    batches: Iterator[pa.RecordBatch], grid: QuantisationGrid, width: int
) -> Iterator[Columns]:
    upper_indices = np.flatnonzero(np.tri(width + 1, dtype=bool).T)
    digits_by_shift = defaultdict(int)
    for block in _iter_quantised_blocks(batches, grid, width):
        upper_triangle = compute_moments(block).take(upper_indices)
        signs = np.sign(upper_triangle)
        remaining = np.abs(upper_triangle)
        shift = 0
        while remaining.any():
            digits_by_shift[shift] += (signs * (remaining % (1 << DIGIT_BITS))).astype(
                np.int64
            )
            remaining = remaining >> DIGIT_BITS
            shift = shift + DIGIT_BITS
    for shift, digits in digits_by_shift.items():
        yield {
            "cell": upper_indices,
            "place": np.full(len(upper_indices), shift),
            "digit": digits,
        }


def compute_exact_moments(
    vectors: DataFrame, grid: QuantisationGrid, width: int
) -> np.ndarray:
    """Aggregate `bit_slices.compute_moments` over all finite vectors of dimension `width`.

    Only the upper triangle of each partition's sums is shuffled.
    """
    moments_fn = partial(_partition_moments, grid=grid, width=width)
    digits = map_partitions(
        _filter_by_dimension(vectors, width).drop("vec_id"),
        moments_fn,
        "cell long, place long, digit long",
    )
    digit_sums = digits.groupBy("cell", "place").agg(F.sum("digit")).toArrow()
    indices, shifts, sums = (column.to_numpy() for column in digit_sums.columns)
    upper = np.zeros((width + 1, width + 1), object)
    np.add.at(upper.reshape(-1), indices, sums.astype(object) << shifts.astype(object))
    return upper + np.triu(upper, 1).T


@dataclass(frozen=True)
class WhiteningModel:
    """A PCA whitening model fitted to `count` quantised vectors with per-dimension `sums`.

    Each column of `axes` is a unit principal axis, in descending order of `variances`. `trace` is the total variance.
    """

    grid: QuantisationGrid
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    trace: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.trace

    def _centre(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the valid-row mask, those rows' integer offsets from the floored mean, and their whitened vectors."""
        count = max(self.count, 1)
        is_finite, quantised = self.grid.points(batch, len(self.sums))
        offsets = quantised - (self.sums // count).astype(np.int64)
        centred = offsets - (self.sums % count / count).astype(np.float64)
        return is_finite, offsets, centred @ (self.axes / np.sqrt(self.variances))

    def _deviations(self, offsets: np.ndarray) -> pa.Array:
        max_magnitude = self.count * (int(np.abs(offsets).max(initial=0)) + 1)
        dtype = np.int64 if max_magnitude**2 * len(self.sums) < 2**63 else object
        scaled = offsets.astype(dtype) * self.count - (
            self.sums % max(self.count, 1)
        ).astype(dtype)
        squared_distances = (scaled * scaled).sum(axis=1).tolist()
        return pa.array(
            [value if value < DECIMAL_LIMIT else None for value in squared_distances],
            pa.decimal128(38),
        )

    def apply(self, batch: pa.RecordBatch) -> Columns:
        is_finite, offsets, whitened = self._centre(batch)
        ids = batch["vec_id"].filter(is_finite)
        return {
            "vec_id": ids,
            "whitened": as_list_array(whitened),
            "deviation": self._deviations(offsets),
        }

    def whitened_moments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[np.ndarray]:
        for batch in batches:
            whitened = self._centre(batch)[2]
            augmented = np.column_stack([np.ones(len(whitened)), whitened])
            yield augmented.T @ augmented


def fit_whitening(
    vectors: DataFrame,
    num_components: int | None = None,
    grid: QuantisationGrid = QuantisationGrid(),
) -> WhiteningModel:
    """Fit the top principal components to all valid rows of a DataFrame with `vec_id` and `embedding` columns.

    A vector is invalid if it is null or empty, contains a null or non-finite value, or differs from the most
    common dimension (the larger one on a tie). Duplicate rows are all counted, and other columns are ignored.
    Zero-variance directions cannot be scaled and are dropped, so an empty or single-vector input yields no
    components. Components with equal variance form an arbitrary but deterministic basis of their subspace.
    Each component's sign is chosen so that its largest-magnitude entry is positive.
    """
    moments = compute_exact_moments(vectors, grid, _most_common_dimension(vectors) or 1)
    count, sums = moments[0, 0], moments[0, 1:]
    covariance = (
        (count * moments[1:, 1:] - np.outer(sums, sums)) / max(count, 1) ** 2
    ).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    tolerance = len(sums) * np.finfo(np.float64).eps * variances[-1]
    top_indices = np.flatnonzero(variances > tolerance)[::-1][:num_components]
    signs = np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(axes))])
    return WhiteningModel(
        grid,
        count,
        sums,
        (axes * signs)[:, top_indices],
        variances[top_indices],
        float(covariance.trace()),
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Return `vec_id`, the `whitened` vector and `deviation` for each valid row, keeping null and duplicate ids.

    The deviation is the squared distance from the mean in units of 1 / `count` of a quantisation step, which makes
    it an exact integer. It is null if it exceeds 38 digits. No shuffle is required.
    """
    schema = "vec_id long, whitened array<double>, deviation decimal(38,0)"
    return map_batches(
        _filter_by_dimension(vectors, len(model.sums)), model.apply, schema
    )


def identity_error(vectors: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

    On the training data this is rounding error; on other data it measures drift.
    """
    num_components = len(model.variances)
    embeddings = _filter_by_dimension(vectors, len(model.sums)).drop("vec_id")
    moments = sum_arrays(
        embeddings, model.whitened_moments, (num_components + 1, num_components + 1)
    )
    means = moments / max(moments[0, 0], 1)
    return float(
        np.abs(
            means[1:, 1:]
            - np.outer(means[0, 1:], means[0, 1:])
            - np.eye(num_components)
        ).max(initial=0)
    )
