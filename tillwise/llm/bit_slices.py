"""Exact sums of products of integer columns, computed with bitwise AND and popcount over their bit planes."""

import numpy as np

WORD_BITS = 64

# Number of words ANDed per tile, kept small enough to fit in the CPU cache.
TILE_WORDS = 1 << 17


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit-slice a non-negative integer matrix: `planes[b, j]` holds bit `b` of column `j`, packed 64 rows per word."""
    columns = np.pad(values.T, ((0, 0), (0, -len(values) % WORD_BITS)))
    planes = np.empty(
        (int(values.max()).bit_length(), len(columns), columns.shape[1] // 8), np.uint8
    )
    for bit, plane in enumerate(planes):
        plane[:] = np.packbits(columns & 1 << bit != 0, axis=1)
    return planes.view(np.uint64)


def _count_shared_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the rows where both bits are set, for each pair of columns from the `left` and `right` planes."""
    columns_per_tile = max(TILE_WORDS // right.size, 1)
    tiles = (
        left[start : start + columns_per_tile, None] & right
        for start in range(0, len(left), columns_per_tile)
    )
    return np.concatenate(
        [np.bitwise_count(tile).sum(axis=2, dtype=np.int64) for tile in tiles]
    )


def _count_shared_bits_at_weight(planes: np.ndarray, weight: int) -> np.ndarray:
    """Sum the shared bit counts over all ordered pairs of planes whose indices add up to `weight`."""
    low_bits = range(max(weight - len(planes) + 1, 0), (weight + 1) // 2)
    counts = np.zeros((planes.shape[1],) * 2, np.int64)
    for low_bit in low_bits:
        counts += _count_shared_bits(planes[low_bit], planes[weight - low_bit])
    middle_plane = planes[weight // 2]
    return (
        counts
        + counts.T
        + (0 if weight % 2 else _count_shared_bits(middle_plane, middle_plane))
    )


def compute_moments(rows: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of `rows` with a prepended column of ones, without integer overflow.

    Entry `[0, 0]` is the row count, and the rest of the first row holds the column sums. Each column is shifted to
    a minimum of 0, so the number of bit planes depends only on its range, and the shift is reversed in the result.
    Only a few square matrices are in memory at a time, regardless of the number of planes.
    """
    shift = np.append(0, rows.min(axis=0))
    planes = to_bit_planes(
        np.column_stack([np.ones(len(rows), np.int64), rows]) - shift
    )
    magnitude_bound = int(np.abs(shift).max()) + 2 ** len(planes)
    safe_dtype = np.int64 if len(rows) * magnitude_bound**2 < 2**63 else object
    shifted_moments = sum(
        _count_shared_bits_at_weight(planes, weight).astype(safe_dtype) << weight
        for weight in range(2 * len(planes) - 1)
    )

    shift = shift.astype(safe_dtype)
    cross_terms = np.outer(shifted_moments[0], shift)
    return (
        shifted_moments
        + cross_terms
        + cross_terms.T
        + len(rows) * np.outer(shift, shift)
    )
