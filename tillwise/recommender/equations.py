"""Build and solve the normal equations of implicit-feedback matrix factorisation (Hu, Koren and Volinsky, 2008).

An unrated member-category pair has preference 0 and confidence 1, and a rated pair has preference 1 and additional
confidence `alpha * rating`. Each side's equations are therefore plain sums over the other side.
"""

from itertools import count

import numpy as np

# Number of block pivoting steps, which swap all infeasible variables at once. Later steps swap only one, which is
# slower but cannot cycle.
BOLD_STEPS = 6
GRADIENT_TOLERANCE = 1e-12

# Keeps the system non-singular when regularisation is zero.
MIN_PENALTY = 1e-9


def solve_nonnegative(matrices: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Minimise x'Ax / 2 - b'x subject to x >= 0 by principal pivoting, for a batch of positive definite systems."""
    solutions = np.zeros_like(rhs)
    free = rhs > 0
    unsolved = np.arange(len(rhs))
    for step in count():
        a = matrices[unsolved]
        b = rhs[unsolved, :, None]
        is_free = free[unsolved, :, None]
        x = np.linalg.solve(
            np.where(is_free & is_free.mT, a, np.eye(rhs.shape[1])), b * is_free
        )
        infeasible = np.where(
            is_free,
            x < 0,
            a @ x - b < -GRADIENT_TOLERANCE * np.abs(b).max(axis=1, keepdims=True),
        )[..., 0]
        solutions[unsolved] = np.abs(x[..., 0])
        free[unsolved] ^= (
            infeasible
            if step < BOLD_STEPS
            else infeasible & (infeasible.cumsum(axis=1) == 1)
        )
        unsolved = unsolved[infeasible.any(axis=1)]
        if not len(unsolved):
            return solutions


def sums_shape(num_rows: int, rank: int) -> tuple[int, int]:
    return num_rows + 1, rank * (rank + 1) // 2 + rank + 1


def compute_partial_sums(
    ratings: np.ndarray, known: np.ndarray, alpha: float
) -> np.ndarray:
    """Compute a ratings block's contribution to each row's normal equations, given the `known` column factors.

    Each output row holds the upper triangle of its matrix, its right-hand side and its rating count. An extra last row
    holds the shared Gram matrix term. Partial sums for the same rows are additive across column blocks.
    """
    row_idx, col_idx = np.triu_indices(known.shape[1])
    outer_products = known[:, row_idx] * known[:, col_idx]
    is_rated = ratings > 0
    sums = np.zeros(sums_shape(len(ratings), known.shape[1]))
    sums[:-1] = np.column_stack(
        [
            alpha * ratings @ outer_products,
            (alpha * ratings + is_rated) @ known,
            is_rated.sum(axis=1),
        ]
    )
    sums[-1, : len(row_idx)] = outer_products.sum(axis=0)
    return sums


def solve_factors(sums: np.ndarray, rank: int, regularisation: float) -> np.ndarray:
    """Solve for non-negative factors from the fully aggregated sums. The L2 penalty scales with the rating count."""
    row_idx, col_idx = np.triu_indices(rank)
    matrices = np.empty((len(sums) - 1, rank, rank))
    matrices[:, row_idx, col_idx] = matrices[:, col_idx, row_idx] = (
        sums[:-1, : len(row_idx)] + sums[-1, : len(row_idx)]
    )
    matrices += np.maximum(
        regularisation * sums[:-1, -1, None, None], MIN_PENALTY
    ) * np.eye(rank)
    return solve_nonnegative(matrices, sums[:-1, len(row_idx) : -1])
