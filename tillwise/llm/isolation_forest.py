"""Isolation forest (Liu, Ting and Zhou, 2008): points isolated by few random splits are scored as anomalies."""

from dataclasses import dataclass
from typing import Self

import numpy as np

MIN_RELEVANCE = 0.05


def expected_path_length(n_points: int) -> float:
    """Return the average number of additional splits needed to isolate one of `n_points` points."""
    if n_points <= 2:
        return float(n_points == 2)
    return 2 * (np.log(n_points - 1) + np.euler_gamma) - 2 * (n_points - 1) / n_points


def _feature_relevance(points: np.ndarray, is_normal: np.ndarray) -> np.ndarray:
    """Weight each feature by the fraction of its variance explained by `is_normal`, plus `MIN_RELEVANCE`."""
    if is_normal.all():
        return np.ones(points.shape[1])
    mean_diffs = points[is_normal].mean(axis=0) - points[~is_normal].mean(axis=0)
    return (
        mean_diffs**2 * is_normal.var() / np.maximum(points.var(axis=0), 1e-12)
        + MIN_RELEVANCE
    )


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored in heap order, one per row. Node `i` has children `2i` and `2i + 1`."""

    features: np.ndarray
    thresholds: np.ndarray
    path_lengths: np.ndarray
    points_per_tree: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        is_normal: np.ndarray,
        trees: int,
        points_per_tree: int,
        seed: int,
    ) -> Self:
        """Fit each tree on a random subsample, splitting until a node has at most one normal point or is at max depth.

        Labelled anomalies widen the range that thresholds are sampled from but do not add to path lengths. Features
        that are constant among normal points can therefore still be split on, and a cluster of similar anomalies is
        not mistaken for normal data. Features that separate anomalies from normal points are sampled more often.
        """
        rng = np.random.default_rng(seed)
        relevance = _feature_relevance(points, is_normal)
        n_samples = min(points_per_tree, len(points))
        max_depth = max(1, (n_samples - 1).bit_length())
        leaves = 1 << max_depth
        forest = cls(
            np.zeros((trees, leaves), int),
            np.full((trees, leaves), np.inf),
            np.zeros((trees, leaves)),
            n_samples,
        )
        for tree in range(trees):
            stack = [(1, 0, rng.choice(len(points), n_samples, replace=False))]
            while stack:
                node, depth, indices = stack.pop()
                n_normal = int(is_normal[indices].sum())
                node_points = points[indices]
                splittable = (
                    np.flatnonzero(np.ptp(node_points, axis=0))
                    if n_normal > 1 and depth < max_depth
                    else []
                )
                if not len(splittable):
                    # Points that reach an unsplit node always descend to its leftmost leaf.
                    forest.path_lengths[tree, (node << max_depth - depth) - leaves] = (
                        depth + expected_path_length(n_normal)
                    )
                    continue
                probabilities = relevance[splittable] / relevance[splittable].sum()
                feature = forest.features[tree, node] = rng.choice(
                    splittable, p=probabilities
                )
                values = node_points[:, feature]
                threshold = forest.thresholds[tree, node] = rng.uniform(
                    values.min(), values.max()
                )
                stack.append((2 * node, depth + 1, indices[values <= threshold]))
                stack.append((2 * node + 1, depth + 1, indices[values > threshold]))
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1. Normal points score about 0.5 or less, and shorter paths score higher."""
        leaves = self.features.shape[1]
        row_idx = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.thresholds, self.path_lengths
        ):
            node = np.ones(len(points), int)
            for _ in range(leaves.bit_length() - 1):
                node = 2 * node + (points[row_idx, features[node]] > thresholds[node])
            total_length += path_lengths[node - leaves]
        return 2 ** (
            -total_length
            / len(self.features)
            / max(expected_path_length(self.points_per_tree), 1)
        )
