"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import fsum
from typing import Self

import numpy as np

Features = Sequence[Sequence[str]]


def compute_marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over padded chains, given each position's score for label 1.

    Return the marginal probability of label 1 at each position and the expected transition counts over all chains.
    """
    n_chains, max_length = scores.shape
    mask = np.arange(max_length) < lengths[:, None]
    emissions = np.exp(np.stack([-scores, scores], axis=2) / 2)
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones((n_chains, max_length, 2))
    for t in range(1, max_length):
        forward[:, t] *= (
            forward[:, t - 1]
            @ exp_transitions
            / forward[:, t - 1].sum(axis=1, keepdims=True)
        )
    expected_transitions = np.zeros((2, 2))
    for t in range(max_length - 1, 0, -1):
        active = mask[:, t]
        alpha = forward[active, t - 1]
        weighted_beta = emissions[active, t] * backward[active, t]
        beta = weighted_beta @ exp_transitions.T
        backward[active, t - 1] = beta / beta.sum(axis=1, keepdims=True)
        expected_transitions += (
            (alpha / (alpha * beta).sum(axis=1, keepdims=True)).T
            @ weighted_beta
            * exp_transitions
        )
    unnormalised = forward * backward
    return unnormalised[:, :, 1] / unnormalised.sum(axis=2) * mask, expected_transitions


@dataclass(frozen=True)
class LinearChainCRF:
    """A binary CRF. `weights` maps feature names to scores for label 1; `transitions[a][b]` scores label b after a."""

    weights: dict[str, float]
    transitions: list[list[float]]

    @classmethod
    def fit(
        cls,
        chains: Sequence[tuple[Features, Sequence[bool]]],
        l2_penalty: float = 0.5,
        iterations: int = 150,
    ) -> Self:
        """Fit with Rprop, maximising the log-likelihood minus `l2_penalty` times half the sum of squared weights."""
        if not chains:
            raise ValueError("there is no labelled block to learn from")
        feature_rows = [names for features, _ in chains for names in features]
        feature_index = {
            name: column
            for column, name in enumerate(sorted(set().union(*feature_rows)))
        }
        columns = np.array(
            [feature_index[name] for names in feature_rows for name in sorted(names)]
        )
        rows = np.repeat(
            np.arange(len(feature_rows)), [len(names) for names in feature_rows]
        )
        lengths = np.array([len(labels) for _, labels in chains])
        mask = np.arange(lengths.max()) < lengths[:, None]
        labels = np.zeros(mask.shape, int)
        scores = np.zeros(mask.shape)
        labels[mask] = [label for _, chain_labels in chains for label in chain_labels]
        observed_transitions = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:])[mask[:, 1:]], minlength=4
        )

        weights = np.zeros(len(feature_index) + 4)
        step_sizes = np.full(len(weights), 0.1)
        directions = np.zeros(len(weights))
        for _ in range(iterations):
            scores[mask] = np.bincount(rows, weights[columns], len(feature_rows))
            marginals, expected_transitions = compute_marginals(
                scores, lengths, weights[-4:].reshape(2, 2)
            )
            feature_grad = np.bincount(
                columns, (labels - marginals)[mask][rows], len(feature_index)
            )
            grad_sign = np.sign(
                np.append(
                    feature_grad, observed_transitions - expected_transitions.ravel()
                )
                - l2_penalty * weights
            )
            sign_agreement = grad_sign * directions
            step_sizes = np.minimum(
                step_sizes
                * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1),
                1,
            )
            directions = np.where(sign_agreement < 0, 0, grad_sign)
            weights += step_sizes * directions
        return cls(
            dict(zip(feature_index, weights.tolist())),
            weights[-4:].reshape(2, 2).tolist(),
        )

    def decode(self, features: Features) -> list[bool]:
        """Return the most probable labels for a chain of any length using Viterbi decoding. Ties resolve to label 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0 = score_1 = 0.0
        backpointers = []
        for names in features:
            best_previous = (
                score_1 + trans_10 > score_0 + trans_00,
                score_1 + trans_11 > score_0 + trans_01,
            )
            if backpointers:
                score_0, score_1 = max(score_0 + trans_00, score_1 + trans_10), max(
                    score_0 + trans_01, score_1 + trans_11
                )
            score_1 += fsum(self.weights.get(name, 0.0) for name in names)
            backpointers.append(best_previous)
        labels, label = [], score_1 > score_0
        for best_previous in reversed(backpointers):
            labels.append(label)
            label = best_previous[label]
        return labels[::-1]
