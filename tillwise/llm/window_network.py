"""A small network that predicts a masked token's class, and its member within the class, from bidirectional context."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import prod

import numpy as np

TOKENS_PER_STEP = 2048
MOMENTUM, VARIANCE_DECAY = 0.9, 0.99


def _softmax(weights: np.ndarray, bias: np.ndarray, hidden: np.ndarray) -> np.ndarray:
    scores = weights @ hidden
    scores += bias
    scores -= scores.max(axis=0)
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=0)
    return scores


@dataclass(frozen=True)
class WindowNetwork:
    """A network with embeddings of `reach` context tokens per side, one tanh layer, and a softmax over the classes.

    Weights are stored as one flat vector so they are easy to average. A sequence is given as each token's embedding
    index and class, and must begin and end with `reach` padding tokens of class -1. Activations have one column per
    token, so that every reduction operates on whole rows.

    If `member_ids` are also given, a second softmax on the same hidden layer predicts the member within each token's
    class. Member ids of class `i` start at `member_bounds[i]`, and padding is again -1.
    """

    inputs: int
    classes: int
    reach: int
    embedding: int
    hidden: int
    member_bounds: tuple[int, ...] = (0,)

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        context_dim = 2 * self.reach * self.embedding
        return [
            (self.inputs, self.embedding),
            (self.hidden, context_dim),
            (self.hidden, 1),
            (self.classes, self.hidden),
            (self.classes, 1),
            (self.member_bounds[-1], self.hidden),
            (self.member_bounds[-1], 1),
        ]

    @property
    def _sides(self) -> list[int]:
        """Offsets of the context tokens within a window. The centre token is masked."""
        return [offset for offset in range(2 * self.reach + 1) if offset != self.reach]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        parts = np.split(
            weights, np.cumsum([prod(shape) for shape in self._shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, self._shapes)]

    def initial_weights(
        self, class_priors: np.ndarray, seed: int, member_priors: Sequence[float] = ()
    ) -> np.ndarray:
        """Return initial weights that predict the class and member priors regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(prod, self._shapes)), np.float32)
        embeddings, hidden_weights, _, _, class_bias, _, member_bias = self._layers(
            weights
        )
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        class_bias[:, 0] = np.log(np.maximum(class_priors, 1e-12))
        member_bias[:, 0] = np.log(member_priors)
        return weights

    def _forward(
        self, layers: list[np.ndarray], input_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return contexts, hidden activations and class probabilities for all but the first and last `reach` tokens."""
        embeddings, hidden_weights, hidden_bias, class_weights, class_bias, _, _ = (
            layers
        )
        vectors = embeddings.take(input_ids, axis=0).T.copy()
        num_targets = len(input_ids) - 2 * self.reach
        context = np.concatenate(
            [vectors[:, offset : offset + num_targets] for offset in self._sides]
        )
        hidden = np.tanh(hidden_weights @ context + hidden_bias)
        return context, hidden, _softmax(class_weights, class_bias, hidden)

    def _choices(
        self, member_ids: np.ndarray | None
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the member slice, token columns and within-class targets for each multi-member class present."""
        if member_ids is None:
            return
        member_ids = member_ids[self.reach : -self.reach]
        order = np.argsort(member_ids, kind="stable")
        token_bounds = np.searchsorted(member_ids[order], self.member_bounds).tolist()
        for (member_start, member_stop), (start, stop) in zip(
            pairwise(self.member_bounds), pairwise(token_bounds)
        ):
            if member_stop - member_start > 1 and start < stop:
                yield slice(member_start, member_stop), order[start:stop], member_ids[
                    order[start:stop]
                ] - member_start

    def _steps(self, length: int) -> list[slice]:
        starts = range(0, length - 2 * self.reach, TOKENS_PER_STEP)
        return [
            slice(start, start + TOKENS_PER_STEP + 2 * self.reach) for start in starts
        ]

    def log_probabilities(
        self,
        weights: np.ndarray,
        input_ids: np.ndarray,
        class_ids: np.ndarray,
        member_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the log-probability of each token's class and member given its context, or 0 for padding."""
        layers = self._layers(weights)
        token_probs = np.ones(len(input_ids))
        interior = slice(self.reach, -self.reach)
        *_, member_weights, member_bias = layers
        for batch in self._steps(len(input_ids)):
            targets = class_ids[batch][interior]
            target_probs = token_probs[batch][interior]
            _, hidden, probs = self._forward(layers, input_ids[batch])
            target_probs[:] = probs[targets, np.arange(len(targets))]
            for member_slice, columns, member_targets in self._choices(
                None if member_ids is None else member_ids[batch]
            ):
                probs = _softmax(
                    member_weights[member_slice],
                    member_bias[member_slice],
                    hidden.take(columns, axis=1),
                )
                target_probs[columns] *= probs[member_targets, np.arange(len(columns))]
        return np.log(np.maximum(token_probs, np.finfo(np.float32).tiny)) * (
            class_ids >= 0
        )

    def gradient(
        self,
        weights: np.ndarray,
        input_ids: np.ndarray,
        class_ids: np.ndarray,
        member_ids: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the gradient of the negative log-likelihood (the negated sum of `log_probabilities`)."""
        layers = self._layers(weights)
        _, hidden_weights, _, class_weights, _, member_weights, member_bias = layers
        context, hidden, class_errors = self._forward(layers, input_ids)
        targets = class_ids[self.reach : -self.reach]
        class_errors[targets, np.arange(len(targets))] -= 1
        class_errors[:, np.flatnonzero(targets < 0)] = 0
        hidden_errors = class_weights.T @ class_errors
        member_weights_grad = np.zeros_like(member_weights)
        member_bias_grad = np.zeros_like(member_bias)
        for member_slice, columns, member_targets in self._choices(member_ids):
            activations = hidden.take(columns, axis=1)
            member_errors = _softmax(
                member_weights[member_slice], member_bias[member_slice], activations
            )
            member_errors[member_targets, np.arange(len(columns))] -= 1
            member_weights_grad[member_slice], member_bias_grad[member_slice, 0] = (
                member_errors @ activations.T,
                member_errors.sum(axis=1),
            )
            hidden_errors[:, columns] += member_weights[member_slice].T @ member_errors
        hidden_errors *= 1 - hidden * hidden
        vector_errors = np.zeros((self.embedding, len(input_ids)), weights.dtype)
        for offset, part in zip(
            self._sides, np.split(hidden_weights.T @ hidden_errors, len(self._sides))
        ):
            vector_errors[:, offset : offset + len(targets)] += part
        embedding_grad = np.stack(
            [np.bincount(input_ids, part, self.inputs) for part in vector_errors],
            axis=1,
            dtype=weights.dtype,
        )
        grads = (
            embedding_grad,
            hidden_errors @ context.T,
            hidden_errors.sum(axis=1),
            class_errors @ hidden.T,
            class_errors.sum(axis=1),
        )
        return np.concatenate(
            [part.ravel() for part in (*grads, member_weights_grad, member_bias_grad)]
        )

    def train(
        self,
        weights: np.ndarray,
        input_ids: np.ndarray,
        class_ids: np.ndarray,
        member_ids: np.ndarray,
        rate: float,
    ) -> np.ndarray:
        """Return the weights after one epoch of Adam, with the learning rate decaying linearly from `rate` to 0."""
        weights, first_moment, second_moment = (
            weights.copy(),
            np.zeros_like(weights),
            np.zeros_like(weights),
        )
        batches = self._steps(len(input_ids))
        for step, batch in enumerate(batches):
            # The small epsilon keeps the moments of unused embeddings from decaying into slow subnormal numbers.
            gradient = (
                self.gradient(
                    weights, input_ids[batch], class_ids[batch], member_ids[batch]
                )
                + 1e-12
            )
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - VARIANCE_DECAY) * (
                gradient * gradient - second_moment
            )
            bias_correction = (1 - VARIANCE_DECAY ** (step + 1)) ** 0.5 / (
                1 - MOMENTUM ** (step + 1)
            )
            weights -= (
                rate
                * (1 - step / len(batches))
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-6)
            )
        return weights
