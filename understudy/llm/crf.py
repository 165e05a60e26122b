"""A two-state linear-chain conditional random field (CRF), vectorized over many chains.

The score of a label sequence is the sum of the unary scores at its positive positions, plus the
transition weight ``stickiness`` for each adjacent pair with the same label. Only chain-level labels
are available, so the model is trained to predict them with the weighted mean of its marginals.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from understudy.llm.arrays import Ragged
from understudy.llm.training import minimise_with_adam, sigmoid

TRAINING_STEPS = 150
LEARNING_RATE = 0.08
# The precision of a Gaussian prior on every weight.
REGULARISATION = 0.3

_FINITE_DIFFERENCE_STEP = 1e-5
_MIN_PROBABILITY = 1e-6


class Chains:
    """A flattened batch of chains, with position weights normalized within each chain."""

    def __init__(self, weights: Ragged) -> None:
        self._layout = weights
        self.owners = weights.owners
        self.shares = weights.values / weights.sums(weights.values)[self.owners]
        sizes = weights.sizes
        longest_first = np.argsort(-sizes, kind="stable")
        starts = weights.offsets[longest_first]
        active_counts = np.searchsorted(
            -sizes[longest_first], -np.arange(sizes.max(initial=0))
        )
        self._steps = [
            starts[:count] + step for step, count in enumerate(active_counts)
        ]

    def mean(self, values: np.ndarray) -> np.ndarray:
        return self._layout.sums(self.shares * values)

    def marginals(self, unary: np.ndarray, stickiness: float) -> np.ndarray:
        """Return each position's positive-label probability, using forward-backward on log odds."""

        def compute_message(log_odds: np.ndarray) -> np.ndarray:
            return np.logaddexp(log_odds + stickiness, 0) - np.logaddexp(
                log_odds, stickiness
            )

        forward = np.zeros(len(unary))
        backward = np.zeros(len(unary))
        for indices in self._steps[1:]:
            forward[indices] = compute_message(
                forward[indices - 1] + unary[indices - 1]
            )
        for indices in reversed(self._steps[1:]):
            backward[indices - 1] = compute_message(backward[indices] + unary[indices])
        return sigmoid(forward + unary + backward)


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    stickiness: float

    @classmethod
    def fit(cls, features: np.ndarray, chains: Chains, labels: np.ndarray) -> Self:
        """Minimise the cross-entropy between each chain's label and its mean marginal."""
        initial_params = np.append(np.zeros(features.shape[1] + 1), 1.0)

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            model = cls(params[:-2], *params[-2:])
            return model.gradient(features, chains, labels) + REGULARISATION * (
                params - initial_params
            )

        params = minimise_with_adam(
            compute_gradient, initial_params, TRAINING_STEPS, LEARNING_RATE
        )
        return cls(params[:-2], *params[-2:])

    def marginals(self, features: np.ndarray, chains: Chains) -> np.ndarray:
        return chains.marginals(self._unary(features), self.stickiness)

    def gradient(
        self, features: np.ndarray, chains: Chains, labels: np.ndarray
    ) -> np.ndarray:
        """Return the cross-entropy gradient with respect to the weights, bias and stickiness.

        The Jacobian of the marginals with respect to the unary scores is symmetric, so one extra
        inference with perturbed scores backpropagates through forward-backward (Domke, 2010).
        """
        unary = self._unary(features)
        marginals = chains.marginals(unary, self.stickiness)
        perturbed = unary + _FINITE_DIFFERENCE_STEP * chains.shares
        d_unary = (
            chains.marginals(perturbed, self.stickiness) - marginals
        ) / _FINITE_DIFFERENCE_STEP
        d_stickiness = (
            chains.marginals(unary, self.stickiness + _FINITE_DIFFERENCE_STEP)
            - marginals
        ) / _FINITE_DIFFERENCE_STEP
        scores = np.clip(chains.mean(marginals), _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
        grad_scores = (scores - labels) / (scores * (1 - scores))
        grad_unary = grad_scores[chains.owners] * d_unary
        grad_weights = grad_unary.astype(features.dtype) @ features
        return np.append(
            grad_weights, [grad_unary.sum(), grad_scores @ chains.mean(d_stickiness)]
        )

    def _unary(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.weights.astype(features.dtype)).astype(
            np.float64
        ) + self.bias
