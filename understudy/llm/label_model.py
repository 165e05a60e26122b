"""A generative label model that combines noisy labeling functions into a probability.

Each labeling function (LF) either fires or abstains. Given the latent label, an LF depends on at
most one other, its parent in a Chow-Liu tree, so correlated LFs are not double-counted. Accuracies,
dependencies and the tree structure are learned jointly by expectation-maximisation (EM), from the
frequency of each vote pattern.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from understudy.errors import ConvergenceError
from understudy.llm.training import sigmoid

MAX_STEPS = 50_000
# Freeze the tree after this many steps, so EM cannot oscillate between equally likely trees.
TREE_STEPS = 200
TOLERANCE = 1e-6
# A pseudocount per pair of votes keeps every probability away from 0 and 1. PRIOR_ACCURACY is the
# fraction assigned to label 1, since an LF with little data is still assumed to beat chance.
SMOOTHING, PRIOR_ACCURACY = 0.5, 0.7


@dataclass(frozen=True)
class LabelModel:
    """A fitted tree-structured model of labeling function votes.

    ``firing[label, lf, parent_vote]`` is the probability that the LF fires. ``parents`` is -1 for
    the root. ``accuracies`` is the probability of label 1 when an LF fires, and ``correlations``
    holds the correlations between LFs conditional on the label.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        initial_probs: np.ndarray,
        confidence: np.ndarray,
    ) -> Self:
        """Fit the model to vote patterns and their counts.

        ``initial_probs`` are the starting probabilities of label 1. ``confidence`` weights them
        against the posterior at every step: 1 for a known label, 0 for initialisation only.
        """
        probs, model = initial_probs, None
        for step in range(MAX_STEPS):
            expected_counts = np.stack([counts * (1 - probs), counts * probs])
            model = cls._maximise(
                votes, expected_counts, model.parents if step >= TREE_STEPS else None
            )
            previous_probs = probs
            probs = confidence * initial_probs + (1 - confidence) * model.posterior(
                votes
            )
            if np.abs(probs - previous_probs).max(initial=0) < TOLERANCE:
                return model
        raise ConvergenceError(
            f"the label model was still changing after {MAX_STEPS} steps"
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        parent_votes = np.pad(votes, ((0, 0), (0, 1)))[:, self.parents].astype(np.int64)
        firing_probs = self.firing[:, np.arange(votes.shape[1]), parent_votes]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, firing_probs, 1 - firing_probs)
        ).sum(2)
        return sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, expected_counts: np.ndarray, parents: np.ndarray | None
    ) -> Self:
        """Run the M-step, estimating the model from ``expected_counts[label, pattern]``."""
        lf_indices = np.arange(votes.shape[1])
        # A dummy LF that never fires serves as the parent of the root.
        padded = np.pad(votes, ((0, 0), (0, 1)))
        one_hot = np.stack([~padded, padded], 2).astype(np.float64)
        joint = np.einsum(
            "yp,pia,pjb->yijab", expected_counts, one_hot, one_hot, optimize=True
        )
        class_priors = (expected_counts.sum(1) + SMOOTHING) / (
            expected_counts.sum() + 2 * SMOOTHING
        )
        joint += SMOOTHING * np.reshape(
            [1 - PRIOR_ACCURACY, PRIOR_ACCURACY], (2, 1, 1, 1, 1)
        )

        marginal_i = joint.sum(4, keepdims=True)
        marginal_j = joint.sum(3, keepdims=True)
        independent = marginal_i * marginal_j / joint.sum((3, 4), keepdims=True)
        mutual_information = (joint * np.log(joint / independent)).sum((0, 3, 4))
        if parents is None:
            parents = _maximum_spanning_tree(mutual_information[:-1, :-1])
        contingency_tables = joint[:, lf_indices, parents]

        firing_counts = marginal_i[:, lf_indices, -1, 1, 0]
        covariances = (joint - independent)[:, :-1, :-1, 1, 1].sum(0)
        std_devs = np.sqrt(
            (
                firing_counts
                * (1 - firing_counts / joint[:, lf_indices, -1].sum((2, 3)))
            ).sum(0)
        )
        return cls(
            prior=float(class_priors[1]),
            parents=parents,
            firing=contingency_tables[:, :, 1] / contingency_tables.sum(2),
            accuracies=firing_counts[1] / firing_counts.sum(0),
            correlations=covariances / np.outer(std_devs, std_devs),
        )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning tree rooted at node 0 (Prim's algorithm)."""
    parents = np.full(len(weights), -1)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents
