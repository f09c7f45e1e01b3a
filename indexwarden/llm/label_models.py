"""Generative label models, fitted by EM, that combine noisy labeler votes into probabilities.

Models are fitted on *patterns*: distinct vote combinations and their row counts. Spark aggregates
these over the full dataset; their number is bounded by the labelers rather than the corpus size.
"""

from dataclasses import dataclass

import numpy as np

from indexwarden.llm.logistic import sigmoid

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6

# The prior is 80% accuracy over ten pseudo-votes. Estimates are clipped so that every labeler is
# treated as imperfect but better than chance.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 10
_ACCURACY_RANGE = (0.55, 0.99)

_PSEUDO_COUNT = 0.1


def fit_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy on its +1 and -1 votes, ignoring abstentions (0).

    Assumes independent labeler errors and balanced classes, so accuracies are identified by the
    agreement between labelers (Dawid and Skene, 1979).
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    n_votes = counts @ np.abs(votes) + _PRIOR_VOTES
    for _ in range(_MAX_ITERATIONS):
        posterior = weighted_vote(votes, accuracies)
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        updated = np.clip(
            (n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES) / n_votes, *_ACCURACY_RANGE
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            break
        accuracies = updated
    return accuracies


def weighted_vote(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the positive-class probability under the `fit_reliabilities` model."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


@dataclass(frozen=True)
class CorrelatedLabelModel:
    """Model of binary labelers, each conditioned on the class and at most one other labeler.

    The dependencies form a forest (Chow and Liu, 1968; Friedman et al., 1997), so correlated
    labelers do not count as independent evidence. `firing[c, v, p]` is the probability that labeler
    v fires given class c and parent vote p; a root is its own parent and ignores p. `accuracies`
    holds each labeler's precision, and `correlations` holds the residual correlations between
    labelers after conditioning on the class.
    """

    prior: float
    parents: np.ndarray
    firing: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of boolean votes."""
        probs = self.firing[
            :, np.arange(len(self.parents)), votes[:, self.parents].astype(int)
        ]
        log_lik_neg, log_lik_pos = np.log(np.where(votes, probs, 1 - probs)).sum(axis=2)
        return sigmoid(
            log_lik_pos - log_lik_neg + np.log(self.prior / (1 - self.prior))
        )


def fit_correlated_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    initial_posterior: np.ndarray,
) -> CorrelatedLabelModel:
    """Fit the dependency forest and its probabilities from each pattern's `initial_posterior`.

    `labels` holds the fixed class of labeled patterns and NaN for the rest. Labeled rows also
    shift the posterior of unlabeled rows with the same votes towards their labels. Otherwise EM
    would misclassify those rows to compensate for dependencies that the forest cannot represent.
    """
    _, pattern_ids = np.unique(votes, axis=0, return_inverse=True)
    n_labeled = np.bincount(pattern_ids, counts * ~np.isnan(labels))[pattern_ids]
    n_positive = np.bincount(pattern_ids, counts * (labels == 1))[pattern_ids]
    posterior = np.where(np.isnan(labels), initial_posterior, labels)
    for _ in range(_MAX_ITERATIONS):
        model = _run_m_step(
            votes, np.stack([counts * (1 - posterior), counts * posterior])
        )
        adjusted_posterior = (n_positive + model.posterior(votes)) / (n_labeled + 1)
        previous = posterior
        posterior = np.where(np.isnan(labels), adjusted_posterior, labels)
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            break
    return model


def _run_m_step(votes: np.ndarray, weights: np.ndarray) -> CorrelatedLabelModel:
    """Run the M-step, given each pattern's weight in both classes."""
    states = np.stack([~votes, votes], axis=2).astype(float)
    joint = np.einsum("cr,rva,rpb->cvpab", weights, states, states, optimize=True)
    class_sizes = weights.sum(axis=1) + 2 * _PSEUDO_COUNT
    firing_counts = weights @ votes + _PSEUDO_COUNT
    rates = firing_counts / class_sizes[:, None]

    marginals = np.stack([1 - rates, rates], axis=2)
    expected = np.einsum("c,cva,cpb->cvpab", class_sizes, marginals, marginals)
    mutual_info = (joint * np.log(np.maximum(joint, 1e-12) / expected)).sum(
        axis=(0, 3, 4)
    )
    # Apply the Bayesian information criterion penalty for the two parameters each dependency adds.
    parents = _maximum_spanning_forest(mutual_info - np.log1p(weights.sum()))
    labelers = np.arange(len(parents))

    parent_joint = joint[:, labelers, parents]
    firing = (parent_joint[:, :, 1] + rates[:, :, None]) / (
        parent_joint.sum(axis=2) + 1
    )
    firing[:, parents == labelers] = rates[:, parents == labelers, None]
    covariances = (joint - expected)[..., 1, 1].sum(axis=0)
    std_devs = np.sqrt(class_sizes @ (rates * (1 - rates)))
    return CorrelatedLabelModel(
        prior=class_sizes[1] / class_sizes.sum(),
        parents=parents,
        firing=np.clip(firing, 1e-12, 1 - 1e-12),
        accuracies=firing_counts[1] / firing_counts.sum(axis=0),
        correlations=covariances / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in a maximum spanning forest of positive gains (Prim's algorithm)."""
    parents = np.arange(len(gains))
    visited = np.arange(len(gains)) == 0
    while not visited.all():
        frontier_gains = np.where(np.outer(visited, ~visited), gains, -np.inf)
        parent, child = np.unravel_index(frontier_gains.argmax(), frontier_gains.shape)
        parents[child], visited[child] = (
            parent if gains[parent, child] > 0 else child
        ), True
    return parents
