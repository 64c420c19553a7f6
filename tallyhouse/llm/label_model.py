"""A generative label model that estimates the probability that a document is positive from noisy votes.

Each voter (labeling function) fires or abstains, with a probability conditioned on the latent label and on one other
voter's vote. These dependencies form a Chow-Liu tree (Chow and Liu, 1968) over the strongest correlations not explained
by the label, so correlated voters aren't double-counted. Expectation maximisation (EM) fits the tree and probabilities
to the vote pattern counts. Known labels are used where available, but are not required.
"""

import logging
from typing import NamedTuple

import numpy as np

_log = logging.getLogger(__name__)

# Prior probability that a voter fires on a negative and on a positive document, respectively.
_PRIOR_VOTE_PROBS = np.array([0.01, 0.5])
_TOLERANCE = 1e-5
_MAX_STEPS = 2_000


class LabelModel(NamedTuple):
    """Fitted label model parameters.

    ``firing[voter, label, parent_vote]`` is the probability that a voter fires. ``parents`` is -1 for root voters.
    """

    prevalence: float
    parents: np.ndarray
    firing: np.ndarray
    # Estimated precision and recall of each voter.
    precision: np.ndarray
    recall: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of a positive label for each row of votes."""
        vote_probs = self.firing[
            np.arange(len(self.parents)), :, _parent_votes(votes, self.parents)
        ]
        log_lik_neg, log_lik_pos = (
            np.log(np.where(votes[:, :, None], vote_probs, 1 - vote_probs))
            .sum(axis=1)
            .T
        )
        return sigmoid(
            log_lik_pos - log_lik_neg + np.log(self.prevalence / (1 - self.prevalence))
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to boolean vote patterns, given each pattern's count and label (NaN if unlabelled)."""
    is_labelled = ~np.isnan(labels)
    posterior = np.where(is_labelled, labels, 1 - 0.99 * 0.25 ** votes.sum(axis=1))
    # The first pass assumes independent voters; the second uses a tree fitted to the residual dependencies.
    parents = np.full(votes.shape[1], -1)
    for _ in range(2):
        for _ in range(_MAX_STEPS):
            model = _m_step(
                votes, counts * np.stack([1 - posterior, posterior]), parents
            )
            prev_posterior = posterior
            posterior = np.where(is_labelled, labels, model.posterior(votes))
            if counts @ np.abs(posterior - prev_posterior) <= _TOLERANCE * (
                counts @ posterior
            ):
                break
        else:
            _log.warning(
                "The label model is still changing after %d steps.", _MAX_STEPS
            )
        parents = _fit_dependency_tree(
            votes, counts * np.stack([1 - posterior, posterior])
        )
    return model


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return (votes[:, parents] & (parents >= 0)).astype(np.intp)


def _m_step(votes: np.ndarray, weights: np.ndarray, parents: np.ndarray) -> LabelModel:
    """Estimate the model parameters from each row's weight under each label (the M-step of EM)."""
    parent_votes = _parent_votes(votes, parents)
    total_counts = np.stack([weights @ (parent_votes == vote) for vote in (0, 1)]).T
    vote_counts = np.stack(
        [weights @ (votes & (parent_votes == vote)) for vote in (0, 1)]
    ).T
    positives, (false_positives, true_positives) = (
        weights[1].sum(),
        vote_counts.sum(axis=2).T,
    )
    return LabelModel(
        prevalence=(positives + 0.1) / (weights.sum() + 1),
        parents=parents,
        firing=(vote_counts + _PRIOR_VOTE_PROBS[:, None]) / (total_counts + 1),
        precision=(true_positives + 0.5) / (true_positives + false_positives + 1),
        recall=true_positives / (positives + 1),
    )


def _fit_dependency_tree(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the forest that maximises mutual information conditioned on the label.

    An edge is kept only if its log-likelihood gain exceeds the Bayesian information criterion (BIC) penalty for its
    two parameters.
    """
    n_voters = votes.shape[1]
    outcomes = np.concatenate([~votes, votes], axis=1).astype(float)
    gains = np.full((n_voters, n_voters), -np.log(weights.sum() + 1))
    for weight in weights:
        joint = (outcomes.T * weight) @ outcomes + 1e-9
        marginal = weight @ outcomes + 1e-9
        mutual_info = joint * np.log(
            joint * (weight.sum() + 1e-9) / np.outer(marginal, marginal)
        )
        gains += mutual_info.reshape(2, n_voters, 2, n_voters).sum(axis=(0, 2))

    parents = np.full(n_voters, -1)
    in_tree = np.arange(n_voters) == 0
    while not in_tree.all():
        edges = np.where(in_tree[:, None] & ~in_tree, gains, -np.inf)
        parent, child = np.unravel_index(edges.argmax(), edges.shape)
        parents[child], in_tree[child] = (
            parent if gains[parent, child] > 0 else -1
        ), True
    return parents
