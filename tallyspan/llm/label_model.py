"""Generative model of votes given a latent binary label (after Ratner et al., 2016).

Each voter (labelling function) has its own class-conditional vote rates and may depend on one other
voter. The dependencies form the tree that maximises mutual information given the label (Chow and
Liu, 1968), so redundant voters are not double-counted. The model is fitted by expectation
maximisation to document counts per vote pattern, a table whose size depends only on the voters.
"""

from dataclasses import dataclass

import numpy as np

# Prior pseudo-counts: treat an unseen voter as having voted for half of one positive document.
_PRIOR_VOTES = np.array([0.01, 0.5])
_PRIOR_ABSTENTIONS = np.array([1.0, 0.5])
# Minimum log-likelihood gain and vote correlation required to keep a dependency.
_MIN_GAIN = 10.0
_MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """Label model with conditional vote probabilities `vote_rate[label, voter, parent's vote]`.

    `parent` is -1 for a voter with no parent. `accuracy` is per voter, and `correlation` is the
    within-class correlation between voters.
    """

    class_share: np.ndarray
    parent: np.ndarray
    vote_rate: np.ndarray
    accuracy: np.ndarray
    correlation: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        n_labelled: np.ndarray,
        n_unlabelled: np.ndarray,
        n_iterations: int = 100,
    ) -> "LabelModel":
        """Fit to distinct vote patterns, given their per-label and unlabelled document counts."""
        initial_estimate = 1 - 0.1 ** votes.sum(axis=1)
        p_positive = (n_labelled[:, 1] + initial_estimate) / (
            n_labelled.sum(axis=1) + 1
        )
        for _ in range(n_iterations):
            model = cls._maximised(
                votes, n_labelled.T + n_unlabelled * [1 - p_positive, p_positive]
            )
            p_positive = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the positive label for each row of `votes`."""
        rates = self.vote_rate[
            :, np.arange(votes.shape[1]), _get_parent_votes(self.parent, votes)
        ]
        log_likelihood = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        log_joint = np.log(self.class_share)[:, None] + log_likelihood
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))

    @classmethod
    def _maximised(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step, with `weights[label, row]` as the document count per vote pattern."""
        one_hot = np.stack([1 - votes, votes], axis=2).reshape(
            len(votes), 2 * votes.shape[1]
        )
        voters = np.arange(votes.shape[1])
        n_docs = weights.sum(axis=1)
        joint_counts = ((one_hot.T * weights[:, None]) @ one_hot).reshape(
            2, len(voters), 2, -1, 2
        )
        n_votes = weights @ votes
        marginal = (n_votes.T + _PRIOR_VOTES) / (
            n_docs + _PRIOR_VOTES + _PRIOR_ABSTENTIONS
        )

        independent_counts = np.einsum(
            "yi,yj,y->ij", n_votes, n_votes, 1 / np.maximum(n_docs, 1e-12)
        )
        covariance = joint_counts[:, :, 1, :, 1].sum(axis=0) - independent_counts
        std_dev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
        correlation = covariance / np.outer(std_dev, std_dev)
        parent = _build_dependency_tree(
            _compute_likelihood_gains(joint_counts) * (correlation >= _MIN_CORRELATION)
        )
        parent_counts = joint_counts[:, voters, :, parent]
        conditional = (parent_counts[:, :, 1] + marginal[..., None]) / (
            parent_counts.sum(axis=2) + 1
        )
        vote_rate = np.where(
            (parent >= 0)[:, None, None], conditional, marginal[..., None]
        )

        n_correct = n_votes[1] + n_docs[0] - n_votes[0]
        return cls(
            (n_docs + [1.0, 0.1]) / (n_docs.sum() + 1.1),
            parent,
            vote_rate.transpose(1, 0, 2).clip(1e-15, 1 - 1e-15),
            (n_correct + 0.5) / (n_docs.sum() + 1),
            correlation,
        )


def _get_parent_votes(parent: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return np.where(parent >= 0, votes[:, parent], 0)


def _compute_likelihood_gains(joint_counts: np.ndarray) -> np.ndarray:
    """Return each dependency's log-likelihood gain from `joint_counts[label, i, vote, j, vote]`."""
    counts = joint_counts + 1e-9
    independent_counts = counts.sum(2, keepdims=True) * counts.sum(4, keepdims=True)
    independent_counts /= counts.sum((2, 4), keepdims=True)
    return (counts * np.log(counts / independent_counts)).sum((0, 2, 4))


def _build_dependency_tree(gain: np.ndarray) -> np.ndarray:
    """Return each voter's parent in the maximum spanning forest weighted by `gain`."""
    parent = np.full(len(gain), -1)
    best_gain = np.full(len(gain), _MIN_GAIN)
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        voter = np.where(unvisited, best_gain, -np.inf).argmax()
        unvisited[voter] = False
        improved = unvisited & (gain[voter] > best_gain)
        parent[improved], best_gain[improved] = voter, gain[voter, improved]
    return parent
