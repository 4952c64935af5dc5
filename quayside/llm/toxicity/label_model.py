"""A generative model of labelling function (LF) votes on toxic and non-toxic texts (Ratner et al., NeurIPS 2016).

The true class is latent. Given the class, each LF may depend on one other LF, so correlated LFs are not double-counted.
Expectation maximisation alternates between estimating the class posterior of each vote pattern and fitting the
dependency tree (Chow and Liu, 1968) and its probabilities. Only the count of each pattern is required.
"""

from dataclasses import dataclass

import numpy as np

# Pseudo-counts by class (rows: non-toxic, toxic) and vote (columns: abstain, fire). They keep every probability
# above zero and break the symmetry between the two latent classes, fixing which one is toxic.
_PRIOR_COUNTS = np.array([[1.0, 0.01], [0.5, 0.5]])
_ITERATIONS = 100
# Edges with lower normalised mutual information are pruned, or the tree would use them to explain away the class.
_MIN_DEPENDENCE = 0.2


@dataclass(frozen=True)
class LabelModel:
    """Fitted estimates, including `precision` and `recall` per LF and the `posterior` per vote pattern."""

    prevalence: float
    precision: np.ndarray
    recall: np.ndarray
    # Pairwise LF dependence given the class, from 0 to 1, and each LF's parent in the dependency tree (-1 for none).
    dependence: np.ndarray
    parents: np.ndarray
    posterior: np.ndarray


def fit_label_model(
    votes: np.ndarray,
    unlabelled_counts: np.ndarray,
    nontoxic_counts: np.ndarray,
    toxic_counts: np.ndarray,
) -> LabelModel:
    """Fit the model to distinct vote patterns (the rows of `votes`) and their unlabelled and per-class text counts."""
    votes = votes.astype(np.int64)
    initial_probs = 1 - 0.1 ** votes.sum(axis=1)
    posterior = (toxic_counts + initial_probs) / (toxic_counts + nontoxic_counts + 1)
    for _ in range(_ITERATIONS):
        weights = np.stack(
            [
                nontoxic_counts + unlabelled_counts * (1 - posterior),
                toxic_counts + unlabelled_counts * posterior,
            ]
        )
        prevalence = (weights[1].sum() + 0.1) / (weights.sum() + 1)
        joint = _joint_counts(votes, weights)
        dependence = _pairwise_dependence(joint)
        parents = _maximum_spanning_forest(dependence)
        log_odds = np.log(prevalence / (1 - prevalence)) + _log_likelihood_ratio(
            votes, joint, parents
        )
        posterior = (1 + np.tanh(log_odds / 2)) / 2
    vote_counts = weights @ votes + _PRIOR_COUNTS[:, 1:]
    recall = vote_counts[1] / (weights[1].sum() + _PRIOR_COUNTS[1].sum())
    return LabelModel(
        float(prevalence),
        vote_counts[1] / vote_counts.sum(axis=0),
        recall,
        dependence,
        parents,
        posterior,
    )


def _joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return expected text counts, indexed by (class, LF i, LF j, vote of i, vote of j)."""
    num_lfs = votes.shape[1]
    outcomes = np.concatenate([1 - votes, votes], axis=1).astype(float)
    counts = np.stack([(outcomes.T * weight) @ outcomes for weight in weights]).reshape(
        2, 2, num_lfs, 2, num_lfs
    )
    return (
        counts.transpose(0, 2, 4, 1, 3)
        + np.einsum("ca,cb->cab", _PRIOR_COUNTS, _PRIOR_COUNTS)[:, None, None]
    )


def _pairwise_dependence(joint: np.ndarray) -> np.ndarray:
    """Return each LF pair's mutual information given the class, normalised by the larger of the two entropies."""
    class_totals = joint.sum(axis=(3, 4), keepdims=True)
    independent_counts = (
        joint.sum(axis=3, keepdims=True)
        * joint.sum(axis=4, keepdims=True)
        / class_totals
    )
    mutual_info = (joint * np.log(joint / independent_counts)).sum(axis=(0, 3, 4))
    return mutual_info / (
        1 + np.maximum.outer(mutual_info.diagonal(), mutual_info.diagonal())
    )


def _maximum_spanning_forest(dependence: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, with weak edges pruned."""
    parents = np.full(len(dependence), -1)
    in_tree = np.arange(len(dependence)) == 0
    while not in_tree.all():
        cut_weights = np.where(in_tree[:, None] & ~in_tree, dependence, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = (
            parent if cut_weights.max() >= _MIN_DEPENDENCE else -1
        ), True
    return parents


def _log_likelihood_ratio(
    votes: np.ndarray, joint: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    log_ratio = np.zeros(len(votes))
    for lf, parent in enumerate(parents):
        counts = (
            joint[:, parent, lf]
            if parent >= 0
            else joint[:, lf, lf].sum(axis=1, keepdims=True)
        )
        log_prob_nontoxic, log_prob_toxic = np.log(
            counts / counts.sum(axis=2, keepdims=True)
        )
        log_ratio += (log_prob_toxic - log_prob_nontoxic)[
            votes[:, parent] if parent >= 0 else 0, votes[:, lf]
        ]
    return log_ratio
