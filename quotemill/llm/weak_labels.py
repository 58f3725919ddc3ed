"""Weak supervision: learn from labeler votes without ground-truth labels.

The label model follows Ratner et al., "Data programming" (2016): when a labeler does not abstain,
it is correct with a labeler-specific probability, independently of the others.
"""

import numpy as np

from quotemill.llm.ragged import RaggedArray

# Prior labeler accuracy, and the strength of that prior as a pseudo-count of votes.
PRIOR_RELIABILITY, PRIOR_VOTES = 0.85, 20


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def vote_log_odds(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the log odds that each span is positive, given votes of 1, -1 or 0 (abstain)."""
    return votes @ np.log(reliabilities / (1 - reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximisation.

    ``counts`` is the frequency of each row of votes. A single vote carries no information about its
    labeler, so only rows with multiple votes are used. Estimates are clipped to [0.5, 0.99] so that
    no labeler is treated as worse than chance or as perfectly accurate.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    vote_totals = counts @ np.abs(votes)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(1_000):
        positive_prob = sigmoid(vote_log_odds(votes, reliabilities))
        expected_correct = (counts * positive_prob) @ (votes > 0) + (
            counts * (1 - positive_prob)
        ) @ (votes < 0)
        updated = (
            (expected_correct + PRIOR_RELIABILITY * PRIOR_VOTES)
            / (vote_totals + PRIOR_VOTES)
        ).clip(0.5, 0.99)
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities


def train_feature_weights(
    features: RaggedArray,
    log_odds: np.ndarray,
    n_features: int,
    l2_penalty: float = 5.0,
) -> np.ndarray:
    """Fit logistic regression to the label model's soft labels, with ``log_odds`` as an offset.

    The votes alone fully explain the targets, so each example is also used with its votes masked.
    This trains the features to predict cases where the labelers abstain or tie.
    """
    targets = sigmoid(log_odds)
    row_indices = features.owners()
    weights = np.zeros(n_features)
    # A diagonal upper bound on the Hessian guarantees that every step lowers the loss.
    hessian_bound = (
        np.bincount(features.values, features.sizes[row_indices] / 2, n_features)
        + l2_penalty
    )
    for _ in range(200):
        scores = np.bincount(row_indices, weights[features.values], len(targets))
        errors = (
            sigmoid(scores + log_odds) - targets + 0.25 * (sigmoid(scores) - targets)
        )
        gradient = (
            np.bincount(features.values, errors[row_indices], n_features)
            + l2_penalty * weights
        )
        weights -= gradient / hessian_bound
    return weights
