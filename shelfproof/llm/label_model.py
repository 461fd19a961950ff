"""Estimate labeler reliabilities from votes alone, without ground truth (Ratner et al., 2016).

The model assumes a uniform prior over two classes. A labeler's reliability is the probability that
its vote is correct when it does not abstain. Expectation-maximisation alternates between computing
label posteriors from the reliabilities and re-estimating the reliabilities from those posteriors.
"""

import numpy as np

# Smoothing prior: every labeler starts with this accuracy over this many pseudo-votes.
PRIOR_RELIABILITY = 0.8
PRIOR_VOTES = 10
# A labeler's weight can be zero but never negative, and is capped so that it can be outvoted.
RELIABILITY_RANGE = (0.5, 0.99)

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


def log_odds(reliabilities: np.ndarray) -> np.ndarray:
    """Return the weight that each labeler's vote adds to the log odds of the chosen label."""
    return np.log(reliabilities / (1 - reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's reliability by expectation-maximisation.

    ``votes`` has a column of 1, -1 or 0 (abstain) per labeler. ``counts`` is each row's frequency.
    """
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    total_votes = counts @ np.abs(votes) + PRIOR_VOTES
    for _ in range(_MAX_ITERATIONS):
        expected_positives = counts / (1 + np.exp(-votes @ log_odds(reliabilities)))
        expected_correct = expected_positives @ (votes > 0) + (
            counts - expected_positives
        ) @ (votes < 0)
        estimates = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / total_votes
        previous = reliabilities
        reliabilities = np.clip(estimates, *RELIABILITY_RANGE)
        if np.allclose(reliabilities, previous, rtol=0, atol=_TOLERANCE):
            break
    return reliabilities
