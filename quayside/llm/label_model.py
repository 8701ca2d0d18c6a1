"""Weak supervision label model that estimates labeller accuracy from agreement, without ground truth."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.llm.labellers import JUNK, PROSE

# Pseudocounts of (junk, abstain, prose) votes for the junk and prose classes. They prevent label switching and
# keep the classes separate when the corpus contains only one of them.
_PRIOR_VOTES = np.array([[2.0, 1.0, 2.0], [0.05, 1.0, 4.0]])
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene (1979) model, which assumes votes are conditionally independent given a text's class.

    ``priors`` holds the junk and prose class priors, and ``rates[labeller, class, vote]`` the conditional
    probability of each vote.
    """

    priors: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximization on distinct rows of ``votes``, weighted by their document ``counts``.

        Any one type of junk passes most rules, so initialization treats two junk votes as junk instead of using a
        majority vote.
        """
        one_hot_votes = np.eye(_PRIOR_VOTES.shape[1])[votes]
        prose_prob = 1 - np.minimum((votes == JUNK).sum(axis=1), 2) / 2
        for _ in range(_MAX_ITERATIONS):
            class_counts = (
                np.column_stack((1 - prose_prob, prose_prob)) * counts[:, None]
            )
            vote_counts = (
                np.einsum("pc,plv->lcv", class_counts, one_hot_votes) + _PRIOR_VOTES
            )
            model = cls(
                (class_counts.sum(axis=0) + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prose_prob, prev_prob = model.posterior(votes), prose_prob
            if np.abs(prose_prob - prev_prob).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of prose for each row of votes."""
        log_ratios = np.log(self.rates[:, 1] / self.rates[:, 0])
        return logistic(
            np.log(self.priors[1] / self.priors[0])
            + log_ratios[np.arange(len(log_ratios)), votes].sum(axis=1)
        )

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.rates * self.priors[:, None]
        return (joint[:, 0, JUNK] + joint[:, 1, PROSE]) / joint[
            :, :, [JUNK, PROSE]
        ].sum(axis=(1, 2))
