"""Selection of terms that discriminate between two document classes, at a given false discovery rate."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.steps import store

# A discriminative term must be at least this many times as frequent in positive examples as in negative ones.
MIN_LIFT = 4

# Beyond that lift, each successive positive count is at most a quarter as likely, so this many steps cover the tail.
_TAIL_STEPS = 24
_TOLERANCE = 1e-6

_Counts = TypeVar("_Counts", Column, np.ndarray)


@dataclass(frozen=True)
class ClassCounts:
    """The number of examples in each class."""

    positives: int
    negatives: int

    def evidence(
        self, positive: _Counts, negative: _Counts, log: Callable[[_Counts], _Counts]
    ) -> _Counts:
        """Compute a term's log-likelihood ratio (G-test statistic) from its document frequency in each class.

        This is used instead of chi-square, which overstates the significance of rare terms.
        """

        def sum_xlogx(*counts: _Counts) -> _Counts:
            return sum(count * log(count) for count in counts)

        a = positive
        b = negative
        c = self.positives - positive
        d = self.negatives - negative
        return 2 * (
            sum_xlogx(a, b, c, d, a + b + c + d) - sum_xlogx(a + b, c + d, a + c, b + d)
        )

    def expected_by_chance(
        self, thresholds: np.ndarray, doc_freqs: np.ndarray, n_terms: np.ndarray
    ) -> np.ndarray:
        """Return the expected number of terms that reach ``MIN_LIFT`` and each score threshold with permuted labels.

        There are ``n_terms[i]`` terms with document frequency ``doc_freqs[i]``. Their positive counts follow a
        hypergeometric distribution.
        """
        min_positive = -(
            -MIN_LIFT
            * doc_freqs
            * self.positives
            // (self.negatives + MIN_LIFT * self.positives)
        )
        row, step = np.nonzero(
            np.arange(_TAIL_STEPS)
            <= (np.minimum(doc_freqs, self.positives) - min_positive)[:, None]
        )
        positive = min_positive[row] + step
        negative = doc_freqs[row] - positive
        total = self.positives + self.negatives
        log_factorials = np.cumsum(_safe_log(np.arange(total + 1)))

        def log_binomial(n: int, k: np.ndarray) -> np.ndarray:
            return log_factorials[n] - log_factorials[k] - log_factorials[n - k]

        log_combinations = log_binomial(self.positives, positive) + log_binomial(
            self.negatives, negative
        )
        expected = n_terms[row] * np.exp(
            log_combinations - log_binomial(total, doc_freqs[row])
        )
        scores = self.evidence(positive, negative, _safe_log)
        order = np.argsort(-scores)
        return np.append(0, np.cumsum(expected[order]))[
            np.searchsorted(-scores[order], _TOLERANCE - thresholds)
        ]


def select_discriminative_terms(
    term_counts: DataFrame, class_counts: ClassCounts, max_terms: int, max_fdr: float
) -> list[str]:
    """Select up to ``max_terms`` top-scoring terms with an estimated false discovery rate of at most ``max_fdr``.

    ``term_counts`` has a ``term`` column and partial counts of the ``positive`` and ``negative`` examples containing
    it. The score threshold adapts to the data: few labels or a small vocabulary lower it. Ties are broken
    alphabetically. Returns an empty list if either class has no examples.
    """
    if not (class_counts.positives and class_counts.negatives):
        return []
    positive = F.col("positive")
    negative = F.col("negative")
    totals = store(
        term_counts.groupBy("term").agg(
            F.sum(positive).alias("positive"), F.sum(negative).alias("negative")
        )
    )
    candidates = totals.filter(
        positive * class_counts.negatives
        >= MIN_LIFT * negative * class_counts.positives
    )
    score = class_counts.evidence(
        positive, negative, lambda count: F.log(F.greatest(count, F.lit(1)))
    )
    top_terms = (
        candidates.select("term", score.alias("evidence"))
        .orderBy(F.desc("evidence"), "term")
        .take(max_terms)
    )

    # The document frequency histogram collected to the driver has at most one row per example.
    histogram = (
        totals.groupBy((positive + negative).alias("holders"))
        .count()
        .toArrow()
        .sort_by("holders")
    )
    scores = np.array([row.evidence for row in top_terms])
    expected = class_counts.expected_by_chance(
        scores, histogram["holders"].to_numpy(), histogram["count"].to_numpy()
    )
    ranks = np.arange(1, len(top_terms) + 1)
    return [
        row.term
        for row in top_terms[: ranks[expected <= max_fdr * ranks].max(initial=0)]
    ]


def _safe_log(counts: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(counts, 1))
