"""Combine heuristic labeling functions without ground truth (Dawid and Skene, 1979).

Each labeling function votes good or bad on a row, or abstains. Expectation-maximization estimates
their accuracies from how they agree and disagree, along with each row's probability of being good.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, get, lit, when, zeroifnull

from schedule_audit.llm.arrays import unpack_list_array

# Rows are aggregated by vote pattern; this limit allows about half a million distinct patterns.
MAX_LABELING_FUNCTIONS = 12

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9
# Pseudocounts of (correct, incorrect) votes on good and bad rows, to smooth sparse data.
_PRIOR_ON_GOOD = (9.5, 0.5)
_PRIOR_ON_BAD = (1.0, 1.0)


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic defined by two SQL predicates.

    On rows matching `applies_when`, it votes bad if `bad_when` is true and good if it is false.
    """

    name: str
    bad_when: str
    applies_when: str = "true"

    def vote(self) -> Column:
        """Return 1 for good, -1 for bad or 0 to abstain. Abstains if either predicate is null."""
        is_bad = when(expr(self.applies_when), expr(self.bad_when))
        return zeroifnull(1 - 2 * is_bad.cast("int"))


@dataclass(frozen=True)
class LabelModel:
    """The class prior `good_share` and per-function accuracies `on_good` and `on_bad` rows."""

    labellers: tuple[LabelingFunction, ...]
    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def posterior(self) -> Column:
        """Return the probability that a row is good, given its votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for lf, acc_good, acc_bad in zip(
            self.labellers, self.on_good, self.on_bad, strict=True
        ):
            log_ratios = [
                math.log((1 - acc_good) / acc_bad),
                0.0,
                math.log(acc_good / (1 - acc_bad)),
            ]
            log_odds += get(lit(log_ratios), lf.vote() + 1)
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    df: DataFrame, labeling_functions: Sequence[LabelingFunction]
) -> LabelModel:
    """Estimate labeling function accuracies from their votes, scanning `df` once."""
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"give 1 to {MAX_LABELING_FUNCTIONS} labellers")
    vote_pattern = array(*(lf.vote() for lf in labeling_functions)).alias("votes")
    pattern_counts = df.groupBy(vote_pattern).count().toArrow()
    votes = unpack_list_array(pattern_counts["votes"])[0].reshape(
        -1, len(labeling_functions)
    )
    order = np.lexsort(votes.T)
    good_votes = votes[order] > 0
    bad_votes = votes[order] < 0
    counts = pattern_counts["count"].to_numpy()[order]

    def estimate_accuracy(
        weights: np.ndarray, correct: np.ndarray, prior: tuple[float, float]
    ) -> np.ndarray:
        return (weights @ correct + prior[0]) / (
            weights @ (good_votes | bad_votes) + sum(prior)
        )

    # The functions detect different defects, so each bad vote halves the initial probability.
    p_good = 0.5 ** bad_votes.sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        class_prior = (counts @ p_good + 2) / (counts.sum() + 3)
        acc_good = estimate_accuracy(counts * p_good, good_votes, _PRIOR_ON_GOOD)
        # Constrain each function to be no worse than chance, which also prevents label switching.
        acc_bad = np.maximum(
            estimate_accuracy(counts * (1 - p_good), bad_votes, _PRIOR_ON_BAD),
            1 - acc_good,
        )
        log_ratio = good_votes @ np.log(acc_good / (1 - acc_bad))
        log_ratio += bad_votes @ np.log((1 - acc_good) / acc_bad)
        prev_p_good = p_good
        p_good = 1 / (1 + np.exp(-log_ratio) * (1 - class_prior) / class_prior)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    accuracies = tuple(acc_good.tolist()), tuple(acc_bad.tolist())
    return LabelModel(tuple(labeling_functions), float(class_prior), *accuracies)
