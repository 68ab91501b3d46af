"""Threshold selection with a certified false rejection rate, using Learn then Test (Angelopoulos et al.)."""

import math
from typing import NamedTuple

import numpy as np


class Certificate(NamedTuple):
    """The level above which documents are rejected, with its holdout counts and risk bound."""

    level: int
    n_good: int
    good_rejected: int
    n_bad: int
    bad_rejected: int
    risk_bound: float


def certify_threshold(
    good_counts: np.ndarray,
    bad_counts: np.ndarray,
    max_risk: float,
    significance: float,
) -> Certificate:
    """Select a threshold level from per-level counts of good and bad holdout documents.

    The last level rejects nothing and needs no test. The others are tested from lenient to strict,
    until the exact binomial test cannot rule out a false rejection rate above `max_risk`.
    Fixed-sequence testing makes all passing levels simultaneously valid, so any may be selected.
    This returns the median of the passing levels that misclassify the fewest holdout documents.
    """
    n_good = int(good_counts.sum())
    n_bad = int(bad_counts.sum())
    max_level = len(good_counts) - 1
    good_rejected = n_good - np.cumsum(good_counts)
    bad_rejected = n_bad - np.cumsum(bad_counts)
    strictest = max_level
    while (
        strictest
        and binomial_cdf(int(good_rejected[strictest - 1]), n_good, max_risk)
        <= significance
    ):
        strictest -= 1
    errors = (good_rejected - bad_rejected)[strictest:]
    best_levels = strictest + np.flatnonzero(errors == errors.min())
    level = int(best_levels[len(best_levels) // 2])
    risk_bound = (
        clopper_pearson_upper_bound(int(good_rejected[level]), n_good, significance)
        if level < max_level
        else 0.0
    )
    return Certificate(
        level,
        n_good,
        int(good_rejected[level]),
        n_bad,
        int(bad_rejected[level]),
        risk_bound,
    )


def clopper_pearson_upper_bound(events: int, trials: int, significance: float) -> float:
    """Return the Clopper-Pearson upper bound: the lowest rate whose binomial CDF is at most `significance`."""
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (
            (low, middle)
            if binomial_cdf(events, trials, middle) <= significance
            else (middle, high)
        )
    return high


def binomial_cdf(events: int, trials: int, rate: float) -> float:
    """Return the probability of at most `events` in `trials` by summing the binomial PMF."""
    if events >= trials or rate <= 0:
        return 1.0
    if rate >= 1:
        return 0.0
    # Terms beyond this radius from the mode are below the floating-point precision of the sum.
    mode = min(events, int((trials + 1) * rate))
    radius = 50 + int(12 * math.sqrt(trials * rate * (1 - rate)))
    k_min = max(0, mode - radius)
    k_max = min(events, mode + radius)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(k_min + 1)
        - math.lgamma(trials - k_min + 1)
    )
    log_first_term = (
        log_coefficient + k_min * math.log(rate) + (trials - k_min) * math.log1p(-rate)
    )
    k = np.arange(k_min + 1, k_max + 1)
    log_ratios = np.log((trials - k + 1) / k * (rate / (1 - rate)))
    return min(
        1.0,
        math.exp(log_first_term)
        + float(np.exp(log_first_term + np.cumsum(log_ratios)).sum()),
    )
