"""Binomial thresholds for count-based filters with a bounded false negative rate."""

from __future__ import annotations

from itertools import accumulate
from math import comb


def binomial_lower_bound(trials: int, p: float, alpha: float) -> int:
    """Return the largest count k such that P(X < k) <= `alpha`, where X ~ Binomial(`trials`, `p`)."""
    pmf = (comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials))
    return sum(cdf <= alpha for cdf in accumulate(pmf))
