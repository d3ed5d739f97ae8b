"""Binomial distribution helpers for tuning randomised searches to a target recall."""

from __future__ import annotations

import math
from itertools import accumulate

from landfall.session import pickle_module_by_value

pickle_module_by_value(__name__)


def binomial_pmf(trials: int, p: float) -> list[float]:
    """Return the probability of each success count from 0 to ``trials``, given success probability ``p``."""
    return [
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)
    ]


def binomial_lower_bound(trials: int, p: float, tail_prob: float) -> int:
    """Return the largest count ``k`` such that ``P(successes < k) <= tail_prob``."""
    return sum(cdf <= tail_prob for cdf in accumulate(binomial_pmf(trials, p)))
