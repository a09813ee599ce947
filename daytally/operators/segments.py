"""Splitting a series where its level changes."""

from __future__ import annotations

import numpy as np


def penalty(values: np.ndarray, strength: float = 3.0) -> float:
    """What a further segment must save in squared error.  The noise is measured from one value to the
    next, to which single outliers add and lasting changes hardly do."""
    if len(values) < 2:
        return 0.0
    return float(strength * np.log(len(values)) * np.mean(np.diff(values) ** 2) / 2)


def segments(values: np.ndarray, price: float, shortest: int = 1) -> list[int]:
    """Where the segments begin that make the sum of squared distances from each segment's mean, plus
    ``price`` for each segment, as small as possible.  The first begins at 0; of equally good splits
    the one whose last segment is longest is taken.  No segment is shorter than ``shortest``, unless the
    whole series is.

    The best split of every beginning of the series is built from those of shorter ones, which takes
    time proportional to the square of the series' length.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0] if n else []
    centred = np.asarray(values, float) - np.mean(values)
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))
    best, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    best[0] = 0
    slack = 1e-9 * (squares[-1] + price)
    for end in range(shortest, n + 1):
        starts = np.arange(end - shortest + 1)
        error = squares[end] - squares[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        cost = best[starts] + np.maximum(error, 0) + price
        begins[end] = np.flatnonzero(cost <= cost.min() + slack)[0]
        best[end] = cost[begins[end]]
    found, end = [], n
    while end:
        end = int(begins[end])
        found.append(end)
    return found[::-1]
