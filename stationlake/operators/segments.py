"""Splitting a series into segments of constant level at the least cost."""

from __future__ import annotations

import numpy as np


def best_segments(values: np.ndarray, penalty: float) -> np.ndarray:
    """First places of all segments but the first, for the split of least total cost.

    A segment costs the squared distances from its mean, and each border costs ``penalty``. Of equally
    cheap splits the one with fewer borders is taken, then the one whose first differing border is earlier.
    The series is solved from its end; starts of the next segment that can't become best any more are dropped.
    """
    n = len(values)
    values = values - (values.mean() if n else 0.0)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values**2))
    slack = 1e-9 * (1.0 + penalty + squares[-1])
    cost, borders, following = np.zeros(n + 1), np.full(n + 1, -1), np.full(n + 1, n)
    open_places = np.array([n])
    for start in range(n - 1, -1, -1):
        own = squares[open_places] - squares[start] - (sums[open_places] - sums[start]) ** 2 / (open_places - start)
        total = own + cost[open_places] + penalty * (open_places < n)
        least = total <= total.min() + slack
        fewest = borders[open_places] == borders[open_places[least]].min()
        cost[start], following[start] = total.min(), open_places[least & fewest].min()
        borders[start] = borders[following[start]] + 1
        open_places = np.append(open_places[own + cost[open_places] <= cost[start] + penalty + slack], start)
    found, at = [], following[0] if n else n
    while at < n:
        found.append(at)
        at = following[at]
    return np.array(found, np.int64)
