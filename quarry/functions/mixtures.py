"""Mixtures of normal distributions, fitted to a column that was summed up in bins."""

from __future__ import annotations

import numpy as np

MIN_SPREAD = 1e-3
STEPS = 500


def _spread(variance: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Standard deviations, kept above zero where a mode is a single value."""
    return np.sqrt(np.maximum(variance, (MIN_SPREAD * np.maximum(1.0, np.abs(mean) * 1e-3)) ** 2))


def fit_modes(n: np.ndarray, mean: np.ndarray, variance: np.ndarray, modes: int, min_weight: float) -> np.ndarray:
    """Rows of (weight, mean, standard deviation), by rising mean.

    Bin ``i`` holds ``n[i]`` values with the given mean and variance; the spread inside
    bins counts too, so modes keep the exact mean and spread of what they hold.
    Modes of ``min_weight`` or less go, and the others are fitted again.
    """
    order = np.argsort(mean)
    n, mean, variance = n[order].astype(float), mean[order], variance[order]
    total = n.sum()
    # To begin with, every mode has an equal share of the values in order.
    share = np.minimum((np.cumsum(n) - n / 2) / total * modes, modes - 1).astype(int)
    held = np.eye(modes)[share]
    held = held[:, held.sum(0) > 0]
    while True:
        before = -np.inf
        for _ in range(STEPS):
            weight = np.maximum(n @ held, 1e-300)
            centre = (n * mean) @ held / weight
            spread = _spread((n[:, None] * held * (variance[:, None] + (mean[:, None] - centre) ** 2)).sum(0) / weight, centre)
            log = np.log(weight / total) - np.log(spread) - ((mean[:, None] - centre) ** 2 + variance[:, None]) / (2 * spread ** 2)
            top = log.max(1, keepdims=True)
            likely = np.exp(log - top)
            sums = likely.sum(1, keepdims=True)
            held = likely / sums
            fit = float(n @ (top + np.log(sums))[:, 0]) / total
            if fit - before < 1e-7:
                break
            before = fit
        keep = weight / total > min_weight
        if keep.all():
            return np.column_stack([weight / total, centre, spread])[np.argsort(centre)]
        held = held[:, keep] + 1e-300
        held /= held.sum(1, keepdims=True)
