"""Quadratic weighted kappa and the cut points that maximise it, from a table of counts."""

from __future__ import annotations

import numpy as np


def quadratic_kappa(table: np.ndarray) -> float:
    """Agreement of two ordered grades from their joint counts; 1 if neither ever differs from the other."""
    rows, cols = np.indices(table.shape)
    total = table.sum()
    chance = np.outer(table.sum(1), table.sum(0)) / total
    expected = float(((rows - cols) ** 2 * chance).sum())
    return 1.0 - float(((rows - cols) ** 2 * table).sum()) / expected if expected else 1.0


def _table(below: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Joint counts of grade and truth; ``below[i]`` counts, per truth, the scores in bins before ``i``."""
    return np.diff(np.vstack([below[0], below[cuts], below[-1]]), axis=0)


def tune_cut_points(counts: np.ndarray, start: list[int]) -> tuple[list[int], float]:
    """The bins at which grades begin, and their kappa.

    ``counts[i, j]`` is the number of rows with a score in bin ``i`` and truth
    ``j``.  One cut point at a time moves to its best place between its
    neighbours, until none can improve; the result is never worse than ``start``.
    """
    below = np.vstack([np.zeros(counts.shape[1]), np.cumsum(counts, axis=0)])
    cuts = np.array(start)
    best = quadratic_kappa(_table(below, cuts))
    while True:
        before = best
        for i in range(len(cuts)):
            low = cuts[i - 1] if i else 0
            high = cuts[i + 1] if i + 1 < len(cuts) else len(below) - 1
            for place in range(low, high + 1):
                tried = cuts.copy()
                tried[i] = place
                kappa = quadratic_kappa(_table(below, tried))
                if kappa > best + 1e-12:
                    best, cuts = kappa, tried
        if best == before:
            return cuts.tolist(), best
