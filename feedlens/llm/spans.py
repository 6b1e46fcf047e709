"""Index ranges of arrays, laid end to end."""

from __future__ import annotations

import numpy as np


def spans(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All indices from each start up to its stop, one range after another."""
    counts = stops - starts
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(counts.sum())
