"""Small numpy idioms for the code that runs inside tasks."""

from itertools import pairwise

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values in which every bit depends on all others."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each run starts if runs of these lengths are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``count`` consecutive numbers from each start, laid end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` positions, whether it lies in one of the half-open intervals."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last ends."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changes)


def slice_by_budget(costs: np.ndarray, budget: int) -> list[slice]:
    """Consecutive slices that cover all items; each costs less than ``budget`` plus its last item."""
    return [
        slice(*pair)
        for pair in pairwise(
            run_bounds(counts_to_offsets(costs)[:-1] // budget).tolist()
        )
    ]
