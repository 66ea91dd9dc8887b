"""NumPy idioms for ragged data, used inside tasks."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of integers to evenly spread unsigned 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by where the last one ends."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """For runs of these lengths laid end to end, the run of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, laid end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, followed by the number of rows."""
    is_edge = np.zeros(len(columns[0]) + 1, bool)
    is_edge[[0, -1]] = True
    for column in columns:
        is_edge[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_edge)


def reduce_runs(
    operation: np.ufunc, values: np.ndarray, bounds: np.ndarray, dtype=np.float64
) -> np.ndarray:
    """``operation`` over each run between ``bounds``; 0 for an empty run."""
    results = np.zeros(len(bounds) - 1, dtype)
    filled = np.flatnonzero(np.diff(bounds))
    results[filled] = operation.reduceat(values, bounds[filled], dtype=dtype)
    return results


def count_by_value(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs."""
    ordered = np.sort(values)
    bounds = find_run_bounds(ordered)
    return ordered[bounds[:-1]], np.diff(bounds)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Consecutive slices that each weigh less than ``limit`` plus their first element."""
    bounds = find_run_bounds(np.cumsum(weights, dtype=np.int64) // limit).tolist()
    return list(map(slice, bounds, bounds[1:]))


def softmax(scores: np.ndarray) -> np.ndarray:
    """Rows of natural-log scores as probabilities."""
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)
