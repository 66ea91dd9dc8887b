"""Suffix arrays and longest previous factors, computed in memory within a single task."""

import numpy as np

from boardtrail.llm.words import sliding_uint64_windows

_INITIAL_PREFIX_BYTES = 5


def longest_previous_factors(
    data: np.ndarray, is_start: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """For each position marked in ``is_start``, return the length and position of its longest earlier marked match.

    Lengths are capped at ``max_length``, and marked positions must have at least that many bytes remaining. Of the
    suffixes that start earlier, one of the two nearest in suffix order has the longest common prefix, so only the
    nearest on each side is compared. See Crochemore and Ilie, "Computing Longest Previous Factor in Linear Time" (2008).
    """
    order, ranks = build_suffix_array(data, max_length)
    positions = order[is_start[order]]
    match_lengths = np.zeros(len(data), np.int64)
    match_positions = np.full(len(data), -1)
    for earlier in (
        previous_smaller(positions),
        previous_smaller(positions[::-1])[::-1],
    ):
        current = positions[earlier >= 0]
        candidates = earlier[earlier >= 0]
        prefix_lengths = np.minimum(
            _common_prefix_lengths(data, ranks, current, candidates), max_length
        )
        is_longer = prefix_lengths > match_lengths[current]
        match_lengths[current[is_longer]], match_positions[current[is_longer]] = (
            prefix_lengths[is_longer],
            candidates[is_longer],
        )
    return match_lengths, match_positions


def build_suffix_array(
    data: np.ndarray, depth: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes of each suffix.

    Also returns the rank of every position for each prefix length used.
    """
    order, rank = _sort_and_rank(
        sliding_uint64_windows(data).byteswap() >> 8 * (8 - _INITIAL_PREFIX_BYTES)
    )
    width = _INITIAL_PREFIX_BYTES
    ranks = {_INITIAL_PREFIX_BYTES: rank}
    while width < depth:
        keys = rank.astype(np.uint64) << len(data).bit_length()
        keys[:-width] |= rank[width:]
        order, rank = _sort_and_rank(keys)
        width *= 2
        ranks[width] = rank
    return order, ranks


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the nearest preceding smaller value for each element, or -1. Values must be distinct and non-negative."""
    sparse_table = [np.concatenate([[-1], values], dtype=np.int32)]
    for level in range(len(values).bit_length() - 1):
        minima, step = sparse_table[-1], 1 << level
        sparse_table.append(
            np.concatenate([minima[:step], np.minimum(minima[step:], minima[:-step])])
        )
    positions = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        positions -= (sparse_table[level].take(positions) > sparse_table[0][1:]) * (
            1 << level
        )
    return sparse_table[0].take(positions).astype(np.int64)


def _sort_and_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of ``keys`` and their 1-based dense ranks.

    Indices are packed into the keys when they fit, because ``np.sort`` is much faster than ``np.argsort``.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits <= 64:
        packed = np.sort(keys << index_bits | np.arange(len(keys), dtype=np.uint64))
        order = (packed & (1 << index_bits) - 1).view(np.int64)
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys, kind="stable")
        sorted_keys = np.sort(keys)
    ranks = np.empty(len(keys), np.uint32)
    ranks[order] = np.cumsum(
        np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]]), dtype=np.uint32
    )
    return order, ranks


def _common_prefix_lengths(
    data: np.ndarray, ranks: dict[int, np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(left), np.int64)
    for width, rank in [
        *reversed(ranks.items()),
        *[(1, data)] * (_INITIAL_PREFIX_BYTES - 1),
    ]:
        lengths += width * (
            rank.take(left + lengths, mode="clip")
            == rank.take(right + lengths, mode="clip")
        )
    return lengths
