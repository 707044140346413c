"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np

# An odd multiplier (2**64 divided by the golden ratio), and its inverse modulo 2**64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIER_INVERSE = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))


def mix_hash(*columns: np.ndarray | int) -> np.ndarray:
    """Hash integer columns to well-distributed uint64 values using SplitMix64. The first column must be an array."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = hashes + np.asarray(column).astype(np.uint64) + HASH_MULTIPLIER
        hashes ^= hashes >> 30
        hashes *= 0xBF58476D1CE4E5B9
        hashes ^= hashes >> 27
        hashes *= 0x94D049BB133111EB
        hashes ^= hashes >> 31
    return hashes


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. On large integer arrays this is much faster than hash-based `np.unique`."""
    values = np.sort(values)
    return values[run_bounds(values)[:-1]]


def group_minimum(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the minimum value of each row's group. Group ids must be less than the number of rows."""
    minimums = np.full(len(values), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(minimums, group_ids, values)
    return minimums[group_ids]


def pattern_hashes(values: np.ndarray, offsets: range | tuple[int, ...]) -> np.ndarray:
    """Hash the values at the given ascending `offsets` from each position where all offsets are in bounds."""
    hashes = np.zeros(max(len(values) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        hashes += values[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


class SpanHasher:
    """Position-independent polynomial hash of any span of an array, computed in constant time from prefix sums."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            np.cumprod(np.broadcast_to(HASH_MULTIPLIER, len(values))) * values,
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.broadcast_to(_MULTIPLIER_INVERSE, len(values) + 1)
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
