"""Vectorised, bounded edit distance for batches of string pairs."""

from __future__ import annotations

import numpy as np

# The band of `2 * max_distance + 1` diagonals must fit in one machine word.
MAX_BOUND = 31


def bounded_edit_distances(
    codes: np.ndarray,
    offsets: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return the Levenshtein distance between strings `left[i]` and `right[i]`, capped at `max_distance + 1`.

    String `n` is `codes[offsets[n]:offsets[n + 1]]`. Common prefixes and suffixes do not affect the distance and are
    stripped first.
    """
    lengths = np.diff(offsets)
    swap = lengths[left] < lengths[right]
    longer = np.where(swap, right, left)
    shorter = np.where(swap, left, right)
    prefix_len = _match_length(
        codes, offsets[longer], offsets[shorter], lengths[shorter], 1
    )
    suffix_len = _match_length(
        codes,
        offsets[longer + 1] - 1,
        offsets[shorter + 1] - 1,
        lengths[shorter] - prefix_len,
        -1,
    )
    n_columns = lengths[shorter] - prefix_len - suffix_len
    length_diff = lengths[longer] - lengths[shorter]
    return _banded_myers(
        codes,
        offsets[longer] + prefix_len,
        offsets[shorter] + prefix_len,
        n_columns,
        length_diff,
        max_distance,
    )


def _match_length(
    codes: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, direction: int
) -> np.ndarray:
    """Count consecutive matching characters from positions `a` and `b` in the given `direction`, up to `limit`."""
    n_matched = np.zeros_like(limit)
    active = np.flatnonzero(limit)
    chunk_offsets = np.arange(32)
    while len(active):
        steps = direction * (n_matched[active, None] + chunk_offsets)
        mismatches = codes.take(a[active, None] + steps, mode="clip") != codes.take(
            b[active, None] + steps, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        n_matched[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), len(chunk_offsets)
        )
        active = active[~has_mismatch & (n_matched[active] < limit[active])]
    return np.minimum(n_matched, limit)


def _banded_myers(
    codes: np.ndarray,
    row_starts: np.ndarray,
    column_starts: np.ndarray,
    n_columns: np.ndarray,
    length_diff: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Compute edit distances with Myers' bit-vector algorithm on a diagonal band (Hyyrö 2003).

    Bit `k` represents row `column - max_distance + k`; `vp` and `vn` mark positive and negative vertical deltas in the
    DP matrix. The distance is tracked along the diagonal ending in the last cell, `length_diff` rows below the main
    diagonal. It never decreases along that diagonal, so a pair is pruned as soon as it exceeds `max_distance`.
    """
    distances = np.minimum(length_diff, max_distance + 1)
    active = np.flatnonzero((n_columns > 0) & (length_diff <= max_distance))
    band = np.arange(-max_distance, max_distance + 1)
    bit_values = 1 << (band + max_distance)
    vp = np.full(len(active), -1 << max_distance)
    vn = np.zeros(len(active), np.int64)
    column = 0
    while len(active):
        is_equal = (
            codes.take(row_starts[active, None] + column + band, mode="clip")
            == codes[column_starts[active, None] + column]
        )
        match_mask = is_equal @ np.where(column + band >= 0, bit_values, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vn, vp = (d0 >> 1) & hp, hn | ~((d0 >> 1) | hp)
        distances[active] += ~(d0 >> (max_distance + length_diff[active])) & 1
        column += 1
        still_active = (column < n_columns[active]) & (
            distances[active] <= max_distance
        )
        active = active[still_active]
        vp = vp[still_active]
        vn = vn[still_active]
    return distances
