"""Detect and collapse consecutively repeated word sequences, such as the output of a looping generator or scraper.

Adjacent suffixes in the suffix array are merged in descending order of longest common prefix (LCP) length, like edges
in Kruskal's algorithm. Each disjoint set keeps its positions sorted. Two positions that become adjacent in a set have
exactly the current LCP. If their distance is at most that LCP, the text is periodic from the first position, with the
distance as its period. That period is minimal, since otherwise a third position would already lie between them.
"""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from panelcast.llm.support.arrays import lengths_to_bounds, segment_ids, run_bounds
from panelcast.llm.support.documents import expand_struct
from panelcast.llm.support.text import (
    WHITESPACE,
    chunked_udf,
    to_flat_bytes,
    from_flat_bytes,
    to_struct_array,
    find_word_boundaries,
)

RUNS_SCHEMA = "array<struct<start: int, length: int, period: int>>"

# Small enough for a chunk's rank arrays to fit in the CPU cache.
_CHUNK_BYTES = 1 << 18

_POSITIONS_PER_BLOCK = 512


@dataclass(frozen=True)
class PeriodicRuns:
    """Finds maximal runs of at least `min_length` words and at least `min_repeats` repeats of their smallest period."""

    min_length: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_length < 2 or self.min_repeats < 2:
            raise ValueError("a run has at least two words and two repeats")

    def collapse(self, docs: DataFrame) -> DataFrame:
        """Find all runs in each text and drop every word after a run's first period.

        Words are split on ASCII whitespace, compared verbatim and indexed from 0. `text` is rewritten: each dropped
        word is removed with its preceding whitespace, and null texts stay null. Adds `n_words` (before collapsing),
        `n_dropped`, and `runs` with `start`, `length` and `period`, sorted by start and then period. Runs may overlap
        or be nested. Does not shuffle.
        """
        schema = f"text string, n_words long, n_dropped long, runs {RUNS_SCHEMA}"
        return expand_struct(
            docs,
            chunked_udf(self.collapse_batch, schema, _CHUNK_BYTES)(
                make_valid_utf8("text")
            ),
        )

    def collapse_batch(self, texts: pa.Array) -> pa.StructArray:
        data, byte_bounds = to_flat_bytes(texts)
        starts, ends = find_word_boundaries(data, byte_bounds)
        word_ids = (
            from_flat_bytes(data.translate(None, WHITESPACE), ends - starts)
            .dictionary_encode()
            .indices.to_numpy()
        )
        bounds = np.searchsorted(starts, byte_bounds)
        run_start, length, period = self._find(word_ids, bounds)

        keep_mask = _uncovered_mask(
            ends[run_start + period - 1], ends[run_start + length - 1], len(data)
        )
        collapsed = from_flat_bytes(
            np.frombuffer(data, np.uint8)[keep_mask].tobytes(),
            np.diff(lengths_to_bounds(keep_mask)[byte_bounds]),
        )
        run_offsets = np.searchsorted(run_start, bounds)
        runs = {
            "start": run_start - np.repeat(bounds[:-1], np.diff(run_offsets)),
            "length": length,
            "period": period,
        }
        return to_struct_array(
            text=pc.if_else(texts.is_valid(), collapsed.cast(pa.string()), None),
            n_words=np.diff(bounds),
            n_dropped=np.diff(
                lengths_to_bounds(
                    ~_uncovered_mask(
                        run_start + period, run_start + length, len(word_ids)
                    )
                )[bounds]
            ),
            runs=pa.ListArray.from_arrays(
                run_offsets,
                to_struct_array(**{k: v.astype(np.int32) for k, v in runs.items()}),
            ),
        )

    def _find(self, word_ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the start, length and period of each run in the concatenated texts, sorted by start and period."""
        # Give each text its own alphabet and a sentinel so that common prefixes cannot cross text boundaries.
        text_ids = segment_ids(np.diff(bounds) + 1)
        symbols = text_ids * (len(word_ids) + 1) + np.insert(
            word_ids + 1, bounds[1:], 0
        )
        min_lcp = min(
            max(self.min_length, self.min_repeats * q) - q
            for q in range(1, self.min_length)
        )
        candidates = _iter_new_neighbours(*_edges_by_descending_lcp(symbols, min_lcp))
        start, period, lcp = np.fromiter(candidates, np.dtype((np.int64, 3))).T
        # Every candidate extends to the end of its run, but only the one at the run's start cannot be extended left.
        is_run = lcp + period >= np.maximum(self.min_length, self.min_repeats * period)
        is_run &= symbols[start - 1] != symbols[start + period - 1]
        runs = np.stack([start - text_ids[start], lcp + period, period])[:, is_run]
        return runs[:, np.lexsort((runs[2], runs[0]))]


class _SortedPositions:
    """The sorted positions of one disjoint set, stored in blocks so that an insert shifts few elements."""

    __slots__ = ("blocks", "size")

    def __init__(self, position: int):
        self.blocks, self.size = [[position]], 1

    def add(self, position: int) -> tuple[float, float]:
        """Insert a position and return its predecessor and successor, or -inf and inf where there is none."""
        blocks = self.blocks
        block_idx = bisect(blocks, position, lo=1, key=itemgetter(0)) - 1
        block = blocks[block_idx]
        idx = bisect(block, position)
        predecessor = block[idx - 1] if idx else -math.inf
        successor = (
            block[idx]
            if idx < len(block)
            else blocks[block_idx + 1][0] if block_idx + 1 < len(blocks) else math.inf
        )
        block.insert(idx, position)
        self.size += 1
        if len(block) >= 2 * _POSITIONS_PER_BLOCK:
            blocks[block_idx : block_idx + 1] = (
                block[:_POSITIONS_PER_BLOCK],
                block[_POSITIONS_PER_BLOCK:],
            )
        return predecessor, successor


def _iter_new_neighbours(
    left: np.ndarray, right: np.ndarray, lcps: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Merge sets along the edges, yielding (position, distance, LCP) for newly adjacent pairs with distance <= LCP.

    Uses union by size, so each position is moved O(log n) times.
    """
    set_by_position = {
        position: _SortedPositions(position)
        for position in np.union1d(left, right).tolist()
    }
    for a, b, lcp in zip(left.tolist(), right.tolist(), lcps.tolist()):
        small = set_by_position[a]
        large = set_by_position[b]
        if small.size > large.size:
            small, large = large, small
        last_inserted = None
        for position, next_position in pairwise(chain(*small.blocks, (math.inf,))):
            predecessor, successor = large.add(position)
            if position - predecessor <= lcp and predecessor != last_inserted:
                yield predecessor, position - predecessor, lcp
            if successor - position <= lcp and successor < next_position:
                yield position, successor - position, lcp
            set_by_position[position], last_inserted = large, position


def _edges_by_descending_lcp(
    symbols: np.ndarray, min_lcp: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the adjacent suffix array pairs with an LCP of at least `min_lcp`, and their LCPs, longest first."""
    suffix_array, ranks = _build_suffix_array(symbols)
    prefix_ranks = ranks[min(min_lcp.bit_length(), len(ranks)) - 1][suffix_array]
    candidates = np.flatnonzero(prefix_ranks[1:] == prefix_ranks[:-1])
    left = suffix_array[candidates]
    right = suffix_array[candidates + 1]
    lcps = np.zeros(len(candidates), np.int64)
    for level in reversed(range(len(ranks))):
        lcps += (ranks[level][left + lcps] == ranks[level][right + lcps]) * (1 << level)
    edge_order = np.argsort(-lcps)[: np.count_nonzero(lcps >= min_lcp)]
    return left[edge_order], right[edge_order], lcps[edge_order]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling, plus each suffix's rank by its first `2 ** k` symbols per level k.

    Only suffixes that are still tied are re-sorted. In ordinary prose, few ties remain after four words.
    """
    suffix_array = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    keys = symbols
    ranks = []
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied], group_bounds = suffix_array[tied[key_order]], run_bounds(
            keys[key_order]
        )
        rank = ranks[-1].copy() if ranks else np.empty(len(symbols), np.int32)
        rank[suffix_array[tied]] = np.repeat(
            tied[group_bounds[:-1]], np.diff(group_bounds)
        )
        tied = tied[np.repeat(np.diff(group_bounds) > 1, np.diff(group_bounds))]
        keys = (
            rank[suffix_array[tied]].astype(np.int64) << 32
            | rank[suffix_array[tied] + (1 << len(ranks))]
        )
        ranks.append(rank)
    return suffix_array, ranks


def _uncovered_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` that is true outside all half-open spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        == 0
    )
