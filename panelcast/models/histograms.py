"""NumPy routines for histogram-based regression tree training.

Residuals are quantized to integer multiples of a small unit. Integer sums are exact, so histograms and the splits
chosen from them do not depend on row order or the number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAX_BINS = 256
LEAF = -1

# A split's gain must exceed this fraction of the node's score, so rounding error alone never triggers a split.
_MIN_RELATIVE_GAIN = 1e-12

# Up to this depth, comparing a whole byte column for every split is cheaper than looking up each row's split.
_VECTORIZED_LEVELS = 6


class Histogram(NamedTuple):
    """Row counts and residual sums per `cell`, defined as `(frontier index * n_features + feature) * MAX_BINS + bin`."""

    cell: np.ndarray
    n_rows: np.ndarray
    total: np.ndarray

    @classmethod
    def of(
        cls,
        blocks: Sequence[NodeAssignments],
        features: Iterable[int],
        n_slots: int,
        n_bins: int = MAX_BINS,
    ) -> Histogram:
        """Build a histogram one feature at a time to keep the active cells in the CPU cache.

        Integer targets leave the low bits of the sums unused. If the counts fit there, one pass accumulates both.
        """
        count_mask = (
            1 << sum(int(block.n_rows.sum()) for block in blocks).bit_length()
        ) - 1
        can_pack = not any(
            np.bitwise_or.reduce(block.total) & count_mask for block in blocks
        )
        block_weights = [
            block.total + block.n_rows if can_pack else block.total for block in blocks
        ]
        per_feature = [np.zeros((3, 0), np.int64)]
        offsets = [block.slots * n_bins for block in blocks]
        for feature in sorted(features) if blocks else ():
            n_rows, total = np.zeros((2, n_slots * n_bins), np.int64)
            for block, offset, weights in zip(blocks, offsets, block_weights):
                np.add.at(total, cells := offset + block.bins[feature], weights)
                if not can_pack:
                    np.add.at(n_rows, cells, block.n_rows)
            if can_pack:
                n_rows = total & count_mask
                total = total & ~count_mask
            slots, bins = np.divmod(nonempty := np.flatnonzero(n_rows != 0), n_bins)
            per_feature.append(
                (
                    (slots * len(blocks[0].bins) + feature) * MAX_BINS + bins,
                    n_rows[nonempty],
                    total[nonempty],
                )
            )
        return cls(*map(np.concatenate, zip(*per_feature)))

    @classmethod
    def merged(cls, histograms: Iterable[Histogram]) -> Histogram:
        """Sum histograms whose cells form ascending runs, dropping cells with a zero row count."""
        cell, *stats = map(np.concatenate, zip(np.zeros((3, 0), np.int64), *histograms))
        order = np.argsort(cell, kind="stable")
        starts = _run_starts(cells := cell[order])
        combined = cls(
            cells[starts], *(np.add.reduceat(stat[order], starts) for stat in stats)
        )
        return combined.where(combined.n_rows != 0)

    @classmethod
    def unpacked(cls, payload: bytes) -> Histogram:
        cell_deltas, n_rows, total = _decompress_int64(payload).reshape(3, -1)
        return cls(np.cumsum(cell_deltas), n_rows, total)

    def packed(self) -> bytes:
        return _compress_int64(
            np.concatenate([np.diff(self.cell, prepend=0), self.n_rows, self.total])
        )

    def where(self, mask: np.ndarray) -> Histogram:
        return Histogram(*(column[mask] for column in self))

    def summed(self) -> Histogram:
        """Aggregate duplicate cells, returning one entry per non-empty cell in ascending order."""
        n_cells = self.cell.max(initial=-1) + 1
        if n_cells > 8 * len(self.cell):
            order = np.argsort(self.cell)
            starts = _run_starts(cells := self.cell[order])
            return Histogram(
                cells[starts],
                *(np.add.reduceat(stat[order], starts) for stat in self[1:]),
            )
        n_rows, total = np.zeros((2, n_cells), np.int64)
        np.add.at(n_rows, self.cell, self.n_rows)
        np.add.at(total, self.cell, self.total)
        cells = np.flatnonzero(n_rows)
        return Histogram(cells, n_rows[cells], total[cells])


class NodeAssignments(NamedTuple):
    """Rows assigned to frontier nodes: each row's bins, frontier index (`slots`), count and residual sum."""

    bins: np.ndarray
    slots: np.ndarray
    n_rows: np.ndarray
    total: np.ndarray


class TreeBatch(NamedTuple):
    """Trees grown together and stored in breadth-first order: the roots, then the two children of each split.

    A split routes rows whose bin for `feature` is at most `cut` to its left child. Nodes from `first_open` onwards
    form the deepest level, or frontier.
    """

    n_roots: int
    depth: int
    first_open: int
    feature: np.ndarray
    cut: np.ndarray
    n_rows: np.ndarray
    total: np.ndarray

    @classmethod
    def unsplit(cls, n_roots: int) -> TreeBatch:
        return cls(
            n_roots, 0, 0, np.full(n_roots, LEAF), *np.zeros((3, n_roots), np.int64)
        )

    @classmethod
    def from_lists(cls, data: list) -> TreeBatch:
        return cls(*data[:3], *np.array(data[3:], np.int64))

    def to_lists(self) -> list:
        return [*self[:3], *(column.tolist() for column in self[3:])]

    @classmethod
    def unpacked(cls, payload: bytes) -> TreeBatch:
        values = _decompress_int64(payload)
        return cls(*values[:3].tolist(), *values[3:].reshape(4, -1))

    def packed(self) -> bytes:
        """Serialize to compressed bytes, which can be sent to and from tasks without pickling this class's code."""
        return _compress_int64(np.concatenate([self[:3], *self[3:]]))

    @property
    def first_child(self) -> np.ndarray:
        """The index of each node's left child. Undefined for leaves."""
        return self.n_roots + 2 * (np.cumsum(self.feature != LEAF) - 1)

    def leaves(self, bins: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, starting from its root. `bins` has shape (n_features, n_rows)."""
        if self.n_roots == 1:
            return self.reached(bins)
        return traverse_trees(
            self.feature, self.cut, self.first_child, self.depth, bins, roots
        )

    def reached(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's leaf index in the first tree."""
        nodes = np.take(*self._swept(bins))
        if self.depth <= _VECTORIZED_LEVELS:
            return nodes
        return traverse_trees(
            self.feature,
            self.cut,
            self.first_child,
            self.depth - _VECTORIZED_LEVELS,
            bins,
            nodes,
        )

    def at_leaves(self, node_values: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Look up `node_values` at each row's leaf in the first tree."""
        if self.depth > _VECTORIZED_LEVELS:
            return node_values.take(self.reached(bins))
        end_nodes, positions = self._swept(bins)
        return node_values[end_nodes].take(positions)

    def _swept(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the vectorized top levels and return their end nodes and each row's uint8 index into them."""
        top = [
            column[: 2 << _VECTORIZED_LEVELS].tolist()
            for column in (self.feature, self.cut, self.first_child)
        ]
        positions = _traverse_top_levels(
            [*zip(*top)], bins, 0, _VECTORIZED_LEVELS, end_nodes := []
        )
        return np.array(end_nodes), np.broadcast_to(
            np.asarray(positions, np.uint8), bins.shape[1]
        )

    def smaller_siblings(self) -> np.ndarray:
        """Return a node mask selecting frontier nodes that are either roots or the sibling with fewer rows."""
        is_smaller = np.arange(len(self.feature)) >= self.first_open
        if self.depth:
            left, right = self.n_rows[self.first_open :].reshape(-1, 2).T
            is_smaller[self.first_open :] = np.column_stack(
                [left <= right, left > right]
            ).ravel()
        return is_smaller

    def in_smaller_siblings(self, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows routed to `smaller_siblings`, and each such row's frontier index."""
        if self.depth <= _VECTORIZED_LEVELS:
            end_nodes, positions = self._swept(bins)
            is_smaller = positions.tobytes().translate(
                self.smaller_siblings()[end_nodes].tobytes().ljust(256)
            )
            rows = np.flatnonzero(np.frombuffer(is_smaller, bool))
            return rows, (end_nodes - self.first_open).take(positions.take(rows))
        nodes = self.reached(bins)
        rows = np.flatnonzero(self.smaller_siblings().take(nodes))
        return rows, nodes.take(rows) - self.first_open

    def bins_left(self, n_bins: np.ndarray) -> np.ndarray:
        """Return the number of bins still reachable per node and feature, given the ancestor splits."""
        start, end = np.zeros((2, len(self.feature), len(n_bins)), np.int64)
        end[: self.n_roots], splits = n_bins, np.flatnonzero(self.feature != LEAF)
        for node, left in zip(splits.tolist(), self.first_child[splits].tolist()):
            start[left : left + 2], end[left : left + 2] = start[node], end[node]
            end[left, self.feature[node]] = start[left + 1, self.feature[node]] = (
                self.cut[node] + 1
            )
        return end - start

    def roots(self) -> np.ndarray:
        """Return each node's root index."""
        levels, start = [np.arange(self.n_roots)], 0
        for _ in range(self.depth):
            splits = np.flatnonzero(
                self.feature[start : (start := start + len(levels[-1]))] != LEAF
            )
            levels.append(levels[-1].take(splits).repeat(2))
        return np.concatenate(levels)

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's root index and ID within its tree: the root is 1, and k has children 2k and 2k + 1."""
        parents = np.repeat(np.flatnonzero(self.feature != LEAF), 2)
        roots = np.arange(len(self.feature))
        node_ids = np.ones(len(self.feature), np.int64)
        for _ in range(self.depth):
            roots[self.n_roots :] = roots[parents]
            node_ids[self.n_roots :] = (
                2 * node_ids[parents] + np.arange(len(parents)) % 2
            )
        return roots, node_ids


class TreeParams(NamedTuple):
    """Hyperparameters that control node splitting and leaf values.

    `leaf_penalty` is L2 regularisation, equivalent to that many zero-residual rows per leaf (Chen and Guestrin 2016).
    """

    n_features: int
    max_depth: int
    min_leaf_rows: int
    leaf_penalty: float = 0.0
    learning_rate: float = 1.0

    def grow(
        self, n_roots: int, build_histogram: Callable[[TreeBatch], Histogram]
    ) -> TreeBatch:
        """Grow trees level by level, calling `build_histogram` for each frontier."""
        trees = TreeBatch.unsplit(n_roots)
        while self.can_deepen(trees):
            trees = self.deepened(trees, build_histogram(trees))
        return trees

    def grow_by_difference(
        self, build_smaller_histogram: Callable[[TreeBatch], Histogram]
    ) -> TreeBatch:
        """Grow one tree by histogram subtraction: scan only `smaller_siblings` and derive the rest from their parents."""
        trees, parent_hists = TreeBatch.unsplit(1), []
        while self.can_deepen(trees):
            trees, *parent_hists = self.deepened_by_difference(
                trees, [build_smaller_histogram(trees), *parent_hists]
            )
        return trees

    def deepened_by_difference(
        self, trees: TreeBatch, histograms: Iterable[Histogram]
    ) -> tuple[TreeBatch, Histogram]:
        """Add one level and return the tree along with each parent's histogram, reindexed to its larger child.

        `histograms` must sum to the histogram of the current `smaller_siblings` plus the previous parent histograms.
        """
        hist = Histogram.merged(histograms)
        stride = self.n_features * MAX_BINS
        if trees.depth:
            smaller_hist = hist.where(
                trees.smaller_siblings()[trees.first_open + hist.cell // stride]
            )
            sibling_cells = (
                smaller_hist.cell // stride ^ 1
            ) * stride + smaller_hist.cell % stride
            hist = Histogram.merged(
                [
                    hist,
                    Histogram(sibling_cells, -smaller_hist.n_rows, -smaller_hist.total),
                ]
            )
        expanded = self.deepened(trees, hist)
        parent_hist = hist.where(
            expanded.feature[trees.first_open + hist.cell // stride] != LEAF
        )
        left = expanded.first_child[trees.first_open + parent_hist.cell // stride]
        larger_slots = left + expanded.smaller_siblings()[left] - expanded.first_open
        return expanded, parent_hist._replace(
            cell=larger_slots * stride + parent_hist.cell % stride
        )

    def can_deepen(self, trees: TreeBatch) -> bool:
        return trees.depth < self.max_depth and trees.first_open < len(trees.feature)

    def values(self, trees: TreeBatch) -> np.ndarray:
        return self.learning_rate * trees.total / self._weight(trees.n_rows)

    def merit(self, n_rows: np.ndarray, total: np.ndarray) -> np.ndarray:
        """Return the leaf score: the reduction in regularised squared error from fitting a leaf to these rows."""
        return np.square(total, dtype=float) / self._weight(n_rows)

    def split_merit(
        self,
        left_n: np.ndarray,
        left_total: np.ndarray,
        right_n: np.ndarray,
        right_total: np.ndarray,
    ) -> np.ndarray:
        """Return the combined score of both children, or 0 if either has fewer than `min_leaf_rows` rows."""
        score = self.merit(left_n, left_total) + self.merit(right_n, right_total)
        score *= np.minimum(left_n, right_n) >= self.min_leaf_rows
        return score

    def gains(
        self, split_score: np.ndarray, n_rows: np.ndarray, total: np.ndarray
    ) -> np.ndarray:
        return split_score > self.merit(n_rows, total) * (1 + _MIN_RELATIVE_GAIN)

    def _weight(self, n_rows: np.ndarray) -> np.ndarray:
        return np.maximum(n_rows + self.leaf_penalty, 1.0)

    def deepened(self, trees: TreeBatch, histogram: Histogram) -> TreeBatch:
        """Apply each frontier node's best split if it has enough gain. Break ties by lowest feature, then lowest bin."""
        node_feature = histogram.cell // MAX_BINS
        bins = histogram.cell % MAX_BINS
        starts = _run_starts(node_feature)
        (left_n, right_n), (left_total, right_total) = (
            _segmented_left_right_sums(stat, starts) for stat in histogram[1:]
        )
        scores = self.split_merit(left_n, left_total, right_n, right_total)
        best = _segmented_argmax(
            scores, starts[_run_starts(node_feature[starts] // self.n_features)]
        )

        nodes = trees.first_open + node_feature[best] // self.n_features
        feature, cut, n_rows, total = map(np.copy, trees[3:])
        n_rows[nodes], total[nodes] = (
            left_n[best] + right_n[best],
            left_total[best] + right_total[best],
        )
        has_gain = self.gains(scores[best], n_rows[nodes], total[nodes])
        nodes, best = nodes[has_gain], best[has_gain]
        # Place the threshold midway between adjacent non-empty bins, dividing the empty ones between the children.
        feature[nodes], cut[nodes] = (
            node_feature[best] % self.n_features,
            (bins[best] + bins[best + 1] - 1) // 2,
        )
        return TreeBatch(
            trees.n_roots,
            trees.depth + 1,
            len(feature),
            np.append(feature, np.full(2 * len(best), LEAF)),
            np.append(cut, np.zeros(2 * len(best), np.int64)),
            np.append(n_rows, np.column_stack([left_n[best], right_n[best]])),
            np.append(total, np.column_stack([left_total[best], right_total[best]])),
        )


class TrainingSample(NamedTuple):
    """Sampled training rows: each row's bins, root index, sample weight and weighted residual."""

    bins: np.ndarray
    roots: np.ndarray
    n_rows: np.ndarray
    total: np.ndarray
    usable_features: list[int]

    def histogram(self, trees: TreeBatch) -> Histogram:
        slots = trees.leaves(self.bins, self.roots) - trees.first_open
        rows = np.flatnonzero(slots >= 0)
        features = np.array(self.usable_features)
        cells = (
            slots[rows] * len(self.bins) + features[:, None]
        ) * MAX_BINS + self.bins[features].take(rows, axis=1)
        stats = (
            np.tile(stat[rows], len(features)) for stat in (self.n_rows, self.total)
        )
        return Histogram(cells.ravel(), *stats).summed()


class SubsampleSpec(NamedTuple):
    """One iteration's subsample: a fraction of rows, selected by salted key hash, and a subset of features."""

    salt: int
    row_share: float
    features: list[int]

    def rows(self, keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            salted_hash(keys, self.salt) >> 32 < round(self.row_share * 2**32)
        )


class Residuals(NamedTuple):
    """Binned rows and their current residuals in quantization units. Rows with the same root share a model."""

    bins: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    roots: np.ndarray

    def after(
        self, tree_params: TreeParams, tree_batches: Iterable[TreeBatch]
    ) -> Residuals:
        values = self.values.copy()
        for trees in tree_batches:
            if trees.n_roots == 1:
                values -= trees.at_leaves(tree_params.values(trees), self.bins)
            else:
                values -= tree_params.values(trees).take(
                    trees.leaves(self.bins, self.roots)
                )
        return self._replace(values=values)

    def sample(self, subsample: SubsampleSpec) -> TrainingSample:
        rows = subsample.rows(self.keys)
        quantized = np.rint(self.values[rows]).astype(np.int64)
        return TrainingSample(
            self.bins.take(rows, axis=1),
            self.roots[rows],
            np.ones_like(quantized),
            quantized,
            subsample.features,
        )

    def boost(
        self, tree_params: TreeParams, subsamples: Iterable[SubsampleSpec]
    ) -> Iterator[TreeBatch]:
        """Train one tree per root and subsample. Requires all of each model's training rows to be in this instance."""
        residuals = self
        n_roots = int(self.roots.max()) + 1
        for subsample in subsamples:
            yield (
                trees := tree_params.grow(
                    n_roots, residuals.sample(subsample).histogram
                )
            )
            residuals = residuals.after(tree_params, [trees])


def salted_hash(keys: np.ndarray, salt: int) -> np.ndarray:
    """Hash keys with multiply-xorshift-multiply, so every bit of the key and salt affects the high bits."""
    mixed = (keys.view(np.uint64) ^ np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ mixed >> 32) * np.uint64(0xBF58476D1CE4E5B9)


def residual_quantization_step(spread: float, n_rows: int) -> float:
    """Return the smallest power-of-two step at which `n_rows` residuals averaging up to `4 * spread` sum in 63 bits."""
    return math.ldexp(1.0, max(math.frexp(spread)[1] + n_rows.bit_length() - 61, -1000))


def traverse_trees(
    feature: np.ndarray,
    cut: np.ndarray,
    first_child: np.ndarray,
    depth: int,
    values: np.ndarray,
    nodes: np.ndarray,
) -> np.ndarray:
    """Descend `depth` levels from `nodes`, stopping at leaves. The last axis of `nodes` matches the columns of `values`."""
    is_split = feature != LEAF
    n_rows = values.shape[1]
    offset = np.where(is_split, feature, 0) * n_rows
    rows = np.arange(n_rows)
    cut = np.where(is_split, cut, values.max(initial=0)).astype(values.dtype)
    next_node = np.where(is_split, first_child, np.arange(len(feature)))
    flat = values.ravel()
    for _ in range(depth):
        nodes = next_node.take(nodes) + (
            flat.take(offset.take(nodes) + rows) > cut.take(nodes)
        )
    return nodes


def _traverse_top_levels(
    nodes: Sequence[tuple],
    bins: np.ndarray,
    node: int,
    levels: int,
    end_nodes: list[int],
) -> np.ndarray | int:
    """Descend `levels` levels from `node` and return each row's index into `end_nodes`, which is filled left to right.

    `nodes` holds a (feature, cut, first child) tuple for each node.
    """
    feature, cut, child = nodes[node]
    if not levels or feature == LEAF:
        end_nodes.append(node)
        return len(end_nodes) - 1
    left = _traverse_top_levels(nodes, bins, child, levels - 1, end_nodes)
    right = _traverse_top_levels(nodes, bins, child + 1, levels - 1, end_nodes)
    positions = (bins[feature] > cut).view(np.uint8)
    if not isinstance(left, int):
        positions *= right
        return np.maximum(positions, left, out=positions)
    if not isinstance(right, int):
        positions *= right - left
    return np.add(positions, left, out=positions)


def _compress_int64(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress with zstd. Most high bytes are identical, so grouping them improves compression."""
    planes = values.view(np.uint8).reshape(-1, 8).T.ravel()
    return len(planes).to_bytes(8) + pa.compress(planes, "zstd", asbytes=True)


def _decompress_int64(payload: bytes) -> np.ndarray:
    planes = np.frombuffer(
        pa.decompress(payload[8:], int.from_bytes(payload[:8]), "zstd"), np.uint8
    ).reshape(8, -1)
    return planes.T.copy().view(np.int64).ravel()


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(values, prepend=-1))


def _segmented_left_right_sums(
    values: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return inclusive prefix sums and exclusive suffix sums per segment. Overflow across segments cancels out."""
    cumulative = np.cumsum(values)
    sizes = np.diff(starts, append=len(values))
    start_sums = cumulative[starts] - values[starts]
    end_sums = cumulative[starts + sizes - 1]
    return (
        cumulative - np.repeat(start_sums, sizes),
        np.repeat(end_sums, sizes) - cumulative,
    )


def _segmented_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    segment_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=len(values))
    )
    max_indices = np.flatnonzero(values == segment_max)
    return max_indices[np.searchsorted(max_indices, starts)]
