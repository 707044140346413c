"""Test the performance optimisations for distributed gradient boosting."""

from dataclasses import replace

import numpy as np

from panelcast.models.binned_rows import BinnedRows
from panelcast.models.histograms import (
    TreeParams,
    Histogram,
    TrainingSample,
    traverse_trees,
)


def test_columnar_leaf_assignment_matches_tree_traversal():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 256, (3, 5000), np.uint8)
    roots = np.zeros(5000, np.int64)
    for depth in (0, 3, 6, 9):
        sample = TrainingSample(
            bins, roots, roots + 1, bins.sum(axis=0, dtype=np.int64), [0, 1, 2]
        )
        tree = TreeParams(3, depth, 4).grow(1, sample.histogram)
        assert np.array_equal(
            tree.reached(bins),
            traverse_trees(
                tree.feature, tree.cut, tree.first_child, depth, bins, roots
            ),
        )


def test_histogram_packing_round_trip_is_lossless():
    for columns in (
        [[], [], []],
        [[0, 7, 2**40], [1, 2**33, 5], [-(2**62), 0, 2**62 + 1]],
    ):
        assert (
            np.array(
                Histogram.unpacked(Histogram(*np.array(columns, np.int64)).packed())
            ).tolist()
            == columns
        )
