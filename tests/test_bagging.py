"""Test the distributed random forest against trees trained locally on the same bootstrap samples."""

import numpy as np
import pytest

from panelcast.models import bagging, trees
from panelcast.models.binning import series_thresholds, to_bins
from panelcast.models.histograms import (
    TreeParams,
    Histogram,
    TrainingSample,
    residual_quantization_step,
)

FOREST = trees.ForestParams(n_trees=3, max_depth=8, curve_step=2)


def predict_reference_forest(
    x: np.ndarray, y: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    bins = to_bins(x, series_thresholds(x, FOREST.max_bins))
    quantization_step = residual_quantization_step(np.abs(y).max(), len(y))
    tree_params = TreeParams(len(x), FOREST.max_depth, FOREST.min_leaf_rows)
    quantized_y = np.rint(y / quantization_step).astype(np.int64)
    predictions = []
    for salt in FOREST.salts:
        rows = np.repeat(np.arange(len(y)), bagging.bootstrap_counts(keys, salt))
        sample = TrainingSample(
            bins[:, rows],
            np.zeros_like(rows),
            np.ones_like(rows),
            quantized_y[rows],
            [*range(len(x))],
        )
        tree = tree_params.grow(1, sample.histogram)
        predictions.append(
            tree_params.values(tree)[tree.reached(bins)] * quantization_step
        )
    return np.mean(predictions, axis=0)


def test_bootstrap_counts_are_poisson_and_independent_between_trees():
    first, second, _ = (
        bagging.bootstrap_counts(np.arange(200_000), salt) for salt in FOREST.salts
    )
    assert [first.mean(), first.var(), (first == 0).mean()] == pytest.approx(
        [1, 1, 1 / np.e], abs=0.015
    )
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01


def test_histogram_subtraction_aggregates_only_smaller_sibling():
    rng = np.random.default_rng(2)
    tree_params = TreeParams(3, 8, 2)
    salt = FOREST.salts[0]
    bins = rng.integers(0, 64, (3, 4000), np.uint8)
    keys = np.arange(4000)
    labels = rng.integers(0, 99, 4000)
    weights = bagging.bootstrap_counts(keys, salt).astype(np.int64)
    rows = np.flatnonzero(weights)
    level_assignments = []

    def build_histogram(tree):
        level_assignments.append(
            assignments := bagging._place(tree, salt, bins, keys, labels)
        )
        return Histogram.of(
            [assignments], range(3), len(tree.feature) - tree.first_open
        )

    sample = TrainingSample(
        bins[:, rows],
        np.zeros_like(rows),
        weights[rows],
        (weights * labels)[rows],
        [0, 1, 2],
    )
    assert (
        tree_params.grow_by_difference(build_histogram).to_lists()
        == tree_params.grow(1, sample.histogram).to_lists()
    )
    assert len(level_assignments) == 8 and all(
        2 * assignments.n_rows.sum() <= weights.sum()
        for assignments in level_assignments[1:]
    )
