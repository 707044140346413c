"""Test optimisations that reduce the cost of scoring and of the many short Spark jobs in large-scale training."""

import socket
import threading
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, lit
from panelcast.models import histograms, trees
from panelcast.models.bagging import BaggedTrees
from panelcast.models.boosting import _TreeCheckpointStore
from tests.helpers import collect_sorted_tuples


def test_remaining_bin_counts_reflect_ancestor_splits():
    bins = np.indices((16, 8), np.uint8).reshape(2, -1)
    roots = np.zeros(bins.shape[1], np.int64)
    sample = histograms.TrainingSample(
        bins, roots, roots + 1, bins.prod(axis=0, dtype=np.int64), [0, 1]
    )
    tree = histograms.TreeParams(2, 4, 1).grow(1, sample.histogram)
    leaves = tree.reached(bins)
    remaining_bins = tree.bins_left(np.array([16, 8]))
    for leaf in set(leaves):
        assert remaining_bins[leaf].tolist() == [
            len(set(column)) for column in bins[:, leaves == leaf]
        ]


def test_tree_is_checkpointed_while_next_tree_trains(spark, tmp_path, monkeypatch):
    checkpoint_store = _TreeCheckpointStore(spark, str(tmp_path))
    original_append = _TreeCheckpointStore.append
    next_tree_started = threading.Event()

    def blocking_append(*args):
        assert next_tree_started.wait(10)
        original_append(*args)

    def yield_tree_then_fail():
        yield [histograms.TreeBatch.unsplit(1)]
        next_tree_started.set()
        raise ConnectionError("lost the cluster")

    monkeypatch.setattr(_TreeCheckpointStore, "append", blocking_append)
    with pytest.raises(ConnectionError):
        checkpoint_store.follow(0, yield_tree_then_fail())
    assert len(checkpoint_store.read()) == 1
    with pytest.raises(FileExistsError):
        checkpoint_store.follow(0, [checkpoint_store.read()])


def test_forest_reuses_prediction_udf_across_forecast_steps(spark, monkeypatch):
    forest = BaggedTrees(
        spark,
        histograms.TreeParams(1, 1, 1),
        np.ones((1, 1)),
        1.0,
        [histograms.TreeBatch.unsplit(1)],
    )
    original_arrow_udf, calls = arrow_udf, []
    monkeypatch.setattr(
        F, "arrow_udf", lambda *args: calls.append(args) or original_arrow_udf(*args)
    )
    for step in range(3):
        forest.prediction(array(lit(float(step))))
    assert len(calls) == 1


@pytest.mark.parametrize(("free_bits", "n_passes"), [(0, 4), (5, 4), (20, 2)])
def test_counts_are_bit_packed_with_totals_when_enough_bits_are_free(
    monkeypatch, free_bits, n_passes
):
    rng = np.random.default_rng(4)
    original_add = np.add
    passes = []
    bins = rng.integers(0, 9, (2, 500), np.uint8)
    roots = np.zeros(500, np.int64)
    weights = rng.integers(1, 5, 500)
    totals = weights * rng.integers(-99, 99, 500) << free_bits
    expected = histograms.TrainingSample(
        bins, roots, weights, totals, [0, 1]
    ).histogram(histograms.TreeBatch.unsplit(1))
    with monkeypatch.context() as patch:
        patch.setattr(
            np,
            "add",
            SimpleNamespace(at=lambda *args: passes.append(original_add.at(*args))),
        )
        actual = histograms.Histogram.of(
            [histograms.NodeAssignments(bins, roots, weights, totals)], [0, 1], 1
        )
    assert np.array_equal(actual, expected) and len(passes) == n_passes


@pytest.mark.parametrize("depth", [0, 3, 6, 9])
def test_leaf_lookup_matches_tree_traversal(depth):
    bins = np.random.default_rng(1).integers(0, 256, (3, 5000), np.uint8)
    roots = np.zeros(5000, np.int64)
    sample = histograms.TrainingSample(
        bins, roots, roots + 1, bins.sum(axis=0, dtype=np.int64), [0, 1, 2]
    )
    tree = histograms.TreeParams(3, depth, 4).grow(1, sample.histogram)
    leaves = histograms.traverse_trees(
        tree.feature, tree.cut, tree.first_child, depth, bins, roots
    )
    assert np.array_equal(tree.at_leaves(tree.total, bins), tree.total[leaves])
    rows = np.flatnonzero(tree.smaller_siblings()[leaves])
    assert np.array_equal(
        tree.in_smaller_siblings(bins), [rows, leaves[rows] - tree.first_open]
    )
