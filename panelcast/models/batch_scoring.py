"""Vectorised scoring for trees that split on binned features, one block of rows at a time."""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from panelcast.models.binned_rows import coalesce_blocks
from panelcast.models.binning import to_bins
from panelcast.models.histograms import TreeParams, TreeBatch


def make_leaf_sum_udf(
    thresholds: np.ndarray,
    tree_params: TreeParams,
    members: Sequence[TreeBatch],
    unit: float,
) -> Callable[[Column], Column]:
    """Build a UDF that maps a feature array to the sum of its leaf values across all trees."""
    packed_trees = [tree.packed() for tree in members]

    def sum_leaf_values(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees_with_values = [
            (tree, tree_params.values(tree) * unit)
            for tree in map(TreeBatch.unpacked, packed_trees)
        ]
        feature_matrices = (
            batch.flatten().to_numpy().reshape(-1, len(thresholds)).T
            for batch in batches
        )
        for (bins,) in coalesce_blocks(
            (to_bins(features, thresholds),) for features in feature_matrices
        ):
            total = np.zeros(bins.shape[1])
            for tree, values in trees_with_values:
                total += tree.at_leaves(values, bins)
            yield pa.array(total)

    return arrow_udf(sum_leaf_values, "double")


def to_json(thresholds: np.ndarray, unit: float, members: Sequence[TreeBatch]) -> dict:
    """Serialise an ensemble to a JSON-compatible dict. Thresholds are strings because JSON has no infinity."""
    encoded_trees = [base64.b64encode(tree.packed()).decode() for tree in members]
    return {
        "thresholds": thresholds.astype(str).tolist(),
        "unit": unit,
        "members": encoded_trees,
    }


def from_json(data: dict) -> dict:
    """Deserialise the output of `to_json` into a dict of its arguments, keyed by name."""
    members = [TreeBatch.unpacked(base64.b64decode(tree)) for tree in data["members"]]
    return {
        "thresholds": np.array(data["thresholds"], float),
        "unit": data["unit"],
        "members": members,
    }
