"""Write regression trees in MLlib's model persistence format, so any Spark application can load and apply them."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from panelcast.cluster import concurrently, local_frame
from panelcast.models.histograms import LEAF, TreeParams, TreeBatch

_TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
_NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


class Tree(NamedTuple):
    """A tree's ensemble weight and node arrays, with parents before children. Leaves have a negative feature index."""

    weight: float
    feature: Sequence[int]
    threshold: Sequence[float]
    first_child: Sequence[int]
    n_rows: Sequence[int]
    value: Sequence[float]
    gain_per_row: Sequence[float]

    @classmethod
    def of(
        cls,
        tree: TreeBatch,
        weight: float,
        tree_params: TreeParams,
        thresholds: np.ndarray,
        unit: float,
    ) -> Tree:
        """Convert a histogram-trained tree, mapping bins to `thresholds` and scaling quantized sums by `unit`."""
        scores = tree_params.merit(tree.n_rows, tree.total * unit)
        gain = np.zeros(len(tree.feature))
        splits = np.flatnonzero(tree.feature != LEAF)
        gain[splits] = (scores[1::2] + scores[2::2] - scores[splits]) / tree.n_rows[
            splits
        ]
        values = tree_params.values(tree) * unit
        columns = (
            tree.feature,
            thresholds[tree.feature, tree.cut],
            tree.first_child,
            tree.n_rows,
            values,
            gain,
        )
        return cls(weight, *(column.tolist() for column in columns))


def write_gbt_model(
    spark: SparkSession, trees: Sequence[Tree], n_features: int, path: str
) -> None:
    """Write a new model directory readable by `GBTRegressionModel.load`."""
    nodes_df = local_frame(
        spark,
        [
            row
            for indexed_tree in enumerate(trees)
            for row in _build_node_rows(indexed_tree)
        ],
        _NODE_DATA_SCHEMA,
    ).coalesce(1)
    _write(spark, "GBTRegressionModel", "boosted", trees, nodes_df, n_features, path)


def write_random_forest_model(
    spark: SparkSession, trees: Sequence[Tree], n_features: int, path: str
) -> None:
    """Write a new model directory for `RandomForestRegressionModel.load`, building its many node rows on executors."""
    nodes_rdd = spark.sparkContext.parallelize(list(enumerate(trees))).flatMap(
        _build_node_rows
    )
    nodes_df = spark.createDataFrame(nodes_rdd, _NODE_DATA_SCHEMA, verifySchema=False)
    _write(
        spark,
        "RandomForestRegressionModel",
        "forest",
        trees,
        nodes_df,
        n_features,
        path,
    )


def _write(
    spark: SparkSession,
    class_name: str,
    uid: str,
    trees: Sequence[Tree],
    nodes_df: DataFrame,
    n_features: int,
    path: str,
) -> None:
    model_metadata = _build_metadata_json(
        spark, class_name, uid, numFeatures=n_features, numTrees=len(trees)
    )
    tree_metadata = [
        (
            tree_id,
            _build_metadata_json(
                spark, "DecisionTreeRegressionModel", f"tree_{tree_id}"
            ),
            tree.weight,
        )
        for tree_id, tree in enumerate(trees)
    ]
    outputs = {
        "metadata": (
            local_frame(spark, [(model_metadata,)], "value string").coalesce(1),
            "text",
        ),
        "treesMetadata": (
            local_frame(spark, tree_metadata, _TREE_METADATA_SCHEMA).coalesce(1),
            "parquet",
        ),
        "data": (nodes_df, "parquet"),
    }
    concurrently(
        spark,
        [
            partial(df.write.save, f"{path}/{name}", fmt)
            for name, (df, fmt) in outputs.items()
        ],
    )


def _build_metadata_json(
    spark: SparkSession, class_name: str, uid: str, **extra: int
) -> str:
    header = {
        "class": f"org.apache.spark.ml.regression.{class_name}",
        "timestamp": 0,
        "sparkVersion": spark.version,
    }
    params = {"impurity": "variance"} | (
        {"numTrees": extra["numTrees"]} if class_name.startswith("RandomForest") else {}
    )
    return json.dumps(
        {**header, "uid": uid, "paramMap": params, "defaultParamMap": {}, **extra}
    )


def _build_node_rows(indexed_tree: tuple[int, Tree]) -> list[tuple]:
    tree_id, tree = indexed_tree
    return [(tree_id, node) for node in _iter_node_data(tree)]


def _iter_node_data(tree: Tree) -> Iterator[tuple]:
    """Yield MLlib node records. Node variance is unknown, so impurity stats assume every row has the node's value."""
    for node_id, (feature, threshold, child, n_rows, value, gain) in enumerate(
        zip(*tree[1:])
    ):
        impurity_stats = [float(n_rows), n_rows * value, n_rows * value * value]
        split = (
            (-1.0, -1, -1, (-1, [], -1))
            if feature < 0
            else (gain, child, child + 1, (feature, [threshold], -1))
        )
        yield node_id, value, 0.0, impurity_stats, n_rows, *split
