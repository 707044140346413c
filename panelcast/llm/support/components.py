"""Distributed connected components of a graph stored as a DataFrame of links (an edge list)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from panelcast.cluster import materialize
from panelcast.operators.joins import lookup_join

LINKS_SCHEMA = "node long, parent long"

# Number of Arrow batches a task contracts at once: one million links at Spark's default batch size.
_BATCHES_PER_CONTRACTION = 100


def contract_to_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star rooted at its smallest node. Return the non-root nodes and their roots."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right, root = (
        endpoints[: len(left)],
        endpoints[len(left) :],
        np.arange(len(nodes)),
    )
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        left, right = root[left], root[right]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked node with the smallest node of its component as `parent`, omitting the smallest node itself.

    `links` must match `LINKS_SCHEMA`. Each task contracts its links locally, and the large-star and small-star steps
    of Kiveris et al. (2014) merge components across partitions. The number of iterations is logarithmic in the length
    of the longest chain.
    """
    while True:
        links = materialize(
            links.select("node", "parent")
            .distinct()
            .mapInArrow(_contract_batches, LINKS_SCHEMA)
            .distinct()
        )
        if _is_star_forest(links):
            return links
        links = _small_star(materialize(_large_star(links)))


def propagate_minimum(values: DataFrame, links: DataFrame, column: str) -> DataFrame:
    """Return each `node` with its component's minimum `column`. `values` must be materialised, one row per node."""
    members = materialize(
        values.join(connected_components(links), "node", "left").select(
            "node", coalesce("parent", "node").alias("parent"), column
        )
    )
    component_minimums = materialize(
        members.groupBy("parent").agg(F.min(column).alias(column))
    )
    return lookup_join(members.drop(column), component_minimums, ["parent"]).drop(
        "parent"
    )


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        links = pa.Table.from_batches(batch_group)
        yield pa.record_batch(
            list(
                contract_to_stars(links["node"].to_numpy(), links["parent"].to_numpy())
            ),
            ["node", "parent"],
        )


def _symmetrize(links: DataFrame) -> DataFrame:
    return links.union(links.select("parent", "node"))


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has no other neighbours."""
    node_stats = (
        _symmetrize(links)
        .groupBy("node")
        .agg(F.min("parent").alias("smallest"), count("*").alias("degree"))
    )
    return (
        node_stats.where((col("smallest") < col("node")) & (col("degree") > 1)).count()
        == 0
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node to the smallest neighbour of its parent, if that is smaller than the parent."""
    min_parents = materialize(
        links.groupBy(col("node").alias("via")).agg(F.min("parent").alias("smallest"))
    )
    joined = lookup_join(
        links.withColumnRenamed("parent", "via"), min_parents, ["via"], "left"
    )
    return joined.select("node", coalesce("smallest", "via").alias("parent"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its other parents to its smallest parent."""
    min_parents = materialize(
        links.groupBy("node").agg(F.min("parent").alias("smallest"))
    )
    source_node = when(col("parent") == col("smallest"), col("node")).otherwise(
        col("parent")
    )
    return lookup_join(links, min_parents, ["node"]).select(
        source_node.alias("node"), col("smallest").alias("parent")
    )
