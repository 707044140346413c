"""Learning curves (error by ensemble size) for trees trained on binned features.

MLlib would score each row against each tree individually. Here each task bins its rows and scores them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from panelcast.models.binned_rows import coalesce_blocks
from panelcast.models.binning import to_bins
from panelcast.models.histograms import TreeParams, TreeBatch
from panelcast.operators.columns import union_with_label

_SUMS_SCHEMA = "size bigint, n_rows bigint, error double"


class StagedPredictions(NamedTuple):
    """Predictions for each ensemble size k in `scales`: `base` plus `scales[k]` times the sum of the first k trees."""

    thresholds: np.ndarray
    growth: TreeParams
    members: Sequence[TreeBatch]
    base: float
    scales: Mapping[int, float]

    def errors(self, splits: Mapping[str, DataFrame]) -> dict[str, list[float]]:
        """Compute each split's mean absolute error by ascending ensemble size in a single pass."""
        columns = vector_to_array(col("features")).alias("features"), "label"
        error_sums = {
            split: df.select(*columns).mapInArrow(self._sum_errors, _SUMS_SCHEMA)
            for split, df in splits.items()
        }
        mae_rows = (
            union_with_label(error_sums, "split")
            .groupBy("split", "size")
            .agg(F.sum("error") / F.sum("n_rows"))
            .collect()
        )
        return {
            split: [mae for name, _, mae in sorted(mae_rows) if name == split]
            for split in splits
        }

    def _sum_errors(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bins, labels in coalesce_blocks(map(self._binned, batches)):
            base_residuals = labels - self.base
            leaf_sum = np.zeros(len(labels))
            error_sums = []
            for size, tree in enumerate(self.members, start=1):
                leaf_sum += tree.at_leaves(self.growth.values(tree), bins)
                if size in self.scales:
                    error = np.abs(base_residuals - self.scales[size] * leaf_sum).sum()
                    error_sums.append(
                        {"size": size, "n_rows": len(labels), "error": error}
                    )
            yield pa.RecordBatch.from_pylist(error_sums)

    def _binned(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        features = batch["features"].flatten().to_numpy().reshape(batch.num_rows, -1).T
        return to_bins(features, self.thresholds), batch["label"].to_numpy()
