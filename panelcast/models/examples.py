"""Training and validation datasets for the tree ensembles, built from a feature table's labelled rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from panelcast.cluster import materialize, task_count
from panelcast.models.feature_table import FeatureTable
from panelcast.operators.features import model_input_array
from panelcast.spec import TRAIN, VALIDATION, PanelSpec


@dataclass(frozen=True)
class LabeledDataset:
    """One split's labelled rows as `features`, `label` and a hashed `key`, materialized in a deterministic layout.

    MLlib's sampling depends on partitioning and row order. Fixing both ensures that a seed produces the same
    forest on any cluster, and that a retried task draws the same sample.
    """

    rows: DataFrame
    count: int
    n_features: int
    partitions: int

    @classmethod
    def of(
        cls, table: FeatureTable, split: str, n_partitions: int | None = None
    ) -> LabeledDataset:
        """Build the dataset for a split. `n_partitions` defaults to the cluster's task count."""
        spec = table.spec
        n_partitions = n_partitions or task_count(table.rows.sparkSession)
        df = materialize(
            repartition_and_sort(table.labelled(split), spec, n_partitions).select(
                array_to_vector(model_input_array(spec)).alias("features"),
                col(spec.target).cast("double").alias("label"),
                xxhash64(spec.entity, spec.time).alias("key"),
            )
        )
        return cls(df, df.count(), len(spec.features), n_partitions)


@dataclass(frozen=True)
class TrainingData:
    """Datasets shared by all ensembles in a training run. Learning curves are skipped if `validation` is None."""

    table: FeatureTable
    train: LabeledDataset
    validation: LabeledDataset | None

    @classmethod
    def of(cls, table: FeatureTable, learning_curves: bool = True) -> TrainingData:
        train = LabeledDataset.of(table, TRAIN)
        if not train.count:
            raise ValueError("the feature table has no training row with a target")
        return cls(
            table,
            train,
            LabeledDataset.of(table, VALIDATION) if learning_curves else None,
        )

    def train_in(self, n_partitions: int) -> LabeledDataset:
        return (
            self.train
            if n_partitions == self.train.partitions
            else LabeledDataset.of(self.table, TRAIN, n_partitions)
        )


def repartition_and_sort(
    df: DataFrame, spec: PanelSpec, n_partitions: int
) -> DataFrame:
    """Hash-partition by entity and time, then sort each partition by the sum of the lag features.

    Adjacent rows then follow the same paths through the trees, which improves CPU cache locality.
    """
    lag_sum = sum(map(col, spec.lag_columns))
    return df.repartition(n_partitions, spec.entity, spec.time).sortWithinPartitions(
        lag_sum, spec.entity, spec.time
    )
