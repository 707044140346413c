"""Direct JVM handles to MLlib models, for loops that apply hundreds of them.

A PySpark wrapper resends all its parameters on every `transform`, which takes hundreds of Py4J round trips. A handle
is configured once and then needs one round trip per call.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.wrapper import JavaParams
from pyspark.sql import DataFrame

JvmStage = JavaObject


def of(wrapper: JavaParams) -> JvmStage:
    """Return the wrapper's JVM object with its parameters set. The object is copied so that it outlives the wrapper."""
    return wrapper._to_java().copy(wrapper._empty_java_param_map())


def get_jvm_trees(forest: RandomForestRegressionModel) -> list[JvmStage]:
    return list(of(forest).trees())


def transform(transformer: JvmStage, df: DataFrame) -> DataFrame:
    return DataFrame(transformer.transform(df._jdf), df.sparkSession)


class WeightedEnsembleBuilder:
    """Builds a single model that sums weighted trees, which scores several times faster than one transformer per tree.

    `GBTRegressionModel` computes exactly this weighted sum, but its constructor is only public in the JVM.
    """

    def __init__(self, n_features: int) -> None:
        self._n_features = n_features
        self._gateway = SparkContext._gateway
        regression = self._gateway.jvm.org.apache.spark.ml.regression
        self._tree_type = regression.DecisionTreeRegressionModel
        self._model_type = regression.GBTRegressionModel
        self._weight_type = self._gateway.jvm.double

    def __call__(self, weighted_trees: Sequence[tuple[JvmStage, float]]) -> JvmStage:
        trees, weights = (
            self._gateway.new_array(jvm_type, len(weighted_trees))
            for jvm_type in (self._tree_type, self._weight_type)
        )
        for i, (tree, weight) in enumerate(weighted_trees):
            trees[i], weights[i] = tree, float(weight)
        return self._model_type("sum_of_trees", trees, weights, self._n_features)
