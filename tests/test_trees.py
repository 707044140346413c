import logging
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, lit

from panelcast.functions.statistics import mae
from panelcast.models import trees
from tests.helpers import SMALL_MODELS, collect_sorted_tuples

TRAINING = SMALL_MODELS.training
LEARNERS = {"forest": TRAINING.forest, "boosted": TRAINING.boosting}
parametrize_ensembles = pytest.mark.parametrize("name", LEARNERS)


def compute_mae(predictions_df, constant_prediction=None) -> float:
    return predictions_df.agg(
        mae(
            col("y"),
            (
                col("prediction")
                if constant_prediction is None
                else lit(constant_prediction)
            ),
        )
    ).first()[0]


def test_split_statistics_memory_budget_scales_with_heap_size(spark, monkeypatch):
    assert (
        trees.heap_mb_per_task(spark)
        == 6 * 1024 // spark.sparkContext.defaultParallelism
    )
    for heap_mb, expected_mb in [(128, 24), (16_384, 256)]:
        monkeypatch.setattr(
            trees, "heap_mb_per_task", lambda _, heap_mb=heap_mb: heap_mb
        )
        assert trees.ForestParams().statistics_mb(spark) == expected_mb
        assert trees.ForestParams(task_memory_mb=5).statistics_mb(spark) == 5
