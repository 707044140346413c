"""Test how cluster cores are allocated between ensembles that train concurrently."""

from dataclasses import replace
from types import SimpleNamespace

from panelcast.models import binned_rows
from tests.helpers import collect_sorted_tuples


def test_long_running_training_jobs_use_all_cores():
    mock_df = SimpleNamespace(
        sparkSession=SimpleNamespace(
            sparkContext=SimpleNamespace(defaultParallelism=12)
        )
    )
    training_set = SimpleNamespace(
        rows=mock_df, count=20_000_000, n_features=7, partitions=200
    )
    assert binned_rows._choose_task_count(training_set, 1, 0.5) == 12
