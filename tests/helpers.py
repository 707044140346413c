"""Shared test configs and DataFrame helpers."""

from pyspark.sql import DataFrame
from panelcast.models.store import TrainingConfig
from panelcast.models.trees import BoostingParams, ForestParams
from panelcast.plans.stages import PipelineConfig
from panelcast.spec import PanelSpec
from tests.made_up_tables import months

SPEC = PanelSpec(entity="id")

# Small ensembles for pipeline tests. With so few trees, boosting needs a learning rate of 1 and no regularization.
SMALL_FOREST = ForestParams(n_trees=6, max_depth=5, curve_step=2)
SMALL_BOOSTING = BoostingParams(
    n_iterations=3, learning_rate=1.0, max_depth=4, leaf_penalty=0.0, min_leaf_rows=1
)
SMALL_MODELS = PipelineConfig(
    training=TrainingConfig(forest=SMALL_FOREST, boosting=SMALL_BOOSTING, partitions=2)
)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str, order_by: str = "month_start") -> list:
    return [row[column] for row in df.orderBy(order_by).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
