"""Recursive forecasting: each prediction is fed back as a lag feature for later months.

The loop iterates over time steps, never over entities. State is held in one row per entity and forecast origin,
and independent months are scored together. The state is shuffled once by entity, and all later steps reuse that
partitioning. Variable-horizon forecasts are materialized and reshuffled after each chunk of months.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import groupby

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sort_array,
    stack,
    struct,
    when,
    year,
    zeroifnull,
)

from panelcast.cluster import materialize
from panelcast.functions.calendar import calendar_features, period_start_dates
from panelcast.operators.features import carry_forward_inputs, is_labelled
from panelcast.operators.panel import value_at_month_offset, repartition_by_entity
from panelcast.spec import HOLDOUT_SPLITS, ForecastPeriod, PanelSpec

# The query plan grows with each predicted month, so long forecasts are materialized in chunks of this size.
MONTHS_PER_CHUNK = 24


def add_last_values(features: DataFrame, spec: PanelSpec) -> DataFrame:
    """Add `last_values`: the entity's last `max(spec.lags)` targets, up to and including the current row.

    Values are ordered oldest first and left-padded with 0; null targets stay null. `n_observed` counts the
    entries that are not padding.
    """
    max_lag = max(spec.lags)
    window = Window.partitionBy(spec.entity).orderBy(spec.time)
    y = col(spec.target).cast("double")
    return features.withColumns(
        {
            "last_values": array(
                *[
                    F.lag(y, offset, 0.0).over(window)
                    for offset in range(max_lag - 1, 0, -1)
                ],
                y,
            ),
            "n_observed": least(row_number().over(window), lit(max_lag)),
        }
    )


def get_latest_rows(features: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return each entity's latest row intact, without filling its nulls from earlier rows."""
    next_time = lead(spec.time).over(Window.partitionBy(spec.entity).orderBy(spec.time))
    return (
        features.withColumn("_is_last", next_time.isNull())
        .where("_is_last")
        .drop("_is_last")
    )


def origin_year(spec: PanelSpec) -> Column:
    """Return the baseline year of a feature row's `year_trend`."""
    return year(spec.time) - col("year_trend")


def build_future_features(
    latest: DataFrame,
    spec: PanelSpec,
    start: Column,
    months: Column,
    interval: Column | int = 1,
) -> DataFrame:
    """Expand feature rows to each date in a period, carrying covariates forward and recomputing calendar features."""
    future_df = latest.withColumn("_origin_year", origin_year(spec)).withColumn(
        spec.time, explode(period_start_dates(start, months, interval))
    )
    calendar = calendar_features(col(spec.time), col("_origin_year"))
    return future_df.withColumns({**carry_forward_inputs(spec), **calendar}).drop(
        "_origin_year"
    )


def forecast(
    features: DataFrame, spec: PanelSpec, scorer: Transformer, period: ForecastPeriod
) -> DataFrame:
    """Forecast the period for every entity, starting from its latest feature rows regardless of their age.

    `scorer` is any transformer that adds `prediction` to rows with the spec's features. Returns the
    entity, `date`, `step`, the input lags and `prediction`.
    """
    seeds = get_latest_rows(
        add_last_values(repartition_by_entity(features, spec), spec), spec
    )
    origin = add_months(lit(period.start), -1)
    return _forecast_recursively(
        seeds, spec, scorer, origin, range(1, period.months + 1)
    )


def forecast_to_horizons(
    features: DataFrame,
    spec: PanelSpec,
    scorer: Transformer,
    start: datetime.date,
    horizons: DataFrame,
) -> DataFrame:
    """Forecast from `start` like `forecast`, but with a separate horizon for each entity.

    `horizons` has one row per entity to forecast, with the number of months in `horizon`. Returns the entity,
    `step` and `prediction`.
    """
    max_lag = max(spec.lags)
    requested = features.join(
        horizons.withColumnRenamed("horizon", "_horizon"), spec.entity
    )
    latest = get_latest_rows(
        add_last_values(repartition_by_entity(requested, spec), spec), spec
    )
    seed_struct = struct(
        spec.time, "year_trend", *spec.covariate_columns, "last_values", "_horizon"
    ).alias("_seed")
    seeds = materialize(latest.select(spec.entity, seed_struct))
    max_horizon = max(seeds.agg(F.max("_seed._horizon")).first()[0] or 0, 1)

    sorted_predictions = sort_array(collect_list(struct("step", "prediction")))[
        "prediction"
    ].alias("predictions")
    last_values = F.slice(concat("_seed.last_values", "predictions"), -max_lag, max_lag)
    chunks = []
    for offset in range(0, max_horizon, MONTHS_PER_CHUNK):
        remaining = col("_seed._horizon") - offset
        steps = range(1, min(MONTHS_PER_CHUNK, max_horizon - offset) + 1)
        active_seeds = repartition_by_entity(seeds.where(remaining > 0), spec).select(
            "*", "_seed.*"
        )
        forecasts = _forecast_recursively(
            active_seeds,
            spec,
            scorer,
            add_months(lit(start), offset - 1),
            steps,
            keep=["_seed"],
        )
        chunk = materialize(
            forecasts.groupBy(spec.entity, "_seed").agg(sorted_predictions)
        )
        exploded = chunk.select(
            spec.entity,
            posexplode(F.slice("predictions", 1, remaining)).alias("at", "prediction"),
        )
        chunks.append(
            exploded.select(
                spec.entity, (col("at") + offset + 1).alias("step"), "prediction"
            )
        )
        seeds = chunk.select(
            spec.entity,
            col("_seed").withField("last_values", last_values).alias("_seed"),
        )
    return reduce(lambda acc, df: acc.union(df), chunks)


def forecast_next_months(
    seeds: DataFrame,
    spec: PanelSpec,
    scorer: Transformer,
    months: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Forecast the months following each seed, like `forecast`. A seed is a feature row with `last_values`."""
    return _forecast_recursively(
        repartition_by_entity(seeds, spec),
        spec,
        scorer,
        col(spec.time),
        range(1, months + 1),
        keep,
    )


def add_backtest_outcomes(
    df: DataFrame, spec: PanelSpec, horizons: Sequence[int]
) -> DataFrame:
    """Add the holdout actuals for each horizon, keeping only rows that have at least one.

    For each horizon, `outcomes` holds the split and target of the holdout row that many months later, or null.
    """
    outcome = when(is_labelled(spec, *HOLDOUT_SPLITS), struct("split", spec.target))
    outcome_columns = {
        f"_outcome_{h}": value_at_month_offset(outcome, spec, h) for h in horizons
    }
    return (
        df.withColumns(outcome_columns)
        .where(coalesce(*outcome_columns).isNotNull())
        .withColumn("outcomes", array(*outcome_columns))
        .drop(*outcome_columns)
    )


def backtest(
    features: DataFrame, spec: PanelSpec, scorer: Transformer, horizons: Sequence[int]
) -> DataFrame:
    """Run a rolling-origin backtest, pairing the forecasts from each feature row with the holdout actuals.

    Returns the entity, `horizon`, `split`, the target and `prediction`.
    """
    origins = add_backtest_outcomes(
        add_last_values(repartition_by_entity(features, spec), spec), spec, horizons
    )
    forecasts = _forecast_recursively(
        origins, spec, scorer, col(spec.time), horizons, keep=["outcomes"]
    )
    outcome = element_at(
        "outcomes", array_position(lit(list(horizons)), col("step")).cast("int")
    )
    return forecasts.select(
        spec.entity,
        col("step").alias("horizon"),
        outcome["split"].alias("split"),
        outcome[spec.target].alias(spec.target),
        "prediction",
    ).where(col("split").isNotNull())


def _forecast_recursively(
    seeds: DataFrame,
    spec: PanelSpec,
    scorer: Transformer,
    origin: Column,
    steps: Sequence[int],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Predict each month offset in `steps` from `origin`, for every seed row produced by `add_last_values`."""
    max_lag = max(spec.lags)
    state = seeds.select(
        spec.entity,
        *keep,
        origin.alias("_origin"),
        origin_year(spec).alias("_origin_year"),
        *[value.alias(name) for name, value in carry_forward_inputs(spec).items()],
        *[
            zeroifnull(col("last_values")[i]).alias(_state_column_name(i + 1 - max_lag))
            for i in range(max_lag)
        ],
    )
    date = add_months("_origin", col("step"))
    calendar = {spec.time: date, **calendar_features(date, col("_origin_year"))}
    lags = dict(zip(spec.lag_columns, spec.lags))
    for block in _plan_step_blocks(steps, spec.lags):
        scored = scorer.transform(
            state.select("*", _explode_steps(block, lags)).withColumns(calendar)
        )
        predictions = [
            F.max(when(col("step") == step, col("prediction"))).alias(
                _state_column_name(step)
            )
            for step in block
        ]
        state = scored.groupBy(state.columns).agg(*predictions)
    results = state.select("*", _explode_steps(steps, {**lags, "prediction": 0}))
    return results.select(
        spec.entity, date.alias("date"), "step", *lags, "prediction", *keep
    )


def _plan_step_blocks(steps: Iterable[int], lags: Sequence[int]) -> list[list[int]]:
    """Group the requested steps and their dependencies into blocks no longer than the shortest lag."""
    required_steps = set(steps)
    for step in range(max(required_steps), 0, -1):
        if step in required_steps:
            required_steps.update(step - lag for lag in lags if lag < step)
    return [
        list(block)
        for _, block in groupby(
            sorted(required_steps), lambda step: (step - 1) // min(lags)
        )
    ]


def _explode_steps(steps: Sequence[int], lags: Mapping[str, int]) -> Column:
    """Unpivot the state to one row per step, with `step` and a lagged value column for each entry in `lags`."""
    stack_args = [
        expr
        for step in steps
        for expr in (
            lit(step),
            *[_state_column_name(step - lag) for lag in lags.values()],
        )
    ]
    return stack(lit(len(steps)), *stack_args).alias("step", *lags)


def _state_column_name(step: int) -> str:
    """Return the state column name for a step. Steps up to 0 are observed; later steps are predicted."""
    return f"_predicted_{step}" if step > 0 else f"_observed_{-step}"
