"""Per-series ARIMA(1,1,1) models without a constant, stored as a table of coefficients.

Only fitting runs in Python. Forecasts have a closed form, so scoring is a join and a column expression.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    flatten,
    inline_outer,
    lit,
    pandas_udf,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from panelcast.functions.calendar import months_since, period_start_dates
from panelcast.functions.numbers import is_finite
from panelcast.models import arima_likelihood
from panelcast.models.feature_table import FeatureTable
from panelcast.operators.features import is_labelled
from panelcast.operators.panel import repartition_by_entity
from panelcast.operators.recursion import add_backtest_outcomes
from panelcast.spec import HOLDOUT_SPLITS, TRAIN, ForecastPeriod, PanelSpec

MIN_TRAINING_VALUES = 20
FITTED = "fitted"
TOO_SHORT = "too_short"
FAILED = "failed"
ESTIMATE_COLUMNS = ["phi", "theta", "sigma2", "next_diff"]

# Small enough for the search grid to fit in the CPU cache.
_SERIES_PER_BATCH = 64
_POINTS_PER_CHUNK = 24


def fit_coefficients(
    table: FeatureTable, min_values: int = MIN_TRAINING_VALUES
) -> DataFrame:
    """Fit a model to each entity's training targets, ordered by month and ignoring gaps.

    Returns one row per entity with `n_train`, `last_month`, `last_y`, `status` and the `ESTIMATE_COLUMNS`, which are
    null unless the status is `fitted`. A short series or a failed fit never fails the job.
    """
    spec = table.spec
    point = when(is_labelled(spec, TRAIN), _observation_struct(spec))
    series = (
        repartition_by_entity(table.rows, spec)
        .groupBy(spec.entity)
        .agg(sort_array(collect_list(point)).alias("points"))
    )
    has_enough_values = size("points") >= max(min_values, 2)
    fit_udf = pandas_udf(
        _fit_batch, ", ".join(f"{name} double" for name in ESTIMATE_COLUMNS)
    )
    estimates = col("estimates")
    last_point = try_element_at("points", lit(-1))
    is_fitted = is_finite(estimates["sigma2"]) & is_finite(estimates["next_diff"])
    return series.withColumn(
        "estimates",
        fit_udf(when(has_enough_values, col("points.y").cast("array<double>"))),
    ).select(
        spec.entity,
        size("points").cast("bigint").alias("n_train"),
        last_point["month"].alias("last_month"),
        last_point["y"].alias("last_y"),
        when(is_fitted, FITTED)
        .when(has_enough_values, FAILED)
        .otherwise(TOO_SHORT)
        .alias("status"),
        *[when(is_fitted, estimates[name]).alias(name) for name in ESTIMATE_COLUMNS],
    )


def count_series_rows(features: DataFrame, spec: PanelSpec) -> DataFrame:
    """Count each entity's labelled rows in the training (`n_train`) and holdout (`n_holdout`) splits."""
    return features.groupBy(spec.entity).agg(
        count_if(is_labelled(spec, TRAIN)).alias("n_train"),
        count_if(is_labelled(spec, *HOLDOUT_SPLITS)).alias("n_holdout"),
    )


def select_holdout_rows(features: DataFrame, spec: PanelSpec) -> DataFrame:
    """Return the holdout rows with `position` (row number) and `split_mean` (mean target) per entity and split."""
    ordered_window = Window.partitionBy(spec.entity, "split").orderBy(spec.time)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return repartition_by_entity(
        features.where(col("split").isin(*HOLDOUT_SPLITS)), spec
    ).withColumns(
        {
            "position": row_number().over(ordered_window),
            "split_mean": avg(spec.target).over(unbounded_window),
        }
    )


def extrapolate(steps: Column) -> Column:
    """Forecast `steps` ahead of `last_y` by accumulating the next difference, which decays by `phi` per step."""
    return col("last_y") + col("next_diff") * _geometric_sum(col("phi"), steps)


def forecast_error_variance(steps: Column) -> Column:
    """Return the forecast error variance of `extrapolate`, treating the coefficients as known.

    The impulse response of the level at lag j is `permanent - transient * phi^j`. The squares of these weights
    sum as geometric series.
    """
    phi, theta = col("phi"), col("theta")
    permanent = (1 + theta) / (1 - phi)
    transient = (phi + theta) / (1 - phi)
    phi_sum = _geometric_sum(phi, steps)
    phi_squared_sum = _geometric_sum(phi * phi, steps)
    return col("sigma2") * (
        permanent**2 * steps
        - 2 * permanent * transient * phi_sum
        + transient**2 * phi_squared_sum
    )


def forecast_with_coefficients(
    panel: DataFrame, spec: PanelSpec, phi: float, theta: float, months: int
) -> DataFrame:
    """Apply fixed coefficients to each full series and forecast the months after its last observation."""
    if not (abs(phi) < 1 and abs(theta) < 1):
        raise ValueError("phi and theta must lie strictly between -1 and 1")
    recursion = _Innovations(lit(phi), lit(theta))
    points = sort_array(collect_list(_observation_struct(spec)))
    horizon = col("horizon")
    return (
        panel.where(col(spec.target).isNotNull())
        .groupBy(spec.entity)
        .agg(recursion.after_all(recursion.start(), points).alias("state"))
        .select(spec.entity, "state.*", lit(phi).alias("phi"))
        .withColumn("horizon", explode(sequence(lit(1), lit(months))))
        .select(
            spec.entity,
            horizon,
            add_months("last_month", horizon).alias("date"),
            extrapolate(horizon).alias("prediction"),
        )
    )


@dataclass(frozen=True)
class ArimaModel:
    """Fitted per-entity ARIMA models, backed by the output of `fit_coefficients`."""

    coefficients: DataFrame

    def predict_holdout(self, table: FeatureTable, steps: str = "horizon") -> DataFrame:
        """Predict the holdout rows from the end of training; holdout values never update the model.

        An entity without a model is flagged `is_fallback` and gets the mean of the split being scored. This leaks
        the target and makes its metrics optimistic, but an entity that starts after the training years has no other
        baseline. The same fallback applies when a table's own split labels hold out a row before the end of training.

        Args:
            steps: `horizon` counts the months since training ended. `position` counts rows within each split,
                which treats the test years as if they followed training directly.
        """
        spec = table.spec
        has_model = col("status").eqNullSafe(FITTED) & (col("horizon") >= 1)
        return (
            select_holdout_rows(table.rows, spec)
            .join(self.coefficients, spec.entity, "left")
            .withColumn("horizon", months_since(col(spec.time), col("last_month")))
            .withColumn("is_fallback", ~has_model)
            .withColumn(
                "prediction",
                when(has_model, extrapolate(col(steps))).otherwise(col("split_mean")),
            )
        )

    def forecast(self, table: FeatureTable, period: ForecastPeriod) -> DataFrame:
        """Forecast the period for every entity in the table. Entities without a model get 0 and `has_model` false."""
        entity = table.spec.entity
        has_model = col("status").eqNullSafe(FITTED)
        return (
            table.rows.select(entity)
            .distinct()
            .join(self.coefficients, entity, "left")
            .withColumn(
                "date",
                explode(period_start_dates(lit(period.start), lit(period.months))),
            )
            .withColumn("horizon", months_since(col("date"), col("last_month")))
            .withColumn("has_model", has_model)
            .withColumn(
                "prediction",
                when(has_model, extrapolate(col("horizon"))).otherwise(0.0),
            )
        )

    def backtest(self, table: FeatureTable, horizons: Sequence[int]) -> DataFrame:
        """Run a rolling-origin backtest from every row, conditioning on all targets up to it without refitting."""
        spec = table.spec
        recursion = _Innovations(col("phi"), col("theta"))
        points = sort_array(
            collect_list(_observation_struct(spec).withField("split", col("split")))
        )
        states = (
            table.rows.groupBy(spec.entity)
            .agg(points.alias("point"))
            .join(
                self.coefficients.select(spec.entity, "phi", "theta"),
                spec.entity,
                "left",
            )
            .withColumn("state", recursion.after_each(col("point")))
            .select(spec.entity, "phi", inline_outer(arrays_zip("point", "state")))
            .select(
                spec.entity,
                col("point.month").alias(spec.time),
                col("point.y").alias(spec.target),
                "point.split",
                "phi",
                "state.*",
            )
        )
        horizon = lit(list(horizons))[col("index")]
        steps = horizon + months_since(col(spec.time), col("last_month"))
        return (
            add_backtest_outcomes(states, spec, horizons)
            .select("*", posexplode("outcomes").alias("index", "outcome"))
            .where(col("outcome").isNotNull())
            .select(
                spec.entity,
                horizon.alias("horizon"),
                "outcome.*",
                zeroifnull(extrapolate(steps)).alias("prediction"),
            )
        )


@dataclass(frozen=True)
class _Innovations:
    """The innovations recursion for a differenced series (Brockwell and Davis, section 5.3).

    The state holds the last observed value and month, the predicted next difference, and that prediction's
    error variance relative to sigma2.
    """

    phi: Column
    theta: Column

    def start(self) -> Column:
        phi, theta = self.phi, self.theta
        variance = (1 + 2 * phi * theta + theta * theta) / (1 - phi * phi)
        return self._state(lit(None).cast("date"), lit(None), lit(0.0), variance)

    def step(self, state: Column, point: Column) -> Column:
        phi = self.phi
        theta = self.theta
        variance = state["variance"]
        difference = point["y"] - state["last_y"]
        next_diff = (
            phi * difference + theta * (difference - state["next_diff"]) / variance
        )
        first_state = self._state(
            point["month"], point["y"], state["next_diff"], variance
        )
        updated_state = self._state(
            point["month"],
            point["y"],
            next_diff,
            1 + theta * theta - theta * theta / variance,
        )
        return (
            when(point["y"].isNull(), state)
            .when(state["last_y"].isNull(), first_state)
            .otherwise(updated_state)
        )

    def after_all(self, state: Column, points: Column) -> Column:
        return aggregate(points, state, self.step)

    def after_each(self, points: Column) -> Column:
        """Return the state after each point, as an array of the same length as `points`.

        Appending copies the array at every step. To limit that cost, compute the initial state of each small chunk
        first, then scan within each chunk.
        """
        chunk_starts = sequence(lit(1), size(points), lit(_POINTS_PER_CHUNK))
        chunks = transform(
            chunk_starts, lambda start: F.slice(points, start, _POINTS_PER_CHUNK)
        )
        initial_states = F.slice(
            _scan(chunks, self.start(), self.after_all), 1, size(chunk_starts)
        )

        def scan_chunk(chunk: Column, initial_state: Column) -> Column:
            return F.slice(_scan(chunk, initial_state, self.step), 2, _POINTS_PER_CHUNK)

        return flatten(zip_with(chunks, initial_states, scan_chunk))

    @staticmethod
    def _state(month: Column, y: Column, next_diff: Column, variance: Column) -> Column:
        return struct(
            month.alias("last_month"),
            y.cast("double").alias("last_y"),
            next_diff.alias("next_diff"),
            variance.alias("variance"),
        )


def _geometric_sum(ratio: Column, n_terms: Column) -> Column:
    return (1 - F.pow(ratio, n_terms)) / (1 - ratio)


def _scan(
    items: Column, initial_state: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return an array of `initial_state` followed by the state after each item."""
    return aggregate(
        items,
        array(initial_state),
        lambda states, item: array_append(states, step(element_at(states, -1), item)),
    )


def _observation_struct(spec: PanelSpec) -> Column:
    return struct(col(spec.time).alias("month"), col(spec.target).alias("y"))


def _fit_batch(series: pd.Series) -> pd.DataFrame:
    """Fit the non-null series of an Arrow batch, grouping series of similar length."""
    estimates = np.full((len(series), len(ESTIMATE_COLUMNS)), np.nan)
    values = series.to_numpy()
    rows = sorted(np.flatnonzero(series.notna()), key=lambda row: len(values[row]))
    for start in range(0, len(rows), _SERIES_PER_BATCH):
        batch = rows[start : start + _SERIES_PER_BATCH]
        estimates[batch] = arima_likelihood.estimate(
            [np.diff(values[row]) for row in batch]
        )
    return pd.DataFrame(estimates, columns=ESTIMATE_COLUMNS)
