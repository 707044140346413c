"""Specifications for panel column roles and forecast periods."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
HOLDOUT_SPLITS = (VALIDATION, TEST)
CALENDAR_FEATURES = ("month_sin", "month_cos", "year_trend")
SEASONS = ("winter", "spring", "summer", "autumn")
EXTRA_VALUES = "extra_values"

# Ordered by tie-break priority.
FOREST, BOOSTED, ARIMA = MODEL_NAMES = ("forest", "boosted", "arima")


@dataclass(frozen=True)
class PanelSpec:
    """Maps a panel's columns to their roles, so that operators work on any table of monthly time series.

    Attributes:
        entity: Key column that identifies a series.
        time: Date column.
        target: Column to forecast.
        covariates: Feature columns from the source data. Their last values are forward-filled when forecasting.
        lags: Offsets of the lag features.
        lag_prefix: Prefix for lag column names.
        tiebreak: Columns that order rows with the same date. Leave empty for a true panel, which has one
            row per entity and month. Series length is then bounded by the number of months, which
            allows operators to process each series in a single task.
        validation_from: First year of the validation split; earlier years are used for training.
        test_from: First year of the test split.
        seasons: Whether the features include an indicator for each season.
        extras: Additional covariates, packed in this order into the array column `extra_values`.
            The query plan does not grow with their number, and their names need not be valid column names.
    """

    entity: str
    time: str = "month_start"
    target: str = "y"
    covariates: tuple[str, ...] = ()
    lags: tuple[int, ...] = (3, 4, 5)
    lag_prefix: str = "lag_"
    tiebreak: tuple[str, ...] = ()
    validation_from: int = 2016
    test_from: int = 2021
    seasons: bool = False
    extras: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.lags or min(self.lags) < 1:
            raise ValueError(f"lags must be positive and not empty, got {self.lags}")
        if self.test_from < self.validation_from:
            raise ValueError(
                "the test years must not begin before the validation years"
            )

    @classmethod
    def from_dict(cls, data: dict) -> PanelSpec:
        """Build a spec from parsed JSON, converting lists back to tuples."""
        return cls(
            **{name: tuple(v) if isinstance(v, list) else v for name, v in data.items()}
        )

    def lag_column(self, lag: int) -> str:
        return f"{self.lag_prefix}{lag}"

    @property
    def lag_columns(self) -> list[str]:
        return [self.lag_column(lag) for lag in self.lags]

    @property
    def covariate_columns(self) -> list[str]:
        """The covariate columns, including `extra_values` if there are extras."""
        return [*self.covariates, EXTRA_VALUES] if self.extras else [*self.covariates]

    @property
    def column_features(self) -> list[str]:
        """The features stored as individual columns."""
        return [
            *self.covariates,
            *self.lag_columns,
            *CALENDAR_FEATURES,
            *(SEASONS if self.seasons else ()),
        ]

    @property
    def features(self) -> list[str]:
        """All feature names, in feature vector order."""
        return [
            *(f"{EXTRA_VALUES}[{name}]" for name in self.extras),
            *self.column_features,
        ]


@dataclass(frozen=True)
class ForecastPeriod:
    """A forecast horizon of consecutive months beginning at `start`."""

    start: datetime.date = datetime.date(2025, 1, 1)
    months: int = 24

    def __post_init__(self) -> None:
        if self.start.day != 1 or self.months < 1:
            raise ValueError(
                "a forecast period starts on the first of a month and lasts a month or more"
            )

    @classmethod
    def of_years(cls, start_year: int, end_year: int) -> ForecastPeriod:
        """Create a period from January of `start_year` through December of `end_year`."""
        return cls(datetime.date(start_year, 1, 1), 12 * (end_year - start_year + 1))

    @property
    def years(self) -> range:
        """The calendar years that overlap the period."""
        return range(
            self.start.year,
            self.start.year + (self.start.month + self.months - 2) // 12 + 1,
        )
