"""Month arithmetic and calendar features shared by training and forecasting."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    concat,
    cos,
    get,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    sin,
    transform,
    trunc,
    when,
)

from panelcast.spec import SEASONS, TEST, TRAIN, VALIDATION, PanelSpec

# Months per period for the month-start, quarter-start and year-start frequency codes.
FREQUENCY_MONTHS = {"MS": 1, "QS": 3, "YS": 12}


def month_start(date: Column) -> Column:
    return trunc(date, "month")


def quarter_start(date: Column) -> Column:
    return trunc(date, "quarter")


def year_start(year: Column) -> Column:
    return make_date(year, lit(1), lit(1))


def month_index(date: Column) -> Column:
    """Return a sequential month number for use in window range frames and month differences."""
    return F.year(date) * 12 + month(date) - 1


def months_since(date: Column, start_date: Column) -> Column:
    """Return the number of calendar months from `start_date` to `date`, ignoring days."""
    return month_index(date) - month_index(start_date)


def quarter_label(date: Column) -> Column:
    """Format the date as a quarter label, such as `2025Q1`."""
    return concat(F.year(date).cast("string"), lit("Q"), quarter(date).cast("string"))


def season(date: Column) -> Column:
    """Return the meteorological season; winter is December to February."""
    return get(lit(list(SEASONS)), (month(date) % 12 / 3).cast("int"))


def season_indicators(date: Column) -> dict[str, Column]:
    return {name: (season(date) == name).cast("int") for name in SEASONS}


def calendar_features(date: Column, origin_year: Column) -> dict[str, Column]:
    """Return a cyclical month encoding, which makes December adjacent to January, and years since `origin_year`."""
    angle = 2 * math.pi * month(date) / 12
    return {
        "month_sin": sin(angle),
        "month_cos": cos(angle),
        "year_trend": (F.year(date) - origin_year).cast("int"),
    }


def split_label(date: Column, spec: PanelSpec) -> Column:
    """Assign a date to the train, validation or test split. The outer splits are unbounded; nulls go to train."""
    year = F.year(date)
    return (
        when(year >= spec.test_from, TEST)
        .when(year >= spec.validation_from, VALIDATION)
        .otherwise(TRAIN)
    )


def frequency_months(code: Column) -> Column:
    """Return the months per period for a `FREQUENCY_MONTHS` code, or null for an unknown code."""
    return coalesce(
        *[
            when(code == known_code, months)
            for known_code, months in FREQUENCY_MONTHS.items()
        ]
    )


def period_start_dates(
    start: Column, months: Column, step_months: Column | int = 1
) -> Column:
    """Return an array of dates, `step_months` apart, covering `months` months from `start`."""
    offsets = sequence(lit(0), months - 1, lit(step_months))
    return transform(offsets, lambda offset: add_months(start, offset))
