"""Test column expressions on hand-written inputs and against pure Python reference implementations."""

import datetime as dt
import math

import pytest
from hypothesis import settings
from panelcast.functions import statistics
from panelcast.spec import ForecastPeriod, PanelSpec


def parse_reference_fields(line: str) -> list[str] | None:
    """Split a CSV line on unquoted separators and unquote each field. Return None if the quoting is invalid."""
    separator_positions = [
        i
        for i, char in enumerate(line)
        if char == ";" and line.count('"', 0, i) % 2 == 0
    ]
    fields = []
    for start, end in zip(
        [-1, *separator_positions], [*separator_positions, len(line)]
    ):
        raw_field = line[start + 1 : end]
        unquoted = raw_field[1:-1].replace('""', '"')
        if '"' in raw_field and raw_field != '"' + unquoted.replace('"', '""') + '"':
            return None
        fields.append(unquoted if '"' in raw_field else raw_field)
    return fields


def test_forecast_period_converts_to_and_from_years():
    assert ForecastPeriod.of_years(2025, 2026) == ForecastPeriod()
    assert list(ForecastPeriod().years) == [2025, 2026]
    assert list(ForecastPeriod(dt.date(2001, 8, 1), 24).years) == [2001, 2002, 2003]


@pytest.mark.parametrize(
    "wrong", [{"lags": ()}, {"lags": (0, 1)}, {"validation_from": 2022}]
)
def test_panel_spec_rejects_settings_that_cause_data_leakage(wrong):
    with pytest.raises(ValueError):
        PanelSpec("id", **wrong)
