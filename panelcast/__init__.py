"""Forecasting for panel data (multiple monthly time series) on Apache Spark."""

import sys

from pyspark import cloudpickle

from panelcast.session import build_session
from panelcast.spec import ForecastPeriod, PanelSpec

__all__ = ["ForecastPeriod", "PanelSpec", "build_session"]

# Pickle the few functions that run in Python workers by value, so this package does not need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
