"""Forecasting models: two global tree ensembles trained across all series, and a per-series ARIMA."""
