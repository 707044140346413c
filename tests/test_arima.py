"""Test ARIMA against a reference implementation that uses the full covariance matrix."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from panelcast.models import arima, arima_likelihood
from tests.helpers import collect_sorted_tuples


def simulate_arma(phi: float, theta: float, n: int, seed: int) -> np.ndarray:
    innovations = np.random.default_rng(seed).normal(0, 2, n + 50)
    x = np.zeros(n + 50)
    for t in range(1, len(x)):
        x[t] = phi * x[t - 1] + innovations[t] + theta * innovations[t - 1]
    return x[50:]


def compute_covariance_matrix(phi: float, theta: float, n: int) -> np.ndarray:
    """Return the covariance matrix of `n` consecutive ARMA(1, 1) values with unit innovation variance."""
    lags = abs(np.subtract.outer(np.arange(n), np.arange(n)))
    off_diagonal = (1 + phi * theta) * (phi + theta) * phi ** np.maximum(lags - 1, 0)
    return np.where(lags == 0, 1 + 2 * phi * theta + theta**2, off_diagonal) / (
        1 - phi**2
    )


def compute_log_likelihood(
    x: np.ndarray, phi: float, theta: float
) -> tuple[float, float]:
    """Return the log-likelihood per observation, up to a constant, and the sigma2 that maximises it."""
    covariance = compute_covariance_matrix(phi, theta, len(x))
    sigma2 = x @ np.linalg.solve(covariance, x) / len(x)
    return -(np.log(sigma2) + np.linalg.slogdet(covariance)[1] / len(x)) / 2, sigma2


def compute_reference_forecast(
    x: np.ndarray, phi: float, theta: float, steps: int
) -> np.ndarray:
    n = len(x)
    covariance = compute_covariance_matrix(phi, theta, len(x) + steps)
    return covariance[n:, :n] @ np.linalg.solve(covariance[:n, :n], x)


def test_recovers_known_coefficients():
    assert arima_likelihood.estimate([simulate_arma(0.6, 0.3, 2000, 1)])[
        0, :3
    ] == pytest.approx([0.6, 0.3, 4], rel=0.15)


def test_estimates_maximise_exact_likelihood():
    true_params = [
        (0.6, 0.3),
        (0, -1),
        (-0.7, 0.6),
        (0.9, -0.8),
        (0, 0),
        (0.3, -0.95),
        (-0.5, -0.5),
        (0.2, 1),
    ]
    series = [
        simulate_arma(*params, 19 + 5 * seed, seed)
        for seed, params in enumerate(true_params)
    ]
    grid = np.linspace(-0.995, 0.995, 45)
    for x, (phi, theta, sigma2, next_diff) in zip(
        series, arima_likelihood.estimate(series)
    ):
        log_likelihood, best_sigma2 = compute_log_likelihood(x, phi, theta)
        assert (
            log_likelihood
            > max(compute_log_likelihood(x, p, t)[0] for p in grid for t in grid) - 1e-4
        )
        assert (sigma2, next_diff) == pytest.approx(
            (best_sigma2, compute_reference_forecast(x, phi, theta, 1)[0])
        )


def test_fit_is_independent_of_other_series_in_batch():
    short = simulate_arma(0.4, 0.2, 25, 1)
    long = simulate_arma(-0.3, 0.5, 200, 2)
    assert (
        arima_likelihood.estimate([short])[0]
        == arima_likelihood.estimate([long, short])[1]
    ).all()
