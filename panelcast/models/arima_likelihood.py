"""Maximum-likelihood estimation of ARMA(1,1), vectorised over a batch of series. Runs inside Spark tasks.

The model is x[t] = phi * x[t-1] + e[t] + theta * e[t-1]. With a[t] = x[t] - theta * a[t-1] and
c[t] = (-theta)^(t-1), its shocks are e[t] = a[t] - phi * a[t-1] - c[t] * s, where s is the presample
contribution. Under stationarity s is Gaussian and can be integrated out, which gives the exact likelihood
from five sums over a and c (Newbold 1974, "The exact likelihood function for a mixed autoregressive-moving
average process"). The sums depend only on theta, so one pass over the series covers every value of phi.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# Keeps estimates strictly inside (-1, 1). The optimal theta is often on the boundary.
_COEFFICIENT_BOUND = 0.9999
_COARSE_POINTS = 41
_FINE_POINTS = 9
_REFINEMENTS = 4


def estimate(differences: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row per series with phi, theta, sigma2 and the one-step-ahead forecast.

    An all-zero series yields zeros. A series that cannot be fitted yields non-finite values.
    """
    max_length = max(map(len, differences))
    start = np.array([max_length - len(x) for x in differences])
    # Left-pad with zeros to right-align the series; this leaves the sums unchanged.
    x = np.stack([np.pad(x, (pad, 0)) for x, pad in zip(differences, start)], axis=1)
    n = max_length - start

    def fit_phi(theta: np.ndarray) -> tuple[np.ndarray, ...]:
        sums = _compute_filter_sums(x, start, theta)
        phi = _grid_search(
            lambda phi: _evaluate_likelihood(sums, n, phi, theta)[0], theta.shape
        )
        return phi, *_evaluate_likelihood(sums, n, phi, theta)

    with np.errstate(all="ignore"):
        theta = _grid_search(lambda theta: fit_phi(theta)[1], n.shape)
        phi, _, sigma2, last_shock = fit_phi(theta)
        estimates = np.column_stack(
            [phi, theta, sigma2, phi * x[-1] + theta * last_shock]
        )
    estimates[~x.any(axis=0)] = 0.0
    return estimates


def _grid_search(
    objective: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Minimise `objective` over (-1, 1) by coarse-to-fine grid search, for an array of independent problems.

    The grid is uniform in arcsine space, so it is densest near the bounds, where the likelihood's curvature is highest.
    """
    centre, radius = np.zeros(shape), np.pi / 2
    for n_points in (_COARSE_POINTS, *[_FINE_POINTS] * _REFINEMENTS):
        angles = np.add.outer(np.linspace(-radius, radius, n_points), centre)
        losses = np.nan_to_num(
            objective(_COEFFICIENT_BOUND * np.sin(angles)), nan=np.inf
        )
        centre = np.take_along_axis(angles, losses.argmin(axis=0)[None], axis=0)[0]
        radius *= 2 / (n_points - 1)
    return _COEFFICIENT_BOUND * np.sin(centre)


def _compute_filter_sums(
    x: np.ndarray, start: np.ndarray, theta: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sums of products of a, b (a lagged by one step) and c, followed by their final values."""
    a, b, c, aa, ab, ac, bc, cc = np.zeros((8, *theta.shape))
    for t, value in enumerate(x):
        a, b, c = value - theta * a, a, (start == t) - theta * c
        aa += a * a
        ab += a * b
        ac += a * c
        bc += b * c
        cc += c * c
    return aa, ab, ac, bc, cc, a, b, c


def _evaluate_likelihood(
    sums: tuple[np.ndarray, ...], n: np.ndarray, phi: np.ndarray, theta: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return -2 * log-likelihood per observation (up to a constant), sigma2, and the expected last shock."""
    aa, ab, ac, bc, cc, a, b, c = sums
    presample_variance = (phi + theta) ** 2 / (1 - phi * phi)
    determinant = 1 + presample_variance * cc
    cross_term = ac - phi * bc
    presample = presample_variance * cross_term / determinant
    sigma2 = (aa - 2 * phi * ab + phi * phi * (aa - a * a) - presample * cross_term) / n
    return np.log(sigma2) + np.log(determinant) / n, sigma2, a - phi * b - c * presample
