"""Generalised Stirling numbers of arbitrary size, computed by contour integration instead of recurrence.

In the Chinese restaurant process with discount `d`, the total weight of seating `n` customers at `t` tables is
`n! / (t! * d ** t)` times the coefficient of `z ** n` in `(1 - (1 - z) ** d) ** t`. The Cauchy integral for that
coefficient has a real, positive integrand along the steepest descent path from its saddle point, so a fixed number
of quadrature nodes is enough for any `n`.
"""

from __future__ import annotations

import math

import numpy as np

# Quadrature nodes are placed where the log-integrand has decreased from its saddle point value by each of `_DROPS`.
_SPACING = 0.5
_DROPS = np.exp(np.arange(-15, 3.3, _SPACING))

# Lower bound for `log(1 - z)` at the saddle point. Below it, the initial segment of the path is negligibly short.
_LOWEST_LOG_GAP = -500.0


def log_stirling(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return `log(Stirling number / customers!)` to about six decimal places. Requires `1 <= tables <= customers`."""
    log_weights = -np.vectorize(math.lgamma, otypes=[float])(tables + 1.0)
    has_shared_table = tables < customers
    n = customers[has_shared_table].astype(float)
    t = tables[has_shared_table].astype(float)
    log_weights[has_shared_table] += _log_coefficient(n, t, discount) - t * math.log(
        discount
    )
    return log_weights


def _log_coefficient(n: np.ndarray, t: np.ndarray, d: float) -> np.ndarray:
    """Return the log of the coefficient of `z ** n` by integrating along the steepest descent path.

    The path is traced with Newton's method in `log(1 - z)`, which removes the branch point at `z = 1`.
    """
    log_neg_log_gap = np.zeros(len(n))
    for step in 32 / 2.0 ** np.arange(60):
        log_gap = np.maximum(-np.exp(log_neg_log_gap), _LOWEST_LOG_GAP)
        log_neg_log_gap += np.where(
            t * d / np.expm1(-d * log_gap) < n / np.expm1(-log_gap), step, -step
        )
    table_odds = 1 / np.expm1(-d * log_gap)
    customer_odds = 1 / np.expm1(-log_gap)
    curvature = (
        n
        * customer_odds
        * np.maximum(1 + customer_odds - d * (1 + table_odds), (1 - d) / 2)
    )

    offset = 2 * _log1p(-1j * np.sqrt(_DROPS[0] / (2 * curvature)))
    integral = np.zeros(len(n))
    for node_idx, target_drop in enumerate(_DROPS):
        for _ in range(3 if node_idx else 8):
            table_term = -table_odds * np.expm1(d * offset)
            customer_term = -customer_odds * np.expm1(offset)
            drop = n * _log1p(customer_term) - t * _log1p(table_term)
            slope = t * d * (table_odds - table_term) / (1 + table_term)
            slope -= n * (customer_odds - customer_term) / (1 + customer_term)
            offset -= np.log(drop / target_drop) * drop / slope
        # Along the path, n * arg(z) equals t * arg(series). Use the latter because it is better conditioned.
        integral += (
            t
            / n
            * _log1p(-table_odds * np.expm1(d * offset)).imag
            * target_drop
            * math.exp(-target_drop)
        )
    return (
        n * np.log1p(customer_odds)
        - t * np.log1p(table_odds)
        + np.log(integral * _SPACING / np.pi)
    )


def _log1p(z: np.ndarray) -> np.ndarray:
    """Compute `log(1 + z)` for complex `z`. `np.log1p` loses the real part for small complex inputs."""
    return np.log1p(z.real * (2 + z.real) + z.imag**2) / 2 + 1j * np.arctan2(
        z.imag, 1 + z.real
    )
