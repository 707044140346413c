"""Sampling routines for a blocked Gibbs sampler over Pitman-Yor Chinese restaurant processes.

Every draw is a deterministic function of a hash, so results are stable across task retries and repartitioning.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from panelcast.llm.support.arrays import mix_hash, run_bounds
from panelcast.llm.stirling import log_stirling

# All Stirling numbers are tabulated up to this customer count. Above it, only the few a draw needs are computed.
MAX_TABULATED_CUSTOMERS = 1024


class PitmanYorPrior(NamedTuple):
    """Hyperparameters of the Pitman-Yor processes at one level."""

    discount: float
    strength: float

    @classmethod
    def estimated(
        cls, n_singletons: int, n_doubletons: int, strength: float
    ) -> PitmanYorPrior:
        """Estimate the leave-one-out discount of Ney et al. (1994), with add-one smoothing to keep it in (0, 1)."""
        return cls((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 3), strength)

    def new_table(self, n_tables):
        """Return the weight of opening a new table in a restaurant with `n_tables` tables."""
        return self.strength + self.discount * n_tables


def sample_uniform(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a uniform variate in the open interval (0, 1)."""
    return ((mix_hash(hashes) >> 12) + 0.5) / 2**52


def normal(hashes: np.ndarray) -> np.ndarray:
    return np.sqrt(-2 * np.log(sample_uniform(hashes))) * np.cos(
        2 * np.pi * sample_uniform(~hashes)
    )


def sample_gamma(shape: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Sample unit-scale gamma variates using the rejection method of Marsaglia and Tsang (2000)."""
    samples = np.empty(len(shape))
    pending = np.arange(len(shape))
    attempt = 0
    while len(pending):
        d = shape[pending] + 2 / 3
        x = normal(mix_hash(hashes[pending], attempt))
        cube = np.maximum(1 + x / np.sqrt(9 * d), 1e-100) ** 3
        samples[pending] = d * cube
        accepted = np.log(
            sample_uniform(mix_hash(hashes[pending], attempt + 1))
        ) < x * x / 2 + d * (1 - cube + np.log(cube))
        pending, attempt = pending[~accepted], attempt + 2
    return samples * sample_uniform(hashes) ** (1 / shape)


def sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    hashes: np.ndarray,
) -> np.ndarray:
    """Resample the number of tables occupied by the customers of each (restaurant, dish) pair.

    A seating's weight has a factor of `new_table_weight` per table and `n - discount` per customer who joins `n`
    others. Summed over all seatings with `t` tables, this is `new_table_weight ** t` times a generalised Stirling
    number (Teh 2006). Prediction only needs `t`, so it is sampled directly from those weights. Sampling is exact for
    any number of customers, and its cost does not grow for frequent dishes.
    """
    tables = np.minimum(customers, 1)
    if (is_large := customers > MAX_TABULATED_CUSTOMERS).any():
        tables[is_large] = _rejection_sample_table_counts(
            customers[is_large], new_table_weight[is_large], discount, hashes[is_large]
        )
    small_rows = np.flatnonzero((customers > 1) & ~is_large)
    small_rows = small_rows[np.argsort(customers[small_rows])]
    log_stirling_row = np.zeros(1)
    for rows in np.split(small_rows, run_bounds(customers[small_rows])[1:])[:-1]:
        while (n := len(log_stirling_row)) < customers[rows[0]]:
            existing_table_terms = log_stirling_row + np.log(
                n - discount * np.arange(1, n + 1)
            )
            log_stirling_row = np.logaddexp(
                np.append(existing_table_terms, -np.inf),
                np.append(-np.inf, log_stirling_row),
            )
        log_weights = log_stirling_row[:, None] + np.outer(
            np.arange(n), np.log(new_table_weight[rows])
        )
        cum_weights = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
        tables[rows] += (
            cum_weights < sample_uniform(hashes[rows]) * cum_weights[-1]
        ).sum(axis=0)
    return tables


def _rejection_sample_table_counts(
    customers: np.ndarray,
    new_table_weight: np.ndarray,
    discount: float,
    hashes: np.ndarray,
) -> np.ndarray:
    """Sample table counts by rejection. Log weights are concave in `t`, so a secant of adjacent points bounds them.

    One secant on each side of the mode forms an upper envelope, from which proposals are geometrically distributed.
    """

    def log_weight(rows: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return log_stirling(
            *np.broadcast_arrays(customers[rows], tables), discount
        ) + tables * np.log(new_table_weight[rows])

    mean, std = _approximate_moments(customers, new_table_weight, discount)
    anchors, (heights, slopes) = np.empty((2, len(mean)), np.int64), np.empty(
        (2, 2, len(mean))
    )
    rows, directions, offset = np.arange(len(mean)), np.array([[-1], [1]]), std + 0.5
    while len(rows):
        anchors[:, rows] = np.clip(
            np.floor(mean[rows] + directions * offset), 1, customers[rows] - 1
        )
        pairs = np.stack([anchors[:, rows], anchors[:, rows] + 1])
        heights[:, rows], next_heights = log_weight(rows, pairs)
        slopes[:, rows] = next_heights - heights[:, rows]
        # A nearly flat secant gives a loose envelope in the tail, so move the anchors further from the mean.
        can_move = np.stack([pairs[0, 0] > 1, pairs[1, 1] < customers[rows]])
        too_flat = (
            can_move & (-directions * slopes[:, rows] * (offset + 1) < 0.25)
        ).any(axis=0)
        rows, offset = rows[too_flat], 2 * offset[too_flat]

    # Each side of the envelope is a truncated geometric: `sizes` points from `peak`, with log decay `rates` per step.
    split_point = np.clip(np.floor(mean), 1, customers - 1).astype(np.int64)
    lower = np.stack([np.ones_like(split_point), split_point + 1])
    upper = np.stack([split_point, customers])
    peak = np.where(slopes > 0, upper, lower)
    sizes = upper - lower + 1
    rates = np.maximum(np.abs(slopes), 1e-30)
    peak_heights = heights + slopes * (peak - anchors)
    truncated_mass = -np.expm1(-rates * sizes)
    log_masses = peak_heights + np.log(truncated_mass / -np.expm1(-rates))
    right_prob = np.exp(log_masses[1] - np.logaddexp(*log_masses))

    samples, rows, attempts = (
        np.empty_like(split_point),
        np.arange(len(mean)),
        np.arange(1),
    )
    while len(rows):
        u_side, u_step, u_accept = (
            sample_uniform(mix_hash(hashes[rows], attempts[:, None], n))
            for n in range(3)
        )
        idx = (u_side < right_prob[rows]).astype(int), rows
        steps = np.minimum(
            -np.log1p(-u_step * truncated_mass[idx]) // rates[idx], sizes[idx] - 1
        ).astype(np.int64)
        proposals = peak[idx] + np.where(slopes[idx] > 0, -steps, steps)
        accepted = np.log(u_accept) <= log_weight(rows, proposals) - (
            peak_heights[idx] - rates[idx] * steps
        )
        samples[rows] = proposals[accepted.argmax(axis=0), np.arange(len(rows))]
        # Retry the few remaining rows with several proposals at once, keeping the first one accepted.
        rows, attempts = rows[~accepted.any(axis=0)], attempts[-1] + np.arange(1, 6)
    return samples


def _approximate_moments(
    customers: np.ndarray, new_table_weight: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the table count's mean and standard deviation from the saddle point of the Stirling number series.

    The saddle point is the `gap` in (0, 1) solving `customers = new_table_weight * (1 - gap) * gap ** (discount - 1)`.
    """
    log_odds = np.zeros(len(customers))
    for step in 256 / 2.0 ** np.arange(48):
        log_ratio = log_odds - discount * np.logaddexp(0, log_odds)
        log_odds += np.where(
            log_ratio < np.log(customers / new_table_weight), step, -step
        )
    extra_tables = (
        -new_table_weight / discount * np.expm1(-discount * np.logaddexp(0, log_odds))
    )
    variance = np.maximum(
        extra_tables - customers / (1 + (1 - discount) * np.exp(log_odds)), 0
    )
    return 1 + extra_tables * (customers - 1) / customers, np.sqrt(variance)
