"""Test the Pitman-Yor model against enumerated Chinese restaurant process seatings and known distributions."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelcast.llm import seating
from panelcast.llm.language_model import PitmanYorTrainer
from panelcast.llm.stirling import log_stirling
from panelcast.llm.support.arrays import mix_hash
from tests.helpers import collect_sorted_tuples

SHORT_CHAIN_TRAINING = PitmanYorTrainer(burn_in=1, n_samples=2)
HASHES = mix_hash(np.arange(20_000))


def generate_markov_text(rng):
    """Generate synthetic text from a Markov chain in which each word has three possible successors."""
    positions = np.cumsum(rng.choices([1, 2, 5], k=rng.randint(5, 40)))
    return " ".join(f"w{position % 30}" for position in positions)


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(13)
    return [(doc_id, generate_markov_text(rng)) for doc_id in range(150)] + [
        (None, "É W1\tonce"),
        (1, None),
        (2, ""),
        (2, ""),
    ]


def test_sampled_table_counts_match_enumerated_seatings():
    discount, new_table_weight = 0.6, 0.8
    seatings = [((), 1.0)]
    for _ in range(6):
        seatings = [
            ((*sizes, 1), weight * new_table_weight) for sizes, weight in seatings
        ] + [
            ((*sizes[:i], size + 1, *sizes[i + 1 :]), weight * (size - discount))
            for sizes, weight in seatings
            for i, size in enumerate(sizes)
        ]
    expected = np.bincount(
        [len(sizes) for sizes, _ in seatings], [weight for _, weight in seatings]
    )
    samples = seating.sample_table_counts(
        np.full(len(HASHES), 6),
        np.full(len(HASHES), new_table_weight),
        discount,
        HASHES,
    )
    np.testing.assert_allclose(
        np.bincount(samples) / len(samples), expected / expected.sum(), atol=0.01
    )


def compute_log_stirling_row(n_customers, discount):
    """Compute the log Stirling numbers for 1 to `n_customers` tables using the recurrence relation."""
    row = np.zeros(1)
    for n in range(1, n_customers):
        existing_table_term = row + np.log(n - discount * np.arange(1, n + 1))
        row = np.logaddexp(
            np.append(existing_table_term, -np.inf), np.append(-np.inf, row)
        )
    return row


@pytest.mark.parametrize("discount", [1e-4, 0.3, 0.8, 0.999])
def test_integrated_stirling_numbers_satisfy_recurrence(discount):
    integrated = log_stirling(
        np.full(1100, 1100), np.arange(1, 1101), discount
    ) + math.lgamma(1101)
    np.testing.assert_allclose(
        integrated, compute_log_stirling_row(1100, discount), rtol=0, atol=1e-6
    )
    n = np.full(50, 10**11)
    t = np.geomspace(2, 1e8, 50).astype(int)
    new_table_term = log_stirling(n, t - 1, discount)
    existing_table_term = log_stirling(n, t, discount) + np.log(n - discount * t)
    next_row = log_stirling(n + 1, t, discount) + np.log(n + 1)
    np.testing.assert_allclose(
        next_row, np.logaddexp(new_table_term, existing_table_term), rtol=0, atol=1e-5
    )


@pytest.mark.parametrize("appeal", [0.3, 10.0, 300.0, 20_000.0, 1e6])
def test_sampled_table_counts_match_exact_cdf_for_many_customers(appeal):
    log_weights = compute_log_stirling_row(1100, 0.8) + np.arange(1100) * np.log(appeal)
    expected_cdf = np.exp(log_weights - np.logaddexp.reduce(log_weights)).cumsum()
    samples = seating.sample_table_counts(
        np.full(5000, 1100), np.full(5000, appeal), 0.8, HASHES[:5000]
    )
    np.testing.assert_allclose(
        np.bincount(samples - 1, minlength=1100).cumsum() / len(samples),
        expected_cdf,
        atol=0.02,
    )


@pytest.mark.parametrize("discount", [1e-4, 0.3, 0.8, 0.999])
def test_table_count_sampling_needs_few_stirling_evaluations(monkeypatch, discount):
    customer_counts, new_table_weights = (
        grid.ravel()
        for grid in np.meshgrid([1025, 10**5, 10**8], np.geomspace(1e-12, 1e12, 97))
    )
    call_sizes = []

    def log_stirling_spy(n, t, d):
        call_sizes.append(t.size)
        assert len(call_sizes) < 40
        return log_stirling(n, t, d)

    monkeypatch.setattr(seating, "log_stirling", log_stirling_spy)
    samples = seating.sample_table_counts(
        customer_counts, new_table_weights, discount, HASHES[: len(customer_counts)]
    )
    assert ((1 <= samples) & (samples <= customer_counts)).all()


def run_reference_gibbs(pairs, hierarchy, n_sweeps):
    """Resample one customer at a time, yielding the total context and parent table counts after each sweep."""
    rng = random.Random(1)
    table_sizes = defaultdict(list)
    n_customers = Counter()
    n_tables = Counter()

    def compute_seating_weights(context, word):
        """Return the weights of each existing table for `word` and of a new table. The parent's context is None."""
        discount, strength = hierarchy.parent if context is None else hierarchy.contexts
        base_prob = 1 / (hierarchy.n_words + 1)
        if context is not None:
            base_prob = sum(compute_seating_weights(None, word)) / (
                hierarchy.parent.strength + n_customers[None]
            )
        return [
            *(size - discount for size in table_sizes[context, word]),
            (strength + discount * n_tables[context]) * base_prob,
        ]

    def update_seating(context, word, delta):
        sizes = table_sizes[context, word]
        weights = compute_seating_weights(context, word) if delta > 0 else sizes
        (table_index,) = rng.choices(range(len(weights)), weights)
        sizes.append(0)
        sizes[table_index] += delta
        n_customers[context] += delta
        table_sizes[context, word] = [size for size in sizes if size]
        if len(table_sizes[context, word]) != len(sizes) - 1:
            n_tables[context] += delta
            if context is not None:
                update_seating(None, word, delta)

    for sweep in range(n_sweeps):
        for pair in pairs:
            for delta in (-1, 1) if sweep else (1,):
                update_seating(*pair, delta)
        yield n_customers[None], n_tables[None]


@pytest.mark.parametrize("shape", [0.2, 3.0, 1e6])
def test_gamma_samples_match_expected_mean_and_variance(shape):
    samples = seating.sample_gamma(np.full(len(HASHES), shape), HASHES)
    assert (samples.mean(), samples.var()) == pytest.approx((shape, shape), rel=0.08)
