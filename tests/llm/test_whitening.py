"""Test whitening and its eigensolver against a dense eigendecomposition."""

import numpy as np
import pytest
from panelcast.llm.jacobi_davidson import JacobiDavidson, minres
from panelcast.llm.whitening import WhiteningModel, identity_error

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"

SPECTRA = {
    "nearly flat": np.linspace(1.2, 0.8, 300),
    "decaying": 0.5 ** np.arange(300.0),
    "tied": np.repeat([3.0, 2.0, 1.0], [5, 15, 280]),
    "close at the cut": np.r_[
        np.arange(17, 10, -1), 10 + 1e-9, 10, np.linspace(9, 0, 291)
    ],
    "of low rank": np.r_[5.0, 1.0, np.zeros(298)],
    "zero": np.zeros(20),
    "smaller than a block": np.array([2.0, 1.0, 0.5]),
}


def make_matrix_with_spectrum(eigenvalues):
    rotation = np.linalg.qr(
        np.random.default_rng(len(eigenvalues)).normal(
            size=(len(eigenvalues), len(eigenvalues))
        )
    ).Q
    return rotation * eigenvalues @ rotation.T


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs_converge_to_double_precision(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    expected = SPECTRA[name][:8]
    eigenvalues, eigenvectors = JacobiDavidson().largest(matrix.dot, len(matrix), 8)
    np.testing.assert_allclose(eigenvalues, expected, rtol=0, atol=1e-13 * expected[0])
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvectors * eigenvalues, axis=0).max()
        <= 1e-13 * expected[0]
    )


def test_large_matrix_needs_few_matmuls_and_non_convergence_raises():
    diagonal = 1 / np.arange(1.0, 20_001)
    block_widths = []

    def matmul(block):
        block_widths.append(block.shape[1])
        return diagonal[:, None] * block

    np.testing.assert_allclose(
        JacobiDavidson().largest(matmul, len(diagonal), 8)[0], diagonal[:8], rtol=1e-13
    )
    assert len(block_widths) < 60 and max(block_widths) == 10
    with pytest.raises(ArithmeticError):
        JacobiDavidson(max_iterations=2).largest(matmul, len(diagonal), 8)


def test_minres_solves_indefinite_system_with_multiple_right_hand_sides():
    matrix = make_matrix_with_spectrum(np.linspace(-3, 2.5, 10))
    rhs = np.random.default_rng(1).normal(size=(10, 3)) * [1, 0, 1e-9]
    np.testing.assert_allclose(
        minres(matrix.dot, rhs, 20, 1e-12), np.linalg.solve(matrix, rhs), rtol=1e-8
    )
