"""Matrix-free Jacobi-Davidson solver for a symmetric matrix's largest eigenpairs (Sleijpen and van der Vorst 1996).

Each matrix product requires a pass over the data, so the solver multiplies a whole block of vectors per pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Extra Ritz pairs to refine, so that a small eigenvalue gap does not slow convergence of the last requested pair.
_GUARD_PAIRS = 2


@dataclass(frozen=True)
class JacobiDavidson:
    """Block Jacobi-Davidson eigensolver. Its settings affect the number of matrix products, not the result.

    Attributes:
        inner_steps: Maximum number of MINRES steps per correction equation.
        max_blocks: Search space size, in blocks, at which the solver restarts with the top half of the Ritz vectors.
        max_iterations: Maximum number of outer iterations before the solver raises `ArithmeticError`.
    """

    inner_steps: int = 4
    max_blocks: int = 12
    max_iterations: int = 1000
    seed: int = 42

    def largest(
        self, matmul: MatrixProduct, dimension: int, n_pairs: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `n_pairs` eigenvalues (descending) and unit eigenvectors of a positive semi-definite matrix.

        A pair is locked and deflated from the search space once its residual is within a product's rounding error.
        """
        n_pairs = min(n_pairs, dimension)
        block_size = n_pairs + _GUARD_PAIRS
        rtol = 8 * math.sqrt(dimension) * np.finfo(float).eps
        locked_values, (locked_vectors, basis, image) = np.empty(0), np.empty(
            (3, dimension, 0)
        )
        directions = np.random.default_rng(self.seed).normal(
            size=(dimension, block_size)
        )
        for _ in range(self.max_iterations):
            full_basis = np.hstack([locked_vectors, basis])
            new_basis = np.linalg.qr(np.hstack([full_basis, directions])).Q[
                :, full_basis.shape[1] :
            ]
            ritz_values, basis, image = _rayleigh_ritz(
                np.hstack([basis, new_basis]), np.hstack([image, matmul(new_basis)])
            )
            residuals = _project_out(locked_vectors, image - basis * ritz_values)
            tolerance = rtol * locked_values.max(initial=abs(ritz_values[0]))
            # Once the search space and the locked vectors span the whole space, the Ritz pairs are exact eigenpairs.
            converged = (np.linalg.norm(residuals, axis=0) <= tolerance) | (
                len(locked_values) + len(ritz_values) == dimension
            )
            n = int(np.cumprod(converged).sum())
            locked_values = np.append(locked_values, ritz_values[:n])
            locked_vectors = np.hstack([locked_vectors, basis[:, :n]])
            ritz_values, basis, image, residuals = (
                ritz_values[n:],
                basis[:, n:],
                image[:, n:],
                residuals[:, n:],
            )

            top_indices = np.argsort(-locked_values, kind="stable")[:n_pairs]
            if (
                len(top_indices) == n_pairs
                and not (
                    ritz_values[:1] > locked_values[top_indices[-1]] + tolerance
                ).any()
            ):
                return locked_values[top_indices], locked_vectors[:, top_indices]
            directions = self._corrections(
                matmul,
                locked_vectors,
                ritz_values[:block_size],
                basis[:, :block_size],
                residuals[:, :block_size],
            )
            if len(ritz_values) >= self.max_blocks * block_size:
                basis, image = (
                    matrix[:, : len(ritz_values) // 2] for matrix in (basis, image)
                )
        raise ArithmeticError(
            f"only {len(locked_values)} of {n_pairs} pairs converged in {self.max_iterations} iterations"
        )

    def _corrections(
        self,
        matmul: MatrixProduct,
        locked_vectors: np.ndarray,
        ritz_values: np.ndarray,
        ritz_vectors: np.ndarray,
        residuals: np.ndarray,
    ) -> np.ndarray:
        """Approximately solve the correction equation P (A - shift) P t = -r for each Ritz pair.

        P projects out all locked and Ritz vectors. The shift is the Ritz value plus its residual norm, which biases
        early iterations towards the top of the spectrum.
        """
        deflation_basis = np.hstack([locked_vectors, ritz_vectors])
        shifts = ritz_values + np.linalg.norm(residuals, axis=0)

        def apply_projected_operator(block: np.ndarray) -> np.ndarray:
            block = _project_out(deflation_basis, block)
            return _project_out(deflation_basis, matmul(block) - shifts * block)

        return minres(
            apply_projected_operator,
            -_project_out(deflation_basis, residuals),
            self.inner_steps,
        )


def minres(
    matmul: MatrixProduct, rhs: np.ndarray, max_steps: int, tolerance: float = 1e-3
) -> np.ndarray:
    """Solve a symmetric, possibly indefinite system for each column of `rhs` with MINRES (Paige and Saunders 1975).

    Each step takes one matrix product. Lanczos iteration tridiagonalises the system, and Givens rotations update its
    least-squares solution incrementally.
    """
    rhs_norm = residual = np.linalg.norm(rhs, axis=0)
    v, (v_prev, direction, direction_prev, solution) = _safe_divide(
        rhs, rhs_norm
    ), np.zeros((4, *rhs.shape))
    (beta, sine, sine_prev), (cosine, cosine_prev) = np.zeros(
        (3, len(rhs_norm))
    ), np.ones((2, len(rhs_norm)))
    for _ in range(max_steps):
        if (np.abs(residual) <= tolerance * rhs_norm).all():
            break
        v_next = matmul(v) - beta * v_prev
        alpha = (v * v_next).sum(axis=0)
        v_next -= alpha * v
        beta_next = np.linalg.norm(v_next, axis=0)

        superdiag2 = sine_prev * beta
        superdiag1 = sine * alpha + cosine_prev * cosine * beta
        unrotated_diag = cosine * alpha - cosine_prev * sine * beta
        pivot = np.hypot(unrotated_diag, beta_next)
        cosine_prev = cosine
        sine_prev = sine
        cosine = _safe_divide(unrotated_diag, pivot)
        sine = _safe_divide(beta_next, pivot)
        direction_prev, direction = direction, _safe_divide(
            v - superdiag2 * direction_prev - superdiag1 * direction, pivot
        )
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        v_prev = v
        v = _safe_divide(v_next, beta_next)
        beta = beta_next
    return solution


def _rayleigh_ritz(
    basis: np.ndarray, image: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an orthonormal basis's Ritz values (descending), the Ritz vectors, and their images under the matrix."""
    projection = basis.T @ image
    eigenvalues, eigenvectors = np.linalg.eigh(-(projection + projection.T) / 2)
    return -eigenvalues, basis @ eigenvectors, image @ eigenvectors


def _project_out(orthonormal_basis: np.ndarray, block: np.ndarray) -> np.ndarray:
    return block - orthonormal_basis @ (orthonormal_basis.T @ block)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning 0 where the denominator is 0, as when a column's Krylov subspace is exhausted."""
    return numerator / np.where(denominator == 0, np.inf, denominator)
