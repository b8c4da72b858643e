"""Block Jacobi-Davidson solver for the largest eigenpairs of a matrix-free symmetric operator.

Based on Sleijpen and van der Vorst (1996). Each operator application costs one table scan regardless of the number
of vectors, so all correction equations in a block are solved together. Only a few blocks of vectors are held in
memory; the matrix is never materialised.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Operator = Callable[[np.ndarray], np.ndarray]
"""A linear operator applied to a block of column vectors."""

EPSILON = np.finfo(float).eps
# The residual tolerance is ROUNDOFF_FACTOR * EPSILON * sqrt(dimension) * the largest eigenvalue.
ROUNDOFF_FACTOR = 8
MAX_ITERATIONS = 300
# Extra Ritz vectors to refine, so that the last requested pair has a spectral gap for convergence.
GUARD_VECTORS = 6
# Search subspace size in blocks: the best Ritz vectors so far, plus one block of corrections.
SUBSPACE_BLOCKS = 3
INNER_STEPS = 3
INNER_REDUCTION = 0.01


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and each pair's residual norm."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def _column_norms(block: np.ndarray) -> np.ndarray:
    return np.linalg.norm(block, axis=0)


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide, returning 0 for non-positive denominators so a column's solution is unchanged after a breakdown."""
    return numerator / np.where(denominator > 0, denominator, np.inf)


def _project_out(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return block - basis @ (basis.T @ block)


def minres(
    matmul: Operator, rhs: np.ndarray, max_steps: int, rtol: float
) -> np.ndarray:
    """Solve one symmetric, possibly indefinite system per column by MINRES (Paige and Saunders, 1975).

    ``matmul`` may apply a different operator to each column. Stops once all relative residuals are at most ``rtol``.
    """
    residual = initial_residual = _column_norms(rhs)
    solution = prev_v = direction = prev_direction = np.zeros_like(rhs)
    v, beta = _safe_divide(rhs, residual), 0.0
    cos, prev_cos, sin, prev_sin = 1.0, 1.0, 0.0, 0.0
    for _ in range(max_steps):
        product = matmul(v)
        alpha = (v * product).sum(0)
        next_v = product - alpha * v - beta * prev_v
        next_beta = _column_norms(next_v)

        # Apply the previous two Givens rotations to the new Lanczos matrix column, then compute the next rotation.
        pivot = cos * alpha - prev_cos * sin * beta
        superdiag1 = sin * alpha + prev_cos * cos * beta
        superdiag2 = prev_sin * beta
        norm = np.hypot(pivot, next_beta)
        prev_cos = cos
        prev_sin = sin
        cos = _safe_divide(pivot, norm)
        sin = _safe_divide(next_beta, norm)

        prev_direction, direction = direction, _safe_divide(
            v - superdiag2 * prev_direction - superdiag1 * direction, norm
        )
        solution = solution + cos * residual * direction
        residual = -sin * residual
        if (np.abs(residual) <= rtol * initial_residual).all():
            break
        prev_v = v
        v = _safe_divide(next_v, next_beta)
        beta = next_beta
    return solution


def _solve_corrections(
    matmul: Operator, values: np.ndarray, residuals: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Approximately solve ``P (A - value) P t = -residual`` for each Ritz pair, where ``P`` projects out ``basis``."""

    def apply_projected_operator(block: np.ndarray) -> np.ndarray:
        block = _project_out(block, basis)
        return _project_out(matmul(block) - block * values, basis)

    return minres(
        apply_projected_operator,
        -_project_out(residuals, basis),
        INNER_STEPS,
        INNER_REDUCTION,
    )


def _orthonormalise_against(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``block`` against ``basis``, dropping dependent directions. A second pass removes round-off."""
    block = _safe_divide(block, _column_norms(block))
    for _ in range(2):
        left_vectors, singular_values, _ = np.linalg.svd(
            _project_out(block, basis), full_matrices=False
        )
        block = left_vectors[:, singular_values > np.sqrt(EPSILON)]
    return block


def largest_eigenpairs(
    matmul: Operator, dimension: int, n_pairs: int, seed: int = 0
) -> Eigenpairs:
    """Return the ``n_pairs`` largest eigenpairs of a positive semi-definite operator, or all if there are fewer.

    A pair is locked and deflated from later iterations once its residual and those of all larger pairs are within
    the round-off error of a matrix product. Repeated eigenvalues get an arbitrary orthonormal basis of their
    eigenspace.
    """
    rng = np.random.default_rng(seed)
    n_pairs = min(n_pairs, dimension)
    block_size = min(n_pairs + GUARD_VECTORS, dimension)
    locked = basis = products = np.empty((dimension, 0))
    locked_values = []
    locked_residuals = []
    candidates = rng.normal(size=(dimension, block_size))
    for _ in range(MAX_ITERATIONS):
        subspace = np.hstack([locked, basis])
        if not (new := _orthonormalise_against(candidates, subspace)).size:
            new = _orthonormalise_against(rng.normal(size=candidates.shape), subspace)
        basis = np.hstack([basis, new])
        products = np.hstack([products, matmul(new) if new.size else new])

        # Rayleigh-Ritz: rotate the basis into Ritz vectors, ordered by descending Ritz value.
        values, rotation = np.linalg.eigh(
            -(basis.T @ products + products.T @ basis) / 2
        )
        values = -values
        basis = basis @ rotation
        products = products @ rotation
        residuals = _project_out(products - basis * values, np.hstack([locked, basis]))
        norms = _column_norms(residuals)
        tolerance = (
            ROUNDOFF_FACTOR
            * EPSILON
            * np.sqrt(dimension)
            * max(*locked_values, *values, 0)
        )

        n_converged = min(
            int(np.cumprod(norms <= tolerance).sum()), n_pairs - len(locked_values)
        )
        locked = np.hstack([locked, basis[:, :n_converged]])
        locked_values += list(values[:n_converged])
        locked_residuals += list(_column_norms(products - basis * values)[:n_converged])
        if len(locked_values) == n_pairs:
            order = np.argsort(np.negative(locked_values), kind="stable")
            return Eigenpairs(
                np.take(locked_values, order),
                locked[:, order],
                np.take(locked_residuals, order),
            )

        retained = slice(n_converged, n_converged + (SUBSPACE_BLOCKS - 1) * block_size)
        active = slice(n_converged, n_converged + block_size - len(locked_values))
        candidates = _solve_corrections(
            matmul,
            values[active],
            residuals[:, active],
            np.hstack([locked, basis[:, active]]),
        )
        basis = basis[:, retained]
        products = products[:, retained]
    raise ArithmeticError(
        f"Only {len(locked_values)} eigenpairs converged in {MAX_ITERATIONS} iterations"
    )
