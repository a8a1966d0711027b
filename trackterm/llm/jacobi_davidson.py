"""Block Jacobi-Davidson for the largest eigenpairs of a matrix-free symmetric operator (Sleijpen and van der Vorst, 1996).

Each matrix product costs one scan of a distributed table, regardless of how many vectors it covers. The solver
therefore corrects a whole block of Ritz vectors at once and batches their inner solves. Only a few blocks of vectors
are held in memory at any time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Relative to the largest eigenvalue. The rounding error of a single matrix product is a few times smaller.
TOLERANCE = 64 * np.finfo(np.float64).eps
BASIS_BLOCKS = 3
_INNER_REDUCTION = 0.01
_INNER_STEPS = 6
# The solver raises after this many consecutive corrections that fail to improve on the best residual.
_PATIENCE = 50


class Eigenpairs(NamedTuple):
    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide, returning zero for zero divisors so that a system with an exhausted Krylov space stops updating."""
    return values / np.where(divisors > 0, divisors, np.inf)


def minres(
    matmul: MatrixProduct, targets: np.ndarray, max_iter: int, tolerances: np.ndarray
) -> np.ndarray:
    """Solve one symmetric system per column, stopping at ``max_iter`` or once all residuals are within tolerance."""
    residual = np.linalg.norm(targets, axis=0)
    lanczos = _safe_divide(targets, residual)
    solution = prev_lanczos = direction = prev_direction = np.zeros_like(targets)
    beta = sine = prev_sine = np.zeros_like(residual)
    cosine = prev_cosine = np.ones_like(residual)
    for _ in range(max_iter):
        product = matmul(lanczos)
        alpha = (lanczos * product).sum(axis=0)
        product = product - alpha * lanczos - beta * prev_lanczos
        next_beta = np.linalg.norm(product, axis=0)

        # Apply the last two Givens rotations to the new tridiagonal column, then zero its subdiagonal with a third.
        epsilon = prev_sine * beta
        delta = sine * alpha + prev_cosine * cosine * beta
        gamma_bar = cosine * alpha - prev_cosine * sine * beta
        gamma = np.hypot(gamma_bar, next_beta)
        prev_cosine = cosine
        prev_sine = sine
        cosine = _safe_divide(gamma_bar, gamma)
        sine = _safe_divide(next_beta, gamma)
        prev_direction, direction = direction, _safe_divide(
            lanczos - epsilon * prev_direction - delta * direction, gamma
        )
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        if (np.abs(residual) <= tolerances).all():
            break
        prev_lanczos = lanczos
        lanczos = _safe_divide(product, next_beta)
        beta = next_beta
    return solution


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _orthonormalize_candidates(
    basis: np.ndarray, candidates: np.ndarray, count: int
) -> np.ndarray:
    """Return up to ``count`` orthonormal vectors extending ``basis``, from the first linearly independent candidates."""
    extended = basis
    for candidate in _safe_divide(candidates, np.linalg.norm(candidates, axis=0)).T:
        orthogonal = _project_out(extended, _project_out(extended, candidate))
        if (
            np.linalg.norm(orthogonal) > 1e-8
            and extended.shape[1] < basis.shape[1] + count
        ):
            extended = np.column_stack(
                [extended, orthogonal / np.linalg.norm(orthogonal)]
            )
    return extended[:, basis.shape[1] :]


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and their products with the operator."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _solve_correction_equations(
    matmul: MatrixProduct,
    deflation_basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    max_iter: int,
    tolerance: float,
) -> np.ndarray:
    """Approximately solve ``P (A - shift) P t = -residual``, where ``P`` projects out ``deflation_basis``."""

    def projected_matmul(vectors: np.ndarray) -> np.ndarray:
        deflated = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, matmul(deflated) - shifts * deflated)

    tolerances = np.maximum(
        _INNER_REDUCTION * np.linalg.norm(residuals, axis=0), tolerance / 8
    )
    return minres(
        projected_matmul,
        -_project_out(deflation_basis, residuals),
        max_iter,
        tolerances,
    )


def largest_eigenpairs(
    matmul: MatrixProduct, dimensions: int, count: int, seed: int = 0
) -> Eigenpairs:
    """Return the ``count`` largest eigenvalues, their unit eigenvectors as columns, and their residual norms.

    The operator must be positive semidefinite. Leading Ritz pairs are locked once their residuals are within
    ``TOLERANCE``, and the search continues in their orthogonal complement. The block size is twice ``count``, so that
    clustered or repeated eigenvalues are neither missed nor slow to converge.
    """
    count, block_size = min(count, dimensions), min(2 * count, dimensions)
    rng = np.random.default_rng(seed)
    locked = basis = products = np.empty((dimensions, 0))
    candidates = basis
    scale = 0.0
    inner_steps = 1
    best_norm = np.inf
    num_stalls = 0
    while True:
        # Random vectors initialize the search and replace linearly dependent corrections.
        candidates = np.hstack(
            [candidates, rng.standard_normal((dimensions, block_size))]
        )
        new_vectors = _orthonormalize_candidates(
            np.hstack([locked, basis]), candidates, block_size - locked.shape[1]
        )
        if new_vectors.size:
            basis = np.hstack([basis, new_vectors])
            products = np.hstack([products, matmul(new_vectors)])
        values, basis, products = _rayleigh_ritz(basis, products)
        residuals = _project_out(locked, products - basis * values)
        norms = np.linalg.norm(residuals, axis=0)
        scale = max(scale, values[0])

        num_converged = min(
            int(np.cumprod(norms <= TOLERANCE * scale).sum()), count - locked.shape[1]
        )
        locked = np.hstack([locked, basis[:, :num_converged]])
        if locked.shape[1] == count:
            values, vectors, products = _rayleigh_ritz(locked, matmul(locked))
            return Eigenpairs(
                values, vectors, np.linalg.norm(products - vectors * values, axis=0)
            )
        best_norm, num_stalls = (
            (norms[num_converged], 0)
            if num_converged or norms[num_converged] < best_norm
            else (best_norm, num_stalls + 1)
        )
        if num_stalls > _PATIENCE:
            raise ArithmeticError(
                f"a residual stays at {best_norm / scale:.1e} of the largest eigenvalue"
            )

        # Early shifts are poor, so an accurate solve would converge to an eigenvalue near them instead of the largest.
        inner_steps = min(2 * inner_steps, _INNER_STEPS)
        active, retained = (
            slice(
                num_converged, num_converged + num_blocks * block_size - locked.shape[1]
            )
            for num_blocks in (1, BASIS_BLOCKS - 1)
        )
        deflation_basis = np.hstack([locked, basis[:, active]])
        candidates = _solve_correction_equations(
            matmul,
            deflation_basis,
            values[active],
            residuals[:, active],
            inner_steps,
            TOLERANCE * scale,
        )
        basis = basis[:, retained]
        products = products[:, retained]
