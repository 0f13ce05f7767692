"""Newton's method for likelihoods that take one Spark aggregation per evaluation.

MLlib's estimators return coefficients even when a likelihood has no unique finite maximum. This
solver also reports which combinations of coefficients are not identifiable.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_STEPS = 200
MAX_OUTLIER_STEPS = 1000
MAX_HALVINGS = 60
# Convergence is quadratic, so after a step this small the error is about its square.
STEP_TOLERANCE = 1e-5
# Curvature per observation below which the likelihood is treated as flat.
FLAT_CURVATURE = 1e-10


class LikelihoodEvaluation(NamedTuple):
    """A concave log-likelihood at one point, with its gradient and negated Hessian."""

    log_likelihood: float
    gradient: np.ndarray
    information: np.ndarray


class FitResult(NamedTuple):
    coefficients: np.ndarray
    # Orthonormal columns spanning the null space of the final information matrix, in coordinates
    # scaled by ``unit``.
    flat_axes: np.ndarray
    unit: np.ndarray

    def determines(self, contrast: np.ndarray) -> bool:
        """Return whether ``contrast @ coefficients`` is identifiable and finite."""
        scaled = contrast * self.unit
        return bool(
            np.linalg.norm(scaled @ self.flat_axes) <= 1e-6 * np.linalg.norm(scaled)
        )


def maximise(
    likelihood_fn: Callable[[np.ndarray], LikelihoodEvaluation],
    initial_coefs: np.ndarray,
    n_obs: np.ndarray,
) -> FitResult:
    """Maximise the log-likelihood; ``n_obs`` holds the observation count for each coefficient.

    A direction is flat either because coefficients are confounded or because the maximum lies
    at infinity, in which case the curvature tends to zero. Newton steps exclude both kinds.
    """
    scale = 1 / np.sqrt(n_obs)
    coefs = initial_coefs
    evaluation = likelihood_fn(initial_coefs)
    for _ in range(MAX_STEPS):
        eigvals, eigvecs = np.linalg.eigh(
            evaluation.information * np.outer(scale, scale)
        )
        has_curvature = eigvals > FLAT_CURVATURE
        eigenbasis_step = (
            (evaluation.gradient * scale)
            @ eigvecs[:, has_curvature]
            / eigvals[has_curvature]
        )
        step = scale * (eigvecs[:, has_curvature] @ eigenbasis_step)
        if np.abs(step).max() < STEP_TOLERANCE:
            return FitResult(coefs + step, eigvecs[:, ~has_curvature], scale)
        coefs, evaluation = _backtracking_line_search(
            likelihood_fn, coefs, step, evaluation.log_likelihood
        )
    raise ArithmeticError(f"The fit did not converge in {MAX_STEPS} steps")


def find_maximum(
    likelihood_fn: Callable[[np.ndarray], LikelihoodEvaluation],
    initial_coefs: np.ndarray,
) -> np.ndarray:
    """Find a maximum that is known to exist, however small its curvature.

    An extreme outlier limits the step size until its fitted probability is close to 1, which
    takes about five iterations per order of magnitude.
    """
    coefs = initial_coefs
    evaluation = likelihood_fn(initial_coefs)
    for _ in range(MAX_OUTLIER_STEPS):
        scale = 1 / np.sqrt(np.diag(evaluation.information))
        scaled_information = evaluation.information * scale[:, None] * scale
        step = (
            scale
            * np.linalg.lstsq(
                scaled_information, evaluation.gradient * scale, rcond=None
            )[0]
        )
        if np.all(np.abs(step) < STEP_TOLERANCE * (1 + np.abs(coefs))):
            return coefs + step
        coefs, evaluation = _backtracking_line_search(
            likelihood_fn, coefs, step, evaluation.log_likelihood
        )
    raise ArithmeticError(f"The fit did not converge in {MAX_OUTLIER_STEPS} steps")


def _backtracking_line_search(
    likelihood_fn, coefs: np.ndarray, step: np.ndarray, current_loglik: float
):
    """Take the step, halving it until any drop in log-likelihood is within rounding error."""
    for halvings in range(MAX_HALVINGS):
        trial = coefs + step / 2**halvings
        evaluation = likelihood_fn(trial)
        if (
            current_loglik - 1e-11 * (1 + abs(current_loglik))
            <= evaluation.log_likelihood
            < np.inf
        ):
            return trial, evaluation
    raise ArithmeticError("The fit found no way uphill")
