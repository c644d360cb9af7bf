"""Shared defaults and convergence checks for iterative estimators."""

import warnings

HASH_BITS = 16
MAX_ITERATIONS = 200
# Training has converged once the relative change in loss falls below this threshold.
TOLERANCE = 1e-4


class NotConverged(UserWarning):
    """Training reached the iteration limit. The model is usable but has not converged."""


def warn_if_not_converged(model) -> None:
    """Warn if a freshly fitted linear model stopped because it reached the iteration limit."""
    if model.summary.totalIterations >= model.getMaxIter():
        message = f"{type(model).__name__} did not converge in {model.getMaxIter()} iterations"
        warnings.warn(message, NotConverged, stacklevel=3)
