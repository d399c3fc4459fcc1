"""One-dimensional search for Box-Cox exponents, vectorised over a batch of series."""

import numpy as np

EXPONENT_LIMIT = 5.0
BISECTION_STEPS = 15


def fit_exponents(
    logs: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Fit maximum-likelihood exponents to weighted log values, rounded to 3 decimals.

    The series are concatenated, with lengths given by `sizes`. After dividing the values by their
    geometric mean, maximising the likelihood is equivalent to minimising the variance of the
    transformed values. The log-likelihood is concave (Kouider and Chen, 1995), so bisection on the
    sign of the variance's derivative finds the maximum, even where the curve is nearly flat.
    """
    starts = np.cumsum(sizes) - sizes
    norm_weights = weights / np.add.reduceat(weights, starts).repeat(sizes)

    def demean(values: np.ndarray) -> np.ndarray:
        return values - np.add.reduceat(norm_weights * values, starts).repeat(sizes)

    logs = demean(logs)
    exponents = np.zeros(len(sizes))
    step = EXPONENT_LIMIT
    for _ in range(BISECTION_STEPS):
        with np.errstate(all="ignore"):
            values, derivatives = _boxcox_with_derivative(logs, exponents.repeat(sizes))
            slopes = np.add.reduceat(
                norm_weights * demean(values) * derivatives, starts
            )
        # Overflow only occurs far from zero, where variance grows with the exponent's magnitude.
        is_increasing = np.where(np.isfinite(slopes), slopes, exponents) > 0
        step /= 2
        exponents += np.where(is_increasing, -step, step)
    return exponents.round(3) + 0.0


def _boxcox_with_derivative(
    logs: np.ndarray, exponents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Box-Cox values and their derivatives with respect to the exponent.

    Both are numerically stable near zero.
    """
    t = exponents * logs
    expm1_t = np.expm1(t)
    taylor_approx = 1 / 2 + t * (1 / 3 + t * (1 / 8 + t / 30))
    curvature = np.where(
        np.abs(t) < 1e-3, taylor_approx, (t * (expm1_t + 1) - expm1_t) / (t * t)
    )
    return logs * np.where(t == 0, 1.0, expm1_t / t), logs * logs * curvature
