"""Linear algebra for the augmented Dickey-Fuller test (Said and Dickey, 1984).

Chunks of a series are reduced to triangular QR factors, which are equivalent to the original rows
in any least-squares fit (Demmel et al., 2012). The design matrix columns are a constant, the lagged
level, the lagged differences (most recent first), and finally the current difference as the
dependent variable.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# MacKinnon's (1994) p-value polynomials for a regression with a constant (lowest power first),
# the test statistic cutoff between them, and the range in which they are valid.
LOW_TAU_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
HIGH_TAU_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)
TAU_SWITCH = -1.61
TAU_RANGE = (-18.83, 2.74)

RANK_TOLERANCE = 1e-11


def max_lag(n: int) -> int:
    """Return the maximum lag for `n` values (Schwert, 1989), negative if `n` is too small."""
    return min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)


def build_design_matrix(values: np.ndarray, lags: int, centre: float) -> np.ndarray:
    """Build one row per value with `lags` lagged differences, subtracting `centre` from levels."""
    if len(values) < lags + 2:
        return np.empty((0, lags + 3))
    diffs = sliding_window_view(np.diff(values), lags + 1)[:, ::-1]
    levels = values[lags:-1] - centre
    return np.column_stack([np.ones(len(levels)), levels, diffs[:, 1:], diffs[:, 0]])


def triangular_factor(*blocks: np.ndarray) -> np.ndarray:
    """Return the square R factor of the QR decomposition of the stacked blocks."""
    n_cols = blocks[0].shape[1]
    return np.linalg.qr(np.vstack([*blocks, np.zeros((n_cols, n_cols))]), mode="r")


def choose_lag(factor: np.ndarray, n_rows: int) -> int:
    """Return the lag with the lowest AIC among those with linearly independent regressors."""
    rss = np.cumsum(factor[::-1, -1] ** 2)[::-1][2:]
    with np.errstate(divide="ignore"):
        aic = n_rows * np.log(rss / n_rows) + 2 * np.arange(len(rss))
    is_full_rank = np.logical_and.accumulate(_independent_columns(factor))[1:-1]
    return int(np.where(is_full_rank, aic, np.inf).argmin())


def adf_statistic(factor: np.ndarray, n_rows: int) -> float | None:
    """Return the t-statistic of the lagged level, or None if the fit is singular or perfect."""
    dof = n_rows - (len(factor) - 1)
    if dof < 1 or not _independent_columns(factor).all():
        return None
    inverse_row = np.linalg.inv(factor[:-1, :-1])[1]
    standard_error = abs(factor[-1, -1]) * np.linalg.norm(inverse_row) / math.sqrt(dof)
    return float(inverse_row @ factor[:-1, -1] / standard_error)


def p_value(tau: float) -> float:
    if not TAU_RANGE[0] <= tau <= TAU_RANGE[1]:
        return float(tau > 0)
    polynomial = LOW_TAU_POLYNOMIAL if tau <= TAU_SWITCH else HIGH_TAU_POLYNOMIAL
    z_score = sum(
        coefficient * tau**power for power, coefficient in enumerate(polynomial)
    )
    return math.erfc(-z_score / math.sqrt(2)) / 2


def _independent_columns(factor: np.ndarray) -> np.ndarray:
    return np.abs(np.diag(factor)) > RANK_TOLERANCE * np.linalg.norm(factor, axis=0)
