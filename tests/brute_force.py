"""Brute-force reference implementations of the library's distributed statistics."""

import math
from collections import Counter
from decimal import Decimal, localcontext

import numpy as np


def log_likelihood(values, exponent):
    """Compute the textbook Box-Cox log-likelihood with 120-digit precision."""
    with localcontext(prec=120):
        counts = Counter(Decimal(float(value)) for value in values)
        shift = abs(min(counts)) + 1
        n = len(values)
        power = Decimal(exponent)
        logs = [((value + shift).ln(), count) for value, count in counts.items()]
        transformed = [
            (((power * log).exp() - 1) / power if power else log, count)
            for log, count in logs
        ]
        mean = sum(y * count for y, count in transformed) / n
        variance = sum((y - mean) ** 2 * count for y, count in transformed) / n
        return (power - 1) * sum(
            log * count for log, count in logs
        ) - n * variance.ln() / 2


def assert_is_optimal_lambda(values, exponent):
    """Assert that `exponent` is within 0.005 of the maximum-likelihood lambda in [-5, 5].

    The log-likelihood is concave, so if it is lower at both neighbours, they bracket the maximum.
    """
    assert -5 <= exponent <= 5
    best_likelihood = log_likelihood(values, exponent)
    for neighbour in (exponent - 0.005, exponent + 0.005):
        assert abs(neighbour) > 5 or log_likelihood(values, neighbour) < best_likelihood


def fit_adf_regression(y, lags, n_rows):
    """Fit the ADF regression on the last `n_rows` first differences.

    Return the t-statistic of the lagged level and the residual sum of squares.
    """
    y = np.asarray(y, float) - y[0]
    y = y / np.abs(y).max()
    diffs = np.diff(y)
    t = np.arange(len(y) - 1 - n_rows, len(y) - 1)
    x = np.column_stack(
        [y[t], np.ones(n_rows), *(diffs[t - k] for k in range(1, lags + 1))]
    )
    x_pinv = np.linalg.pinv(x)
    rss = np.sum((diffs[t] - x @ (x_pinv @ diffs[t])) ** 2)
    variance = rss / (n_rows - x.shape[1]) * x_pinv[0] @ x_pinv[0]
    return x_pinv[0] @ diffs[t] / math.sqrt(variance), rss


def reference_adf(y):
    """Return the lag order selected by AIC and the ADF test statistic."""
    n = len(y)
    max_lag = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    n_rows = n - 1 - max_lag
    lag = min(
        range(max_lag + 1),
        key=lambda k: n_rows * math.log(fit_adf_regression(y, k, n_rows)[1] / n_rows)
        + 2 * k,
    )
    return lag, fit_adf_regression(y, lag, n - 1 - lag)[0]


def reference_kde(values, points):
    bandwidth = np.std(values, ddof=1) * len(values) ** -0.2
    z = (np.asarray(points)[:, None] - values) / bandwidth
    return np.exp(-z * z / 2).sum(axis=1) / (
        len(values) * bandwidth * math.sqrt(2 * math.pi)
    )
