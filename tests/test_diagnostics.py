"""Test distribution and stationarity diagnostics against NumPy reference implementations."""

import numpy as np
import pytest

from hourcast.kernels.unit_root import p_value
from hourcast.operators import distribution, stationarity
from hourcast.operators.ordering import CHUNK_ROWS
from hourcast.operators.quantiles import exact_quantiles
from hourcast.operators.series import value_frequencies
from hourcast.plans.diagnostics import (
    DIAGNOSTICS,
    run_diagnostics,
    get_diagnostic_table,
)
from tests.brute_force import reference_adf, reference_kde, fit_adf_regression
from tests.support import (
    FACTS_SCHEMA,
    generate_business_volumes,
    create_df,
    make_hourly_rows,
    rows,
    to_sorted_pandas,
)

RANDOM = np.random.default_rng(2)

NON_DEGENERATE_SERIES = {
    "noise": RANDOM.normal(0, 3, 400),
    "walk": 1e12 + RANDOM.integers(-9, 10, 500).cumsum(),
    "business": np.array(generate_business_volumes("2024-01-01", 30)),
    "sparse": (RANDOM.random(300) < 0.1) * RANDOM.integers(1, 4, 300) * 1.0,
    "tiny": np.array([3.0, 1, 4, 1, 5]),
}
DEGENERATE_SERIES = {
    "constant": np.full(60, 0.1),
    "three": np.array([1.0, 5, 2]),
    "line": np.arange(64.0),
}
SERIES = NON_DEGENERATE_SERIES | DEGENERATE_SERIES


@pytest.fixture(scope="module")
def facts(spark):
    data = [
        row
        for name, values in SERIES.items()
        for row in make_hourly_rows(name, "2024-01-01", values)
    ]
    return create_df(spark, FACTS_SCHEMA, data[::-1])


@pytest.mark.parametrize("chunk_rows", [CHUNK_ROWS, 90, 11])
def test_adf_matches_reference_for_any_chunk_size(facts, chunk_rows):
    result = stationarity.augmented_dickey_fuller(facts, chunk_rows)
    actual = {row[0]: row[1:] for row in rows(result)}
    for name, values in NON_DEGENERATE_SERIES.items():
        assert actual[name][:3] == pytest.approx(
            (len(values), *reference_adf(values)), rel=1e-8
        )
    assert (actual["noise"][-1], actual["walk"][-1]) == (True, False)
    for name, values in DEGENERATE_SERIES.items():
        assert actual[name] == (len(values), None, None, None, None)


def test_p_values_at_the_critical_values():
    assert [round(p_value(tau), 2) for tau in (-3.43, -2.86, -2.57)] == [
        0.01,
        0.05,
        0.10,
    ]
    assert (p_value(-19), p_value(3)) == (0, 1)
    assert p_value(-1.6101) == pytest.approx(p_value(-1.6099), abs=1e-3)


@pytest.mark.parametrize("chunk_rows", [CHUNK_ROWS, 90])
def test_dickey_fuller_after_differencing_matches_reference(facts, chunk_rows):
    result = stationarity.dickey_fuller_after_differencing(facts, chunk_rows=chunk_rows)
    actual = {row[:2]: row[2:] for row in rows(result)}
    for name in ("noise", "walk", "business", "sparse"):
        for lag in (0, 1, 24, 168):
            y = (
                NON_DEGENERATE_SERIES[name][lag:] - NON_DEGENERATE_SERIES[name][:-lag]
                if lag
                else NON_DEGENERATE_SERIES[name]
            )
            expected = (len(y) - 1, fit_adf_regression(y, 0, len(y) - 1)[0])
            assert actual[name, lag][:2] == pytest.approx(expected)
    assert (actual["walk", 0][2], actual["walk", 1][2]) == (False, True)
    assert actual["line", 0] == (63, None, None)
    assert actual["three", 24] == (0, None, None)


def test_quantiles_are_exact(facts):
    probabilities = {"a": 0.0, "b": 0.25, "c": 0.5, "d": 0.99, "e": 1.0}
    result = rows(exact_quantiles(value_frequencies(facts), probabilities))
    assert len(result) == len(SERIES)
    for name, _, *quantiles in result:
        expected = np.quantile(SERIES[name], list(probabilities.values()))
        np.testing.assert_allclose(quantiles, expected, rtol=1e-14)


def test_histogram_matches_numpy(facts):
    bins = to_sorted_pandas(distribution.histogram(facts), "series_id", "bin").groupby(
        "series_id"
    )
    for name in ("noise", "business", "sparse", "line", "three"):
        actual, values = bins.get_group(name), SERIES[name]
        expected_n_bins = max(
            len(np.histogram_bin_edges(values, rule)) - 1 for rule in ("sturges", "fd")
        )
        counts, edges = np.histogram(values, expected_n_bins)
        assert set(actual.n_bins) == {expected_n_bins}
        assert dict(zip(actual.bin, actual.n_rows)) == {
            i: n for i, n in enumerate(counts) if n
        }
        np.testing.assert_allclose(actual.bin_start, edges[actual.bin], atol=1e-12)
    assert bins.get_group("constant").values.tolist() == [
        ["constant", 0, 1, 0.1, 0.1, 60]
    ]


def test_density_matches_reference_kde(facts):
    curves = to_sorted_pandas(
        distribution.density(facts), "series_id", "point_no"
    ).groupby("series_id")
    assert set(curves.groups) == set(SERIES) - {"constant"}
    for name, curve in curves:
        grid = np.linspace(SERIES[name].min(), SERIES[name].max(), 200)
        np.testing.assert_allclose(curve.x, grid, rtol=1e-15, atol=1e-14)
        expected = reference_kde(SERIES[name], curve.x)
        np.testing.assert_allclose(
            curve.density, expected, rtol=1e-9, atol=1e-14 * expected.max()
        )


def test_density_after_boxcox_matches_reference_kde(facts):
    curves = to_sorted_pandas(
        distribution.transformed_density(facts), "series_id", "point_no"
    )
    assert set(curves.series_id) == set(SERIES) - {"constant"}
    for name, curve in curves.groupby("series_id"):
        values, (shift, exponent) = (
            SERIES[name],
            curve[["const", "best_lambda"]].iloc[0],
        )
        log_ratios = np.log1p((values - values.min()) / (values.min() + shift))
        transformed = (
            np.expm1(exponent * log_ratios) / exponent if exponent else log_ratios
        )
        expected = reference_kde(
            transformed / transformed.max(), np.linspace(0, 1, 200)
        )
        np.testing.assert_allclose(curve.density, expected, atol=1e-9 * expected.max())


def test_run_diagnostics_writes_all_tables_and_returns_summary(spark, facts, tmp_path):
    summary = to_sorted_pandas(
        run_diagnostics(facts, str(tmp_path)), "series_id"
    ).set_index("series_id")
    assert summary.n.to_dict() == {name: len(values) for name, values in SERIES.items()}
    tables = {
        name: get_diagnostic_table(spark, str(tmp_path), name).read()
        for name in DIAGNOSTICS
    }
    assert all(table.count() > 0 for table in tables.values())

    business_summary = summary.loc["business"]
    weekly_means = np.convolve(SERIES["business"], [1 / 168] * 168, "valid")
    components = to_sorted_pandas(
        tables["components"].where("series_id = 'business'"), "ts"
    )
    assert business_summary.last_week_mean == pytest.approx(weekly_means[-1])
    assert business_summary.peak_week_mean == pytest.approx(weekly_means.max())
    assert business_summary.seasonal_range == pytest.approx(np.ptp(components.seasonal))
    assert business_summary.residual_std == pytest.approx(components.residual.std())
    assert (
        summary.loc["three", ["peak_week_mean", "seasonal_range", "stationary"]]
        .isna()
        .all()
    )
