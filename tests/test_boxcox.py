import numpy as np
import pytest
from pyspark.sql import functions as F

from hourcast.functions.boxcox import boxcox, inverse_boxcox
from hourcast.operators.boxcox import fit_boxcox
from hourcast.queries.cleaning import inverse_transform_outputs
from tests.brute_force import assert_is_optimal_lambda
from tests.support import (
    FACTS_SCHEMA,
    create_df,
    make_hourly_rows,
    rows,
    to_sorted_pandas,
)

RANDOM = np.random.default_rng(11)

SERIES = {
    "counts": RANDOM.poisson(6, 500),
    "lognormal": np.rint(RANDOM.lognormal(20, 2, 300)),
    "mostly_zero": RANDOM.random(400) < 0.05,
    "negative": RANDOM.gamma(2, 10, 200).round(1) - 20,
    "left_skewed": 1000 - RANDOM.poisson(3, 200) ** 3 % 900,
    "two_values": [3, 8] * 10,
    "huge_and_narrow": 1e12 + RANDOM.poisson(2, 300),
    "huge_and_symmetric": 1e12 + np.array([0, 10, 20] * 5),
    "huge_with_outages": np.r_[
        np.rint(1e12 * RANDOM.lognormal(0, 0.004, 600)), np.zeros(7)
    ],
}


@pytest.fixture(scope="module")
def fitted(spark):
    series = {**SERIES, "constant": [5] * 9, "single": [-3]}
    facts = [
        row
        for name, values in series.items()
        for row in make_hourly_rows(name, "2024-01-01", values)
    ]
    return to_sorted_pandas(
        fit_boxcox(create_df(spark, FACTS_SCHEMA, facts)), "series_id"
    ).set_index("series_id")


@pytest.mark.parametrize("name", SERIES)
def test_lambda_maximizes_exact_likelihood(fitted, name):
    assert fitted.n[name] == len(SERIES[name])
    assert not fitted.is_constant[name]
    assert_is_optimal_lambda(SERIES[name], fitted.best_lambda[name])


def test_fits_shift_and_defaults_lambda_for_constant_series(fitted):
    assert fitted.const[["mostly_zero", "constant", "single"]].tolist() == [1, 6, 4]
    assert fitted.best_lambda[fitted.is_constant].to_dict() == {
        "constant": 1,
        "single": 1,
    }


def test_transform_always_shifts_and_is_null_outside_its_domain(spark):
    df = create_df(spark, "x DOUBLE", [(-2.0,), (-1.0,), (0.0,), (3.0,), (8.0,)])
    transformed = rows(df.select("x", boxcox(F.col("x"), 1.0, 0.5)))
    assert [y for _, y in transformed] == [None, None, 0, 2, 4]


@pytest.mark.parametrize("exponent", [-5.0, -0.5, 0.0, 0.25, 5.0])
def test_transform_round_trips_large_values(spark, exponent):
    df = create_df(spark, "x DOUBLE", [(1e12,), (1e12 + 1,), (3e12,)])
    parameters = (1e12 + 1, exponent, 2e12 + 1)
    round_trip = inverse_boxcox(boxcox(F.col("x"), *parameters), *parameters)
    for original, restored in rows(df.select("x", round_trip)):
        assert restored == pytest.approx(original, abs=0.05)


def test_inverse_outside_its_domain(spark):
    y = F.col("y")
    outputs = create_df(spark, "y DOUBLE", [(None,), (2.0,), (3.0,)])
    inverses = outputs.select(
        y, inverse_boxcox(-y, 7.0, 0.5), inverse_boxcox(y, 7.0, -0.5)
    )
    assert rows(inverses) == [(None, None, None), (2, -7, None), (3, -7, None)]


def test_inverse_transform_returns_integer_volumes_or_null(spark):
    outputs = create_df(
        spark, "i INT, y DOUBLE", list(enumerate([-3.0, 1.4, 2.0, None]))
    )
    assert rows(inverse_transform_outputs(outputs, const=1.0)) == [
        (0, 0, 0, 0, 0),
        (1, 10, 3, 1, 2),
        (2, None, 6, 3, 3),
        (3, None, None, None, None),
    ]
