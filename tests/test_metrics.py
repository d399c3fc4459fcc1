from datetime import date

import numpy as np
import pytest

from hourcast.functions.clock import Period
from hourcast.operators import metrics
from hourcast.plans.scoring import update_live_scores
from tests.support import DAY, HOUR, parse_ts, create_df, rows

GROUP_KEYS = ["series_id"]
FORECAST_SCHEMA = "series_id STRING, origin TIMESTAMP_NTZ, actuals ARRAY<DOUBLE>, predictions ARRAY<DOUBLE>"


def make_forecasts_df(spark, actuals, predictions):
    days = enumerate(zip(actuals, predictions))
    return create_df(
        spark,
        FORECAST_SCHEMA,
        [("a", parse_ts("2024-01-01") + i * DAY, *day) for i, day in days],
    )


def test_scores_match_known_values(spark):
    forecasts_df = make_forecasts_df(
        spark, [[1, 2, 3], [4, 6, 8]], [[1, 3, 5], [4, 5, 2]]
    )
    overall = rows(
        metrics.overall_scores(forecasts_df, GROUP_KEYS),
        "n",
        "mae",
        "mape",
        "rmse",
        "r2",
        "mse",
    )
    assert overall == [(2, 1.67, 0.27, 1.82, -2.56, 7)]
    by_horizon = metrics.horizon_scores(forecasts_df, GROUP_KEYS)
    assert rows(by_horizon, "horizon", "rmse", "r2") == [
        (0, 0, 1),
        (1, 1, 0.75),
        (2, 4.47, -2.2),
    ]


def test_r2_with_constant_actuals(spark):
    forecasts_df = make_forecasts_df(
        spark, [[0.1, 0.1]] * 3, [[0.1, 0.1], [0.1, 0.1], [0.1, 5]]
    )
    assert rows(metrics.overall_scores(forecasts_df, GROUP_KEYS), "r2") == [(0.67,)]
    assert rows(metrics.horizon_scores(forecasts_df, GROUP_KEYS), "horizon", "r2") == [
        (0, 1),
        (1, 0),
    ]


def test_r2_is_null_for_single_origin_and_mape_handles_actual_of_minus_one(spark):
    scores = metrics.horizon_scores(make_forecasts_df(spark, [[-1]], [[0]]), GROUP_KEYS)
    assert rows(scores, "mape", "r2") == [(2.0**52, None)]


def test_origins_with_null_predictions_are_counted_as_unscored(spark):
    columns = ("n", "n_unscored", "mae", "rmse", "mape", "r2")
    single_origin_df = make_forecasts_df(spark, [[10, 20, 1000]], [[10, 20, None]])
    assert rows(metrics.overall_scores(single_origin_df, GROUP_KEYS), *columns) == [
        (1, 1, None, None, None, None)
    ]
    forecasts_df = make_forecasts_df(spark, [[1, 3], [1, 3]], [[1, None], [1, 6]])
    assert rows(metrics.overall_scores(forecasts_df, GROUP_KEYS), *columns) == [
        (2, 1, 1.5, 1.5, 0.38, -3.5)
    ]
    assert rows(
        metrics.horizon_scores(forecasts_df, GROUP_KEYS), "n_unscored", "mae"
    ) == [(1, 0), (1, 3)]


@pytest.mark.parametrize("level", [1e12, 2.0**40, 2.0**40 + 2**19, -1e15])
def test_r2_is_numerically_stable_for_large_low_variance_actuals(spark, level):
    offsets = np.random.default_rng(0).integers(-2, 3, 300)
    forecasts_df = make_forecasts_df(
        spark, [[level + offset] for offset in offsets], [[level + 900]] * len(offsets)
    )
    expected = round(1 - np.mean((offsets - 900) ** 2) / offsets.var(), 2)
    assert rows(metrics.horizon_scores(forecasts_df, GROUP_KEYS), "r2") == [(expected,)]


def test_empty_split_has_null_scores(spark):
    schema = "series_id STRING, split STRING, n BIGINT, mae DOUBLE"
    scores = create_df(spark, schema, [("a", "test", 3, 1.5)])
    assert rows(metrics.pivot_splits(scores, metrics=["mae"])) == [
        ("a", 0, 3, None, 1.5)
    ]


@pytest.mark.parametrize("block_hours", [8192, 50])
def test_naive_baselines_lag_by_timestamp_not_row_offset(spark, block_hours):
    rng = np.random.default_rng(5)
    facts = {h: float(rng.integers(20)) for h in range(500) if rng.random() > 0.1}
    hourly_rows = [
        ("noisy", parse_ts("2024-01-01") + h * HOUR, fact, 10.0)
        for h, fact in facts.items()
    ]
    hourly_rows += [
        ("flat", parse_ts("2024-01-01") + h * HOUR, 1.0, 1.0) for h in range(170)
    ]
    errors = np.abs(
        [
            (fact - 10, fact - facts[h - 24], fact - facts[h - 168])
            for h, fact in facts.items()
            if h - 24 in facts and h - 168 in facts
        ]
    )
    series_df = create_df(spark, "hourly_series", hourly_rows)
    flat, noisy = rows(metrics.skill_against_naive(series_df, block_hours))
    assert flat == ("flat", 2, 0, 0, 0, "yesterday")
    assert noisy == pytest.approx(("noisy", len(errors), *errors.mean(axis=0), "model"))


def test_live_scores_always_cover_month_to_date(spark, store):
    facts_by_day = {"2024-01-31": 4.0, "2024-02-01": 2.0, "2024-02-20": 6.0}
    series_df = create_df(
        spark,
        "hourly_series",
        [("a", parse_ts(day), v, 0.0) for day, v in facts_by_day.items()],
    )
    update_live_scores(series_df, store, Period.before(date(2024, 2, 15)))
    update_live_scores(series_df, store, Period.since(date(2024, 2, 15)))
    assert rows(store.live_scores.read(), "model_name", "n", "mae") == [
        ("model_a_01012024", 1, 4),
        ("model_a_01022024", 2, 4),
    ]
