from datetime import date

import numpy as np
import pytest

from hourcast.functions.clock import timestamp_literal
from hourcast.operators import features
from hourcast.settings import ForecastSpec
from tests.support import (
    FACTS_SCHEMA,
    HOUR,
    parse_ts,
    create_df,
    make_hourly_rows,
    rows,
)

FORECAST_SHAPES = [
    ForecastSpec(origin_hour=None, calendar=()),
    ForecastSpec(lags=168, horizons=48, origin_hour=6, calendar=()),
    ForecastSpec(lags=0, horizons=3, origin_hour=None, calendar=()),
    ForecastSpec(lags=2, horizons=0, origin_hour=None, rolling=5, calendar=()),
]


@pytest.mark.parametrize("shape", FORECAST_SHAPES)
def test_matrix_has_exactly_the_complete_origins(spark, shape):
    values = [
        None if hour in (700, 767, 1500, 1501) else hour * 7 % 101
        for hour in range(2500)
    ]
    facts_by_ts = {
        ts: fact for _, ts, fact in make_hourly_rows("a", "1969-11-20", values)
    }
    expected = []
    for origin in (parse_ts("1969-11-20") + hour * HOUR for hour in range(2502)):
        history = [
            facts_by_ts.get(origin - lag * HOUR)
            for lag in range(1, shape.history_hours + 1)
        ]
        targets = [
            facts_by_ts.get(origin + horizon * HOUR)
            for horizon in range(shape.horizons)
        ]
        if None not in history + targets and shape.origin_hour in (None, origin.hour):
            expected.append((origin, history[: shape.lags], targets))

    facts = create_df(
        spark, FACTS_SCHEMA, make_hourly_rows("a", "1969-11-20", values)[::-1]
    )
    matrix = features.build_supervised_matrix(facts, None, shape)
    assert rows(matrix, "origin", "lags", "targets") == expected
    assert rows(features.find_complete_origins(facts, shape)) == [
        ("a", row[0]) for row in expected
    ]


def test_rolling_features_and_scalar_columns(spark):
    spec = ForecastSpec(
        lags=2, horizons=2, origin_hour=None, rolling=3, calendar=("hour",)
    )
    facts = create_df(
        spark, FACTS_SCHEMA, make_hourly_rows("a", "2024-01-01", [1, 2, 4, 8, 16])
    )
    wide_df = features.as_scalar_columns(
        features.build_supervised_matrix(facts, None, spec), spec
    )
    assert wide_df.columns[3:] == [
        "rolling_mean",
        "rolling_std",
        "lag_1",
        "lag_2",
        "fact_0",
        "fact_1",
    ]
    assert rows(wide_df)[0][2:] == pytest.approx(
        (3, 7 / 3, np.std([1, 2, 4], ddof=1), 4, 2, 8, 16)
    )


def test_next_origin_follows_the_latest_complete_day(spark):
    day_values = [-2, 2.9, *range(22)]
    history = make_hourly_rows("a", "2024-01-01", [9] * 24 + day_values + [9] * 23)
    facts = create_df(
        spark,
        FACTS_SCHEMA,
        history + make_hourly_rows("new", "2024-01-01 01:00", day_values),
    )
    next_features = features.build_next_origin_features(
        facts, None, ForecastSpec(calendar=("weekday",))
    )
    assert rows(next_features) == [("a", parse_ts("2024-01-03"), 2, day_values[::-1])]
    assert rows(features.naive_forecast(facts)) == make_hourly_rows(
        "a", "2024-01-03", [0, 2, *range(22)]
    )


def test_no_training_target_crosses_the_split(spark):
    timestamps = [
        parse_ts("2024-01-30 00:00"),
        parse_ts("2024-01-30 01:00"),
        parse_ts("2024-02-01"),
    ]
    origins = create_df(spark, "origin TIMESTAMP_NTZ", [(ts,) for ts in timestamps])
    split_df = features.with_split(
        origins, timestamp_literal(date(2024, 2, 1)), horizons=48
    )
    assert rows(split_df) == [(timestamps[0], "train"), (timestamps[2], "test")]


def test_summary_includes_empty_split(spark):
    origin = parse_ts("2024-02-03")
    schema = "series_id STRING, origin TIMESTAMP_NTZ, split STRING"
    assert rows(
        features.summarize_splits(create_df(spark, schema, [("a", origin, "test")]))
    ) == [
        ("a", "test", 1, origin, origin, 100),
        ("a", "train", 0, None, None, 0),
    ]


def test_category_encoding_is_fit_on_training_rows_only(spark):
    expected = [
        ("a", "test", 1, 2, 2),
        ("a", "test", 12, 2, 1),
        ("a", "train", 3, 2, 0),
        ("a", "train", 12, 2, 1),
        ("b", "test", 3, 0, 0),
    ]
    origins = create_df(
        spark, "series_id STRING, split STRING, month INT", [r[:3] for r in expected]
    )
    assert rows(features.encode_categories(origins, ["month"])) == expected


def test_categorical_feature_is_one_hot_encoded(spark):
    spec = ForecastSpec(lags=1, calendar=("quarter", "hour"), categorical=("quarter",))
    df = create_df(spark, "quarter INT, hour INT, lags ARRAY<DOUBLE>", [(3, 6, [9.0])])
    assert rows(df.select(features.feature_vector(spec))) == [([0, 0, 1, 0, 6, 9],)]
