from datetime import date

import pytest
from pyspark.sql import functions as F

from hourcast.functions.clock import (
    Period,
    to_epoch_hours,
    from_epoch_hours,
    month_start,
    interval_to_seconds,
)
from hourcast.functions.numeric import round_score, to_count
from hourcast.functions.versions import model_name, model_periods
from hourcast.settings import BoostingParams, ForecastSpec, OutlierRule, Recipe
from tests.support import parse_ts, temporary_conf, create_df, rows

TIME = "TIMESTAMP_NTZ"


def evaluate_expression(spark, sql_type, values, expression):
    df = create_df(spark, f"i INT, x {sql_type}", list(enumerate(values)))
    return [value for _, value in rows(df.select("i", expression))]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_epoch_hours_ignore_session_time_zone(spark, zone):
    # The first timestamp does not exist in New York because it falls in the DST gap.
    timestamps = [
        parse_ts("2024-03-10 02:30"),
        parse_ts("2023-11-05 01:59:59.999"),
        parse_ts("1969-12-31 23:10"),
    ]
    with temporary_conf(spark, {"spark.sql.session.timeZone": zone}):
        hour_starts = evaluate_expression(
            spark, TIME, timestamps, from_epoch_hours(to_epoch_hours("x"))
        )
    assert hour_starts == [
        parse_ts("2024-03-10 02:00"),
        parse_ts("2023-11-05 01:00"),
        parse_ts("1969-12-31 23:00"),
    ]


def test_trailing_period_is_half_open(spark):
    period = Period.trailing(parse_ts("2024-03-08 00:20"), 24)
    timestamps = [
        parse_ts("2024-03-06 23:59:59.999"),
        parse_ts("2024-03-07"),
        parse_ts("2024-03-08"),
        None,
    ]
    assert evaluate_expression(spark, TIME, timestamps, period.covers("x")) == [
        False,
        True,
        False,
        False,
    ]
    epoch_seconds = [1709769599, 1709769600, 1709855999, 1709856000]
    in_period = evaluate_expression(
        spark, "BIGINT", epoch_seconds, period.covers_epoch_seconds("x")
    )
    assert in_period == [False, True, True, False]


def test_interval_to_seconds_rounds_down(spark):
    timestamps = [
        parse_ts("2024-01-01 00:00:01.7"),
        parse_ts("2023-12-31 23:59:58.3"),
        parse_ts("2023-12-31 23:59:58"),
    ]
    elapsed_seconds = interval_to_seconds(F.expr("x - TIMESTAMP_NTZ '2024-01-01'"))
    assert evaluate_expression(spark, TIME, timestamps, elapsed_seconds) == [1, -2, -2]


def test_month_start_handles_year_boundaries():
    assert month_start(date(2024, 1, 31), -1) == date(2023, 12, 1)
    assert month_start(parse_ts("2023-12-15 10:00"), 14) == date(2025, 2, 1)


def test_scores_round_half_to_even(spark):
    values = [0.125, 0.135, 1.015, 0.125 + 5e-10, 0.125 + 1e-7, -0.004, 4.5e27, None]
    expected = [0.12, 0.14, 1.02, 0.12, 0.13, 0.0, pytest.approx(4.5e27), None]
    assert (
        evaluate_expression(spark, "DOUBLE", values, round_score(F.col("x")))
        == expected
    )


def test_to_count_rounds_clips_negatives_and_nulls_non_finite_values(spark):
    values = [-0.2, 0.0, 2.5, 2.9, 1e30, None, float("nan"), float("inf")]
    floored = evaluate_expression(spark, "DOUBLE", values, to_count(F.col("x")))
    rounded = evaluate_expression(
        spark, "DOUBLE", values, to_count(F.col("x"), "half_even")
    )
    assert floored == [0, 0, 2, 2, 1e30, None, None, None]
    assert rounded == [0, 0, 2, 3, 1e30, None, None, None]


def test_model_name_and_periods(spark):
    version = date(2024, 1, 1)
    metadata_df = create_df(spark, "series_id STRING", [("cards",)]).withColumns(
        {"name": model_name(version), **model_periods(version, months=2)}
    )
    assert rows(
        metadata_df, "name", "date_end_train", "date_end_test", "date_end_plan"
    ) == [
        (
            "model_cards_01012024",
            parse_ts("2023-11-01"),
            parse_ts("2024-01-01"),
            parse_ts("2024-03-01"),
        )
    ]


def test_recipe_round_trips_through_json():
    spec = ForecastSpec(lags=48, origin_hour=None, categorical=("month",))
    recipe = Recipe(
        spec,
        OutlierRule(("hour",), 2.0, "q75"),
        BoostingParams(3, 7),
        False,
        "half_even",
    )
    assert Recipe.from_json(recipe.to_json()) == recipe
    assert Recipe.from_json('{"boosting": {"seed": 1}}') == Recipe(
        boosting=BoostingParams(seed=1)
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda: OutlierRule(group_by=("season",)),
        lambda: OutlierRule(statistic="mode"),
        lambda: ForecastSpec(lags=0, horizons=0),
        lambda: ForecastSpec(origin_hour=24),
        lambda: ForecastSpec(categorical=("week",)),
        lambda: Recipe(rounding="up"),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
