from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest

from hourcast.plans.artifacts import collect_recipes
from hourcast.plans.bands import (
    BAND_BOOSTING,
    LEVELS,
    band_column_name,
    score_bands,
    forecast_bands,
    forecast_next_bands,
)
from hourcast.queries.modelling import forecast_quantile_bands
from hourcast.session import materialize
from tests.support import (
    FACTS_SCHEMA,
    generate_business_volumes,
    get_job_failures,
    create_df,
    make_hourly_rows,
    rows,
    to_sorted_pandas,
    make_weekend_rows,
)

START, SPLIT = "2023-10-01", date(2024, 2, 1)


def quantile_loss(errors, level):
    return np.maximum(level * errors, (level - 1) * errors)


def test_bands_are_ordered_calibrated_and_beat_hourly_quantile_baseline(
    spark, data_dir
):
    forecasts = materialize(forecast_quantile_bands(spark, data_dir))
    hourly_pdf = to_sorted_pandas(forecasts, "series_id", "ts").assign(
        hour=lambda pdf: pdf.ts.dt.hour
    )
    bands = hourly_pdf[["p10", "p50", "p90"]].to_numpy()
    assert (np.diff(bands, prepend=0) >= 0).all() and (bands % 1 == 0).all()

    train_pdf, hourly_pdf["gain"] = hourly_pdf[hourly_pdf.split == "train"], 0.0
    scores = to_sorted_pandas(
        score_bands(forecasts).where("split = 'train'"), "series_id"
    )
    for level in LEVELS:
        errors = train_pdf.fact - train_pdf[band_column_name(level)]
        level_scores = scores[scores.level == level]
        metrics = errors < 0, errors <= 0, quantile_loss(errors, level)
        expected = np.transpose(
            [values.groupby(train_pdf.series_id).mean() for values in metrics]
        )
        np.testing.assert_allclose(
            level_scores[["below", "at_or_below", "quantile_loss"]], expected
        )
        assert (
            level_scores.below.max() <= level + 0.1
            and level_scores.at_or_below.min() >= level - 0.1
        )

        baseline = (
            train_pdf.groupby(["series_id", "hour"])
            .fact.quantile(level)
            .rename("usual")
        )
        baseline = hourly_pdf.join(baseline, ["series_id", "hour"]).usual
        hourly_pdf["gain"] += quantile_loss(hourly_pdf.fact - baseline, level)
        hourly_pdf["gain"] -= quantile_loss(
            hourly_pdf.fact - hourly_pdf[band_column_name(level)], level
        )
    beats_baseline = hourly_pdf.groupby(["split", "series_id"]).gain.sum() > 0
    assert beats_baseline.groupby("split").mean().min() > 0.7


def test_band_models_persist_params_and_do_not_leak_test_data(spark, store):
    def run_forecast(last_day_scale):
        volumes = generate_business_volumes(START, 130)
        volumes[-24:] = [last_day_scale * volume for volume in volumes[-24:]]
        edge_case_rows = make_hourly_rows(
            "young", "2024-02-02", [1] * 72
        ) + make_hourly_rows("flat", START, [-2.5] * 48)
        facts = create_df(
            spark,
            FACTS_SCHEMA,
            make_hourly_rows("sales", START, volumes) + edge_case_rows,
        )
        return forecast_bands(
            facts, calendar, store, SPLIT, (0.975, 0.25), boosting
        ).drop("fact")

    calendar = create_df(spark, "nonworking_days", make_weekend_rows(START, 130))
    boosting = replace(BAND_BOOSTING, iterations=20, row_share=0.8, leaf_shrinkage=3)
    forecasts = run_forecast(1)
    assert forecasts.columns == ["series_id", "ts", "split", "p25", "p97_5"]
    assert rows(forecasts) == rows(run_forecast(100))
    assert rows(forecasts.where("series_id = 'flat'"), "p25", "p97_5") == [(0, 0)] * 24
    history = create_df(
        spark,
        FACTS_SCHEMA,
        make_hourly_rows("sales", START, generate_business_volumes(START, 130)[:-24]),
    )
    next_day_bands = forecast_next_bands(
        history, calendar, store, datetime(2024, 2, 7, 9)
    )
    assert rows(next_day_bands) == rows(forecasts.drop("split"))[-24:]
    assert get_job_failures(store, "subject") == [("young",)]
    assert [
        recipe.boosting for recipe in collect_recipes(store.band_models.read())
    ] == [replace(boosting, loss="quantile", quantile=level) for level in (0.25, 0.975)]


@pytest.mark.parametrize(
    "setting", [{"loss": "huber"}, {"quantile": 1}, {"row_share": 0}]
)
def test_rejects_invalid_boosting_params(setting):
    with pytest.raises(ValueError):
        replace(BAND_BOOSTING, **setting)
