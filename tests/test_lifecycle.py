"""Tests for model evaluation, tuning, release and forecasting on a few synthetic series."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from hourcast.plans.artifacts import Artifacts, publish, publish_models
from hourcast.plans.backtest import run_monthly_backtest
from hourcast.settings import BoostingParams, Recipe, SearchGrid
from hourcast.sources.table import Table
from tests.support import (
    parse_ts,
    generate_business_volumes,
    make_hourly_rows,
    rows,
    make_weekend_rows,
    write_inputs,
)

START, DAYS = "2023-12-15", 84
VERSION = date(2024, 3, 1)
AS_OF = parse_ts("2024-03-08 00:20")
SEARCH_GRID = SearchGrid(tree_depths=(2, 3), iterations=(3, 40))
RECIPE = Recipe(boosting=BoostingParams(tree_depth=3, iterations=40, learning_rate=0.1))
JOBS = ("refresh", "tune", "release", "forecast")

SALES_VOLUMES = generate_business_volumes(START, DAYS + 1)
HISTORY_ROWS = (
    make_hourly_rows("sales", START, SALES_VOLUMES[: DAYS * 24 - 1])
    + make_hourly_rows("constant", START, [4] * DAYS * 24)
    + make_hourly_rows(
        "stalled", START, generate_business_volumes(START, DAYS - 3, level=1e11, seed=1)
    )
    + make_hourly_rows(
        "young", "2024-02-20", generate_business_volumes("2024-02-20", 17, seed=2)
    )
    + make_hourly_rows("retired", START, generate_business_volumes(START, DAYS, seed=3))
)


def make_trial_row(model_name, depth, iterations, mape_test):
    return model_name, *[None] * 5, depth, iterations, *[None] * 6, mape_test


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    # The last hour of `sales` exists only as a raw sample, so its forecast needs the refresh job.
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("inputs"),
        hourly_series=[*HISTORY_ROWS, ("constant", parse_ts("2024-03-08"), 5.0, None)],
        metric_samples=[(1, 1709852400, int(SALES_VOLUMES[DAYS * 24 - 1]))],
        nonworking_days=make_weekend_rows(START, DAYS + 7),
        source_config=[("sales", 0, "sum", 1), ("constant",), ("stalled",), ("young",)],
        model_trials=[
            make_trial_row("model_sales_01022024", 2, 3, 0.3),
            *[make_trial_row("model_young_01032024", 2, 3, 0.01)] * 2,
        ],
    )


def make_stub_artifacts(spark, n_series, iterations):
    """Build stub rows to use in place of fitted artifacts."""
    series_df = spark.range(n_series).selectExpr("string(id) AS series_id")
    return series_df.withColumns(
        {"iterations": F.lit(iterations), "recipe": F.lit(RECIPE.to_json())}
    )


def test_republishing_one_series_reads_and_rewrites_one_bucket(spark, store, plans):
    for version in (date(2024, 2, 1), VERSION):
        publish(make_stub_artifacts(spark, 1000, 1), store, version, RECIPE)
    files_before = set(store.models.read().inputFiles())
    publish(make_stub_artifacts(spark, 1, 2), store, VERSION, RECIPE)
    files_after = set(store.models.read().inputFiles())
    assert (
        len(files_before),
        len(files_before - files_after),
        len(store.models.superseded()),
    ) == (128, 1, 1)
    assert spark.read.parquet(*files_after - files_before).count() < 30
    assert "(1 paths)" in plans[-1] and "Exchange hashpartitioning" not in plans[-1]
    models = Artifacts.load(store, VERSION).models
    assert rows(models.groupBy("iterations").count()) == [(1, 999), (2, 1)]


def test_unbucketed_version_is_bucketed_when_republished(spark, store):
    unbucketed_table = Table(
        spark, store.models.path, store.models.schema, partition="string(version)"
    )
    unbucketed_table.overwrite(
        make_stub_artifacts(spark, 5, 1).withColumn("version", F.lit(VERSION))
    )
    for iterations in (2, 3):
        publish(make_stub_artifacts(spark, 2, iterations), store, VERSION, RECIPE)
    assert VERSION.isoformat() not in store.models.partitions()
    assert (
        rows(Artifacts.load(store, VERSION).models, "iterations")
        == [(1,)] * 3 + [(3,)] * 2
    )
