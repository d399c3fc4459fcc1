"""Check that jobs shuffle the full hourly history only once, as it is their largest shuffle."""

import pytest

from hourcast.functions.clock import ALL_TIME
from hourcast.operators import ordering
from hourcast.operators.boxcox import fit_boxcox
from hourcast.operators.outliers import fit_seasonal_profile
from hourcast.operators.series import get_recorded_facts
from hourcast.plans import preparation
from hourcast.plans.backtest import run_monthly_backtest
from hourcast.plans.preparation import prepare, prepare_with_profile
from hourcast.queries import modelling
from hourcast.queries.snapshot import Snapshot
from hourcast.settings import BoostingParams, OutlierRule, Recipe
from tests.support import (
    generate_business_volumes,
    temporary_conf,
    make_hourly_rows,
    get_executed_plan,
    rows,
    make_weekend_rows,
    write_inputs,
)

START, DAYS = "2024-01-24", 40
RECIPE = Recipe(boosting=BoostingParams(tree_depth=2, iterations=5))


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    volumes = {
        name: generate_business_volumes(START, DAYS, seed=seed)
        for seed, name in enumerate("ab")
    }
    return write_inputs(
        spark,
        tmp_path_factory.mktemp("inputs"),
        hourly_series=[
            row
            for name in volumes
            for row in make_hourly_rows(name, START, volumes[name])
        ],
        nonworking_days=make_weekend_rows(START, DAYS),
        source_config=[(name,) for name in volumes],
    )


def test_backtest_cleans_in_one_shuffle_and_sizes_partitions_by_row_count(
    inputs, plans, monkeypatch
):
    expected = rows(run_monthly_backtest(inputs.series(), inputs.calendar(), RECIPE))
    # One shuffle for the hourly rows and one for the blocks they are packed into.
    assert plans[0].count("Exchange hashpartitioning(series_id") == 2
    plans.clear()
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 2 * DAYS * 24 // 5)
    assert (
        rows(run_monthly_backtest(inputs.series(), inputs.calendar(), RECIPE))
        == expected
    )
    assert ", 5), REPARTITION_BY_NUM" in plans[0] and len(expected) == 4


@pytest.mark.parametrize("group_by", [OutlierRule.group_by, ("weekday", "hour")])
def test_profiles_and_cleans_history_in_one_scan(inputs, plans, group_by):
    series = inputs.series().unionByName(inputs.series().filter("day(ts) = 1"))
    calendar = inputs.calendar()
    recipe = Recipe(outliers=OutlierRule(group_by))
    matrix, profile = prepare_with_profile(series, ALL_TIME, calendar, recipe)
    assert sum("ts:timestamp_ntz,fact:double" in plan for plan in plans) == 1

    expected = fit_seasonal_profile(get_recorded_facts(series), calendar, group_by)
    assert profile.columns == expected.columns and rows(profile) == rows(expected)
    assert rows(matrix) == rows(prepare(get_recorded_facts(series), calendar, recipe))


def test_boxcox_shuffle_keys_exclude_series_bounds(inputs):
    plan = get_executed_plan(fit_boxcox(get_recorded_facts(inputs.series())))
    shuffles = [
        node for node in plan.splitlines() if "Exchange hashpartitioning" in node
    ]
    assert shuffles and not any("least" in node for node in shuffles)


@pytest.mark.parametrize(
    "query, n_rows",
    [
        (modelling.backcast_scores, 2),
        (modelling.backcast_month, 2 * 3 * 24),
    ],
)
def test_backcast_scans_history_and_target_month_once_each(
    spark, inputs, plans, query, n_rows
):
    assert query(spark, inputs.folder).count() == n_rows
    assert sum("ts:timestamp_ntz,fact:double" in plan for plan in plans) == 2


def test_publish_filters_cleans_and_packs_history_in_one_shuffle(
    spark, inputs, store, plans
):
    with temporary_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        Snapshot(spark, inputs.folder).publish(store)
    (plan,) = (plan for plan in plans if "ts:timestamp_ntz,fact:double" in plan)
    assert plan.count("Exchange hashpartitioning(series_id") == 1
    assert rows(store.models.read(), "series_id") == [("a",), ("b",)]


def test_long_series_are_partitioned_by_month_with_identical_results(
    inputs, plans, monkeypatch
):
    def run_preparation():
        plans.clear()
        tables = prepare_with_profile(
            inputs.series(), ALL_TIME, inputs.calendar(), RECIPE
        )
        return [rows(table) for table in tables]

    expected = run_preparation()
    assert plans[0].count("Exchange hashpartitioning(series_id") == 1
    monkeypatch.setattr(preparation, "CHUNK_ROWS", DAYS * 24 - 1)
    assert run_preparation() == expected and all(expected)
    assert plans[0].count("Exchange hashpartitioning(series_id") == 2
