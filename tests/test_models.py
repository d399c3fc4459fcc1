from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourcast.functions.clock import timestamp_literal
from hourcast.kernels.boosting import boost
from hourcast.kernels.histograms import Tree
from hourcast.models import pooled
from hourcast.models.binned_trees import BinnedTrees
from hourcast.models.encoding import model_from_row, model_to_row
from hourcast.models.per_series import fit_and_predict, fit_models, predict
from hourcast.operators.features import (
    feature_vector,
    build_supervised_matrix,
    with_split,
)
from hourcast.plans import experiments
from hourcast.session import materialize
from hourcast.settings import BoostingParams, ForecastSpec
from tests.support import (
    FACTS_SCHEMA,
    generate_business_volumes,
    temporary_conf,
    get_job_failures,
    create_df,
    make_hourly_rows,
    get_executed_plan,
    rows,
    to_sorted_pandas,
    make_weekend_rows,
)

START, SPLIT = "2023-12-01", date(2024, 2, 1)
SHAPE = ForecastSpec()
BOOSTING = BoostingParams(tree_depth=4, iterations=37, learning_rate=0.1)


@pytest.fixture(scope="module")
def calendar(spark):
    return create_df(spark, "nonworking_days", make_weekend_rows(START, 90))


@pytest.fixture(scope="module")
def facts(spark):
    return create_df(
        spark,
        FACTS_SCHEMA,
        make_hourly_rows("small", START, generate_business_volumes(START, 76))
        + make_hourly_rows(
            "huge", START, generate_business_volumes(START, 76, level=1e12, seed=1)
        )
        + make_hourly_rows("constant", START, [0.1] * 76 * 24)
        + make_hourly_rows(
            "new",
            "2024-02-05",
            generate_business_volumes("2024-02-05", 9, level=5e4, seed=2),
        ),
    )


@pytest.fixture(scope="module")
def matrix(facts, calendar):
    return materialize(
        with_split(build_supervised_matrix(facts, calendar), timestamp_literal(SPLIT))
    )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 60),
    st.integers(1, 16),
    st.sampled_from([1e-9, 1, 1e40]),
    st.integers(0, 99),
)
def test_more_trees_never_increase_training_loss(n_rows, depth, scale, seed):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 4, (n_rows, 5)) * 1.0
    targets = rng.normal(size=(n_rows, 3)) * scale
    losses = [
        np.sum((model.predict(features)[0] - targets) ** 2)
        for model in boost(
            features, targets, BoostingParams(depth, 40, 0.3, seed), [0, 1, 13, 40]
        )
    ]
    assert losses[0] == pytest.approx(targets.var(axis=0).sum() * n_rows)
    assert np.all(np.diff(losses) <= 1e-9 * losses[0])


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 2, (200, 6)) * 1.0
    targets = np.c_[features[:, 0] * features[:, 3], 1 - features[:, 1]] * 10
    (model,) = boost(features, targets, BoostingParams(3, 150, 0.1))
    np.testing.assert_allclose(model.predict(features)[0], targets, atol=0.01)


@pytest.mark.parametrize(
    "loss, level", [("quantile", 0.1), ("absolute", 0.5), ("quantile", 0.9)]
)
def test_quantile_loss_learns_group_quantiles_despite_outliers(loss, level):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 2, (2000, 3)) * 1.0
    targets = rng.random((2000, 2)) * (10 + 90 * features[:, :1])
    targets[:5] = 1e6
    (model,) = boost(
        features, targets, BoostingParams(2, 80, 0.1, loss=loss, quantile=level)
    )
    normalized_predictions = model.predict(features)[0] / (10 + 90 * features[:, :1])
    np.testing.assert_allclose(normalized_predictions, level, atol=0.08)


@pytest.mark.parametrize(
    "restraint",
    [
        {"leaf_shrinkage": 50},
        {"min_leaf_rows": 40},
        {"row_share": 0.3},
        {"feature_share": 0.1},
    ],
)
def test_each_regularization_param_reduces_overfitting(restraint):
    features, targets = np.random.default_rng(0).normal(size=(2, 200, 10))
    baseline_mse, regularized_mse = (
        np.square(
            next(boost(features, targets, params)).predict(features) - targets
        ).mean()
        for params in (BOOSTING, replace(BOOSTING, **restraint))
    )
    assert baseline_mse < regularized_mse < targets.var(axis=0).mean()


def test_max_depth_trees_store_only_nonempty_leaves():
    features, targets = np.random.default_rng(0).normal(size=(2, 300, 24))
    (model,) = boost(features, targets, BoostingParams(16, 20, 0.9))
    assert len(model.leaves) <= 20 * 300
    np.testing.assert_equal(model_from_row(model_to_row(model)), model)
    np.testing.assert_allclose(model.predict(features)[0], targets, atol=0.05)


def test_staged_and_stored_model_predictions_match_single_fit(matrix, store):
    columns = ("series_id", "origin", "predictions")
    expected = rows(fit_and_predict(matrix, SHAPE, BOOSTING, ["origin"]), *columns)
    assert {row[0] for row in expected} == {"small", "huge", "constant"}

    staged_df = fit_and_predict(matrix, SHAPE, BOOSTING, ["origin"], stages=[5, 37, 60])
    assert rows(staged_df.where("iterations = 37"), *columns) == expected

    store.raw_models.overwrite(
        fit_models(matrix.where("split = 'train'"), SHAPE, BOOSTING)
    )
    assert rows(predict(matrix, store.raw_models.read(), SHAPE), *columns) == expected


def test_model_depends_on_seed_but_not_row_order_or_other_series(matrix):
    def fit_small_series_model(train_df, boosting=BOOSTING):
        models = fit_models(train_df, SHAPE, boosting).drop("fit_seconds")
        return rows(models.where("series_id = 'small'"))

    small_df = materialize(
        matrix.where("series_id = 'small'").orderBy(F.desc("origin"))
    )
    assert (
        fit_small_series_model(small_df)
        == fit_small_series_model(matrix)
        != fit_small_series_model(small_df, replace(BOOSTING, seed=1))
    )


def test_very_long_series_has_one_model_matching_direct_fit(spark, store):
    start, n_days = "2000-06-01", 9_000
    facts = create_df(
        spark,
        FACTS_SCHEMA,
        make_hourly_rows("long", start, generate_business_volumes(start, n_days)),
    )
    calendar = create_df(spark, "nonworking_days", make_weekend_rows(start, n_days))
    matrix = materialize(build_supervised_matrix(facts, calendar))
    store.raw_models.overwrite(fit_models(matrix, SHAPE, BOOSTING))
    (stored_row,) = store.raw_models.read().toArrow().to_pylist()

    train_pdf = to_sorted_pandas(
        matrix.withColumn("features", feature_vector(SHAPE)), "origin"
    )
    (expected_model,) = boost(
        np.stack(train_pdf.features), np.stack(train_pdf.targets), BOOSTING
    )
    assert stored_row["n_origins"] == n_days - 1
    np.testing.assert_equal(model_from_row(stored_row), expected_model)


@pytest.mark.parametrize("n_rows", [8, 400, 5000])
def test_each_tree_splits_on_residuals_of_previous_tree(n_rows):
    features = np.resize([[0.0, 0], [0, 1], [1, 0], [1, 1]], (n_rows, 2))
    (model,) = boost(features, features @ [[10], [6]], BoostingParams(1, 2, 1.0))
    assert model.split_features.tolist() == [[0], [1]]


def test_invalid_hyperparameters_for_one_series_do_not_block_others(matrix):
    matrix_with_depth = matrix.withColumn(
        "tree_depth", F.expr("IF(series_id = 'huge', 99, 2)")
    )
    models = fit_models(matrix_with_depth, SHAPE, BOOSTING)
    assert rows(models, "series_id", "tree_depth") == [
        ("constant", 2),
        ("new", 2),
        ("small", 2),
    ]


@pytest.mark.parametrize("iterations", [0, 100])
def test_training_loss_starts_at_mean_baseline_and_decreases(
    facts, calendar, store, iterations
):
    boosting = BoostingParams(iterations=iterations)
    forecasts = experiments.fit_store_and_predict(
        facts, calendar, store, boosting=boosting
    )
    losses = {
        series_id: values
        for series_id, *values in rows(experiments.compute_training_losses(forecasts))
    }
    assert losses.pop("constant") == [75, 0, 0]
    for _, baseline, loss in losses.values():
        assert loss < 0.8 * baseline if iterations else loss == pytest.approx(baseline)


def compute_median_relative_errors(forecasts):
    pdf = to_sorted_pandas(forecasts, "series_id", "ts")
    assert (pdf.predict >= 0).all() and (pdf.predict % 1 == 0).all()
    return ((pdf.predict - pdf.fact).abs() / pdf.fact).groupby(pdf.series_id).median()


def test_categories_unseen_in_training_still_get_forecasts(facts, calendar):
    spec = ForecastSpec(categorical=("month", "weekday", "weekend"))
    errors = compute_median_relative_errors(
        experiments.forecast_test_days(facts, calendar, SPLIT, spec)
    )
    assert errors[["small", "huge"]].max() < 0.12


def test_pooled_model_forecasts_new_series_and_is_independent_of_partitioning(
    spark, facts, calendar, store, tmp_path
):
    def run_forecast(n_partitions):
        with temporary_conf(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
            repartitioned_df = facts.repartition(n_partitions)
            path = str(tmp_path / f"model-{n_partitions}")
            return materialize(
                experiments.forecast_pooled(
                    repartitioned_df, calendar, store, SPLIT, path
                )
            )

    forecasts = run_forecast(4)
    assert rows(forecasts.where("is_new").groupBy("series_id").count()) == [
        ("new", 8 * 24)
    ]
    assert (
        compute_median_relative_errors(forecasts)[["small", "huge", "new"]].max() < 0.1
    )
    assert rows(run_forecast(7)) == rows(forecasts)
    assert get_job_failures(store) == []


def test_pooled_model_partition_count_scales_with_row_count(matrix, monkeypatch):
    monkeypatch.setattr(pooled, "ORIGINS_PER_TASK", 20)
    monkeypatch.setattr(BinnedTrees, "fit", lambda *args: args)
    train_df, boosting = pooled.fit_pooled(matrix)
    partition_sizes = [
        n for (n,) in rows(train_df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert (
        len(partition_sizes) == 12
        and max(partition_sizes) < 2 * 20 * 24
        and boosting == pooled.POOLED_BOOSTING
    )


def test_pooled_model_bins_features_once_per_row_not_per_node(matrix):
    model = BinnedTrees(BoostingParams(tree_depth=1), [Tree([0, 5], [0, 0], [-9, 9])])
    plan = get_executed_plan(pooled.predict_pooled(matrix, model))
    (traversal_step,) = (step for step in plan.splitlines() if "thresholds" in step)
    assert (
        "ASINH" in plan
        and "ASINH" not in traversal_step.partition("lambdafunction(")[2]
    )


def test_pooled_forecast_is_empty_without_training_data(
    spark, calendar, store, tmp_path
):
    new_series_df = create_df(
        spark,
        FACTS_SCHEMA,
        make_hourly_rows("new", "2024-02-05", [-1, 2.5] * 12 + [7] * 24),
    )
    forecasts = experiments.forecast_pooled(
        new_series_df, calendar, store, SPLIT, str(tmp_path / "model")
    )
    assert rows(forecasts) == []
    assert get_job_failures(store, "detail") == [
        (f"no model: no complete day before {SPLIT} to train on",)
    ]
