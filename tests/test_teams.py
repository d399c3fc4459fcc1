"""Tests that training series in batches gives exactly the same models as training individually."""

import numpy as np
import pyarrow as pa
import pytest

from hourcast.kernels import boosting
from hourcast.models import teams
from hourcast.models.encoding import as_lists
from hourcast.models.per_series import fit_models
from hourcast.settings import BoostingParams, ForecastSpec
from tests.support import get_executed_plan, rows


def make_origins_table(series_id, n_rows, depth=2, level=1.0):
    features, targets = np.random.default_rng(n_rows).normal(size=(2, n_rows, 3))
    return pa.table(
        {
            "series_id": pa.array([series_id] * n_rows, pa.string()),
            "origin": range(n_rows),
            "tree_depth": [depth] * n_rows,
            "iterations": [5] * n_rows,
            "features": as_lists(features),
            "targets": as_lists(targets * level),
        }
    )


@pytest.mark.parametrize(
    "choice",
    [
        {},
        {"tree_depth": 12},
        {"iterations": 0},
        {"loss": "quantile", "quantile": 0.9},
        {"row_share": 0.5},
        {"feature_share": 0.3, "min_leaf_rows": 3},
    ],
)
def test_batched_training_exactly_matches_individual_training(choice):
    rng = np.random.default_rng(0)
    params = BoostingParams(**{"iterations": 30, **choice})
    datasets = [
        (rng.integers(0, 4, (n, 9)) * 1.0, rng.normal(size=(n, 4)) * scale)
        for n, scale in [(1, 1), (90, 1e12), (7, 0), (300, 1e-6), (2, 1)]
    ]
    batch = [boosting.Examples.of(*dataset, params) for dataset in datasets]
    expected = [next(boosting.boost(*dataset, params)) for dataset in datasets]
    np.testing.assert_equal(list(boosting.boost_together(batch, params)), expected)


def test_batches_are_bounded_share_params_and_skip_invalid_series(monkeypatch):
    batch_row_counts = []

    def spy_boost_together(batch, params):
        batch_row_counts.append([len(examples.features) for examples in batch])
        return boosting.boost_together(batch, params)

    monkeypatch.setattr(teams, "boost_together", spy_boost_together)
    short_series = [
        make_origins_table(str(i), 10) for i in range(teams.TEAM_SERIES + 2)
    ]
    other_series = [
        make_origins_table("deeper", 20, 3),
        make_origins_table("long", teams.TEAM_ROWS + 1, 3),
    ]
    series = [
        *short_series[:3],
        make_origins_table("undefined", 10, level=np.nan),
        *short_series[3:],
        *other_series,
    ]
    results = list(teams.fit_in_batches(series, ["series_id"], BoostingParams()))
    assert batch_row_counts == [
        [10] * teams.TEAM_SERIES,
        [10, 10],
        [20],
        [teams.TEAM_ROWS + 1],
    ]
    assert [result.rows for result in results] == short_series + other_series


@pytest.mark.parametrize("batch_rows", [1, 4, 100])
def test_series_are_reassembled_across_record_batches(batch_rows):
    series = [
        make_origins_table(None, 5),
        make_origins_table("a", 1),
        make_origins_table("b", 10),
    ]
    batches = pa.concat_tables(series).combine_chunks().to_batches(batch_rows)
    actual = teams.iter_series([batches[0][:0], *batches], ["series_id", "tree_depth"])
    assert list(actual) == series


def test_fit_models_trains_in_batches_and_keeps_attached_columns_per_series(spark):
    tables = [make_origins_table(str(i), 5 + i, depth=1 + i % 3) for i in range(40)]
    training_df = spark.createDataFrame(
        pa.concat_tables([*tables, make_origins_table("too deep", 5, depth=99)])
    )
    training_df = training_df.withColumnRenamed("features", "lags")
    spec = ForecastSpec(3, 3, calendar=())
    attached_df = spark.range(1, 60).selectExpr(
        "string(id) AS series_id", "array(id) AS note"
    )
    models_df = fit_models(
        training_df, spec, BoostingParams(), attached=attached_df
    ).drop("fit_seconds")
    (cogroup_node,) = (
        node for node in get_executed_plan(models_df).splitlines() if "CoGroups" in node
    )
    assert "team#" in cogroup_node.partition("]")[0]

    baseline_rows = rows(
        fit_models(training_df, spec, BoostingParams()).drop("fit_seconds")
    )
    assert len(baseline_rows) == 40
    assert rows(models_df) == [
        (*row, None if row[0] == "0" else [int(row[0])]) for row in baseline_rows
    ]
