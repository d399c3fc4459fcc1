"""Check built-in queries with no SQL equivalent: exact keys and counts, bounds on other values."""

import numpy as np
import pytest

from hourcast.queries import cleaning, diagnostics, features, modelling, volumes
from hourcast.queries.common_sql import (
    DAYS_CTE,
    FACTS_CTE,
    OFF_DAYS,
    QUALIFYING_OPERATIONS_CTE,
    build_profile_cte,
)
from hourcast.queries.modelling_sql import SELECT_BEST_TRIALS
from hourcast.queries.volumes_sql import REFRESH_FACTS
from tests.brute_force import assert_is_optimal_lambda, reference_adf
from tests.support import connect_duckdb

# Raw and cleaned hourly values for every origin. Cleaning uses the current month's profile version.
HOURS_SQL = f"""
WITH {FACTS_CTE}, {DAYS_CTE}, {build_profile_cte("2024-03-01")}
SELECT f.series_id, origin, split, ts, f.hour, fact,
       IF(fact < low OR fact > high, usual, fact) AS clean
FROM facts f LEFT JOIN profile USING (series_id, weekend, month, hour)
JOIN origins o ON o.series_id = f.series_id AND origin = ts::DATE
"""
SPLIT_COUNTS_SQL = """(
    SELECT series_id, count_if(split = 'train') AS n_train, count_if(split = 'test') AS n_test
    FROM origins WHERE origin < '2024-03-01' GROUP BY ALL HAVING n_train > 0 AND n_test > 0)"""
CONFIGURED_SERIES_FILTER = "series_id IN (SELECT series_id FROM source_config)"
TRAINED_SERIES_FILTER = (
    "series_id IN (SELECT series_id FROM origins WHERE split = 'train')"
)
PUBLISHED_SERIES_FILTER = f"""{CONFIGURED_SERIES_FILTER}
    AND series_id IN (SELECT series_id FROM origins WHERE origin < '2024-03-01')"""


def build_hourly_means_sql(value_col, cutoff):
    return f"""(SELECT series_id, hour, avg({value_col}) AS usual FROM hours
                WHERE origin < '{cutoff}' GROUP BY ALL)"""


class QueryResultChecker:
    """Runs a query and registers its output as `result` in DuckDB to check against the inputs."""

    def __init__(self, spark, data_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.db = connect_duckdb(data_dir)
        self.db.execute(f"CREATE TABLE hours AS {HOURS_SQL}")
        for table_name in ("days", "origins"):
            self.db.execute(
                f"CREATE TABLE {table_name} AS WITH {DAYS_CTE} FROM {table_name}"
            )

    def run(self, query):
        self.db.register("result", query(self.spark, self.data_dir).toArrow())

    def rows(self, sql):
        return self.db.sql(sql).fetchall()

    def same(self, actual_sql, expected_sql):
        actual = self.rows(f"FROM ({actual_sql}) ORDER BY ALL")
        assert actual and actual == self.rows(f"FROM ({expected_sql}) ORDER BY ALL")

    def share(self, condition, source="result"):
        return self.rows(f"SELECT avg((({condition}) IS TRUE)::INT) FROM {source}")[0][
            0
        ]

    def forecasts_beat_the_hourly_mean(self, value_col, cutoff):
        assert self.share("predict >= 0 AND predict = floor(predict)") == 1
        errors_sql = f"""(
            SELECT sum(abs(h.{value_col} - predict)) AS model, sum(abs(h.{value_col} - usual)) AS baseline
            FROM result JOIN hours h USING (series_id, ts)
            JOIN {build_hourly_means_sql(value_col, cutoff)} USING (series_id, hour) GROUP BY series_id)"""
        assert self.share("model < baseline", errors_sql) > 0.6


@pytest.fixture(scope="module")
def check(spark, data_dir):
    return QueryResultChecker(spark, data_dir)


def test_train_and_evaluate(check):
    check.run(modelling.train_and_evaluate)
    check.same(
        "SELECT series_id, n_train, n_test FROM result", f"FROM {SPLIT_COUNTS_SQL}"
    )
    baselines_sql = f"""(SELECT series_id, avg(abs(clean - usual)) AS baseline
        FROM hours JOIN {build_hourly_means_sql("clean", "2024-02-01")} USING (series_id, hour)
        WHERE split = 'test' AND origin < '2024-03-01' GROUP BY ALL)"""
    assert (
        check.share(
            "mae_test < baseline", f"result JOIN {baselines_sql} USING (series_id)"
        )
        > 0.6
    )


def test_strict_holdout_by_horizon(check):
    check.run(modelling.strict_holdout_by_horizon)
    check.same(
        "SELECT series_id, n_train, n_test, horizon FROM result",
        f"SELECT *, unnest(range(24)) FROM {SPLIT_COUNTS_SQL}",
    )
    assert check.share("rmse_test >= mae_test AND mae_test >= 0") == 1


def test_full_fit_scorecard(check):
    check.run(modelling.full_fit_scorecard)
    check.same(
        "SELECT series_id, n FROM result",
        "SELECT series_id, count(*) FROM origins WHERE origin < '2024-03-01' GROUP BY ALL",
    )
    assert check.share("r2 > 0.5") > 0.5


def test_tune_hyperparameters(check):
    check.run(modelling.tune_hyperparameters)
    check.same(
        "SELECT series_id, status, count(*), count(mape_test) FROM result GROUP BY ALL",
        f"""SELECT series_id, IF(n_test > 0, 'ok', 'failed'), 18, IF(n_test > 0, 18, 0)
            FROM source_config LEFT JOIN {SPLIT_COUNTS_SQL} USING (series_id)""",
    )
    check.same(
        "FROM result WHERE is_best",
        SELECT_BEST_TRIALS.replace("model_trials", "result"),
    )
    train_rmse_sql = """(
        SELECT arg_min(rmse_train, iterations) AS short, arg_max(rmse_train, iterations) AS long
        FROM result WHERE status = 'ok' GROUP BY series_id, tree_depth)"""
    assert check.share("long < short", train_rmse_sql) > 0.6


def test_refit_and_publish(check):
    check.run(modelling.refit_and_publish)
    check.same(
        """SELECT series_id, tree_depth, iterations, split, n_origins, count(*)
           FROM result GROUP BY ALL""",
        f"""SELECT o.series_id, tree_depth, iterations, unnest(['train', 'test', 'full']),
                   unnest([early, n - early, n]), 24
            FROM (SELECT series_id, count(*) AS n, count_if(origin < '2024-01-01') AS early
                  FROM origins WHERE origin < '2024-02-01' AND {CONFIGURED_SERIES_FILTER} GROUP BY ALL) o
            JOIN ({SELECT_BEST_TRIALS}) ON model_name = 'model_' || o.series_id || '_01022024'
            WHERE early > 0 AND early < n""",
    )
    assert check.share("rmse >= mae AND mae >= 0") == 1
    errors_sql = """(
        SELECT avg(mae) FILTER (split = 'full') AS seen, avg(mae) FILTER (split = 'test') AS unseen
        FROM result GROUP BY series_id)"""
    assert check.share("seen < unseen", errors_sql) > 0.6


def test_forecast_next_day(check):
    check.run(modelling.forecast_next_day)
    check.same(
        "SELECT series_id, ts::DATE::TEXT, count(predict) FROM result GROUP BY ALL",
        f"SELECT series_id, '2024-03-08', 24 FROM days WHERE day = '2024-03-07' AND {PUBLISHED_SERIES_FILTER}",
    )
    workday_means_sql = f"""(
        SELECT series_id AS id, hour(ts) AS hour, avg(fact) AS usual FROM hourly_series
        WHERE date_trunc('month', ts) = '2024-02-01' AND ts::DATE NOT IN {OFF_DAYS} GROUP BY ALL)"""
    deviations_sql = f"""(
        SELECT avg(abs(predict - usual)) AS distance, avg(usual) AS level
        FROM result JOIN {workday_means_sql} ON id = series_id AND hour = hour(ts) GROUP BY series_id)"""
    assert check.share("distance <= level / 2", deviations_sql) > 0.6


def test_backcast_month_and_scores(check):
    check.run(modelling.backcast_month)
    check.same(
        "SELECT series_id, ts, fact, fact_clean FROM result",
        f"SELECT series_id, ts, fact, clean FROM hours WHERE ts >= '2024-03-01' AND {PUBLISHED_SERIES_FILTER}",
    )
    check.forecasts_beat_the_hourly_mean("clean", "2024-03-01")
    expected_mae = check.rows(
        "SELECT series_id, avg(abs(fact_clean - predict)) FROM result GROUP BY ALL"
    )
    check.run(modelling.backcast_scores)
    actual_mae = check.rows("SELECT series_id, mae FROM result")
    assert dict(actual_mae) == pytest.approx(dict(expected_mae), abs=0.0051)


def test_rebuild_forecast_history(check):
    check.run(modelling.rebuild_forecast_history)
    check.same(
        "SELECT series_id, ts, model_name, fact, old_predict FROM result",
        f"""SELECT series_id, ts, 'model_' || series_id || strftime(ts, '_01%m%Y'), h.fact, predict
            FROM hours h JOIN hourly_series USING (series_id, ts)
            WHERE ts >= '2024-01-01' AND ts < '2024-03-06' AND {CONFIGURED_SERIES_FILTER} AND EXISTS (
                FROM origins o WHERE o.series_id = h.series_id
                                 AND o.origin < date_trunc('month', h.ts))""",
    )
    check.forecasts_beat_the_hourly_mean("fact", "2024-01-01")


def test_retrain_selected_processes(check):
    check.run(modelling.forecast_next_day)
    check.db.execute("CREATE TABLE usual AS FROM result")
    check.run(modelling.retrain_selected_processes)
    check.same(
        """SELECT series_id, retrained, tree_depth, n_origins, n_profile_facts,
                  predictions IS NOT NULL FROM result""",
        f"""WITH judged AS (
                SELECT series_id AS id, retrained,
                       IF(retrained, DATE '2024-01-01', DATE '2000-01-01') AS since
                FROM (SELECT series_id, series_id IN (
                          SELECT series_id FROM hourly_series
                          WHERE date_trunc('month', ts) = '2024-02-01'
                            AND fact + predict IS NOT NULL
                          GROUP BY 1 HAVING sum(abs(fact - predict)) > sum(abs(fact)) / 4
                          INTERSECT SELECT series_id FROM origins
                          WHERE origin BETWEEN '2024-01-02' AND '2024-02-29') AS retrained
                      FROM source_config WHERE {PUBLISHED_SERIES_FILTER}))
            SELECT id, retrained, IF(retrained, 4, 6),
                   (SELECT count(*) FROM origins
                    WHERE series_id = id AND origin > since AND origin < '2024-03-01'),
                   (SELECT count(fact) FROM hourly_series
                    WHERE series_id = id AND ts >= since AND ts < '2024-03-01'),
                   id IN (SELECT series_id FROM days WHERE day = '2024-03-07')
            FROM judged""",
    )
    joined_sql = """result JOIN (SELECT series_id, list(predict ORDER BY ts) AS before FROM usual
                          GROUP BY 1) USING (series_id)"""
    assert check.share("retrained OR predictions = before", joined_sql) == 1
    assert 0 < check.share("retrained") < 1


def test_run_monthly_cycle(spark, small_data_dir):
    check = QueryResultChecker(spark, small_data_dir)
    check.run(modelling.run_monthly_cycle)
    check.same(
        "SELECT series_id, ts, fact_day_before FROM result",
        f"""SELECT series_id, ts + INTERVAL 1 DAY, fact FROM ({REFRESH_FACTS})
            WHERE {CONFIGURED_SERIES_FILTER} AND series_id IN (SELECT series_id FROM {SPLIT_COUNTS_SQL})
            QUALIFY count(fact) OVER (PARTITION BY series_id) = 24""",
    )
    assert (
        check.share("predict >= 0 AND tree_depth IN (2, 4, 6) AND iterations % 200 = 0")
        == 1
    )


def test_categorical_forecaster(check):
    check.run(modelling.categorical_forecaster)
    check.same(
        "SELECT series_id, ts, fact FROM result",
        f"SELECT series_id, ts, fact FROM hours WHERE split = 'test' AND {TRAINED_SERIES_FILTER}",
    )
    check.forecasts_beat_the_hourly_mean("fact", "2024-02-01")


def test_pooled_forecaster(check):
    check.run(modelling.pooled_forecaster)
    check.same(
        "SELECT series_id, ts, fact, is_new FROM result",
        f"SELECT series_id, ts, fact, NOT {TRAINED_SERIES_FILTER} FROM hours WHERE split = 'test'",
    )
    check.forecasts_beat_the_hourly_mean("fact", "2024-02-01")


def test_forecast_quantile_bands(check):
    check.run(modelling.forecast_quantile_bands)
    check.same(
        "SELECT series_id, ts, split, fact FROM result",
        f"SELECT series_id, ts, split, fact FROM hours WHERE {TRAINED_SERIES_FILTER}",
    )
    assert check.share("0 <= p10 AND p10 <= p50 AND p50 <= p90") == 1


def test_predict_horizons(check):
    check.run(modelling.predict_horizons)
    check.same(
        "SELECT series_id, origin, split, actuals FROM result",
        f"SELECT series_id, origin, split, hours FROM origins WHERE {TRAINED_SERIES_FILTER}",
    )
    for split in ("train", "test"):
        errors_sql = f"""(
            SELECT sum(abs(actuals[hour + 1] - predictions[hour + 1])) AS model,
                   sum(abs(actuals[hour + 1] - usual)) AS baseline
            FROM result JOIN {build_hourly_means_sql("fact", "2024-02-01")} USING (series_id)
            WHERE split = '{split}' GROUP BY series_id)"""
        assert check.share("model < baseline", errors_sql) > 0.6


def test_fit_forecasters(check):
    check.run(modelling.fit_forecasters)
    baseline_loss_sql = """(SELECT series_id, max(n) AS n, sqrt(sum(v)) AS spread FROM (
        SELECT series_id, count(*) AS n, var_pop(fact) AS v FROM hours GROUP BY series_id, hour)
        GROUP BY series_id)"""
    match_condition = "n = n_origins AND abs(spread - baseline_loss) <= 1e-9 * spread"
    assert (
        check.share(
            match_condition, f"result FULL JOIN {baseline_loss_sql} USING (series_id)"
        )
        == 1
    )
    assert check.share("train_loss <= baseline_loss") == 1
    assert check.share("train_loss < 0.9 * baseline_loss") > 0.6


def test_monthly_backtest(check):
    check.run(modelling.monthly_backtest)
    naive_mae_sql = "list_avg([abs(hours[i] - hours_before[i]) FOR i IN range(1, 25)])"
    check.same(
        "SELECT series_id, version, n_test, mae_naive::FLOAT, n_train FROM result",
        f"""SELECT *, sum(n) OVER (PARTITION BY series_id ORDER BY version) - n AS n_train
            FROM (SELECT series_id, date_trunc('month', origin)::DATE AS version, count(*) AS n,
                         avg({naive_mae_sql})::FLOAT
                  FROM origins GROUP BY series_id, version)
            QUALIFY n_train > 0""",
    )
    assert check.share("mae < mae_naive") > 0.6


def test_prepare_training_set(check):
    check.run(features.prepare_training_set)
    check.same(
        "SELECT series_id, origin, split, actuals FROM result",
        """SELECT series_id, origin, split, list(clean ORDER BY ts) FROM hours
           WHERE origin < '2024-03-01' GROUP BY ALL""",
    )
    unnested_sql = """(SELECT series_id, best_lambda AS l, (unnest(actuals) + const) / scale AS z,
                       unnest(targets) AS y FROM result)"""
    boxcox_sql = "IF(l = 0, ln(z), (pow(z, l) - 1) / l)"
    assert (
        check.share(f"abs(y - {boxcox_sql}) <= 1e-9 * abs(y) + 1e-12", unnested_sql)
        == 1
    )
    check.same(
        *(
            f"SELECT series_id, count(DISTINCT {column}) FROM {unnested_sql} GROUP BY 1"
            for column in "yz"
        )
    )
    consecutive_origins_sql = """result a JOIN result b
               ON a.series_id = b.series_id AND a.origin + INTERVAL 1 DAY = b.origin"""
    assert check.share("b.lags = list_reverse(a.targets)", consecutive_origins_sql) == 1


def build_history_join_sql(columns):
    return f"""SELECT {columns}, list(fact ORDER BY ts) FROM hourly_series
               LEFT JOIN result USING (series_id) WHERE fact IS NOT NULL
               GROUP BY series_id, {columns} HAVING min(fact) < max(fact)"""


def test_boxcox_fit(check):
    check.run(cleaning.boxcox_fit)
    for n, shift, best_lambda, values in check.rows(
        build_history_join_sql("n, const, best_lambda")
    ):
        assert (n, shift) == (len(values), abs(min(values)) + 1)
        assert_is_optimal_lambda(values, best_lambda)


def test_boxcox_density(check):
    check.run(diagnostics.boxcox_density)
    densities_sql = """SELECT const, best_lambda, list(density ORDER BY point_no), facts
        FROM result FULL JOIN (
            SELECT series_id, list(fact) AS facts FROM hourly_series WHERE fact IS NOT NULL
            GROUP BY 1 HAVING min(fact) < max(fact)) USING (series_id)
        GROUP BY series_id, const, best_lambda, facts"""
    for shift, best_lambda, densities, facts in check.rows(densities_sql):
        log_values = np.log1p((np.array(facts) - min(facts)) / (min(facts) + shift))
        values = (
            np.expm1(best_lambda * log_values) / best_lambda
            if best_lambda
            else log_values
        )
        values /= values.max()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        kernels = np.exp(
            -(((np.linspace(0, 1, 200)[:, None] - values) / bandwidth) ** 2) / 2
        )
        expected = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
        np.testing.assert_allclose(densities, expected, atol=1e-6 * expected.max())


def test_diagnose_series(check):
    check.run(diagnostics.diagnose_series)
    check.same(
        "SELECT series_id, n, first_ts, last_ts, last_week_mean::FLOAT FROM result",
        """SELECT series_id, count(*), min(ts), max(ts),
                  list_avg(list(fact ORDER BY ts DESC)[:168])::FLOAT
           FROM hourly_series WHERE fact IS NOT NULL GROUP BY 1""",
    )
    assert check.share("(peak_week_mean IS NULL) = (n < 168)") == 1
    assert check.share("(seasonal_range + residual_std IS NULL) = (n < 48)") == 1


def test_adf_stationarity(check):
    check.run(diagnostics.adf_stationarity)
    for used_lag, tau, values in check.rows(build_history_join_sql("used_lag, tau")):
        assert (used_lag, tau) == pytest.approx(reference_adf(values), rel=1e-8)


def test_approx_hourly_counts(check):
    check.run(volumes.approx_hourly_counts)
    exact_counts_sql = f"""(
        WITH {QUALIFYING_OPERATIONS_CTE} SELECT series_id, date_trunc('hour', local_ts) AS ts, count(*) AS n,
                                 count(DISTINCT (local_ts, event_id)) AS fact
        FROM qualifying GROUP BY 1, 2)"""
    match_condition = "n = n_rows AND abs(approx_fact - fact) <= 0.05 * fact"
    assert (
        check.share(
            match_condition,
            f"result FULL JOIN {exact_counts_sql} USING (series_id, ts)",
        )
        == 1
    )


def assert_ranks_are_close(groups, probabilities, tolerance):
    assert groups
    for values, n, *estimates in groups:
        assert n == len(values)
        for p, estimate in zip(probabilities, estimates, strict=True):
            ranks = np.flatnonzero(np.sort(values) == estimate) + 1
            assert np.abs(ranks - p * n).min() <= tolerance * n + 1


def test_approx_metric_profile(check):
    check.run(volumes.approx_metric_profile)
    groups_sql = f"""SELECT readings, n, q1, q25, q50, q75, q99 FROM result FULL JOIN (
        SELECT item_id, (epoch_ms(epoch_s * 1000)::DATE IN {OFF_DAYS})::INT AS weekend,
               epoch_s // 3600 % 24 AS hour, list(sample_value) AS readings
        FROM metric_samples WHERE sample_value IS NOT NULL GROUP BY 1, 2, 3)
        USING (item_id, weekend, hour)"""
    assert_ranks_are_close(check.rows(groups_sql), [0.01, 0.25, 0.5, 0.75, 0.99], 0.005)


def test_approx_arrival_delays(check):
    check.run(volumes.approx_arrival_delays)
    joined_sql = """result FULL JOIN (
        SELECT series_id, list(floor(epoch(loaded_at - happened))) AS delays,
               count_if(loaded_at > date_trunc('hour', happened) + INTERVAL 24 HOUR) AS missed
        FROM (SELECT *, ts + to_hours(coalesce(offset_hours, 0)) AS happened
              FROM operations JOIN source_config USING (series_id))
        WHERE agg_mode = 'count' AND ts IS NOT NULL GROUP BY ALL) USING (series_id)"""
    assert check.share("n_too_late = missed", joined_sql) == 1
    groups = check.rows(
        f"SELECT delays, n, delay_q50, delay_q95, delay_q99 FROM {joined_sql}"
    )
    assert_ranks_are_close(groups, [0.5, 0.95, 0.99], 0.001)
