"""DuckDB SQL equivalents of the `modelling` queries that do not need a fitted model."""

from hourcast.queries.common_sql import DAYS_CTE

SELECT_BEST_TRIALS = """
SELECT DISTINCT ON (model_name) * FROM model_trials WHERE mape_test IS NOT NULL
ORDER BY model_name, mape_test, tree_depth, iterations
"""

PLAN_MODEL_VERSIONS = f"""
WITH starts AS (
    SELECT series_id, min(ts) AS date_start_train FROM hourly_series WHERE fact IS NOT NULL
    GROUP BY series_id),
months AS (
    SELECT *, unnest(generate_series(date_trunc('month', date_start_train)::TIMESTAMP,
                                     TIMESTAMP '2024-03-01', INTERVAL 1 MONTH)) AS v
    FROM starts),
models AS (
    SELECT series_id, v::DATE AS version,
           'model_' || series_id || strftime(v, '_%d%m%Y') AS model_name, date_start_train,
           v - INTERVAL 1 MONTH AS date_end_train, v - INTERVAL 1 MONTH AS date_start_test,
           v AS date_end_test, v AS date_start_plan, v + INTERVAL 1 MONTH AS date_end_plan
    FROM months WHERE v > date_start_train)
SELECT models.*, tree_depth, iterations
FROM models LEFT JOIN ({SELECT_BEST_TRIALS}) best USING (model_name)
"""

_NAIVE_FORECAST_CTE = f"""{DAYS_CTE},
latest AS (SELECT series_id, max(day) AS day FROM days GROUP BY series_id),
naive AS (
    SELECT series_id, ts + INTERVAL 1 DAY AS ts, greatest(floor(fact), 0) AS predict
    FROM hourly_series JOIN latest USING (series_id) WHERE hourly_series.ts::DATE = day)"""

UPSERT_NAIVE_FORECASTS = f"""
WITH {_NAIVE_FORECAST_CTE}
SELECT series_id, ts, fact, coalesce(naive.predict, h.predict) AS predict
FROM hourly_series h FULL JOIN naive USING (series_id, ts)
"""

DRY_RUN_FORECAST_CHANGES = f"""
WITH {_NAIVE_FORECAST_CTE}
SELECT series_id, ts, IF(h.series_id IS NULL, 'insert', 'update') AS action,
       h.predict AS old_predict, naive.predict AS new_predict
FROM naive LEFT JOIN hourly_series h USING (series_id, ts)
WHERE h.predict IS DISTINCT FROM naive.predict
"""
