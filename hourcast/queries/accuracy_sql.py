"""DuckDB reference SQL for the queries in `accuracy`."""

from hourcast.queries.common_sql import R_SQUARED, RELATIVE_ERROR, round_half_even_sql

_COMPLETE_DAYS_CTE = """complete AS (
    SELECT *, IF(ts < '2024-02-01', 'train', 'test') AS split
    FROM hourly_series WHERE ts < '2024-03-01' AND fact IS NOT NULL AND predict IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY series_id, ts::DATE) = 24)"""

_POOLED_SCORES = f"""count(*) AS n,
    {round_half_even_sql("sqrt(avg(pow(fact - predict, 2)))")} AS rmse,
    {round_half_even_sql("avg(abs(fact - predict))")} AS mae,
    {round_half_even_sql(f"avg({RELATIVE_ERROR})")} AS mape,
    IF(count(*) > 1, {round_half_even_sql(R_SQUARED)}, NULL) AS r2"""

_PIVOTED_METRICS = ", ".join(
    f"max({round_half_even_sql(metric)}) FILTER (split = '{split}') AS {metric}_{split}"
    for split in ("train", "test")
    for metric in ("rmse", "mae", "mape", "r2")
)

SCORECARD = f"""
WITH {_COMPLETE_DAYS_CTE},
per_horizon AS (
    SELECT series_id, split, sqrt(avg(pow(fact - predict, 2))) AS rmse
    FROM complete GROUP BY series_id, split, hour(ts)),
per_day AS (
    SELECT series_id, split, {R_SQUARED} AS r2 FROM complete GROUP BY series_id, split, ts::DATE),
scores AS (
    FROM (SELECT series_id, split, avg(abs(fact - predict)) AS mae, avg({RELATIVE_ERROR}) AS mape
          FROM complete GROUP BY ALL)
    NATURAL JOIN (SELECT series_id, split, avg(rmse) AS rmse FROM per_horizon GROUP BY ALL)
    NATURAL JOIN (SELECT series_id, split, avg(r2) AS r2, count(*) AS n FROM per_day GROUP BY ALL))
SELECT series_id, coalesce(max(n) FILTER (split = 'train'), 0) AS n_train,
       coalesce(max(n) FILTER (split = 'test'), 0) AS n_test, {_PIVOTED_METRICS}
FROM scores GROUP BY series_id
"""

SCORECARD_BY_HORIZON = f"""
WITH {_COMPLETE_DAYS_CTE}
SELECT series_id, split, hour(ts)::INT AS horizon, {_POOLED_SCORES} FROM complete GROUP BY 1, 2, 3
"""

MAINTAIN_HORIZON_SCORES = f"""
WITH scored AS (
    SELECT *, date_trunc('month', ts)::TIMESTAMP AS version, hour(ts)::INT AS horizon
    FROM hourly_series WHERE fact IS NOT NULL AND predict IS NOT NULL)
SELECT 'model_' || series_id || strftime(version, '_%d%m%Y') AS model_name, series_id,
       version AS date_start_plan, version + INTERVAL 1 MONTH AS date_end_plan, horizon,
       {_POOLED_SCORES}
FROM scored GROUP BY series_id, version, horizon
"""

MONTHLY_FORECAST_ACCURACY = f"""
SELECT series_id, date_trunc('month', ts)::DATE AS month_start, count(*) AS n_facts,
       count(predict) AS n_scored, avg(predict - fact) AS bias, avg(abs(predict - fact)) AS mae,
       avg(pow(predict - fact, 2)) AS mse, avg({RELATIVE_ERROR}) AS mape
FROM hourly_series WHERE fact IS NOT NULL GROUP BY 1, 2
"""

FORECAST_SKILL_VS_NAIVE = """
SELECT series_id, count(*) AS n, avg(abs(fact - predict)) AS mae_model,
       avg(abs(fact - yesterday)) AS mae_yesterday, avg(abs(fact - last_week)) AS mae_last_week,
       CASE WHEN mae_yesterday <= mae_last_week AND mae_yesterday <= mae_model THEN 'yesterday'
            WHEN mae_last_week <= mae_model THEN 'last_week' ELSE 'model' END AS winner
FROM hourly_series
NATURAL JOIN (SELECT series_id, ts + INTERVAL 24 HOUR AS ts, fact AS yesterday FROM hourly_series)
NATURAL JOIN (SELECT series_id, ts + INTERVAL 168 HOUR AS ts, fact AS last_week FROM hourly_series)
WHERE fact + predict + yesterday + last_week IS NOT NULL GROUP BY series_id
"""
