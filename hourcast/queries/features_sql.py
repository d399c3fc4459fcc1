"""DuckDB reference SQL for the queries in `features`."""

from hourcast.queries.common_sql import (
    DAYS_CTE,
    FACTS_CTE,
    OFF_DAYS,
    round_half_even_sql,
)

_SERIES_WINDOW = "WINDOW w AS (PARTITION BY series_id ORDER BY ts)"


def _supervised_matrix_cte(lags: int, horizons: int) -> str:
    return f"""{FACTS_CTE}, matrix AS (
        SELECT *, ts AS origin, (isodow(ts) - 1)::INT AS weekday,
               list_reverse(list(fact) OVER (w RANGE BETWEEN INTERVAL {lags} HOUR PRECEDING
                                                         AND INTERVAL 1 HOUR PRECEDING)) AS lags,
               list(fact) OVER (w RANGE BETWEEN CURRENT ROW
                                            AND INTERVAL {horizons - 1} HOUR FOLLOWING) AS targets
        FROM facts {_SERIES_WINDOW} QUALIFY len(lags) = {lags} AND len(targets) = {horizons})"""


LOAD_SERIES_RANGE = f"""
SELECT series_id, ts, fact, row_number() OVER w AS row_no FROM hourly_series
WHERE fact IS NOT NULL AND ts BETWEEN '2021-01-01 00:00:00' AND '2024-02-29 23:00:00' {_SERIES_WINDOW}
"""

CALENDAR_FEATURES = f"""
SELECT series_id, ts, (ts::DATE IN {OFF_DAYS})::INT AS weekend, year(ts)::INT AS year,
       quarter(ts)::INT AS quarter, month(ts)::INT AS month, week(ts)::INT AS week,
       (isodow(ts) - 1)::INT AS weekday, hour(ts)::INT AS hour
FROM hourly_series
"""

ROLLING_FEATURES = """
SELECT series_id, ts, fact,
       IF(count(*) OVER w = 24, avg(fact) OVER w, NULL) AS rolling_mean,
       IF(count(*) OVER w = 24, stddev_samp(fact) OVER w, NULL) AS rolling_std
FROM hourly_series WHERE fact IS NOT NULL
WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
"""

SEASONAL_DIFFERENCE = f"""
SELECT series_id, ts, fact, lag(fact, 24) OVER w AS fact_lag, fact - fact_lag AS diff1
FROM hourly_series WHERE fact IS NOT NULL {_SERIES_WINDOW} QUALIFY fact_lag IS NOT NULL
"""

SUPERVISED_MATRIX = f"""
WITH {_supervised_matrix_cte(24, 24)}
SELECT series_id, origin, weekend, month, weekday, hour, lags, targets FROM matrix
"""

FLAT_TRAINING_TABLE = f"""
WITH {_supervised_matrix_cte(24, 24)}
SELECT series_id, origin, weekend, month, weekday, hour,
       IF(origin >= '2024-02-01', 'test', 'train') AS split,
       {", ".join(f"lags[{n}] AS lag_{n}" for n in range(1, 25))},
       {", ".join(f"targets[{n + 1}] AS fact_{n}" for n in range(24))}
FROM matrix WHERE hour = 0
"""

SUPERVISED_MATRIX_CUSTOM = f"""
WITH {_supervised_matrix_cte(168, 48)}
SELECT series_id, origin, IF(origin >= '2024-02-01', 'test', 'train') AS split, weekend,
       quarter(origin)::INT AS quarter, month, week(origin)::INT AS week, weekday,
       list_avg(lags[1:24]) AS rolling_mean, list_stddev_samp(lags[1:24]) AS rolling_std,
       lags, targets
FROM matrix WHERE hour = 6 AND (origin >= '2024-02-01' OR origin + INTERVAL 47 HOUR < '2024-02-01')
"""

SPLIT_SUMMARY = f"""
WITH {DAYS_CTE},
usable AS (FROM origins WHERE origin < '2024-03-01'),
splits AS (
    SELECT series_id, count(*) AS total, unnest(['train', 'test']) AS split
    FROM usable GROUP BY series_id)
SELECT series_id, split, count(origin) AS n_origins, min(origin) AS first_origin,
       max(origin) AS last_origin, {round_half_even_sql("count(origin) / total * 100")} AS share_pct
FROM splits LEFT JOIN usable USING (series_id, split) GROUP BY series_id, split, total
"""

NEXT_ORIGIN_FEATURES = f"""
WITH {DAYS_CTE},
latest AS (
    SELECT series_id, max(day) + INTERVAL 1 DAY AS origin, list_reverse(arg_max(hours, day)) AS lags
    FROM days GROUP BY series_id)
SELECT series_id, origin, (origin::DATE IN {OFF_DAYS})::INT AS weekend, month(origin)::INT AS month,
       (isodow(origin) - 1)::INT AS weekday, 0 AS hour, lags
FROM latest
"""

ENCODE_CATEGORICAL_FEATURES = f"""
WITH {DAYS_CTE},
seen AS (
    SELECT series_id, list_sort(list(DISTINCT month)) AS months,
           list_sort(list(DISTINCT weekday)) AS weekdays,
           list_sort(list(DISTINCT weekend)) AS weekends
    FROM origins WHERE split = 'train' GROUP BY series_id)
SELECT series_id, origin, split, month, weekday, weekend,
       coalesce(len(months), 0)::INT AS month_levels,
       coalesce(len(weekdays), 0)::INT AS weekday_levels,
       coalesce(len(weekends), 0)::INT AS weekend_levels,
       coalesce(list_position(months, month) - 1, month_levels) AS month_code,
       coalesce(list_position(weekdays, weekday) - 1, weekday_levels) AS weekday_code,
       coalesce(list_position(weekends, weekend) - 1, weekend_levels) AS weekend_code
FROM origins LEFT JOIN seen USING (series_id)
"""
