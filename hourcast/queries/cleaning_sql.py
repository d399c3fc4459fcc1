"""DuckDB reference SQL for the queries in `cleaning`."""

from hourcast.queries.common_sql import (
    FACTS_CTE,
    fill_gaps_sql,
    build_profile_cte,
    round_half_even_sql,
)

_GROUP_KEYS = "series_id, weekend, month, hour"


def _outlier_flags_cte(
    table: str,
    group_by: str = _GROUP_KEYS,
    iqr_multiplier: float = 1.5,
    statistic: str = "median",
) -> str:
    return f"""judged AS (
        SELECT *, fact < q25 - {iqr_multiplier} * (q75 - q25)
               OR fact > q75 + {iqr_multiplier} * (q75 - q25) AS is_outlier
        FROM (SELECT *, quantile_cont(fact, 0.25) OVER g AS q25,
                     quantile_cont(fact, 0.75) OVER g AS q75,
                     round_even({statistic}(fact) OVER g, 0) AS usual
              FROM {table} WINDOW g AS (PARTITION BY {group_by})))"""


SEASONAL_PROFILE = f"""
WITH {FACTS_CTE}
SELECT {_GROUP_KEYS}, count(*) AS fact_count, avg(fact) AS fact_mean, median(fact) AS fact_median,
       quantile_cont(fact, 0.25) AS fact_q25, quantile_cont(fact, 0.75) AS fact_q75,
       quantile_cont(fact, 0.02) AS fact_q2, quantile_cont(fact, 0.98) AS fact_q98,
       quantile_cont(fact, 0.01) AS fact_q1, quantile_cont(fact, 0.99) AS fact_q99
FROM facts GROUP BY ALL
"""

VERSIONED_PROFILES = f"""
WITH {FACTS_CTE},
versioned AS (SELECT *, unnest([DATE '2024-01-01', DATE '2024-02-01']) AS version FROM facts)
SELECT version, {_GROUP_KEYS}, count(*) AS fact_count, quantile_cont(fact, 0.25) AS fact_q25,
       median(fact) AS fact_median, quantile_cont(fact, 0.75) AS fact_q75
FROM versioned WHERE ts < version GROUP BY ALL
"""

PROFILE_SUPPORT = f"""
WITH {FACTS_CTE}
SELECT series_id, fact_count, count(*) AS n_rows
FROM (SELECT series_id, count(*) OVER (PARTITION BY {_GROUP_KEYS}) AS fact_count FROM facts)
GROUP BY ALL
"""

# Interpolate explicitly so that a quantile between two equal values is exactly that value.
OUTLIER_REPORT = f"""
WITH {FACTS_CTE},
sorted AS (SELECT {_GROUP_KEYS}, list(fact ORDER BY fact) AS v FROM facts GROUP BY ALL),
quantiles AS (
    SELECT series_id, v,
           [v[floor(r)::INT + 1] + (v[ceil(r)::INT + 1] - v[floor(r)::INT + 1]) * (r - floor(r))
            FOR r IN [p * (len(v) - 1) FOR p IN [0.01, 0.02, 0.25, 0.75, 0.98, 0.99]]] AS q
    FROM sorted),
bands AS (
    SELECT series_id, v, unnest(['iqr_1.5', 'iqr_1.2', 'q1_q99', 'q2_q98']) AS band,
           unnest([q[3] - 1.5 * (q[4] - q[3]), q[3] - 1.2 * (q[4] - q[3]), q[1], q[2]]) AS low,
           unnest([q[4] + 1.5 * (q[4] - q[3]), q[4] + 1.2 * (q[4] - q[3]), q[6], q[5]]) AS high
    FROM quantiles),
totals AS (
    SELECT series_id, band, sum(len(v))::BIGINT AS n_rows,
           sum(len([x FOR x IN v IF x < low OR x > high]))::BIGINT AS n_outliers
    FROM bands GROUP BY series_id, band)
SELECT *, {round_half_even_sql("n_outliers / n_rows * 100")} AS outlier_pct FROM totals
"""

CLEAN_OUTLIERS = f"""
WITH {FACTS_CTE}, {_outlier_flags_cte("facts")}
SELECT series_id, ts, fact, is_outlier, IF(is_outlier, usual, fact) AS fact_clean FROM judged
"""

CLEAN_OUTLIERS_CUSTOM = f"""
WITH {FACTS_CTE}, {_outlier_flags_cte("facts", "series_id, quarter(ts), isodow(ts), hour", 1.2, "avg")}
SELECT series_id, ts, fact, is_outlier, IF(is_outlier, usual, fact) AS fact_clean FROM judged
"""

CLEAN_OUTLIERS_PAST_YEARS = f"""
WITH {FACTS_CTE}, {_outlier_flags_cte("facts")}
SELECT series_id, ts, fact, is_outlier,
       IF(is_outlier AND year(ts) != 2024, usual, fact) AS fact_clean
FROM judged
"""

CLEAN_OUTLIERS_FROZEN = f"""
WITH {FACTS_CTE}, {build_profile_cte("2024-02-01")}
SELECT series_id, ts, fact, usual IS NOT NULL AS has_profile,
       IF(fact < low OR fact > high, usual, fact) AS fact_clean
FROM facts LEFT JOIN profile USING ({_GROUP_KEYS}) WHERE ts >= '2024-02-01'
"""

EVENTS_TO_CLEAN_HOURS = f"""
WITH counts AS (
    SELECT event_type AS series_id, date_trunc('hour', ts) AS ts, count(*) AS fact
    FROM events WHERE events.ts IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2),
hours AS (
    SELECT *, (isodow(ts) > 5 OR ts::DATE IN ('2024-01-01', '2024-01-02'))::INT AS weekend,
           month(ts) AS month, hour(ts) AS hour
    FROM ({fill_gaps_sql("counts")})),
{_outlier_flags_cte("hours")}
SELECT series_id, ts, weekend, fact, IF(is_outlier, usual, fact)::BIGINT AS fact_clean FROM judged
"""

BOXCOX_APPLY = """
WITH shifted AS (
    SELECT *, 1 + abs(min(fact) FILTER (ts < '2024-03-01') OVER (PARTITION BY series_id)) AS const,
           IF(fact + const > 0, fact + const, NULL) AS z
    FROM hourly_series WHERE fact IS NOT NULL)
SELECT series_id, ts, const, (pow(z, -0.5) - 1) / -0.5 AS y_negative, ln(z) AS y_log,
       (pow(z, 0.5) - 1) / 0.5 AS y_positive
FROM shifted WHERE const IS NOT NULL
"""
